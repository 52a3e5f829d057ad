"""Column expressions. All use built-in Spark functions, trigger no jobs and support streaming DataFrames."""
