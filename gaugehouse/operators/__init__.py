"""Table operators: DataFrame-to-DataFrame functions that can be chained with ``DataFrame.transform``.

Operators assume the input may be skewed, with one key or one set of duplicate rows making up much of a table. Those
that need input statistics or a fixed row order trigger Spark jobs eagerly, as noted in their docstrings.
"""
