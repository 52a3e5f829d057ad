"""Exploratory analysis of the warehouse tables: profiling, nulls, duplicates, ordering and distributions."""
