"""Operational reporting and exploratory analysis on PySpark.

Contains column expressions (``functions``), DataFrame transformations (``operators``), readers and writers
(``sources``), reports built from them (``plans``), and jobs that update reports as files arrive (``streaming``).
"""

__version__ = "0.1.0"
