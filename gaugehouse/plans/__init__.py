"""Report pipelines, one package per subject area.

In each package, DataFrame transformations define the calculations, ``publish_*`` functions are the jobs that read
inputs and write reports, and ``queries`` runs them with default settings on a directory of tables. Each ``.sql`` file
is a reference implementation in plain DuckDB SQL that the tests compare results against.
"""
