"""The shop's jobs, with one package per subject area.

In each package, `queries.py` runs the jobs on a directory of Parquet tables, and `sql/` holds the
reference SQL that the tests compare their output against.
"""
