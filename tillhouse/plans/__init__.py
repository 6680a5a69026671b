"""Batch jobs and reports.

There are three kinds of function. Transformations take and return DataFrames. Jobs take a
`Warehouse` and write to it. Queries take a session and a folder of tables and return one result;
those that need to write use a trial warehouse, so the input folder is never modified.

Each package's `sql` module provides the equivalent queries in plain SQL for DuckDB.
"""
