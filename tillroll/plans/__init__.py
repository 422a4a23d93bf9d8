"""Named reports and jobs.

Each module holds DataFrame functions (the reusable API), a ``*_SQL``
reference statement where a report can be stated in SQL (used by the tests
to check the Spark result against DuckDB over the same tables), and a runner
of the form ``run_<name>(spark, tables_dir)`` that reads the input tables from
a folder and returns the result with default parameters.
"""
