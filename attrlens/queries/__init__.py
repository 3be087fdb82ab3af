"""Named queries over a folder of input tables. Each takes `(spark, tables_dir)` and returns a DataFrame.

Queries that persist results write to a new workspace inside the session's shared folder; the input tables are
never modified. Where a query can be expressed in SQL, a `..._SQL` constant next to it provides a reference
implementation in DuckDB's dialect, not optimized for scale. The tests compare the two.
"""
