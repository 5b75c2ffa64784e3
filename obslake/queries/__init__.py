"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that run a job use a temporary lake and read the result back from it; the data directory is never modified.
Where a result can be expressed in SQL, `<QUERY>_SQL` holds the DuckDB equivalent, and the tests compare the two.
If the SQL has to omit a column, such as a prediction, the constant is named after what it does return.
"""
