"""Predefined queries over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new scratch
directory and return the data read back from it. Where the result can be expressed in SQL, a
constant next to the query holds the DuckDB reference SQL, and the tests compare the two.
"""
