"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries only wire tables to operators and jobs. Where a query can be expressed in plain SQL, the
matching ``*_sql`` module holds a DuckDB reference query, and the tests compare their results.
"""
