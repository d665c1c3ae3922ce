"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``sources.tables`` lists the tables in a data directory. Queries write only to a scratch workspace
and never modify the data directory. If a query's result can be expressed in SQL, a file named
after the query, next to its code, holds the DuckDB equivalent; see ``statements``.
"""
