"""Predefined queries over a store, or over a directory with one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use scratch
space and never modify ``data_dir``. Where a query can be expressed in SQL, an accompanying
``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
