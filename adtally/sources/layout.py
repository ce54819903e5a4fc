"""Partitioning and file layout of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from adtally.session import fits_one_task, parquet_codec
from adtally.tables import Table

NULL_DAY_PARTITION = "none"
UNPARTITIONED = ""

# Small writes are dominated by opening one file per partition, so spread that cost across a few tasks.
SMALL_INPUT_WRITERS = 8


def partition_expr(table: Table, buckets: int) -> Column:
    """Return a string expression for each row's partition value: a date, a bucket number or a part name."""
    if table.day_of:
        return expr(
            f"coalesce(string(to_date(`{table.day_of}`)), '{NULL_DAY_PARTITION}')"
        )
    if table.bucket_of:
        bucket_key = f"CAST(`{table.bucket_of}` AS {table.columns[table.bucket_of]})"
        return expr(f"string(pmod(xxhash64({bucket_key}), {buckets:d}))")
    return col(table.part_of) if table.part_of else lit(UNPARTITIONED)


def write_files(table: Table, rows: DataFrame, path: str, buckets: int) -> None:
    """Write ``rows`` to the new directory ``path``, with one subdirectory per partition and each file sorted by key."""
    rows = table.conform(rows)
    partition_cols = (
        ["day"]
        if table.day_of
        else ["bucket"] if table.bucket_of else ["part"] if table.part_of else []
    )
    if partition_cols:
        rows = rows.select("*", partition_expr(table, buckets).alias(*partition_cols))
    if table.day_of or table.bucket_of:
        # Rebalancing sizes output files by data volume and splits skewed partitions across tasks.
        is_small = fits_one_task(rows)
        rows = (
            rows.repartition(SMALL_INPUT_WRITERS, *partition_cols)
            if is_small
            else rows.hint("rebalance", *partition_cols)
        )
    if table.key:
        rows = rows.sortWithinPartitions(*partition_cols, *table.key)
    rows.write.parquet(
        path, partitionBy=partition_cols, compression=parquet_codec(rows.sparkSession)
    )
