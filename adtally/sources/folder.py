"""Readers for declared tables in a directory written by a job or an external tool."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from adtally.sources.store import Snapshot, Store
from adtally.tables import Table


class TableSource(Protocol):
    """Interface that jobs use to read declared tables."""

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to an inclusive date range."""

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the table's rows for the given dates."""


class ParquetFolder:
    """A read-only table source with one Parquet file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to an inclusive date range."""
        rows = self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )
        if first_day:
            rows = rows.filter(to_date(table.day_of) >= first_day)
        if last_day:
            rows = rows.filter(to_date(table.day_of) <= last_day)
        return rows

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the table's rows for the given dates."""
        rows = self.read(table, min(days, default=None), max(days, default=None))
        return rows.filter(to_date(table.day_of).isin(list(days)))

    def stream(self, table: Table) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        # The streaming file source treats a plain path as a directory, but a glob can match a single file.
        glob_pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return self.spark.readStream.schema(table.schema).parquet(glob_pattern)


def open_tables(spark: SparkSession, folder: str) -> Snapshot | ParquetFolder:
    """Open ``folder`` as a table source. It may be a store or contain one ``<name>.parquet`` per table."""
    store = Store(spark, folder)
    return store.snapshot() if store.has_commits() else ParquetFolder(spark, folder)


def find_snapshot_with_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> Snapshot | None:
    """Return a snapshot if ``folder`` is a store containing all of ``tables``, otherwise ``None``."""
    source = open_tables(spark, folder)
    return (
        source
        if isinstance(source, Snapshot) and all(map(source.exists, tables))
        else None
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several full tables from ``folder`` and return them in the requested order."""
    return list(map(open_tables(spark, folder).read, tables))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one full table from ``folder``."""
    return open_tables(spark, folder).read(table)
