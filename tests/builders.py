"""Helpers for building small test tables from rows that specify only the relevant columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adtally.tables import (
    AD_EVENTS,
    RAW_CAMPAIGNS,
    RAW_EVENTS,
    RAW_USERS,
    WAREHOUSE_TABLES,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with nulls for missing columns. Dates, timestamps and decimals may be strings.

    By default, raw rows get ``src_order`` in input order; ad events get a generated id and are unclicked.
    """
    records = []
    for row_number, row in enumerate(rows, 1):
        defaults = (
            {"event_id": f"e{row_number:06d}", "was_clicked": False}
            if table is AD_EVENTS
            else {"src_order": row_number}
        )
        records.append({**defaults, **row})
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in records], dtype)
            for name, dtype in table.columns.items()
        }
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write every raw and warehouse table as Parquet; tables missing from ``rows_by_table`` are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in (*WAREHOUSE_TABLES, RAW_EVENTS, RAW_USERS, RAW_CAMPAIGNS):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, ())),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    collected = [
        tuple(row) for row in (rows.selectExpr(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if dtype.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype))))
    if dtype in STRING_PARSERS:
        values = [
            STRING_PARSERS[dtype](value) if isinstance(value, str) else value
            for value in values
        ]
    return pa.array(values, ARROW_TYPES[dtype])
