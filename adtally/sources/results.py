"""Writers and readers for exported results in CSV, JSON Lines and text tuple formats.

Each result is a directory of part files written in parallel. Sort order is preserved when the files
are read in name order. Timestamps are written as ``2024-11-07 10:00:00``, with fractional seconds only
when nonzero. Writers fail if the directory already exists; ``Transaction.export`` provides a new
directory and switches readers over to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json
from pyspark.sql.types import StructType

from adtally.sources.csv_exports import DIALECT
from adtally.tables import TIMESTAMP_TYPE


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, even if there are no rows. Nulls become empty fields; empty strings become ``""``."""
    _cast_timestamps_to_string(rows).write.csv(path, header=True, **DIALECT)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
    return spark.read.csv(
        path,
        schema,
        header=True,
        nullValue="\0null\0",
        multiLine=True,
        mode="FAILFAST",
        **DIALECT,
    )


def write_json(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write JSON Lines with explicit nulls and an optional ``compression`` codec such as gzip."""
    _cast_timestamps_to_string(rows).write.json(
        path, compression=compression, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files written by ``write_json``."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_tuples(rows: DataFrame, path: str) -> None:
    """Write one tuple of JSON values per line, such as ``(17, "2024-11-07", null)``."""
    json_exprs = [f"btrim(to_json(array(`{name}`)), '[]')" for name in rows.columns]
    _cast_timestamps_to_string(rows).selectExpr(
        f"concat('(', concat_ws(', ', {', '.join(json_exprs)}), ')')"
    ).write.text(path)


def read_tuples(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text files written by ``write_tuples``."""
    json_array = expr("concat('[', substring(value, 2, length(value) - 2), ']')")
    parsed = spark.read.text(path).select(
        from_json(json_array, "array<string>", {"mode": "FAILFAST"}).alias("values")
    )
    columns = [
        col("values")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return parsed.select(columns)


def _cast_timestamps_to_string(rows: DataFrame) -> DataFrame:
    dtypes = {
        name: dtype.replace(TIMESTAMP_TYPE, "string")
        for name, dtype in rows.dtypes
        if TIMESTAMP_TYPE in dtype
    }
    return rows.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
