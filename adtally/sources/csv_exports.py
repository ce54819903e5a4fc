"""Readers for the three CSV exports: events, users and campaigns.

Each reader parses a file or directory tree into the matching ``RAW_`` table. ``src_order`` numbers
records by file name and position in the file, because loads deduplicate by keeping the first or last
row per key. Empty lines are skipped and missing trailing fields are null. A line with too many
fields, an unclosed quote or an invalid number is quarantined as malformed instead of failing the read.

Files are split across tasks at line breaks. Pass ``multiline=True`` if quoted values may contain line
breaks; records are then reassembled before parsing, which costs a few shuffles.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from adtally.operators.skew import number_presorted_rows
from adtally.session import run_concurrently
from adtally.sources.csv_records import FIELD_PATTERN, join_quoted_lines
from adtally.sources.folder import TableSource
from adtally.tables import MALFORMED_LINES, RAW_CAMPAIGNS, RAW_EVENTS, RAW_USERS, Table

# Mappings from CSV header name to column name for the user and campaign exports.
USER_HEADER = {
    "UserID": "user_id",
    "Age": "age",
    "Gender": "gender",
    "Location": "location_name",
    "Interests": "interest_list",
    "SignupDate": "signup_date",
}
CAMPAIGN_HEADER = {
    "AdvertiserName": "advertiser_name",
    "CampaignName": "campaign_name",
    "CampaignStartDate": "campaign_start_date",
    "CampaignEndDate": "campaign_end_date",
    "TargetingCriteria": "targeting_criteria",
    "AdSlotSize": "ad_slot_size",
    "Budget": "budget",
    "RemainingBudget": "remaining_budget",
}
EVENT_FIELDS = [name for name in RAW_EVENTS.columns if name != "src_order"]

# Quotes inside a quoted field are escaped by doubling. Leading and trailing whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Strict integer and decimal formats. Spark's casts would also accept 1e3, NaN and surrounding whitespace.
INTEGER = r"\A[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
GLOB_CHARACTER = r"[\\*?\[\]{}]"

_EMPTY_FAULT = "empty"


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a required column."""


@dataclass(frozen=True)
class ParsedCsv:
    """An export's valid ``records``, each with its full path in ``file_name``, and its ``malformed`` lines."""

    records: DataFrame
    malformed: DataFrame


@dataclass(frozen=True)
class ExportFiles:
    """Paths to the CSV exports. ``campaigns`` is optional for jobs that only build user documents."""

    events: str
    users: str
    campaigns: str | None = None
    multiline: bool = False


@dataclass(frozen=True)
class Exports:
    """One batch of exports as ``RAW_`` tables, plus the lines that failed to parse."""

    events: DataFrame
    users: DataFrame
    campaigns: DataFrame
    malformed: DataFrame

    @classmethod
    def from_csv(cls, spark: SparkSession, files: ExportFiles) -> Exports:
        """Parse the CSV files once for reuse by downstream jobs."""
        readers = {
            read_events_csv: files.events,
            read_users_csv: files.users,
            read_campaigns_csv: files.campaigns,
        }
        parsed = run_concurrently(
            spark,
            [
                partial(reader, spark, path, files.multiline)
                for reader, path in readers.items()
                if path
            ],
        )
        events, users, *campaigns = [
            export.records.drop("file_name") for export in parsed
        ]
        malformed = reduce(DataFrame.union, [export.malformed for export in parsed])
        return cls(
            events,
            users,
            campaigns[0] if campaigns else RAW_CAMPAIGNS.empty(spark),
            malformed,
        )

    @classmethod
    def from_tables(cls, source: TableSource) -> Exports:
        """Load an already parsed batch from the ``RAW_`` tables in ``source``."""
        events, users, campaigns = map(
            source.read, (RAW_EVENTS, RAW_USERS, RAW_CAMPAIGNS)
        )
        return cls(events, users, campaigns, MALFORMED_LINES.empty(events.sparkSession))


def read_events_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> ParsedCsv:
    """Read event files by field position. Their header names only 18 of the 20 fields and is discarded."""
    return _parse_records(
        _read_fields(spark, [path], EVENT_FIELDS, multiline), RAW_EVENTS
    )


def read_users_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> ParsedCsv:
    """Read user files by header name. Each file may have its own column order and extra columns."""
    return _parse_records(
        _read_fields_by_header(spark, path, USER_HEADER, multiline), RAW_USERS
    )


def read_campaigns_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> ParsedCsv:
    """Read campaign files by header name. Each file may have its own column order and extra columns."""
    return _parse_records(
        _read_fields_by_header(spark, path, CAMPAIGN_HEADER, multiline), RAW_CAMPAIGNS
    )


def _read_fields(
    spark: SparkSession, paths: list[str], columns: list[str], multiline: bool
) -> DataFrame:
    """Return each line's source metadata, raw text and string fields, with a ``fault`` code if it is malformed."""
    schema = ", ".join(f"{name} string" for name in columns)
    # Read as text first, because Spark's CSV reader silently accepts unclosed quotes.
    lines = (
        _recursive_reader(spark)
        .text(paths, lineSep="\n" if multiline else None)
        .select(*_source_metadata_columns(), "value")
    )
    records = join_quoted_lines(lines) if multiline else lines
    line = col("value")
    parse_error = (
        when(
            line.rlike(
                rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(columns) - 1}}}+\z"
            ),
            None,
        )
        .when(
            line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), "too_many_fields"
        )
        .otherwise("unclosed_quote")
    )
    fields = F.from_csv(line, schema, DIALECT).alias("fields")
    parsed = records.select(
        "_path", "_block", line.alias("line_text"), parse_error.alias("fault"), fields
    )
    return parsed.select("*", "fields.*").drop("fields")


def _read_fields_by_header(
    spark: SparkSession, path: str, header_map: Mapping[str, str], multiline: bool
) -> DataFrame:
    """Read files in groups that share a header, since Spark would otherwise apply one file's header to all."""
    dfs = []
    for header, files in (
        _group_files_by_header(spark, path) or {tuple(header_map): [path]}
    ).items():
        missing = [name for name in header_map if name not in header]
        if missing:
            raise MissingColumnError(f"{files[0]} has no column {', '.join(missing)}")
        column_by_index = {
            header.index(name): column for name, column in header_map.items()
        }
        columns = [
            column_by_index.get(index, f"_unknown_{index}")
            for index in range(len(header))
        ]
        dfs.append(
            _read_fields(spark, files, columns, multiline).drop(
                *set(columns).difference(header_map.values())
            )
        )
    return reduce(DataFrame.unionByName, dfs).filter("line_text <> ''")


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-empty files under ``path`` by their header row."""
    # Spark treats every path as a glob, so escape glob metacharacters in file paths.
    escaped_path = regexp_replace(_decoded_path(), GLOB_CHARACTER, r"\\$0")
    header_lines = (
        _recursive_reader(spark)
        .text(path)
        .select(*_source_metadata_columns(), "value")
        .filter("_block = 0 AND value <> ''")
        .withColumn("line", monotonically_increasing_id())
        .groupBy("_path")
        .agg(min_by("value", "line").alias("header"))
        .select(escaped_path, "header")
    )
    files_by_header = defaultdict(list)
    for file_path, line in header_lines.collect():
        files_by_header[tuple(next(csv.reader([line])))].append(file_path)
    # If all files share a header, use the directory: listing it is much faster than listing each file.
    return {
        header: [path] if len(files_by_header) == 1 else paths
        for header, paths in files_by_header.items()
    }


def _parse_records(raw_df: DataFrame, table: Table) -> ParsedCsv:
    """Cast numeric columns, number lines in file order, and separate valid records from malformed lines."""
    dtypes = {
        name: dtype for name, dtype in table.columns.items() if name != "src_order"
    }
    numeric_columns = {
        name: _parse_number(name, dtype)
        for name, dtype in dtypes.items()
        if dtype != "string"
    }
    cast_errors = [
        when(isnotnull(name) & isnull(f"_{name}"), f"bad_{name}")
        for name in numeric_columns
    ]
    lines = (
        raw_df.withColumns(
            {f"_{name}": column for name, column in numeric_columns.items()}
        )
        .withColumn(
            "fault",
            coalesce(when(col("line_text") == "", _EMPTY_FAULT), "fault", *cast_errors),
        )
        .selectExpr(
            "_path",
            "_block",
            "fault",
            "IF(fault IS NULL, NULL, line_text) AS line_text",
            *[
                f"_{name} AS {name}" if name in numeric_columns else name
                for name in dtypes
            ],
        )
    )
    has_header = col("_block") == 0
    lines = number_presorted_rows(
        lines, ["_path", "_block"], "src_order", headed=has_header
    ).withColumn("file_name", _decoded_path())
    return ParsedCsv(
        records=lines.filter("fault IS NULL").select("file_name", *table.columns),
        malformed=lines.filter(col("fault") != _EMPTY_FAULT).select(
            *MALFORMED_LINES.columns
        ),
    )


def _parse_number(column_name: str, dtype: str) -> Column:
    text = col(column_name)
    return when(
        text.rlike(PLAIN_DECIMAL if dtype.startswith("decimal") else INTEGER),
        text.try_cast(dtype),
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _source_metadata_columns() -> list[Column]:
    """Return columns for the source file URI and the start offset of the input split."""
    return [
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
    ]


def _decoded_path() -> Column:
    """Percent-decode the file URI, preserving literal plus signs."""
    return url_decode(replace("_path", lit("+"), lit("%2B")))
