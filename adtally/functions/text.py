"""Helpers for parsing export text columns: empty strings, booleans and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    split,
    transform,
    translate,
)

# The characters that have Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_strings_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, since exports do not distinguish the two."""
    return rows.selectExpr(
        *[
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in rows.dtypes
        ]
    )


def parse_boolean(column: str) -> Column:
    """Return true for ``true`` (case-insensitive) and false otherwise, including for ``1``, ``yes`` and null."""
    return translate(column, "TRUE", "true").eqNullSafe("true")


def split_comma_separated(column: str) -> Column:
    """Split on commas into trimmed, non-empty values, preserving order. Null input returns an empty array."""
    tokens = split(coalesce(column, lit("")), ",")
    return array_remove(
        transform(tokens, lambda token: btrim(token, lit(WHITESPACE))), ""
    )
