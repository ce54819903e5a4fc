"""Column expressions and joins shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

KEY_TYPE = "struct<doc_id: bigint, checksum: int>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a join key from the ID and a text checksum, so rows match correctly despite duplicate or null IDs."""
    return struct(document_id(), F.hash("text").alias("checksum")).alias("key")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def apply_document_edits(
    docs: DataFrame, matches_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply ``edit_fn(text, found)`` to every document, adding or overwriting columns from the returned struct.

    ``matches_df`` must have at most one ``found`` value per document ``key``; unmatched documents get
    null. It grows with the corpus, so it is never broadcast.
    """
    edited_df = (
        docs.select(struct("*").alias("row"), document_key()).join(
            matches_df.hint("merge"), "key", "left"
        )
        # Wrap the edit in explode so it is evaluated once, however often its fields are used downstream.
        .select(
            "row",
            explode(array(edit_fn(col("row.text").cast("string"), col("found")))).alias(
                "edit"
            ),
        )
    )
    row = col("row")
    for name in edited_df.schema["edit"].dataType.names:
        row = row.withField(name, col("edit")[name])
    return edited_df.select(row.alias("row")).select("row.*")
