"""Boilerplate line removal by template mining, using only built-in Spark functions.

Lines are parsed like log messages in Drain's fixed-depth tree (He et al., 2017). Masking obviously
variable tokens produces a line's *shape*. The shape's token count and leading tokens assign the line
to a *leaf*, and only lines in the same leaf can share a template.

Drain merges a leaf's lines sequentially, so its output is order-dependent. This module instead counts
token frequencies by position within each leaf. A line keeps its most frequent tokens and the rest become
wildcards, so "Posted by ann in the main forum" and the same line by ben share a template.
Counts are aggregated in parallel, so no leaf has to fit in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from adtally.llm.documents import document_key, let, apply_document_edits, text_or_empty
from adtally.llm.runtime import run_with_disk_cleanup
from adtally.operators.skew import skew_aware_join
from adtally.sources.scratch import stash

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY_THRESHOLD = 0.6

WILDCARD = "<*>"

# Identifies tokens that look like numbers, dates, email addresses or URLs.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY_THRESHOLD,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    ``similarity`` is the minimum fraction of non-leading tokens that a template retains. With
    ``keep_first``, the document with the smallest ID keeps the matching lines, preserving one copy of
    heavily duplicated text. Adds ``n_lines`` (original line count) and ``removed`` (zero-based line numbers).

    Text is split on line feeds. Blank lines are never removed, and null or empty text has zero lines. Duplicate
    rows count as one document and get the same edits; null IDs sort first. All input rows are returned.
    """

    def find_lines_to_remove() -> DataFrame:
        lines_df, templates_df = _mine_templates(
            docs, min_documents, leading_tokens, similarity
        )
        recurring_df = lines_df.join(
            templates_df.select("template_id", "first"), "template_id"
        )
        to_remove_df = (
            recurring_df.filter("key <> first") if keep_first else recurring_df
        )
        return to_remove_df.groupBy("key").agg(
            sort_array(collect_set("number")).alias("found")
        )

    return apply_document_edits(
        docs,
        run_with_disk_cleanup(docs.sparkSession, find_lines_to_remove),
        _remove_lines,
    )


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each ``template`` that ``remove_recurring_lines`` would remove, with its ``documents`` count."""
    templates_df = run_with_disk_cleanup(
        docs.sparkSession,
        lambda: _mine_templates(docs, min_documents, leading_tokens, similarity)[1],
    )
    return templates_df.select("template", "documents")


def _mine_templates(
    docs: DataFrame, min_documents: int, leading_tokens: int, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the lines in frequent leaves, each with its ``template_id``, and the recurring templates."""
    if min_documents < 2 or leading_tokens < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "min_documents must be at least 2, leading_tokens at least 1, and similarity in (0, 1]"
        )
    lines_df = stash(_assign_lines_to_leaves(docs, leading_tokens))
    shapes_df = stash(_get_frequent_leaf_shapes(docs, lines_df, min_documents))
    templates_df = stash(
        _derive_templates(shapes_df, leading_tokens, similarity).withColumn(
            "template_id", xxhash64("template")
        )
    )

    parsed_df = stash(
        lines_df.join(templates_df, "shape_id").select("key", "number", "template_id")
    )
    recurring_df = (
        parsed_df.groupBy("template_id")
        .agg(count_distinct("key").alias("documents"), F.min("key").alias("first"))
        .filter(col("documents") >= min_documents)
    )
    return parsed_df, stash(
        recurring_df.join(
            templates_df.select("template_id", "template").distinct(), "template_id"
        )
    )


def _assign_lines_to_leaves(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return the document ``key``, line ``number``, ``leaf`` and ``shape_id`` of each non-blank line."""
    lines_df = docs.select(
        document_key(), posexplode(split(text_or_empty(), "\n")).alias("number", "line")
    )
    shapes_df = lines_df.filter(col("line").rlike(r"\S")).select(
        "key", "number", _shape(col("line")).alias("shape")
    )
    space_count = octet_length("shape") - octet_length(replace("shape", lit(" ")))
    leaf_id = xxhash64(space_count, substring_index("shape", " ", leading_tokens))
    return shapes_df.select(
        "key", "number", leaf_id.alias("leaf"), xxhash64("shape").alias("shape_id")
    )


def _get_frequent_leaf_shapes(
    docs: DataFrame, lines_df: DataFrame, min_lines: int
) -> DataFrame:
    """Return each ``shape`` and its ``lines`` count for leaves with at least ``min_lines`` lines.

    Lines are counted by hash, then each shape's tokens are recovered from one example line.
    """
    example_location = F.min(struct("key", "number")).alias("at")
    shape_counts_df = lines_df.groupBy("leaf", "shape_id").agg(
        count("*").alias("lines"), example_location
    )
    frequent_leaves_df = (
        lines_df.groupBy("leaf").count().filter(col("count") >= min_lines)
    )
    shapes_by_doc = skew_aware_join(
        shape_counts_df, frequent_leaves_df, "leaf"
    ).groupBy("at.key")
    shapes_by_doc = stash(
        shapes_by_doc.agg(
            collect_list(struct("at.number", "leaf", "shape_id", "lines")).alias(
                "wanted"
            )
        )
    )

    def attach_example_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda shape: shape.withField("line", lines[shape["number"]])
        )

    example_docs_df = docs.select(document_key(), text_or_empty()).join(
        shapes_by_doc.hint("merge"), "key"
    )
    examples_df = example_docs_df.select(
        inline(let(split("text", "\n"), attach_example_lines))
    ).distinct()
    return examples_df.select(
        "leaf", "shape_id", "lines", _shape(col("line")).alias("shape")
    )


def _shape(line: Column) -> Column:
    """Normalize whitespace and mask variable tokens. Lines with only variables, such as data rows, are not masked."""
    normalized = trim(regexp_replace(line, r"\s+", " "))
    masked = regexp_replace(
        normalized, rf"(?<!\S)(?=\S*?(?:{VARIABLE_TOKEN_PATTERN}))\S+", WILDCARD
    )
    shape = when(btrim(masked, lit(f"{WILDCARD} ")) == "", normalized).otherwise(masked)
    # Fast path: most lines are plain prose, so a cheap check skips both regex replacements.
    is_plain_text = ~line.rlike(r"[0-9@/\t-\r]") & ~line.contains("  ")
    return when(is_plain_text, trim(line)).otherwise(shape)


def _derive_templates(
    shapes_df: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """Derive the ``template`` for each ``shape_id``. Tokens tied on frequency are all kept or all masked.

    Tokens unique to one shape have the lowest frequency, so only shared tokens need ranking.
    A shape with too few shared tokens becomes its own template.
    """
    shape_tokens = split("shape", " ")
    tokens_df = shapes_df.select(
        "leaf", "lines", "shape_id", posexplode(shape_tokens).alias("position", "token")
    )
    tokens_df = tokens_df.filter(col("position") >= leading_tokens).withColumn(
        "slot", xxhash64("leaf", "position", "token")
    )
    shared_tokens_df = (
        tokens_df.groupBy("slot")
        .agg(F.sum("lines").alias("votes"), count("*").alias("shapes"))
        .filter("shapes > 1")
    )
    ranked_tokens = skew_aware_join(tokens_df, shared_tokens_df, "slot").groupBy(
        "shape_id"
    )
    ranked_tokens = ranked_tokens.agg(
        sort_array(collect_list(struct("votes", "position")), asc=False).alias("ranked")
    )

    def build_template(min_frequency: Column) -> Column:
        frequent_positions = F.filter(
            "ranked", lambda entry: entry["votes"] >= min_frequency
        )["position"]
        wildcard_positions = array_except(
            sequence(lit(leading_tokens), size("tokens") - 1), frequent_positions
        )
        literal_positions = concat(
            sequence(lit(0), lit(leading_tokens - 1)), frequent_positions
        )
        template_tokens = concat(
            transform(
                literal_positions,
                lambda pos: struct(pos.alias("at"), col("tokens")[pos].alias("token")),
            ),
            transform(
                wildcard_positions,
                lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
            ),
        )
        return when(
            min_frequency.isNotNull(),
            array_join(sort_array(template_tokens)["token"], " "),
        )

    # Subtract an epsilon so floating-point error cannot round a fraction such as 0.7 of 10 tokens up to 8.
    min_tokens = ceil((size("tokens") - leading_tokens) * similarity - 1e-9).cast("int")
    template = coalesce(
        let(get("ranked", min_tokens - 1)["votes"], build_template), "shape"
    ).alias("template")
    return (
        shapes_df.join(ranked_tokens, "shape_id", "left")
        .withColumn("tokens", shape_tokens)
        .select("shape_id", template)
    )


def _remove_lines(text: Column, found: Column) -> Column:
    def build_edit(removed_indices: Column, lines: Column) -> Column:
        remaining_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )
        return struct(
            when(size(removed_indices) > 0, array_join(remaining_lines, "\n"))
            .otherwise(text)
            .alias("text"),
            when(text != "", size(lines)).otherwise(0).cast("bigint").alias("n_lines"),
            removed_indices.alias("removed"),
        )

    return let(split(text, "\n"), partial(build_edit, coalesce(found, array())))
