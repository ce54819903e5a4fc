"""Turn raw documents into training sequences: filter, deduplicate at three granularities, and pack.

Each stage consumes the previous stage's output, and all but the last preserve the schema.
``n_chars`` is updated when the text changes. Documents emptied by a stage are dropped; those that were
already null or empty are left to the near-duplicate stage, which keeps one of them. See each operator
for its handling of null ids, duplicate rows and extra columns. Empty input produces no sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from adtally.llm import line_templates, packing, simhash, suffix_dedup, toxicity
from adtally.llm.queries import WORD_TOKENIZER_FILE, train_toxicity_model
from adtally.llm.runtime import run_with_disk_cleanup
from adtally.llm.vocabularies import JsonTokenizer, resolve_tokenizer_file
from adtally.sources.scratch import release


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines with recurring templates from all but the first document that has them."""
    return _with_deduplicated_text(
        docs, partial(line_templates.remove_recurring_lines, keep_first=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicated passages of 200 bytes or more."""
    return _with_deduplicated_text(docs, suffix_dedup.remove_long_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences of power-of-two length, each with a checksum of its token ids."""
    sequences = packing.pack(
        docs, JsonTokenizer.read(spark, resolve_tokenizer_file(WORD_TOKENIZER_FILE))
    )
    return sequences.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_docs = docs
        docs = run_with_disk_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _with_deduplicated_text(
    docs: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` to the text, drop documents it leaves blank, and update ``n_chars`` if present.

    The other columns are nested in a struct to avoid name collisions with columns that ``deduplicate`` adds.
    """
    passthrough = (
        struct("*").withField("text", lit(None).cast("string")).alias("others")
    )
    result = deduplicate(docs.select("doc_id", "text", passthrough)).filter(
        (size("removed") == 0) | col("text").rlike(r"\S")
    )
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("removed") > 0, length("text")).otherwise(row["n_chars"]),
        )
    return result.select(row.alias("row")).select("row.*")
