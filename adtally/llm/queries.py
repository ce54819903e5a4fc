"""Predefined queries that run the corpus operators on a directory with one ``<table>.parquet`` per table.

Most return counts and digests rather than texts and ids, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from adtally.llm import (
    byte_pairs,
    line_templates,
    packing,
    simhash,
    substrings,
    suffix_dedup,
    toxicity,
)
from adtally.llm.documents import total_span_length, text_or_empty
from adtally.llm.neighbours import PartitionIndex
from adtally.llm.vocabularies import (
    BytePairRanks,
    JsonTokenizer,
    resolve_tokenizer_file,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens, and return each chunk with a checksum of its ids."""
    chunks = packing.decompose(
        read_table(spark, data_dir),
        JsonTokenizer.read(spark, resolve_tokenizer_file(WORD_TOKENIZER_FILE)),
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(digests)


def line_template_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and return the cleaned text with line counts."""
    cleaned_df = line_templates.remove_recurring_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", size("removed").cast("bigint").alias("n_removed"), "text"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the ids and decoded bytes."""
    ranks = BytePairRanks.read(spark, resolve_tokenizer_file(BYTE_RANKS_FILE))
    return byte_pairs.decode(
        byte_pairs.encode(read_table(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are repeated in the corpus, and return counts and a digest per document."""
    return suffix_dedup.remove_long_repeats(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, at Hamming radius 4."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), judged AS (
    SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return counts and a digest per document."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return substrings.remove_repeated_windows(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        _sha256(normalized_text).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PartitionIndex.build(vectors).search(vectors.filter(col("vec_id") % 50 == 0))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 25% held out for testing."""
    return toxicity.fit(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    scored_df = toxicity.score(
        read_table(spark, data_dir).select("doc_id", "text"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
