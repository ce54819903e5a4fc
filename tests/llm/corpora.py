"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SYLLABLES = [
    "ka",
    "ne",
    "mu",
    "ri",
    "ba",
    "zé",
    "fo",
    "ßa",
    "pe",
    "gu",
    "ña",
    "wi",
    "ha",
    "vo",
    "je",
    "ly",
]

# Column names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = "key row found edit others start position count ids vector toxic fingerprint score REMOVED".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from the rows, coalesced to three partitions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one whose name requires quoting."""
    return rows.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b c"]}
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, duplicate texts, rows and ids, unusual characters and long texts."""
    passage = generate_text("passage", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "word"),
        (5, generate_text(5, 90)),
        (5, generate_text(5, 90)),
        (6, f"{generate_text(6, 40)} {passage}"),
        (6, generate_text("another text with the same id", 120)),
        (None, f"{passage}\n{generate_text(7, 30)}"),
        (None, generate_text("another text without an id", 60)),
        (-8, f"{generate_text(8, 20)}\t{passage}  {generate_text(9, 20)}"),
        (2**62 + 1, generate_text(5, 90)),
        (
            10,
            "İ ΟΔΟΣ e\u0301 \u0301 a\u00a0b\u2003c\x85d\x1ce \x00 日本語 🙂🙂 <|endoftext|> it's 12345 we'll\n\n\n x",
        ),
        (11, generate_text(11, 12_000)),
        (12, "a" * 20_000),
        (13, "again and " * 2_000),
    ]


def read_documents(data_dir: str) -> list[Document]:
    """Read (doc_id, text) pairs from the documents table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to tuples in a deterministic order that depends only on their values."""
    return sorted(map(tuple, rows), key=repr)
