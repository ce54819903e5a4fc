"""Token totals by source, language and tokenizer version, updated incrementally from signed changes.

Totals are additive, so updates do not rescan the corpus: an insert adds a document's counts, a delete
subtracts them, and a revision does both. Each batch of changes is aggregated by group and added to the
stored totals. The batch id is committed in the same transaction, which makes redelivery idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from adtally.llm.documents import document_id, valid_text
from adtally.llm.runtime import Columns, map_batches
from adtally.llm.vocabularies import BytePairRanks, JsonTokenizer
from adtally.sources.store import Store
from adtally.tables import Table

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

TOKEN_TOTALS = Table(
    "token_totals",
    dict.fromkeys(GROUP, "string") | dict.fromkeys(MEASURES, "bigint"),
    key=GROUP,
)
APPLIED_BATCHES = Table("token_batches", {"batch": "string"}, key=("batch",))


class NegativeTotalError(ValueError):
    """Raised when a batch would subtract more than was previously added. None of the batch is committed."""


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, JsonTokenizer | BytePairRanks]
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``n_bytes`` for each row and ``tokenizer_version``.

    Counts cover the full text and exclude special tokens. A null text counts as an empty document.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["text"]
        base_columns = {name: batch[name] for name in ("doc_id", "source", "lang")} | {
            "n_bytes": pc.binary_length(texts)
        }
        for version, tokenizer in tokenizers.items():
            yield base_columns | {
                "tokenizer_version": [version] * len(texts),
                "n_tokens": tokenizer.count(texts),
            }

    input_df = docs.select(
        document_id(),
        col("source").cast("string"),
        col("lang").cast("string"),
        valid_text(),
    )
    schema = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
    return map_batches(input_df, count_batch, schema)


def inserts(counts: DataFrame) -> DataFrame:
    """Return the changes that add these documents' counts to the totals."""
    return _to_signed_changes(counts, 1)


def to_delete_changes(counts: DataFrame) -> DataFrame:
    """Return the changes that subtract these documents' counts from the totals."""
    return _to_signed_changes(counts, -1)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changes that replace earlier counts after an edit, a recount or a change of source or language."""
    return to_delete_changes(before).union(inserts(after))


def apply_batch(store: Store, batch_id: str, changes: DataFrame) -> bool:
    """Atomically add signed ``changes`` to the stored totals. Return False if ``batch_id`` was already applied.

    A null source or language forms its own group, and duplicate rows are counted each time they appear.
    Groups with no documents left are dropped. An empty batch changes no totals but is recorded as applied.
    """
    with store.transaction() as txn:
        txn.create(TOKEN_TOTALS)
        txn.create(APPLIED_BATCHES)
        applied = txn.read(APPLIED_BATCHES)
        if not applied.filter(col("batch") == batch_id).isEmpty():
            return False
        totals = (
            txn.read(TOKEN_TOTALS)
            .union(TOKEN_TOTALS.conform(changes))
            .groupBy(*GROUP)
            .sum(*MEASURES)
        )
        totals = totals.toDF(*GROUP, *MEASURES)
        txn.replace(TOKEN_TOTALS, totals.filter(greatest(*map(F.abs, MEASURES)) > 0))
        if (
            invalid_row := txn.read(TOKEN_TOTALS)
            .filter("n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        ):
            raise NegativeTotalError(
                f"batch {batch_id} would leave {invalid_row.asDict()}"
            )
        txn.replace(
            APPLIED_BATCHES,
            applied.union(store.spark.range(1).select(lit(batch_id))).coalesce(1),
        )
    return True


def read_totals(store: Store) -> DataFrame:
    """Return the current totals for each group, or an empty DataFrame if no batch has been applied."""
    snapshot = store.snapshot()
    return (
        snapshot.read(TOKEN_TOTALS)
        if snapshot.exists(TOKEN_TOTALS)
        else TOKEN_TOTALS.empty(store.spark)
    )


def _to_signed_changes(counts: DataFrame, sign: int) -> DataFrame:
    deltas = {
        "n_documents": lit(sign),
        "n_tokens": sign * col("n_tokens"),
        "n_bytes": sign * col("n_bytes"),
    }
    return TOKEN_TOTALS.conform(counts.withColumns(deltas)).fillna(0, MEASURES)
