"""Track the batches applied to each table so that loads are idempotent."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame

from adtally.sources.csv_exports import Exports
from adtally.sources.store import Transaction
from adtally.tables import Table

log = logging.getLogger(__name__)

_BATCHES_METADATA_KEY = "deliveries"


def register_batch(txn: Transaction, table: Table, batch_name: str) -> bool:
    """Return whether the batch is new. If so, record it in the table metadata, which commits with the data."""
    applied_batches = txn.note(table, _BATCHES_METADATA_KEY, [])
    if batch_name in applied_batches:
        log.info("delivery %s is in %s already", batch_name, table.name)
        return False
    txn.set_note(table, _BATCHES_METADATA_KEY, [*applied_batches, batch_name])
    return True


def compute_content_fingerprint(exports: Exports) -> str:
    """Derive an identifier for an unnamed batch from its row count and the sum of its row hashes."""
    dfs = (
        exports.events,
        exports.users,
        exports.campaigns,
        exports.malformed.drop("file_name"),
    )
    hashes = reduce(
        DataFrame.union,
        [df.selectExpr("CAST(xxhash64(*) AS decimal(20,0)) AS hash") for df in dfs],
    )
    return "unnamed {} {}".format(*hashes.selectExpr("count(1)", "sum(hash)").first())
