"""Jobs that load and upsert user documents and run behavior queries against them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.operators import behavior, documents
from adtally.operators.documents import PAGE_SIZE
from adtally.plans.deliveries import register_batch
from adtally.session import run_concurrently
from adtally.sources.csv_exports import ExportFiles, Exports
from adtally.sources.results import write_json
from adtally.sources.scratch import scratch_scope, stash
from adtally.sources.store import Snapshot, Store, Transaction
from adtally.tables import (
    IMPRESSION_FIELDS,
    MALFORMED_LINES,
    USER_DOCUMENTS,
    Table,
    build_user_documents_table,
)

MALFORMED_DOCUMENT_LINES = Table("malformed_document_lines", MALFORMED_LINES.columns)

# Maps each behavior query to the impression fields it requires.
QUERY_FIELDS = {
    "all_interactions": tuple(IMPRESSION_FIELDS),
    "last_5_sessions": ("ts", "was_clicked"),
    "clicks_last_24h": ("ts", "campaign_name", "advertiser_name", "was_clicked"),
    "ad_fatigue_users": ("campaign_name", "was_clicked"),
    "top_categories": ("campaign_name", "was_clicked"),
}


def load_user_documents(
    store: Store, batch: ExportFiles | Exports, page_size: int = PAGE_SIZE
) -> None:
    """Overwrite all documents with those built from a batch of events and users.

    Documents record what users saw, so they include events that the warehouse would reject.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        txn.clear(MALFORMED_DOCUMENT_LINES)
        exports = _parse_exports(txn, batch)
        impressions = documents.parse_impressions(exports.events)
        profiles = documents.build_user_profiles(exports.users)
        txn.replace(
            USER_DOCUMENTS,
            documents.build_documents(impressions, profiles, page_size, exports.events),
        )


def upsert_user_documents(
    store: Store, batch: ExportFiles | Exports, name: str, page_size: int = PAGE_SIZE
) -> bool:
    """Upsert documents for the users active in an incremental batch, and return whether the batch was new.

    Documents retain duplicate events, so content alone cannot distinguish a replay from real duplicates.
    The batch ``name`` is therefore committed with the documents, and already applied batches are skipped.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        if not register_batch(txn, USER_DOCUMENTS, name):
            return False
        exports = _parse_exports(txn, batch)
        impressions = stash(documents.parse_impressions(exports.events))
        profiles = documents.build_user_profiles(exports.users)
        existing_docs = txn.read_around(USER_DOCUMENTS, impressions)
        txn.revise(
            USER_DOCUMENTS,
            documents.build_updated_documents(
                existing_docs, impressions, profiles, page_size
            ),
        )
    return True


def read_document(stored: Snapshot, user_id: int) -> DataFrame:
    """Return a user's document pages in order, or an empty DataFrame if the user is unknown."""
    return stored.find(USER_DOCUMENTS, user_id).orderBy("page")


def query_documents(
    stored: Snapshot,
    question: str,
    user_id: int | None = None,
    advertiser: str | None = None,
    anchor: datetime | None = None,
) -> DataFrame:
    """Run a query from ``QUERY_FIELDS`` on the ``stored`` documents, optionally filtered by user or advertiser.

    Filtering by user reads a single bucket. An unknown user or advertiser yields an empty result.
    ``clicks_last_24h`` counts from 24 hours before ``anchor``, which defaults to the current time.
    """
    if question not in QUERY_FIELDS:
        raise ValueError(f"no such question: {question}")
    table = build_user_documents_table(*QUERY_FIELDS[question])
    impressions = documents.explode_impressions(
        stored.read(table) if user_id is None else stored.find(table, user_id)
    )
    if advertiser is not None:
        impressions = impressions.filter(
            col("impression.advertiser_name") == advertiser
        )
    flat_impressions = impressions.select("user_id", "session_id", "impression.*")
    queries = {
        "all_interactions": lambda: impressions,
        "last_5_sessions": lambda: behavior.recent_sessions(flat_impressions),
        "clicks_last_24h": lambda: behavior.hourly_campaign_clicks(
            flat_impressions, anchor or datetime.now()
        ),
        "ad_fatigue_users": lambda: behavior.ad_fatigue(flat_impressions),
        "top_categories": lambda: behavior.user_top_campaigns(flat_impressions),
    }
    return queries[question]()


def run_behavior_queries(
    store: Store,
    stored: Snapshot,
    anchor: datetime,
    user_id: int | None = None,
    advertiser: str | None = None,
) -> None:
    """Run the five behavior queries on the ``stored`` documents and export the results as JSON.

    ``user_id`` filters the three per-user queries, and ``advertiser`` filters the hourly clicks.
    Ad fatigue always covers all users. Unfiltered interactions are written as ``.json.gz`` because the
    uncompressed output is several times larger than the documents.
    """
    params = {
        "clicks_last_24h": {"advertiser": advertiser, "anchor": anchor},
        "ad_fatigue_users": {},
    }
    results = {
        name: query_documents(stored, name, **params.get(name, {"user_id": user_id}))
        for name in QUERY_FIELDS
    }
    writers = dict.fromkeys(QUERY_FIELDS, write_json)
    if user_id is None:
        writers["all_interactions"] = partial(write_json, compression="gzip")
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            [
                partial(txn.export, name, results[name], writers[name])
                for name in QUERY_FIELDS
            ],
        )


def _parse_exports(txn: Transaction, batch: ExportFiles | Exports) -> Exports:
    """Parse the batch and quarantine its malformed lines. An already parsed batch is returned unchanged."""
    if isinstance(batch, ExportFiles):
        batch = Exports.from_csv(txn.spark, batch)
        txn.append(MALFORMED_DOCUMENT_LINES, batch.malformed)
    return batch
