"""Merge-on-read for small updates to large tables: changes are appended, and reads use each key's latest revision."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from adtally.tables import Table


def revision_table_for(table: Table) -> Table:
    """Return the revision table definition: unbucketed, with a revision number and a ``_removed`` tombstone flag."""
    return replace(
        table,
        columns={**table.columns, "_revision": "bigint", "_removed": "boolean"},
        bucket_of=None,
    )


def as_revision(rows: DataFrame, deleted_keys: DataFrame, revision: int) -> DataFrame:
    """Combine upserted ``rows`` and tombstones for ``deleted_keys`` into one revision."""
    changes = [
        df.withColumn("_removed", lit(is_deleted))
        for df, is_deleted in ((rows, False), (deleted_keys, True))
    ]
    return (
        changes[0]
        .unionByName(changes[1], allowMissingColumns=True)
        .withColumn("_revision", lit(revision))
    )


def get_latest_revisions(table: Table, revisions: DataFrame) -> DataFrame:
    """Return the rows of the latest revision for each key."""
    max_revisions = revisions.groupBy(*table.revised_by).agg(
        F.max("_revision").alias("_revision")
    )
    return revisions.join(max_revisions, [*table.revised_by, "_revision"], "left_semi")


def apply_revisions(
    table: Table, base_rows: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the current table state by applying each key's latest upsert or delete to ``base_rows``."""
    unchanged = base_rows.join(revisions, list(table.revised_by), "left_anti")
    return table.conform(unchanged).union(
        table.conform(get_latest_revisions(table, revisions).filter("NOT _removed"))
    )
