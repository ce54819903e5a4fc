"""End-to-end pipeline from CSV exports to reports, documents, time series and lookup tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from adtally.functions.metrics import clicks, impressions
from adtally.functions.text import parse_boolean
from adtally.functions.times import Period
from adtally.operators.documents import flatten_impressions
from adtally.plans import documents, reports, rollups, summaries, warehouse
from adtally.session import run_concurrently
from adtally.sources.csv_exports import ExportFiles, Exports
from adtally.sources.results import read_csv
from adtally.sources.scratch import scratch_scope
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    CAMPAIGN_DAILY,
    CAMPAIGN_PERFORMANCE,
    REJECTED_EVENTS,
    build_user_documents_table,
)

log = logging.getLogger(__name__)

# Jobs within a step run concurrently and depend only on the output of earlier steps.
STEPS = (
    ("warehouse", "documents"),
    ("reports", "behavior", "rollups", "summaries"),
    ("dashboard",),
)
JOBS = tuple(job for step in STEPS for job in step)


class Workspace:
    """The pipeline's output directory: one store for tables, plus one per export type and streaming job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables = Store(spark, f"{root}/tables")
        self.reports = Store(spark, f"{root}/reports")
        self.behavior = Store(spark, f"{root}/behavior")
        self.dashboard = Store(spark, f"{root}/dashboard")

    def live(self, job_name: str) -> Store:
        """Return a streaming job's dedicated store, which lets it run concurrently with other jobs."""
        return Store(self.spark, f"{self.root}/live/{job_name}")


@dataclass(frozen=True)
class Settings:
    """Job parameters; see the individual jobs for details.

    Without a ``delivery_name``, the exports overwrite the warehouse and the documents. With one, they
    are merged into the existing data.
    """

    period: Period
    anchor: datetime
    cutoff: date | None = None
    region: str = "USA"
    user_id: int | None = None
    advertiser: str | None = None
    delivery_name: str | None = None
    strict: bool = False


def run_jobs(
    workspace: Workspace,
    files: ExportFiles | None,
    settings: Settings,
    only: Collection[str] = JOBS,
) -> None:
    """Run all jobs, or those in ``only``, in dependency order. Only ``warehouse`` and ``documents`` need ``files``.

    A failure aborts all later steps. Each job is atomic and idempotent, so rerunning after a
    failure produces the same output as an uninterrupted run.
    """
    unknown_jobs = sorted(set(only).difference(JOBS))
    if unknown_jobs:
        raise ValueError(f"no such job: {', '.join(unknown_jobs)}")
    needs_exports = not set(only).isdisjoint(STEPS[0])
    if needs_exports and (
        files is None or ("warehouse" in only and not files.campaigns)
    ):
        raise ValueError(
            "loading needs the event and user exports, and the warehouse also the campaign export"
        )
    with scratch_scope(workspace.spark):
        # Parse the files only once when both load jobs run.
        exports = (
            Exports.from_csv(workspace.spark, files)
            if set(only).issuperset(STEPS[0])
            else files
        )
        jobs = _build_jobs(workspace, exports, settings)
        for step in STEPS:
            if selected_jobs := [name for name in step if name in only]:
                log.info("running %s", ", ".join(selected_jobs))
                run_concurrently(
                    workspace.spark, [jobs[name] for name in selected_jobs]
                )


def stage_totals(workspace: Workspace) -> DataFrame:
    """Return impression and click totals for each stage's output, to show where rows are dropped.

    ``raw`` combines the loaded and rejected events, which together cover all exported records.
    """
    snapshot = workspace.tables.snapshot()
    loaded_events = snapshot.read(AD_EVENTS).select("was_clicked")
    event_level_stages = {
        "raw": loaded_events.union(
            snapshot.read(REJECTED_EVENTS).select(parse_boolean("was_clicked"))
        ),
        "warehouse": loaded_events,
        "documents": flatten_impressions(
            snapshot.read(build_user_documents_table("was_clicked"))
        ),
    }
    aggregated_stages = {
        "reports": workspace.reports.snapshot().read_export(
            "device_performance", read_csv
        ),
        "rollups": snapshot.read(CAMPAIGN_DAILY),
        "summaries": snapshot.read(CAMPAIGN_PERFORMANCE),
    }
    sum_exprs = [
        zeroifnull(F.sum(metric)).alias(metric) for metric in ("impressions", "clicks")
    ]
    totals = [
        df.agg(lit(name).alias("stage"), impressions(), clicks())
        for name, df in event_level_stages.items()
    ]
    totals += [
        df.agg(lit(name).alias("stage"), *sum_exprs)
        for name, df in aggregated_stages.items()
    ]
    return reduce(DataFrame.union, totals)


def _build_jobs(
    workspace: Workspace, exports: ExportFiles | Exports | None, settings: Settings
) -> dict[str, Callable]:
    store = workspace.tables
    jobs = {
        "warehouse": lambda: warehouse.load_warehouse(store, exports, settings.strict),
        "documents": lambda: documents.load_user_documents(store, exports),
        "reports": lambda: reports.run_reports(
            workspace.reports, store.snapshot(), settings.period
        ),
        "behavior": lambda: documents.run_behavior_queries(
            workspace.behavior,
            store.snapshot(),
            settings.anchor,
            settings.user_id,
            settings.advertiser,
        ),
        "rollups": lambda: rollups.refresh_rollups(store),
        "summaries": lambda: summaries.publish_entity_summaries(
            store, store.snapshot()
        ),
        "dashboard": lambda: rollups.run_rollup_queries(
            workspace.dashboard,
            store.snapshot(),
            settings.cutoff,
            settings.region,
            settings.user_id,
        ),
    }
    if batch_name := settings.delivery_name:
        jobs["warehouse"] = lambda: warehouse.extend_warehouse(
            store, exports, batch_name, settings.strict
        )
        jobs["documents"] = lambda: documents.upsert_user_documents(
            store, exports, batch_name
        )
    return jobs
