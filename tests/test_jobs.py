"""End-to-end batch job tests, from CSV to exports: hand-computed results, reruns, incremental loads and failures."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, raise_error

from adtally import cli
from adtally.functions.times import Period
from adtally.operators import audit
from adtally.operators import rollups as series
from adtally.operators.validation import RejectedRowsError
from adtally.plans import documents, reports, rollups, summaries, warehouse
from adtally.plans.all_jobs import Settings, Workspace, run_jobs, stage_totals
from adtally.queries.catalog import all_queries
from adtally.sources.results import read_csv, read_json, read_tuples
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISER_SPENDING,
    ADVERTISERS,
    CAMPAIGN_DAILY,
    CAMPAIGN_PERFORMANCE,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    MALFORMED_LINES,
    REJECTED_EVENTS,
    REJECTED_USERS,
    ROLLUP_TABLES,
    USER_DAILY,
    USER_ENGAGEMENTS,
    USER_INTERESTS,
    WAREHOUSE_TABLES,
)
from tests.builders import tuples
from tests.sample_exports import write_initial_exports, write_later_exports

SETTINGS = Settings(
    Period(date(2024, 11, 1), date(2024, 11, 30)),
    datetime(2024, 11, 13, 3, 1, 37),
    date(2024, 10, 1),
)


@pytest.fixture(scope="module")
def loaded_folder(spark, tmp_path_factory):
    """Run all jobs once through the CLI and return the workspace path."""
    folder = tmp_path_factory.mktemp("loaded")
    files = write_initial_exports(folder)
    input_args = [
        "--events",
        files.events,
        "--users",
        files.users,
        "--campaigns",
        files.campaigns,
    ]
    date_args = "--first-day 2024-11-01 --last-day 2024-11-30 --anchor 2024-11-13T03:01:37 --cutoff 2024-10-01".split()
    assert cli.main(["run", str(folder / "workspace"), *input_args, *date_args]) == 0
    return folder / "workspace"


@pytest.fixture
def workspace(spark, loaded_folder, tmp_path) -> Workspace:
    return Workspace(spark, str(shutil.copytree(loaded_folder, tmp_path / "workspace")))


def collect_column(rows, name: str) -> list:
    return [value for (value,) in tuples(rows, name)]


def collect_tables(store: Store, tables) -> dict[str, list]:
    return {table.name: tuples(store.read(table)) for table in tables}


def fail(*_):
    raise RuntimeError("stopped for the test")


def test_dimensions_include_names_from_rejected_rows(workspace):
    read = workspace.tables.read
    assert collect_column(read(ADVERTISERS), "advertiser_name") == [
        "Adv_A",
        "Adv_B",
        "Adv_C",
        "Adv_X",
    ]
    assert collect_column(read(LOCATIONS), "location_name") == [
        "Germany",
        "India",
        "UK",
        "USA",
    ]
    assert collect_column(read(INTERESTS), "interest_name") == [
        "Finance",
        "France",
        "Gaming",
        "Health",
        "Sports",
        "Travel",
    ]


def test_user_deduplication_keeps_first_row_and_merges_interests(workspace):
    read = workspace.tables.read
    assert tuples(read(AD_USERS), "user_id", "age") == [(1, 25), (2, 40), (3, 33)]
    assert tuples(read(REJECTED_USERS), "user_id", "age", "reasons") == [
        (2, 41, "duplicate_id"),
        (4, 120, "bad_age"),
    ]
    user_interests = tuples(
        read(USER_INTERESTS).join(read(INTERESTS), "interest_id"),
        "user_id",
        "interest_name",
    )
    assert user_interests == [
        (1, "Gaming"),
        (1, "Sports"),
        (2, "Finance"),
        (2, "Travel"),
    ]


def test_campaign_ids_follow_file_order_and_known_countries_are_resolved(workspace):
    read = workspace.tables.read
    campaign_locations = read(CAMPAIGNS).join(
        read(LOCATIONS), expr("targeting_location_id = location_id"), "left"
    )
    expected = [
        (1, "Camp_1", "USA"),
        (2, "Camp_2", None),
        (3, "Camp_3", "UK"),
        (4, "Camp_4", None),
    ]
    assert (
        tuples(campaign_locations, "campaign_id", "campaign_name", "location_name")
        == expected
    )


def test_every_event_line_is_loaded_rejected_or_malformed(workspace):
    read = workspace.tables.read
    assert collect_column(read(AD_EVENTS), "event_id") == [
        f"e{i:02d}" for i in range(1, 11)
    ]
    rejects = tuples(read(REJECTED_EVENTS), "event_id", "reasons")
    assert rejects == [("e11", "unknown_campaign"), ("e12", "unknown_user")]
    assert collect_column(read(MALFORMED_LINES), "fault") == ["bad_user_id"]
    assert tuples(stage_totals(workspace)) == [
        ("documents", 11, 4),
        ("raw", 12, 4),
        *[(stage, 10, 3) for stage in ("reports", "rollups", "summaries", "warehouse")],
    ]


def test_reports_are_written_in_sort_order(workspace):
    lines_by_report = {}
    for report, _, subject, value in tuples(
        reports.read_report_lines(workspace.reports)
    ):
        lines_by_report.setdefault(report, []).append(f"{subject} {value}")
    assert lines_by_report == {
        "campaign_performance_ctr": ["2 100.00", "1 0.00", "3 0.00"],
        "advertiser_spending": ["Adv_A 7.01", "Adv_B 2.00"],
        "cost_efficiency": ["1 1000.00", "2 1005.00", "3 2000.00"],
        "regional_analysis": ["UK 7.00"],
        "user_engagement": ["2 2.00", "3 1.00"],
        "budget_consumption": ["1 90.00"],
        "device_performance": ["Desktop 100.00", "Tablet 50.00", "Mobile 0.00"],
    }


def test_single_job_runs_independently_and_overwrites_its_output(workspace):
    folders_before = workspace.tables.snapshot().all_folders()
    run_jobs(
        workspace,
        None,
        replace(SETTINGS, period=Period(date(2020, 1, 1), date(2020, 1, 2))),
        only=["reports"],
    )
    assert (
        workspace.reports.snapshot().read_export("cost_efficiency", read_csv).isEmpty()
    )
    assert workspace.tables.snapshot().all_folders() == folders_before


def test_behavior_query_results(workspace):
    def read_result(name: str, *columns: str) -> list[tuple]:
        return tuples(
            workspace.behavior.snapshot().read_export(name, read_json), *columns
        )

    assert read_result("clicks_last_24h") == [
        ("Adv_A", "Camp_2", 3, 2),
        ("Adv_B", "Camp_3", 0, 1),
        ("Adv_X", "Camp_X", 0, 1),
    ]
    documents.run_behavior_queries(
        workspace.behavior, workspace.tables.snapshot(), SETTINGS.anchor, 1, "Adv_A"
    )
    assert read_result("clicks_last_24h") == [("Adv_A", "Camp_2", 3, 2)]
    assert read_result("ad_fatigue_users") == [(1, "Camp_1", 5, 0)]
    assert read_result("top_categories") == [(1, 1, "Camp_X", 1)]
    assert read_result("last_5_sessions", "position", "session_id") == [
        (1, "Mobile_2024-11-13"),
        (2, "Mobile_2024-11-12"),
    ]
    assert read_result("all_interactions", "impression.event_id")[-2:] == [
        ("e05",),
        ("e11",),
    ]


def test_dashboard_query_results(workspace):
    def read_result(name: str, *columns: str) -> list[tuple]:
        return tuples(
            workspace.dashboard.snapshot().read_export(name, read_tuples), *columns
        )

    assert read_result("top_advertisers", "total_spend") == [
        (Decimal("4.00"),),
        (Decimal("7.51"),),
    ]
    assert read_result("top_users") == [(1, 0), (2, 2), (3, 1)]
    assert read_result("top_advertisers_usa", "total_spend") == [(Decimal("5.50"),)]
    rollups.run_rollup_queries(
        workspace.dashboard, workspace.tables, "2024-11-21", region="UK", user_id=3
    )
    assert read_result("top_advertisers", "total_spend") == [
        (Decimal("0.50"),),
        (Decimal("4.00"),),
    ]
    assert read_result("top_advertisers_uk", "total_spend") == [(Decimal("4.00"),)]
    assert read_result("user_engagement", "second(event_time)", "campaign_id") == [
        (0, 3),
        (1, 1),
    ]
    rollups.run_rollup_queries(workspace.dashboard, workspace.tables)
    assert read_result("top_users") == []
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        rollups.run_rollup_queries(workspace.dashboard, workspace.tables, "21.11.2024")


def test_cli_looks_up_entity_summaries(loaded_folder, capsys):
    def look_up(entity: str, entity_id: int) -> tuple:
        return cli.main(
            ["look-up", str(loaded_folder), entity, str(entity_id)]
        ), json.loads(capsys.readouterr().out)

    assert look_up("campaign", 3) == (
        0,
        {"campaign_id": 3, "clicks": 1, "impressions": 2, "ctr": 0.5, "spend": 4.0},
    )
    timestamps = [
        engagement["event_time"] for engagement in look_up("user", 2)[1]["engagements"]
    ]
    assert timestamps == ["2024-11-20T03:30:00", "2024-11-12T03:01:37"]
    assert look_up("user", 1) == (1, None)
    assert look_up("campaign", 77) == (
        0,
        {"campaign_id": 77, "clicks": 0, "impressions": 0, "ctr": 0, "spend": 0},
    )


def test_catalog_query_runs_on_loaded_warehouse(spark, loaded_folder, tmp_path):
    assert (
        cli.main(
            [
                "query",
                str(loaded_folder / "tables"),
                "top_users_by_clicks",
                "--out",
                str(tmp_path / "o"),
            ]
        )
        == 0
    )
    assert tuples(spark.read.csv(str(tmp_path / "o"), header=True)) == [
        ("2", "2"),
        ("3", "1"),
    ]


@pytest.mark.parametrize(
    ("command", "shown", "expected"),
    [
        ("user_interactions --user 2", "event_id", ["e06", "e07"]),
        (
            "recent_sessions --user 1",
            "session_id",
            ["Mobile_2024-11-12", "Mobile_2024-11-13"],
        ),
        (
            "hourly_campaign_clicks --advertiser Adv_A --anchor 2024-11-20T12:00:00",
            "clicks",
            ["1"],
        ),
        ("ad_fatigue", "campaign_name", ["Camp_1"]),
        ("user_top_campaigns --user 404", "campaign_name", []),
        ("top_advertisers_since --cutoff 2024-11-21", "total_spend", ["0.50", "4.00"]),
        (
            "top_advertisers_in_region --cutoff 2024-11-21 --region UK",
            "total_spend",
            ["4.00"],
        ),
        ("last_ads_seen --user 3", "campaign_id", ["1", "3"]),
        ("top_users_since --cutoff 2024-11-21", "user_id", ["3"]),
    ],
)
def test_individual_queries_read_from_stored_documents_and_rollups(
    workspace, tmp_path, command, shown, expected
):
    with workspace.tables.transaction() as txn:
        txn.clear(AD_EVENTS)
    assert (
        cli.main(
            [
                "query",
                workspace.tables.root,
                *command.split(),
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        collect_column(
            workspace.spark.read.csv(str(tmp_path / "out"), header=True), shown
        )
        == expected
    )


def test_query_accepts_date_range_and_rejects_unsupported_arguments(
    spark, loaded_folder, tmp_path, capsys
):
    query_args = ["query", str(loaded_folder / "tables"), "top_locations_by_revenue"]
    assert (
        cli.main(
            [
                *query_args,
                "--first-day=2024-11-20",
                "--last-day=2024-11-21",
                "--out",
                str(tmp_path / "o"),
            ]
        )
        == 0
    )
    assert tuples(spark.read.csv(str(tmp_path / "o"), header=True)) == [("UK", "4.00")]
    assert cli.main([*query_args, "--user", "1"]) == 1
    assert "takes no user_id" in capsys.readouterr().err


@pytest.mark.parametrize(
    "name",
    [
        "top_campaigns_by_ctr",
        "top_advertisers_by_spend",
        "campaign_cost_efficiency",
        "top_locations_by_revenue",
    ],
)
def test_report_prunes_partitions_outside_its_period(spark, loaded_folder, name):
    report = all_queries()[name](
        spark,
        str(loaded_folder / "tables"),
        Period(date(2024, 11, 13), date(2024, 11, 21)),
    )
    assert {
        file.split("/")[-2] for file in report.inputFiles() if "/ad_events/" in file
    } == {"day=2024-11-20"}


def test_summaries_can_be_filtered_by_id(workspace, store):
    id_filters = dict(campaign_ids=[3, 77], advertiser_ids=[-1], user_ids=[1, 3])
    summaries.publish_entity_summaries(store, workspace.tables, **id_filters)
    assert tuples(store.read(CAMPAIGN_PERFORMANCE)) == [
        (3, 1, 2, 0.5, 4),
        (77, 0, 0, 0, 0),
    ]
    assert tuples(store.read(ADVERTISER_SPENDING)) == [(-1, 0)]
    assert collect_column(store.read(USER_ENGAGEMENTS), "user_id") == [3]


def test_full_reload_produces_identical_tables(workspace, tmp_path, configure):
    before = collect_tables(workspace.tables, WAREHOUSE_TABLES)
    configure({"spark.sql.shuffle.partitions": 3})
    assert warehouse.load_warehouse(
        workspace.tables, write_initial_exports(tmp_path)
    ) == warehouse.EventCounts(10, 2)
    assert collect_tables(workspace.tables, WAREHOUSE_TABLES) == before


def test_incremental_load_inserts_only_new_rows_and_is_idempotent(workspace, tmp_path):
    tables = workspace.tables
    before = collect_tables(tables, WAREHOUSE_TABLES)
    assert warehouse.extend_warehouse(
        tables, write_later_exports(tmp_path)
    ) == warehouse.EventCounts(2, 2)
    after = collect_tables(tables, WAREHOUSE_TABLES)
    assert all(set(before[name]) < set(after[name]) for name in before)
    inserted = {name: sorted(set(after[name]) - set(before[name])) for name in before}
    assert [(row[0], row[1], row[9]) for row in inserted["ad_events"]] == [
        ("e20", 2, False),
        ("e21", 6, False),
    ]
    assert [row[0] for row in inserted["campaigns"]] == [5, 6]
    assert inserted["advertisers"][0][0] > max(before["advertisers"])[0]
    rejects = tuples(tables.read(REJECTED_EVENTS), "event_id", "reasons")
    initial_rejects = [("e11", "unknown_campaign"), ("e12", "unknown_user")]
    assert rejects == [
        ("e01", "already_stored"),
        *initial_rejects,
        ("e21", "duplicate_id"),
    ]
    violations = audit.count_constraint_violations(
        {table: tables.read(table) for table in WAREHOUSE_TABLES}
    )
    assert violations.filter("violations > 0").isEmpty()

    assert warehouse.extend_warehouse(
        tables, write_later_exports(tmp_path)
    ) == warehouse.EventCounts(0, 4)
    assert collect_tables(tables, WAREHOUSE_TABLES) == after
    assert tuples(tables.read(REJECTED_EVENTS), "event_id", "reasons") == rejects


def test_document_upsert_preserves_malformed_lines_from_earlier_loads(store, tmp_path):
    documents.load_user_documents(store, write_initial_exports(tmp_path))
    documents.upsert_user_documents(store, write_later_exports(tmp_path), "later")
    assert collect_column(store.read(documents.MALFORMED_DOCUMENT_LINES), "fault") == [
        "bad_user_id"
    ]


def test_named_batch_is_ingested_once_and_stage_totals_reconcile(workspace, tmp_path):
    incremental_settings = replace(SETTINGS, delivery_name="later")
    for _ in range(2):
        run_jobs(
            workspace,
            write_later_exports(tmp_path),
            incremental_settings,
            only=["warehouse", "documents"],
        )
    totals = {
        stage: impressions for stage, impressions, _ in tuples(stage_totals(workspace))
    }
    assert (totals["raw"], totals["warehouse"], totals["documents"]) == (
        12 + 4,
        10 + 2,
        11 + 4,
    )


def test_rollup_refresh_recomputes_only_days_with_new_events(
    workspace, store, tmp_path
):
    tables = workspace.tables
    files_before = set(tables.read(USER_DAILY).inputFiles())
    run_jobs(
        workspace,
        write_later_exports(tmp_path),
        replace(SETTINGS, delivery_name="later"),
        only=["warehouse"],
    )
    assert rollups.refresh_rollups(tables) == [date(2024, 11, 20), date(2024, 12, 2)]
    assert rollups.refresh_rollups(tables) == []
    assert len(files_before & set(tables.read(USER_DAILY).inputFiles())) == 2
    rollups.load_daily_rollups(store, tables)
    assert collect_tables(tables, ROLLUP_TABLES) == collect_tables(store, ROLLUP_TABLES)


def test_rollup_refresh_drops_days_with_no_remaining_events(workspace):
    tables = workspace.tables
    tables.replace(AD_EVENTS, tables.read(AD_EVENTS, last_day=date(2024, 11, 12)))
    rollups.refresh_rollups(tables)
    assert set(collect_column(tables.read(CAMPAIGN_DAILY), "event_date")) == {
        date(2024, 11, 12)
    }


def test_restarted_rollup_load_completes_without_double_counting(
    workspace, store, monkeypatch
):
    original_user_daily = series.user_daily
    with monkeypatch.context() as patch:
        error_expr = raise_error("boom")
        patch.setattr(
            series,
            "user_daily",
            lambda events: original_user_daily(events).withColumn("clicks", error_expr),
        )
        with pytest.raises(Exception, match="boom"):
            rollups.load_daily_rollups(store, workspace.tables)
    assert [table for table in ROLLUP_TABLES if not store.snapshot().exists(table)] == [
        USER_DAILY
    ]
    rollups.load_daily_rollups(store, workspace.tables)
    assert collect_tables(store, ROLLUP_TABLES) == collect_tables(
        workspace.tables, ROLLUP_TABLES
    )


def test_failed_load_commits_nothing_and_skips_downstream_jobs(
    workspace, tmp_path, monkeypatch
):
    before = [
        store.snapshot().all_folders()
        for store in (workspace.tables, workspace.reports)
    ]
    monkeypatch.setattr(warehouse, "add_events", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        run_jobs(
            workspace,
            write_later_exports(tmp_path),
            SETTINGS,
            only=["warehouse", "reports", "rollups"],
        )
    assert [
        store.snapshot().all_folders()
        for store in (workspace.tables, workspace.reports)
    ] == before


def test_strict_load_commits_nothing_on_malformed_line(store, tmp_path):
    with pytest.raises(RejectedRowsError, match="bad_user_id"):
        warehouse.load_warehouse(store, write_initial_exports(tmp_path), strict=True)
    assert store.snapshot().all_folders() == []


@pytest.mark.parametrize("only", [["warehouse"], ["reprots"]])
def test_run_jobs_rejects_missing_inputs_and_unknown_jobs(workspace, only):
    with pytest.raises(ValueError):
        run_jobs(workspace, None, SETTINGS, only)


def test_cli_reports_missing_table_as_single_line_error(spark, tmp_path, capsys):
    assert cli.main(["look-up", str(tmp_path), "user", "1"]) == 1
    assert (
        capsys.readouterr().err
        == f"adtally: user_engagements has not been written to {tmp_path}/tables\n"
    )
