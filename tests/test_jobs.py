"""Tests for batch job outputs, partition-level writes and crash recovery."""

from __future__ import annotations

import re
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from shoptrail import Warehouse
from shoptrail.functions.segments import SegmentRule
from shoptrail.operators import quality, rfm
from shoptrail.operators.cleaning import reportable_events
from shoptrail.plans import (
    backfill,
    buyer_state,
    daily,
    expiry,
    late_events,
    loading,
    monitoring,
    reconciliation,
    refresh,
    snapshots,
)
from shoptrail.plans.buyer_state import BuyerState
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.journal import Journal
from shoptrail.sources import tables
from shoptrail.sources.inputs import FEED_SCHEMA
from shoptrail.streaming import intake
from tests.odd_rows import INVALID_EVENTS, SCENARIO_EVENTS
from tests.support import (
    assert_same_rows,
    changed_folders,
    day,
    event,
    make_clean_events,
    make_df,
    record,
    rows_of,
    list_data_files,
)


@contextmanager
def crash_at(owner: object, name: str):
    """Patch `owner.name` to raise and assert that the enclosed job fails with that error."""
    crash = mock.patch.object(owner, name, side_effect=InterruptedError)
    with crash, pytest.raises(InterruptedError):
        yield


@contextmanager
def rewrites(warehouse: Warehouse, expected: dict[str, list[str]], *others: str):
    """Assert that the job changes exactly the `expected` date partitions and `others` paths."""
    files_before = list_data_files(warehouse.folder())
    yield
    partitions = {
        f"{name}/dt={day(dt)}" for name, days in expected.items() for dt in days
    }
    assert changed_folders(
        files_before, list_data_files(warehouse.folder())
    ) == partitions.union(others)


def collect_tables(
    warehouse: Warehouse, target_tables=tables.DERIVED_TABLES
) -> list[list[tuple]]:
    return run_concurrently(
        warehouse.spark, *(partial(rows_of, warehouse.read(t)) for t in target_tables)
    )


def make_backfilled_warehouse(spark, rows, last: str | None = None) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    backfill.backfill(warehouse, make_df(spark, rows), last and day(last))
    return warehouse


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, SCENARIO_EVENTS + INVALID_EVENTS)


def test_backfill_is_idempotent(spark, raw):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS)
    first_run = collect_tables(warehouse)
    assert [len(rows) for rows in first_run] == [20, 7, 7, 7, 7, 21, 9, 7, 15, 4]
    backfill.backfill(warehouse, raw)
    assert collect_tables(warehouse) == first_run


def test_daily_refresh_writes_only_run_date_and_matured_cohort(spark, raw):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS, last="01-07")
    expected = {
        table.name: ["01-08"] for table in (*tables.DERIVED_TABLES, tables.VERDICTS)
    }
    with rewrites(
        warehouse, expected | {"retention": ["01-01"], "summary": ["01-01", "01-08"]}
    ):
        daily.daily_refresh(warehouse, raw, day("01-08"))

    comparable = [
        t for t in tables.DERIVED_TABLES if t not in (tables.RETENTION, tables.SUMMARY)
    ]
    assert collect_tables(warehouse, comparable) == collect_tables(
        make_backfilled_warehouse(spark, SCENARIO_EVENTS, last="01-08"), comparable
    )
    retention_7d = dict(
        rows_of(warehouse.read(tables.SUMMARY).select("dt", "retention_7d"))
    )
    assert (retention_7d[day("01-01")], retention_7d[day("01-08")]) == (0.5, None)
    check_counts = (
        warehouse.read(tables.VERDICTS).groupBy("check_name", "passed").count()
    )
    assert rows_of(check_counts) == [
        ("not_empty", True, 9),
        ("null_rate", True, 4),
        ("volatility", True, 2),
    ]

    first_run = collect_tables(warehouse)
    daily.daily_refresh(warehouse, raw, day("01-08"))
    assert collect_tables(warehouse) == first_run


def test_rerun_with_empty_input_clears_partitions_and_fails_quality_checks(
    warehouse, raw
):
    daily.daily_refresh(warehouse, raw, day("01-01"))
    failed = warehouse.read(tables.VERDICTS).filter("NOT passed")
    assert rows_of(failed.select("subject", "observed")) == [
        ("detail.category_id", 1 / 13)
    ]

    daily.daily_refresh(warehouse, raw.limit(0), day("01-01"))
    assert not any(collect_tables(warehouse))
    failed = warehouse.read(tables.VERDICTS).filter("NOT passed")
    assert rows_of(failed.groupBy("check_name").count()) == [("not_empty", 9)]


def test_catch_up_after_crash_matches_uninterrupted_run(spark, raw):
    first, last = day("01-01"), day("01-02")
    baseline = Warehouse.scratch(spark)
    crashed = Warehouse.scratch(spark)
    assert daily.catch_up(baseline, raw, first, last)

    assert not daily.catch_up(crashed, raw, first, last, max_stages=5)
    with crash_at(snapshots, "store_day"):
        daily.catch_up(crashed, raw, first, last)
    files_before = list_data_files(crashed.folder())
    restarted = Warehouse(spark, crashed.location, database="after_crash")
    assert daily.catch_up(restarted, raw, first, last)

    output_tables = (*tables.DERIVED_TABLES, tables.VERDICTS)
    assert collect_tables(restarted, output_tables) == collect_tables(
        baseline, output_tables
    )
    assert_same_rows(
        *(w.read(tables.JOURNAL).drop("finished_at") for w in (restarted, baseline))
    )
    rewritten = changed_folders(files_before, list_data_files(crashed.folder()))
    assert not any(
        "2024-01-01" in folder or folder.startswith("detail") for folder in rewritten
    )


def corrupt_partitions(warehouse: Warehouse, table: tables.Table, *days: str) -> None:
    """Corrupt the given date partitions so that any job reading them fails."""
    for dt in days:
        folder = Path(
            warehouse.folder(table.name, f"dt={day(dt)}").removeprefix("file:")
        )
        assert [
            file.write_text("deliberately corrupted") for file in folder.rglob("part-*")
        ]


def test_snapshots_are_incremental_and_survive_detail_expiry(spark, raw):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS, last="01-30")
    assert expiry.expire_all(warehouse, day("01-30")) == []
    for dt in ("01-31", "02-01", "02-01"):
        daily.refresh_and_expire(warehouse, raw, day(dt))
    assert min(min(warehouse.days(table)) for table in tables.DERIVED_TABLES) == day(
        "01-04"
    )

    baseline = make_backfilled_warehouse(spark, SCENARIO_EVENTS)
    # Unlike a backfill, a daily run leaves retention provisional and writes no ranking placeholder.
    divergent_tables = {tables.RETENTION, tables.SUMMARY, tables.ITEM_RANK}
    for table in set(tables.DERIVED_TABLES) - divergent_tables:
        assert_same_rows(
            warehouse.read(table), baseline.read(table, first=day("01-03"))
        )
    failed = reconciliation.reconcile(warehouse).filter("NOT passed").collect()
    assert {row.table_name for row in failed} == {
        table.name for table in divergent_tables
    }
    assert min(row.dt for row in failed) == day("01-30")
    with rewrites(warehouse, {}), pytest.raises(ValueError, match="has expired"):
        daily.daily_refresh(warehouse, raw, day("01-08"))

    corrupt_partitions(baseline, tables.DETAIL, "01-01", "01-08", "01-31")
    snapshots.store_day(baseline, day("02-01"))
    assert_same_rows(
        *(w.read(tables.RFM, first=day("02-01")) for w in (warehouse, baseline))
    )


def test_next_snapshot_includes_late_purchases_merged_only_into_detail(spark):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS, last="01-31")
    expiry.expire_all(warehouse, day("01-31"))
    late_purchase = event(4, 10, "buy", "2024-01-05")
    late_events.merge_feed(
        warehouse, make_df(spark, [record(1, late_purchase)], FEED_SCHEMA)
    )
    snapshots.store_day(warehouse, day("02-01"))
    corrupt_partitions(warehouse, tables.DETAIL, "01-05", "01-31")
    snapshots.store_day(warehouse, day("02-02"))
    expected = rfm.rfm_snapshot(
        make_clean_events(spark, [*SCENARIO_EVENTS, late_purchase]), day("02-02")
    )
    assert_same_rows(warehouse.read(tables.RFM, first=day("02-02")), expected)


def test_buyer_history_survives_gap_longer_than_snapshot_retention(spark, raw):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS)
    expiry.expire_all(warehouse, day("06-01"))
    for _ in range(2):
        snapshots.store_day(warehouse, day("09-01"))
        expiry.expire_all(warehouse, day("09-01"))
    assert_same_rows(
        warehouse.read(tables.RFM),
        rfm.rfm_snapshot(reportable_events(raw), day("09-01")),
    )


def test_expiry_lists_partitions_from_earlier_run_without_deleting_files(
    spark, warehouse, raw
):
    loading.load_detail(warehouse, raw)
    later_run = Warehouse(spark, warehouse.location, database="later_run")
    (folder,) = expiry.expire_all(later_run, day("01-31"))
    assert folder.endswith("detail/dt=2024-01-01") and list_data_files(folder)
    with pytest.raises(ValueError, match="needs 30 days"):
        daily.refresh_and_expire(later_run, raw, day("02-01"), keep_days=7)


def test_historical_rerun_preserves_retention_and_corrects_later_snapshots(spark):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS)
    corrected = [*SCENARIO_EVENTS[1:], event(4, 10, "buy", "2024-01-01 10:00")]
    daily.daily_refresh(warehouse, make_df(spark, corrected), day("01-01"))
    first_day_df = warehouse.read(tables.SUMMARY, last=day("01-01"))
    assert rows_of(first_day_df.select("active_uv", "retention_7d")) == [(4, 0.5)]
    segment_tables = (tables.RFM, tables.SEGMENT_COUNTS)
    assert collect_tables(warehouse, segment_tables) == collect_tables(
        make_backfilled_warehouse(spark, corrected), segment_tables
    )


def test_late_purchase_recomputes_only_its_buyer_and_reconciliation_flags_mismatches(
    spark,
):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS)
    latest_snapshot = warehouse.read(tables.RFM, first=day("02-01"))
    warehouse.overwrite(tables.RFM, latest_snapshot.replace(5, 99, "f_value"))
    warehouse.append(tables.TRAFFIC, warehouse.read(tables.TRAFFIC, first=day("02-01")))
    warehouse.clear_partition(tables.TOP_ITEMS, {"dt": day("01-08")})
    feed = make_df(spark, [record(1, event(2, 10, "buy", "2024-01-20"))], FEED_SCHEMA)
    late_events.ingest_late_events(warehouse, feed, all_tables=True)

    totals = warehouse.read(tables.RFM, first=day("02-01")).select("user_id", "f_value")
    assert rows_of(totals) == [(1, 99), (2, 2), (3, 2)]
    assert rows_of(reconciliation.reconcile(warehouse).filter("NOT passed")) == [
        ("rfm", day("02-01"), 3, 3, 0, 0, 1, False),
        ("top_items", day("01-08"), 0, 1, 1, 0, 0, False),
        ("traffic", day("02-01"), 2, 1, 0, 1, 0, False),
    ]
    alerts = warehouse.read(tables.ALERTS).select("subject", "observed")
    assert rows_of(alerts) == [("rfm", 1.0), ("top_items", 1.0), ("traffic", 1.0)]


def test_reconciliation_scans_detail_once_and_handles_nulls_and_duplicates(spark):
    duplicates = [event(1, 10, "buy", "2024-01-01")] * 2
    rows = [
        *duplicates,
        event(2, 11, "buy", "2024-01-01"),
        event(2, 11, "pv", "2024-01-02"),
        *INVALID_EVENTS,
    ]
    warehouse = make_backfilled_warehouse(spark, rows)
    buyers = warehouse.read(tables.RFM, first=day("01-02"))
    warehouse.append(tables.RFM, buyers.replace(2, None, "user_id"))
    warehouse.overwrite(
        tables.SEGMENT_COUNTS,
        warehouse.read(tables.SEGMENT_COUNTS, last=day("01-01")).replace(
            2, None, "user_cnt"
        ),
    )
    late_record = record(1, event(3, 11, "buy", "2024-01-01"))
    late_events.merge_feed(
        warehouse, make_df(spark, [late_record, late_record], FEED_SCHEMA)
    )

    plans, df_class = [], type(buyers)
    checkpoint = df_class.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    with mock.patch.object(df_class, "checkpoint", capture_plan_and_checkpoint):
        results = reconciliation.reconcile(warehouse)
    assert len(re.findall(r"FileScan parquet \S+\.detail\[", "".join(plans))) == 1
    assert not re.search(
        r"Exchange hashpartitioning\(dt\S+ user_id.*\n.*Aggregate", plans[-1]
    )

    selected_results = results.filter(
        "table_name IN ('rfm', 'segment_counts', 'item_rank')"
    )
    assert rows_of(selected_results) == [
        ("item_rank", day("01-01"), 2, 2, 0, 0, 1, False),
        ("item_rank", day("01-02"), 1, 1, 0, 0, 0, True),
        ("rfm", day("01-01"), 2, 3, 1, 0, 0, False),
        ("rfm", day("01-02"), 4, 3, 1, 2, 0, False),
        ("segment_counts", day("01-01"), 1, 1, 0, 0, 1, False),
        ("segment_counts", day("01-02"), 1, 1, 0, 0, 1, False),
    ]


def test_reconciliation_of_empty_warehouse_returns_no_rows(warehouse):
    assert reconciliation.reconcile(warehouse).isEmpty()


def test_sync_ingests_only_new_files_and_daily_load_prunes_partitions(
    warehouse, tmp_path
):
    (tmp_path / "a.csv").write_text("1,2,3,pv,1704067200\n1,2,3,pv,0\n")
    intake.sync_uploads(warehouse, str(tmp_path))
    files_before = list_data_files(warehouse.folder(tables.UPLOADED_EVENTS.name))
    (tmp_path / "b.csv").write_text("1,2,3,pv,1704153600\n")
    for _ in range(2):
        intake.sync_uploads(warehouse, str(tmp_path))
    uploads = warehouse.read(tables.UPLOADED_EVENTS)
    expected = [("a.csv", None), ("a.csv", day("01-01")), ("b.csv", day("01-02"))]
    assert_same_rows(uploads.select("file_name", "dt"), expected)
    assert files_before < list_data_files(warehouse.folder(tables.UPLOADED_EVENTS.name))

    corrupt_partitions(warehouse, tables.UPLOADED_EVENTS, "01-01")
    loading.load_detail_day(warehouse, uploads, day("01-02"))
    assert warehouse.read(tables.DETAIL).count() == 1


def test_only_matured_provisional_rows_are_restated(spark):
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS, last="01-09")
    warehouse.overwrite(tables.SUMMARY, refresh.provisional_rows(warehouse))
    matured_days = ["01-01", "01-02"]
    with rewrites(warehouse, {"retention": matured_days, "summary": matured_days}):
        daily.restate_matured_cohorts(warehouse, day("01-09"))
    with rewrites(warehouse, {}):
        assert daily.restate_matured_cohorts(warehouse, day("01-09")) == []


def test_late_purchase_restates_affected_partitions_after_crash(spark):
    late_purchase = event(4, 10, "buy", "2024-01-02 10:00")
    feed = make_df(spark, [record(1, late_purchase, delay=10**7)] * 2, FEED_SCHEMA)
    warehouse = make_backfilled_warehouse(spark, SCENARIO_EVENTS)

    journal_partition = "job_journal/job=outdated_snapshots/step=2024-01-02 2024-02-01"
    with rewrites(warehouse, {"detail": ["01-02"]}, journal_partition), crash_at(
        late_events, "restate_days"
    ):
        late_events.ingest_late_events(warehouse, feed)
    restated = {
        "traffic": ["01-02"],
        "retention": ["01-01", "01-02"],
        "repurchase": ["01-02"],
        "summary": ["01-01", "01-02"],
    }
    with rewrites(warehouse, restated):
        assert late_events.ingest_late_events(warehouse, feed) == [
            day("01-01"),
            day("01-02"),
        ]
    with rewrites(warehouse, {}):
        assert late_events.ingest_late_events(warehouse, feed) == []

    daily_tables = (*tables.SUMMARY_PARTS, tables.SUMMARY)
    rebuilt = make_backfilled_warehouse(spark, [*SCENARIO_EVENTS, late_purchase])
    assert collect_tables(warehouse, daily_tables) == collect_tables(
        rebuilt, daily_tables
    )

    stale_days = ["01-02", "01-04", "01-08", "01-30", "01-31", "02-01"]
    rank_partitions = {"item_rank": ["01-02"], "top_items": ["01-02"]}
    with rewrites(
        warehouse, rank_partitions | {"rfm": stale_days, "segment_counts": stale_days}
    ):
        late_events.ingest_late_events(warehouse, feed, all_tables=True)
    detail, *other_tables = tables.DERIVED_TABLES
    assert collect_tables(warehouse, other_tables) == collect_tables(
        rebuilt, other_tables
    )
    # The late event has a record_id only in the warehouse that ingested it from the feed.
    assert_same_rows(*(w.read(detail).drop("record_id") for w in (warehouse, rebuilt)))


def test_late_ingestion_keeps_rows_provisional_and_rejects_expired_dates(
    spark, warehouse, raw
):
    def make_late_view_feed(record_id: int):
        return make_df(
            spark, [record(record_id, event(9, 10, "pv", "2024-01-08"))], FEED_SCHEMA
        )

    daily.daily_refresh(warehouse, raw, day("01-08"))
    late_events.ingest_late_events(warehouse, make_late_view_feed(1))
    assert rows_of(warehouse.read(tables.SUMMARY).select("pv", "active_uv")) == [
        (2, None)
    ]

    warehouse.expire(tables.DETAIL, day("03-01"))
    with rewrites(warehouse, {}), pytest.raises(
        ValueError, match="2024-01-08 has expired"
    ):
        late_events.ingest_late_events(warehouse, make_late_view_feed(2))


def test_overlapping_feeds_deduplicate_by_record_id_not_payload(spark, warehouse, raw):
    loading.load_detail(warehouse, raw)
    first, second = (
        [record(n, SCENARIO_EVENTS[0]) for n in ids] for ids in ((1, 2, 2), (2, 3))
    )
    assert late_events.merge_feed(warehouse, make_df(spark, first, FEED_SCHEMA)) == {
        day("01-01"): 2
    }
    assert late_events.merge_feed(warehouse, make_df(spark, second, FEED_SCHEMA)) == {
        day("01-01"): 1
    }
    assert warehouse.read(tables.DETAIL).count() == len(SCENARIO_EVENTS) + 3


def test_merge_deduplicates_against_files_missing_from_catalog(spark, warehouse):
    feed = make_df(spark, [record(1, SCENARIO_EVENTS[0])], FEED_SCHEMA)
    stale_warehouse = Warehouse(spark, warehouse.location, database="unaware")
    stale_warehouse.create(tables.DETAIL)
    late_events.merge_feed(warehouse, feed)
    assert late_events.merge_feed(stale_warehouse, feed) == {day("01-01"): 0}


def test_reload_from_log_preserves_feed_records(spark, warehouse, raw):
    loading.load_detail(warehouse, raw)
    records = [record(1, SCENARIO_EVENTS[0]), record(2, SCENARIO_EVENTS[-1])]
    late_events.merge_feed(warehouse, make_df(spark, records, FEED_SCHEMA))
    merged = rows_of(warehouse.read(tables.DETAIL))

    loading.load_detail_day(warehouse, raw, day("01-01"))
    with rewrites(warehouse, {"detail": ["02-01"]}):
        loading.load_detail(warehouse, make_df(spark, SCENARIO_EVENTS[-1:]))
    assert rows_of(warehouse.read(tables.DETAIL)) == merged


def test_buyer_state_upsert_is_atomic_and_idempotent(spark, warehouse, raw):
    state = BuyerState(warehouse)
    state.upsert("history", reportable_events(raw))
    initial_rows = rows_of(state.read())
    new_events = [event(3, 1, "buy", "2023-06-01"), event(9, 1, "buy", "2024-02-02")]

    with crash_at(Journal, "record"):
        state.upsert("monday", make_clean_events(spark, new_events))
    state = BuyerState(warehouse)
    assert rows_of(state.read()) == initial_rows

    assert state.upsert("monday", make_clean_events(spark, new_events))
    assert not BuyerState(warehouse).upsert(
        "monday", make_clean_events(spark, new_events)
    )
    assert rows_of(state.read())[1:] == [
        (2, day("01-01"), day("01-01"), 1, "unchanged"),
        (3, day("2023-06-01"), day("01-08"), 3, "updated"),
        (9, day("02-02"), day("02-02"), 1, "inserted"),
    ]
    assert_same_rows(
        rfm.rfm_from_totals(state.read(), day("02-05")),
        rfm.rfm_snapshot(
            make_clean_events(spark, SCENARIO_EVENTS + new_events), day("02-05")
        ),
    )


def test_buyer_state_is_consistent_across_full_versions_and_empty_batches(
    spark, warehouse
):
    batches = [SCENARIO_EVENTS[:2], SCENARIO_EVENTS[2:10], [], SCENARIO_EVENTS[10:], []]
    with mock.patch.object(buyer_state, "FULL_VERSION_EVERY", 3):
        state = BuyerState(warehouse)
        for batch_id, rows in enumerate(batches):
            if not rows:
                with crash_at(Journal, "record"):
                    state.upsert("given up", make_clean_events(spark, SCENARIO_EVENTS))
            state.upsert(str(batch_id), make_clean_events(spark, rows))
        totals = state.read().drop("change_type")
    assert_same_rows(
        totals, rfm.buyer_totals(make_clean_events(spark, SCENARIO_EVENTS))
    )
    rows_per_version = warehouse.read(tables.BUYER_STATE).groupBy("version").count()
    assert rows_of(rows_per_version) == [(0, 1), (1, 2), (3, 3)]


def test_partial_then_full_feed_counts_each_purchase_once(spark, warehouse):
    timestamps = ("2024-03-11 09:00", "2024-03-11 15:00", "2024-03-12 09:00")
    purchases = [record(i, event(1, 1, "buy", ts)) for i, ts in enumerate(timestamps)]
    assert (
        BuyerState(warehouse).upsert_feed(make_df(spark, purchases[:1], FEED_SCHEMA))
        == 1
    )
    with crash_at(Journal, "record"):
        BuyerState(warehouse).upsert_feed(make_df(spark, purchases[2:], FEED_SCHEMA))
    for new_count in (2, 0):
        assert (
            BuyerState(warehouse).upsert_feed(
                make_df(spark, purchases * 2, FEED_SCHEMA)
            )
            == new_count
        )
    assert BuyerState(warehouse).read().first().f_value == 3


def test_segmentation_defaults_to_latest_day(warehouse, raw):
    refresh.segment_buyers(warehouse, reportable_events(raw))
    assert (
        warehouse.days(tables.RFM)
        == warehouse.days(tables.SEGMENT_COUNTS)
        == [day("02-01")]
    )


def test_date_partitions_use_warehouse_timezone(spark, tmp_path, raw):
    warehouse = Warehouse(spark, str(tmp_path), tz="Asia/Shanghai")
    loading.load_detail_day(warehouse, raw, day("01-02"))
    detail_df = warehouse.read(tables.DETAIL).select("user_id", "event_hour")
    assert rows_of(detail_df) == [(1, 8), (4, 7)]


def test_segmentation_uses_warehouse_segment_rule(spark, tmp_path, raw):
    rule = SegmentRule(min_frequency=2, labels=("gold", "silver", "bronze", "tin"))
    warehouse = Warehouse(spark, str(tmp_path), segment_rule=rule)
    refresh.segment_buyers(warehouse, reportable_events(raw))
    segment_counts = warehouse.read(tables.SEGMENT_COUNTS).drop("dt")
    assert rows_of(segment_counts) == [("bronze", 1), ("gold", 1), ("tin", 1)]


def test_rejected_rows_are_quarantined_unchanged(warehouse, raw):
    loading.quarantine_rejects(warehouse, raw)
    assert_same_rows(
        warehouse.read(tables.REJECTED_EVENTS).drop("outcome"), INVALID_EVENTS
    )


def test_alerts_contain_latest_failures_per_rule(warehouse, raw):
    def refresh_null_rate_alerts(df):
        results = quality.check_null_rate({"raw": df.select("user_id")})
        monitoring.raise_alerts(warehouse, monitoring.NULL_RATE, results)
        return rows_of(warehouse.read(tables.ALERTS).drop("observed"))

    not_empty_results = quality.check_not_empty(
        {"detail": reportable_events(raw)}, day("01-02"), day("01-04")
    )
    monitoring.raise_alerts(warehouse, monitoring.NOT_EMPTY, not_empty_results)
    missing_day_alert = ("not_empty", day("01-03"), "detail")
    assert refresh_null_rate_alerts(raw) == [
        missing_day_alert,
        ("null_rate", None, "raw.user_id"),
    ]
    assert refresh_null_rate_alerts(raw.dropna()) == [missing_day_alert]
