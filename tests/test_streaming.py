"""Tests for streaming jobs under failures, out-of-order events and late data."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail import Warehouse
from shoptrail.plans.buyer_state import BuyerState
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.tallies import (
    MAX_PARTS,
    ProcessedRecordStore,
    IncrementalAggregate,
)
from shoptrail.sources import csv_files, tables
from shoptrail.sources.inputs import FEED_SCHEMA
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.streaming import buyers, carts, intake, panels, visits
from shoptrail.streaming.job import STREAM_DEFAULTS, StreamJob, checkpoint_folder
from shoptrail.streaming.replay import replay
from tests.support import day, event, make_df, record, rows_of, seconds, list_data_files

T0 = seconds("2024-03-11 10:00")
HOUR, DAY = 3_600, 86_400

FIRST_BATCH = [
    record(1, event(1, 5, "pv", T0)),
    record(2, event(1, 5, "buy", T0 + HOUR)),
    record(3, event(2, 6, "cart", T0)),
    record(4, event(3, 7, "pv", T0 + 400 * DAY), delay=-400 * DAY),
    record(5, event(None, 7, "pv", T0)),
]
SECOND_BATCH = [
    # Late cart event: arrives after the resulting purchase and merges user 1's two sessions.
    record(6, event(1, 5, "cart", T0 + 1800), delay=7200),
    *FIRST_BATCH[1:],
    record(7, event(2, 6, "buy", T0 + DAY + 1)),
    record(8, event(1, 5, "pv", T0 + 3 * DAY)),
    record(9, event(4, 5, "cart", T0 + 3 * DAY)),
]


def table(table_def):
    return partial(Warehouse.read, table=table_def)


RESULT_READERS_BY_JOB = {
    intake.clean_feed: (table(tables.DETAIL), table(tables.REJECTED_RECORDS)),
    intake.set_aside_untimely: (table(tables.UNTIMELY_RECORDS),),
    panels.live_traffic: (table(tables.LIVE_TRAFFIC),),
    panels.live_hours: (table(tables.LIVE_HOURS),),
    panels.live_retention: (table(tables.LIVE_RETENTION),),
    panels.live_repurchase: (table(tables.LIVE_REPURCHASE),),
    panels.live_chart: (table(tables.LIVE_CHART),),
    buyers.follow_buyers: (
        lambda warehouse: BuyerState(warehouse).read().drop("change_type"),
    ),
    visits.build_sessions: (visits.all_sessions,),
    carts.settle_carts: (carts.all_cart_outcomes,),
}


def crash_and_resume(job: StreamJob) -> None:
    """Fail the job between a batch's write and its commit, then restart to replay the batch."""

    def write_then_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, write_batch=write_then_fail).catch_up()
    job.catch_up()


def replay_into_warehouse(spark, job, *batches) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(warehouse, [make_df(spark, rows, FEED_SCHEMA) for rows in batches], job)
    return warehouse


@pytest.mark.parametrize("job", RESULT_READERS_BY_JOB)
def test_retried_batches_match_single_successful_batch(spark, warehouse, job):
    def run_with_crashes() -> None:
        feed_dir = new_scratch_path(spark, "feed")
        for rows in (FIRST_BATCH, SECOND_BATCH):
            make_df(spark, rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
                feed_dir
            )
            crash_and_resume(
                job(warehouse, spark.readStream.schema(FEED_SCHEMA).parquet(feed_dir))
            )

    _, baseline = run_concurrently(
        spark,
        run_with_crashes,
        lambda: replay_into_warehouse(spark, job, FIRST_BATCH + SECOND_BATCH),
    )
    for read in RESULT_READERS_BY_JOB[job]:
        assert rows_of(read(warehouse)) == rows_of(read(baseline)) != []


@pytest.mark.parametrize("job", RESULT_READERS_BY_JOB)
def test_plan_has_no_python_udfs_or_deduplication_without_watermark(
    spark, warehouse, tmp_path, job
):
    stream_df = job(
        warehouse, spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path))
    ).rows
    plan = stream_df._jdf.queryExecution().analyzed().toString()
    assert "Arrow" not in plan and ("Deduplicate" not in plan or "Watermark" in plan)


def test_incremental_aggregate_stays_exact_with_bounded_file_count(spark, warehouse):
    aggregate = IncrementalAggregate(warehouse, tables.REPURCHASE_USERS, ("buy_cnt",))
    today = day("03-11")
    for batch_id in sorted([*range(30), 8, 9]):
        aggregate.add(
            batch_id, warehouse.one_row(dt=today, user_id=batch_id % 2, buy_cnt=1)
        )
    for batch_id in (29, 30):
        files = (
            aggregate.before(batch_id, [today]).select(F.input_file_name()).distinct()
        )
        assert files.count() <= MAX_PARTS
    assert rows_of(aggregate.summed(aggregate.before(30, [today]))) == [
        (today, 0, 15),
        (today, 1, 15),
    ]
    assert len(list_data_files(warehouse.folder(aggregate.table.name))) <= MAX_PARTS + 1


def test_deduplicates_records_across_many_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr("shoptrail.plans.tallies.MAX_PARTS", 2)
    store = ProcessedRecordStore(warehouse, tables.TRAFFIC_RECORDS)
    for batch_id in range(5):
        rows = [(day("03-11"), record_id) for record_id in (0, batch_id, batch_id)]
        new_records = store.admit(
            batch_id, make_df(spark, rows, "dt date, record_id long")
        )
        assert rows_of(new_records) == rows[-1:]


def test_late_event_merges_sessions_and_only_closed_sessions_are_stored(spark):
    warehouse = replay_into_warehouse(
        spark, visits.build_sessions, FIRST_BATCH, SECOND_BATCH
    )
    closed_sessions = rows_of(warehouse.read(tables.SESSIONS).drop("batch_id"))
    assert closed_sessions[0] == (1, T0, T0 + HOUR, 3, 1, 1, False)
    assert sorted(
        set(rows_of(visits.all_sessions(warehouse))) - set(closed_sessions)
    ) == [
        (1, T0 + 3 * DAY, T0 + 3 * DAY, 1, 1, 0, True),
        (4, T0 + 3 * DAY, T0 + 3 * DAY, 1, 0, 0, False),
    ]


def list_changelog_files(job: StreamJob) -> set[Path]:
    checkpoint_dir = Path(
        checkpoint_folder(job.warehouse, job.name).removeprefix("file:")
    )
    assert (checkpoint_dir / "state").is_dir()
    return set(checkpoint_dir.rglob("*.changelog"))


def test_catch_up_writes_no_changelog_and_can_alternate_with_running_stream(
    spark, warehouse
):
    feed_dir = new_scratch_path(spark, "feed")

    def append_and_build_job(rows) -> StreamJob:
        make_df(spark, rows, FEED_SCHEMA).write.mode("append").parquet(feed_dir)
        stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(feed_dir)
        return visits.build_sessions(warehouse, stream_df)

    invalid_records = [
        record(20, event(5, None, "pv", T0)),
        record(21, event(5, 5, None, T0)),
    ]
    job = append_and_build_job([*FIRST_BATCH, *FIRST_BATCH, *invalid_records])
    job.catch_up()
    assert not list_changelog_files(job)

    query = append_and_build_job(SECOND_BATCH).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    changelog_files = list_changelog_files(job)
    assert changelog_files

    for rows in (
        [],
        [*SECOND_BATCH[-2:], record(10, event(4, 5, "buy", T0 + 3 * DAY + 60))],
    ):
        append_and_build_job(rows).catch_up()
    assert list_changelog_files(job) <= changelog_files
    assert rows_of(visits.all_sessions(warehouse)) == [
        (1, T0, T0 + HOUR, 3, 1, 1, False),
        (1, T0 + 3 * DAY, T0 + 3 * DAY, 1, 1, 0, True),
        (2, T0, T0, 1, 0, 0, False),
        (2, T0 + DAY + 1, T0 + DAY + 1, 1, 0, 1, False),
        (4, T0 + 3 * DAY, T0 + 3 * DAY + 60, 2, 0, 1, False),
    ]


def test_cart_outcomes_are_finalized_after_one_day(spark):
    warehouse = replay_into_warehouse(
        spark, carts.settle_carts, FIRST_BATCH, SECOND_BATCH
    )
    finalized = [(3, 2, 6, T0, None), (6, 1, 5, T0 + 1800, T0 + HOUR)]
    assert rows_of(warehouse.read(tables.CART_OUTCOMES).drop("batch_id")) == finalized
    assert rows_of(carts.all_cart_outcomes(warehouse)) == [
        *finalized,
        (9, 4, 5, T0 + 3 * DAY, None),
    ]


def test_clock_skew_does_not_drop_events_within_allowed_lateness(spark):
    early = record(1, event(1, 5, "pv", T0 + 300), delay=-300)
    on_time = record(2, event(2, 5, "pv", T0), delay=0)
    late = record(3, event(3, 5, "pv", T0 - 7200), delay=7200.9)
    warehouse = replay_into_warehouse(
        spark, panels.live_hours, [early, FIRST_BATCH[3]], [on_time], [late]
    )
    hourly_df = warehouse.read(tables.LIVE_HOURS)
    assert set(rows_of(hourly_df)) == {
        (day("03-11"), 8, 1, 0, 1),
        (day("03-11"), 10, 2, 0, 2),
    }


def test_item_is_removed_when_it_drops_out_of_top_n(spark):
    first_batch = [record(0, event(1, 999, "buy", T0))]
    second_batch = [record(n, event(n, 1 + n % 50, "buy", T0)) for n in range(1, 101)]
    ranking_df = replay_into_warehouse(
        spark, panels.live_chart, first_batch, second_batch
    ).read(tables.LIVE_CHART)
    assert ranking_df.count() == 4 * 50
    assert ranking_df.filter("item_id = 999").isEmpty()


def test_uploads_are_ingested_exactly_once_across_crashes(spark, warehouse, tmp_path):
    for name, content in (
        ("a.csv", "1,2,3,pv,4\n1,2,3,pv,4\n"),
        ("b.csv", "1,2,3,pv,4\n1,2\n"),
    ):
        (tmp_path / name).write_text(content)
        lines = csv_files.read_uploads(spark.readStream, str(tmp_path))
        crash_and_resume(intake.ingest_uploads(warehouse, lines))
    assert rows_of(intake.upload_report(warehouse)) == [
        ("a.csv", 2, 0),
        ("b.csv", 1, 1),
    ]


def test_running_stream_updates_table_without_changing_session_config(spark, warehouse):
    feed_dir = new_scratch_path(spark, "feed")
    make_df(spark, [], FEED_SCHEMA).write.parquet(feed_dir)
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(feed_dir)
    query = panels.live_traffic(warehouse, stream_df).start(every="100 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)
        for views, bounce_rate in ((1, 1.0), (2, 0.0)):
            page_view_df = make_df(
                spark, [record(views, event(1, 5, "pv", T0))], FEED_SCHEMA
            )
            page_view_df.coalesce(1).write.mode("append").parquet(feed_dir)
            query.processAllAvailable()
            metrics_df = warehouse.read(tables.LIVE_TRAFFIC).select("pv", "bounce_rate")
            assert rows_of(metrics_df) == [(views, bounce_rate)]
    finally:
        query.stop()
