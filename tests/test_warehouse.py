"""Tests for table creation, partition overwrite, table recovery and partition expiration."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shoptrail import Warehouse
from shoptrail.sources import scratch, tables
from shoptrail.sources.tables import SEGMENT_COUNTS as COUNTS
from tests.support import changed_folders, day, make_df, list_data_files


def counts(spark, counts_by_day: dict[str, int]):
    """Build a segment counts DataFrame with columns deliberately out of schema order."""
    rows = [
        (user_count, day(month_day), "ordinary")
        for month_day, user_count in counts_by_day.items()
    ]
    return make_df(spark, rows, "user_cnt int, dt date, segment_label string")


def stored(warehouse, **bounds) -> dict[str, int]:
    rows = warehouse.read(COUNTS, **bounds).collect()
    counts_by_day = {row.dt.strftime("%m-%d"): row.user_cnt for row in rows}
    assert len(counts_by_day) == len(rows)
    return counts_by_day


def test_tables_match_declared_columns_comments_and_partitioning(warehouse):
    table_defs = [
        table for table in vars(tables).values() if isinstance(table, tables.Table)
    ]
    assert len({table.name for table in table_defs}) == len(table_defs)
    assert {name for table in table_defs for name in table.columns} == set(
        tables.COLUMNS
    )
    column_metadata = warehouse.describe(*tables.DERIVED_TABLES).collect()
    assert len(column_metadata) == sum(
        len(table.columns) for table in tables.DERIVED_TABLES
    )
    for column in column_metadata:
        assert (column.dtype, column.comment) == tables.COLUMNS[column.column_name]
        assert column.is_partition == (column.column_name == "dt")


def test_partition_overwrite_is_dynamic_regardless_of_session_config(spark, warehouse):
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )
    warehouse.overwrite(COUNTS, counts(spark, {"01-01": 1, "01-02": 2}))
    warehouse.overwrite(COUNTS, counts(spark, {"01-02": 20, "01-03": 30}))
    warehouse.overwrite(COUNTS, counts(spark, {}))
    assert stored(warehouse) == {"01-01": 1, "01-02": 20, "01-03": 30}
    assert stored(warehouse, first=day("01-02")) == {"01-02": 20, "01-03": 30}
    assert stored(warehouse, last=day("01-01")) == {"01-01": 1}


def test_overwrite_partition_ignores_other_days_and_clears_on_empty_input(
    spark, warehouse
):
    warehouse.overwrite(COUNTS, counts(spark, {"01-01": 1, "01-02": 2, "01-03": 3}))
    warehouse.overwrite_partition(
        COUNTS, day("01-01"), counts(spark, {"01-01": 10, "01-03": 30})
    )
    warehouse.overwrite_partition(COUNTS, day("01-02"), counts(spark, {}))
    assert stored(warehouse) == {"01-01": 10, "01-03": 3}


def test_new_catalog_recovers_existing_tables_but_cannot_expire_them(spark, tmp_path):
    location = str(tmp_path / "shop's tables")
    Warehouse(spark, location).overwrite(
        COUNTS, counts(spark, {"01-01": 1, "02-08": 2})
    )
    reopened = Warehouse(spark, location, database="found_again")
    assert reopened.expired_days(COUNTS, day("03-08")) == [day("01-01")]
    with pytest.raises(PermissionError):
        reopened.expire(COUNTS, day("03-08"))
    assert stored(reopened) == {"01-01": 1, "02-08": 2}


def test_overwrite_preserves_user_directory_with_same_name_as_table(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "notes.txt").write_text("keep me")
    Warehouse(spark, str(tmp_path)).overwrite(tables.RAW, make_df(spark, []))
    assert (tmp_path / "raw" / "notes.txt").read_text() == "keep me"


def test_expire_removes_only_expired_partitions_and_their_files(spark, warehouse):
    warehouse.overwrite(
        COUNTS, counts(spark, {"01-01": 1, "02-07": 2, "02-08": 3, "12-31": 4})
    )
    files_before = list_data_files(warehouse.folder())

    assert warehouse.expire(COUNTS, day("03-08")) == [day("01-01"), day("02-07")]
    assert warehouse.expire(COUNTS, day("03-08")) == []
    assert stored(warehouse) == {"02-08": 3, "12-31": 4}
    assert warehouse.days(COUNTS) == [day("02-08"), day("12-31")]
    files_after = list_data_files(warehouse.folder())
    assert files_after < files_before
    assert changed_folders(files_before, files_after) == {
        "segment_counts/dt=2024-01-01",
        "segment_counts/dt=2024-02-07",
    }


def test_rejects_database_location_mismatch(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path), database=warehouse.database)


def test_expire_rejects_zero_keep_days(warehouse):
    with pytest.raises(ValueError, match="keep_days"):
        warehouse.expire(COUNTS, day("03-08"), keep_days=0)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "work"
    )


def test_rejects_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
