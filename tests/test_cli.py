"""End-to-end CLI test, from CSV ingestion to report output."""

from __future__ import annotations

from shoptrail import cli
from tests.odd_rows import SCENARIO_EVENTS
from tests.support import event, record, list_data_files, write_inputs


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args: object, code: int = 0) -> str:
        assert (
            cli.main(["--warehouse", str(tmp_path / "shop"), *map(str, args)], spark)
            == code
        )
        return capsys.readouterr().out

    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    lines = (
        ",".join("" if value is None else str(value) for value in row)
        for row in SCENARIO_EVENTS
    )
    (upload_dir / "events.csv").write_text("\n".join(lines))
    write_inputs(tmp_path, behavior_feed=[record(1, event(9, 10, "pv", "2024-01-01"))])

    run_cli("ingest", upload_dir)
    run_cli("backfill", "--last", "2024-01-06")
    assert "not_empty failed" in run_cli(
        "daily", "2024-01-07", "--strict", code=cli.CHECKS_FAILED
    )
    assert run_cli("catch-up", "2024-01-08", "2024-01-08", "--strict") == ""
    assert run_cli("restate", "2024-01-15") == "Restated: 2024-01-08\n"
    assert (
        run_cli("merge", tmp_path / "behavior_feed.parquet") == "Changed: 2024-01-01\n"
    )
    assert "|2024-01-01|5  |5  |" in run_cli("show", "summary", "--last", "2024-01-01")
    assert "2024-01-07: rfm: 0 missing, 3 extra" in run_cli(
        "audit", "--strict", code=cli.CHECKS_FAILED
    )
    (partition_dir,) = run_cli(
        "expired", "detail", "2024-01-08", "--keep-days", 7
    ).splitlines()
    assert partition_dir.endswith("detail/dt=2024-01-01") and list_data_files(
        partition_dir
    )
