"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import math
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import queries
from shoptrail.operators.cleaning import reportable_events
from shoptrail.sources import inputs

INPUT_SCHEMAS = {
    "behavior_log": inputs.EVENT_SCHEMA,
    "behavior_feed": inputs.FEED_SCHEMA,
    "behavior_csv": inputs.UPLOAD_SCHEMA,
    "store_turnover": inputs.TURNOVER_SCHEMA,
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return `{name: (function, sql)}` for each built-in query with reference SQL in its module."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, value in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if (
                sql is not None
                and getattr(value, "__module__", None) == module.__name__
            ):
                queries_by_name[name] = (value, sql)
    return queries_by_name


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of `sql` run in DuckDB on the same tables."""
    expected = connect(data_dir).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (n, SPARK_TYPE_NAMES.get(t, t)) for n, t in zip(expected.columns, duckdb_types)
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected.fetchall())


def rows_of(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding errors don't reorder them."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, local_rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
        list(set(actual_rows) ^ set(expected_rows))[:10],
    )
    for left, right in zip(actual_rows, expected_rows):
        if left != right:
            assert len(left) == len(right) and all(map(_close, left, right)), (
                left,
                right,
            )


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10)
    return left == right


def day(text: str) -> date:
    """Parse an ISO date. The year defaults to 2024 for MM-dd input such as 01-31."""
    return date.fromisoformat(text if len(text) > len("MM-dd") else f"2024-{text}")


def seconds(timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch seconds."""
    return int(parse_utc_datetime(timestamp).timestamp())


def parse_utc_datetime(timestamp: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def event(
    user_id: int,
    item_id: int,
    behavior: str,
    timestamp: str | int,
    category: int | None = 1,
) -> tuple:
    """Build a raw event row."""
    return (
        user_id,
        item_id,
        category,
        behavior,
        seconds(timestamp) if isinstance(timestamp, str) else timestamp,
    )


def record(record_id: int, event_row: tuple, delay: float = 1) -> tuple:
    """Build a feed row for a raw event that arrives `delay` seconds after its event time."""
    return (record_id, datetime.fromtimestamp(event_row[-1] + delay, UTC), *event_row)


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = inputs.EVENT_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows, using the raw event schema by default."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def make_clean_events(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of cleaned events from raw rows."""
    return reportable_events(make_df(spark, rows))


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(directory: str) -> set[str]:
    """List data files recursively. Spark uses new names on each write, so rewrites are detectable."""
    root = Path(directory.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}


def changed_folders(before: set[str], after: set[str]) -> set[str]:
    """Return the directories whose files differ between two `list_data_files` results."""
    return {str(Path(file_path).parent) for file_path in before ^ after}
