"""Partitioned catalog tables under a single location, with their read and write operations."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from os.path import abspath
from urllib.parse import unquote, urlparse

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import UTC, add_days, between_days
from shoptrail.functions.segments import DEFAULT_RULE, SegmentRule
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import COLUMNS, Table

# Tables are stored in a dedicated subdirectory so user directories are never mistaken for tables.
_DATABASE_FOLDER = "shoptrail.db"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A catalog database whose tables are stored in a dedicated directory under `location`.

    Tables are created on first use. Files written by a previous application are re-registered, so
    a persistent metastore is optional. `tz` sets the time zone for day boundaries, and
    `segment_rule` defines buyer segmentation. Concurrent writes to a table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        tz: str = UTC,
        segment_rule: SegmentRule = DEFAULT_RULE,
    ):
        self.spark = spark
        # Unlike file readers, the catalog resolves relative paths against its own directory.
        self.location = (
            location.rstrip("/") if urlparse(location).scheme else abspath(location)
        )
        self.database = database or _database_name_for(self.location)
        self.tz = tz
        self.segment_rule = segment_rule
        self._ready: set[str] = set()
        self._created_here: set[str] = set()
        self._lock = threading.Lock()

        name = _quote_identifier(self.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(self.folder())}"
        )
        if database is not None:
            actual_uri = spark.catalog.getDatabase(name).locationUri
            if (
                urlparse(unquote(actual_uri)).path
                != urlparse(unquote(self.folder())).path
            ):
                raise ValueError(
                    f"Database {database} lies at {actual_uri}, not at {self.folder()}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the application's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def folder(self, *names: str) -> str:
        """Return a path inside the warehouse, such as a table's data directory."""
        return "/".join((self.location, _DATABASE_FOLDER, *names))

    def create(self, *tables: Table) -> None:
        """Create any missing tables with their declared schemas and comments."""
        with self._lock:
            for table in tables:
                if table.name not in self._ready:
                    self._create(table)
                    self._ready.add(table.name)

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified SQL name, creating the table if needed."""
        self.create(table)
        return self._qualified(table)

    def read(
        self, table: Table, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read the table, pruning date partitions outside the optional `first` and `last` bounds."""
        df = self.spark.table(self.sql_name(table)).select(*table.columns)
        return (
            df
            if first is None and last is None
            else df.filter(between_days(first, last))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self._insert(table, df, overwrite=False, gathered=False)

    def overwrite(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        An unpartitioned table is fully overwritten. Set `gathered` to skip the shuffle when `df`
        is already clustered so that each task writes to only a few partitions.
        """
        self._insert(table, df, overwrite=True, gathered=gathered)

    def overwrite_partition(
        self, table: Table, value: date | int | str, df: DataFrame
    ) -> None:
        """Overwrite one partition with the matching rows of `df`, clearing it if none match."""
        (key,) = table.partition_by
        partition_df = (
            self._adopt(table, df).filter(F.col(key) == F.lit(value)).drop(key)
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.sql_name(table)} PARTITION ({key} = {_quote_literal(value)}) "
            "SELECT /*+ REBALANCE */ * FROM {rows}",
            rows=partition_df,
        )

    def clear_partition(self, table: Table, partition: Mapping[str, object]) -> None:
        """Truncate one partition. `partition` must specify every partition key."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.sql_name(table)} {_partition_spec(partition)} SELECT * FROM {{rows}}",
            rows=self.no_rows(table).select(*table.data_columns),
        )

    def partitions(self, table: Table, **keys: int) -> list[dict[str, str]]:
        """List the partitions in the catalog, including empty ones, with their values as strings.

        `keys` filters on a subset of the partition columns. Only metadata is read.
        """
        statement = f"SHOW PARTITIONS {self.sql_name(table)} {_partition_spec(keys) if keys else ''}"
        rows = self.spark.sql(statement).collect()
        return [
            dict(part.split("=") for part in row.partition.split("/")) for row in rows
        ]

    def days(self, table: Table, **keys: int) -> list[date]:
        """Return the sorted distinct dates of the table's `partitions`."""
        dt_values = {partition["dt"] for partition in self.partitions(table, **keys)}
        return sorted(map(date.fromisoformat, dt_values - {_NULL_PARTITION}))

    def row_counts(self, *tables: Table) -> DataFrame:
        """Return (table_name, dt, row_cnt) for each table and date that has rows."""
        dfs = (
            self.read(t).select(F.lit(t.name).alias("table_name"), "dt") for t in tables
        )
        union_df = reduce(DataFrame.unionByName, dfs)
        return union_df.groupBy("table_name", "dt").agg(F.count("*").alias("row_cnt"))

    def describe(self, *tables: Table) -> DataFrame:
        """Return the tables' column metadata from the catalog."""
        columns = [
            (
                table.name,
                column.name,
                column.dataType,
                column.description,
                column.isPartition,
            )
            for table in tables
            for column in self.spark.catalog.listColumns(self.sql_name(table))
        ]
        return self.spark.createDataFrame(
            columns,
            "table_name string, column_name string, dtype string, comment string, "
            "is_partition boolean",
        )

    def register_days(self, table: Table, days: Iterable[date]) -> None:
        """Register date partitions in the catalog so that any existing files can be read."""
        specs = " ".join(_partition_spec({"dt": day}) for day in days)
        self.spark.sql(f"ALTER TABLE {self.sql_name(table)} ADD IF NOT EXISTS {specs}")

    def expired_days(
        self, table: Table, as_of: date, keep_days: int = 30
    ) -> list[date]:
        """Return partition dates older than the `keep_days` retention window ending on `as_of`."""
        if keep_days < 1:
            raise ValueError(f"keep_days must be at least 1, not {keep_days}")
        return [day for day in self.days(table) if day <= add_days(as_of, -keep_days)]

    def expire(self, table: Table, as_of: date, keep_days: int = 30) -> list[date]:
        """Drop expired partitions and their data, and return their dates. Newer ones are kept.

        Only allowed on tables created by this instance. Deleting data from previous runs is left
        to the table's owner, who can list the dates with `expired_days`.
        """
        expired = self.expired_days(table, as_of, keep_days)
        self.drop_partitions(table, [{"dt": day} for day in expired])
        return expired

    def made_here(self, table: Table) -> bool:
        """Return whether this instance created the table and may therefore delete its data."""
        self.create(table)
        return table.name in self._created_here

    def drop_partitions(
        self, table: Table, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        """Drop partitions and their data from a table created by this instance."""
        if not self.made_here(table):
            raise PermissionError(
                f"{table.name} was not created in this run; see expired_days"
            )
        if specs := ", ".join(map(_partition_spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.sql_name(table)} DROP {specs}")

    def no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = (
            F.lit(None).cast(COLUMNS[name][0]).alias(name) for name in table.columns
        )
        return self.spark.range(0).select(*null_columns)

    def one_row(self, **values: object) -> DataFrame:
        """Return a single-row DataFrame of literals, for use in metadata tables."""
        literals = (F.lit(value).alias(name) for name, value in values.items())
        return self.spark.range(1, numPartitions=1).select(*literals)

    def _qualified(self, table: Table) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def _create(self, table: Table) -> None:
        name = self._qualified(table)
        if self.spark.catalog.tableExists(name):
            return
        statement = _create_table_sql(name, table)
        try:
            self.spark.sql(statement)
            self._created_here.add(table.name)
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self.spark.sql(
                f"{statement} LOCATION {_quote_literal(self.folder(table.name))}"
            )
            if table.partition_by:
                self.spark.catalog.recoverPartitions(name)

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, gathered: bool
    ) -> None:
        # insertInto resolves columns by position, and the catalog puts partition columns last.
        output_df = self._adopt(table, df).select(
            *table.data_columns, *table.partition_by
        )
        if table.small_partitions:
            # Creating small files dominates the cost, so parallelize regardless of row count.
            num_tasks = self.spark.sparkContext.defaultParallelism
            output_df = output_df.repartition(
                num_tasks, F.xxhash64(*table.partition_by)
            )
        elif table.partition_by and not gathered:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", *table.partition_by)
        output_df.write.insertInto(self.sql_name(table), overwrite=overwrite)

    def _adopt(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's schema and bind it to this warehouse's SparkSession.

        Streaming micro-batches use a cloned session, which has its own file listing cache and may
        not rebalance. A union inherits the session of its first DataFrame.
        """
        typed_df = df.selectExpr(
            *(f"CAST(`{c}` AS {COLUMNS[c][0]})" for c in table.columns)
        )
        if df.sparkSession is self.spark:
            return typed_df.toDF(*table.columns)
        return self.no_rows(table).union(typed_df)


def _create_table_sql(name: str, table: Table) -> str:
    columns = ", ".join(
        f"{_quote_identifier(column)} {COLUMNS[column][0]} COMMENT {_quote_literal(COLUMNS[column][1])}"
        for column in table.columns
    )
    # Set the mode as a table option so it applies to every writer regardless of session config.
    options = (("partitionOverwriteMode", "dynamic"), *table.options)
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {table.file_format}",
        "OPTIONS ("
        + ", ".join(f"{_quote_literal(k)} = {_quote_literal(v)}" for k, v in options)
        + ")",
        f"COMMENT {_quote_literal(table.comment)}",
    ]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
    return " ".join(clauses)


def _partition_spec(keys: Mapping[str, object]) -> str:
    return f"PARTITION ({', '.join(f'{key} = {_quote_literal(value)}' for key, value in keys.items())})"


def _database_name_for(location: str) -> str:
    return f"shoptrail_{hashlib.sha256(location.encode()).hexdigest()[:16]}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
