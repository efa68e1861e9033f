"""Table profiling and row previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, plus the total row count, in one scan."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            F.count("*").alias("row_cnt"),
            F.count(df[position]).alias("non_null_cnt"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def preview_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Return the first `n` matching rows (arbitrary without `order_by`), numbered in `row_no`."""
    filtered = df if where is None else df.filter(where)
    head = (filtered.orderBy(*order_by) if order_by else filtered).limit(n)
    row_number = F.row_number().over(
        Window.orderBy(*(order_by or [F.monotonically_increasing_id()]))
    )
    return head.select(row_number.cast("long").alias("row_no"), "*")
