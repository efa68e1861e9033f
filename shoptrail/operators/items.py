"""Best-seller rankings and item-level metrics. Ties share a rank and are always all kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_view
from shoptrail.functions.ratios import ratio
from shoptrail.functions.segments import DEFAULT_RULE, FIRST_TIME, SegmentRule
from shoptrail.operators.activity import purchase_days
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.rfm import with_purchase_intervals
from shoptrail.sources.scratch import checkpoint

DEFAULT_TOP_N = 50
SALES_MEASURES = ("buy_cnt", "buy_user_cnt")
WHOLE_PERIOD = "all"


def _null_unless_purchase(column: str) -> Column:
    return F.when(is_buy(), F.col(column)).alias(column)


def buys_per_user(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count purchases per group and buyer. Other events yield one null-user row with `buy_cnt` 0."""
    return events.groupBy(*keys, _null_unless_purchase("user_id")).agg(
        F.count_if(is_buy()).alias("buy_cnt")
    )


def _aggregate_sales(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count purchases and distinct buyers per group, in two stages to avoid skew on hot items."""
    per_user = buys_per_user(events, *keys)
    return per_user.groupBy(*per_user.columns[: len(keys)]).agg(
        F.sum("buy_cnt").alias("buy_cnt"), F.count("user_id").alias("buy_user_cnt")
    )


def _sales_measures() -> list[Column]:
    """Return purchase and distinct-buyer aggregates for `buy_cnt` rows that may repeat a buyer."""
    return [
        F.sum("buy_cnt").alias("buy_cnt"),
        F.count_distinct("user_id").alias("buy_user_cnt"),
    ]


def _rank_daily_sales(sales: DataFrame) -> DataFrame:
    """Rank items by purchase count within each day.

    A row with a null item is kept as a null placeholder only if it ranks first (nothing was sold).
    """
    has_item = F.col("item_id").isNotNull()
    ranked = with_rank(sales, "buy_cnt", "item_rank", ["dt"])
    metric_cols = (
        F.when(has_item, F.col(name)).alias(name)
        for name in (*SALES_MEASURES, "item_rank")
    )
    return ranked.filter(has_item | (F.col("item_rank") == 1)).select(
        "dt", "item_id", *metric_cols
    )


def item_rank_daily(events: DataFrame, keep_empty_days: bool = True) -> DataFrame:
    """Return daily purchases, distinct buyers and rank for each purchased item.

    With `keep_empty_days`, a day with events but no purchase gets one row, null except for `dt`.
    """
    input_events = events if keep_empty_days else events.filter(is_buy())
    return _rank_daily_sales(
        _aggregate_sales(input_events, "dt", _null_unless_purchase("item_id"))
    )


def item_rank_approx(events: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Compute `item_rank_daily` with buyers estimated in fixed memory per item; ranks stay exact."""
    purchase_count = F.count_if(is_buy())
    approx_buyers = F.approx_count_distinct(F.when(is_buy(), F.col("user_id")), rsd)
    sales = events.groupBy("dt", _null_unless_purchase("item_id")).agg(
        purchase_count.alias("buy_cnt"),
        F.least(F.greatest(approx_buyers, F.lit(1)), purchase_count).alias(
            "buy_user_cnt"
        ),
    )
    return _rank_daily_sales(checkpoint(sales))


def item_day_subtotals(events: DataFrame) -> DataFrame:
    """Count daily purchases and buyers for each item with events, plus a rollup row per day."""
    grouping_sets = [["dt", "item_id", "user_id"], ["dt", "user_id"]]
    return (
        events.select(
            "dt", "item_id", _null_unless_purchase("user_id"), "behavior_type"
        )
        .groupingSets(grouping_sets, "dt", "item_id", "user_id")
        .agg(
            F.grouping("item_id").cast("int").alias("is_date_rollup"),
            F.count_if(is_buy()).alias("buy_cnt"),
        )
        .groupBy("dt", "item_id", "is_date_rollup")
        .agg(
            F.sum("buy_cnt").alias("buy_cnt"), F.count("user_id").alias("buy_user_cnt")
        )
    )


def item_rank_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Derive `item_rank_daily` from `item_day_subtotals` output without rescanning the events."""
    has_sales = F.col("buy_cnt") > 0
    is_date_rollup = F.col("is_date_rollup") == 1
    return _rank_daily_sales(subtotals.filter(has_sales != is_date_rollup))


def top_items(item_rank: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the rows ranked `n` or better; ties can produce more than `n` rows per day."""
    return item_rank.filter(F.col("item_rank") <= n)


def _top_n_by_measure(
    sales: DataFrame,
    partition_cols: Sequence[str],
    by: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return a top-`n` ranking for each measure in `by`, identified by the `rank_by` column."""
    measure_structs = (
        F.struct(F.lit(m).alias("rank_by"), F.col(m).alias("measure")) for m in by
    )
    unpivoted = sales.select("*", F.inline(F.array(*measure_structs)))
    return with_rank(
        unpivoted, "measure", rank_col, [*partition_cols, "rank_by"], top=n
    )


def top_items_period(
    events: DataFrame, n: int = DEFAULT_TOP_N, by: Sequence[str] = SALES_MEASURES
) -> DataFrame:
    """Return the best sellers across all given events, by purchases and by distinct buyers."""
    ranked = _top_n_by_measure(
        _aggregate_sales(events.filter(is_buy()), "item_id"), [], by, n, "item_rank"
    )
    return ranked.select("rank_by", "item_id", *SALES_MEASURES, "item_rank")


def top_categories(
    events: DataFrame, n: int = 10, by: Sequence[str] = SALES_MEASURES
) -> DataFrame:
    """Return the best-selling categories per day and for the whole period, labelled `all`."""
    sales = (
        buys_per_user(events.filter(is_buy()), "dt", "category_id")
        .groupingSets([["dt", "category_id"], ["category_id"]], "dt", "category_id")
        .agg(*_sales_measures())
        .withColumn(
            "period_name", F.coalesce(F.col("dt").cast("string"), F.lit(WHOLE_PERIOD))
        )
    )
    ranked = _top_n_by_measure(sales, ["period_name"], by, n, "category_rank")
    return ranked.select(
        "period_name", "rank_by", "category_id", *SALES_MEASURES, "category_rank"
    )


def item_sales_by_group(purchases: DataFrame, group_col: str) -> DataFrame:
    """Aggregate user-item `buy_cnt` rows into purchases and buyers per `group_col` and item."""
    return purchases.groupBy(group_col, "item_id").agg(*_sales_measures())


def top_items_by_group(
    purchases: DataFrame, group_col: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the best sellers per `group_col` from user-item `buy_cnt` rows."""
    return with_rank(
        item_sales_by_group(purchases, group_col),
        "buy_cnt",
        "item_rank",
        [group_col],
        top=n,
    )


def top_items_by_segment(
    events: DataFrame, n: int = DEFAULT_TOP_N, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Return the best sellers per segment, using each buyer's segment before that day's purchases."""
    label = rule.label(F.datediff("dt", "previous_dt"), F.col("previous_f"), FIRST_TIME)
    buyer_segments = with_purchase_intervals(purchase_days(events)).select(
        "dt", "user_id", label.alias("segment_label")
    )
    purchases = buys_per_user(events.filter(is_buy()), "dt", "item_id")
    return top_items_by_group(
        purchases.join(buyer_segments, ["dt", "user_id"]), "segment_label", n
    )


def top_item_movers(item_rank: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each day's top `n` with the previous calendar day's rank and the top-`n` streak."""
    item_window = Window.partitionBy("item_id").orderBy("dt")
    sold_previous_day = F.datediff("dt", F.lag("dt").over(item_window)) == 1
    previous_rank = F.when(sold_previous_day, F.lag("item_rank").over(item_window))
    is_new_entry = F.col("previous_rank").isNull() | (F.col("previous_rank") > n)
    streak_start = F.max(F.when(is_new_entry, F.col("dt"))).over(item_window)
    return top_items(item_rank.withColumn("previous_rank", previous_rank), n).select(
        "dt",
        "item_id",
        "item_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("item_rank")).alias("rank_gain"),
        (F.datediff("dt", streak_start) + 1).cast("long").alias("streak_days"),
    )


def latest_item_categories(events: DataFrame) -> DataFrame:
    """Return each item's latest non-null category, breaking timestamp ties by smallest id."""
    return (
        events.filter(F.col("category_id").isNotNull())
        .groupBy("item_id", "category_id")
        .agg(F.max("event_ts").alias("seen"))
        .groupBy("item_id")
        .agg(
            F.min_by("category_id", F.struct(-F.col("seen"), "category_id")).alias(
                "category_id"
            )
        )
    )


def item_conversion(events: DataFrame) -> DataFrame:
    """Return each item's category, viewers, buyers, repeat buyers and viewer conversion rate."""
    viewed = F.col("viewed")
    purchase_count = F.col("buy_cnt")
    item_metrics = (
        events.groupBy("item_id", "user_id")
        .agg(
            F.bool_or(is_view()).alias("viewed"), F.count_if(is_buy()).alias("buy_cnt")
        )
        .groupBy("item_id")
        .agg(
            F.count_if(viewed).alias("viewer_cnt"),
            F.count_if(purchase_count > 0).alias("buyer_cnt"),
            F.count_if(purchase_count > 1).alias("repeat_buyer_cnt"),
            ratio(F.count_if(viewed & (purchase_count > 0)), F.count_if(viewed)).alias(
                "conversion_rate"
            ),
        )
    )
    return item_metrics.join(latest_item_categories(events), "item_id", "left").select(
        "item_id", "category_id", *item_metrics.columns[1:]
    )
