"""Approximate metrics from bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_view
from shoptrail.functions.ratios import ratio
from shoptrail.operators.ranking import top_n_per_group

# Number of 64-bit words in each daily Bloom filter. Each user sets a few bits in a single word.
BLOOM_FILTER_WORDS = 1 << 24
_BITS_PER_USER = 4
# The daily sample takes the users with the smallest hashes from each shard (bottom-k sampling).
_SAMPLE_SHARDS, _USERS_PER_SHARD = 16, 512


def build_hll_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of each day's users (about 8 KB and 0.8% error by default)."""
    return events.groupBy("dt").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users (`uv_Nd`) over the N days ending on each day that has a sketch."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
    )
    estimates = {
        f"uv_{n}d": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < n, F.col("sketch")))
        )
        for n in windows
    }
    return (
        exploded.groupBy(F.date_add("dt", age).alias("dt"))
        .agg(
            F.min(age).alias("age"),
            *(value.alias(name) for name, value in estimates.items()),
        )
        .filter(age == 0)
        .drop("age")
    )


def _with_bloom_filter_bits(visits: DataFrame, num_words: int) -> DataFrame:
    one = F.lit(1).cast("long")
    user_hash = F.xxhash64(F.lit("bits"), "user_id")
    positions = (
        F.pmod(F.shiftright(user_hash, 6 * n), 64).cast("int")
        for n in range(_BITS_PER_USER)
    )
    bit_masks = (F.call_function("shiftleft", one, position) for position in positions)
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    word_index = F.pmod(F.xxhash64(F.lit("word"), "user_id"), num_words).cast("int")
    return visits.select("dt", word_index.alias("word_no"), bits.alias("bits"))


def user_filters(events: DataFrame, num_words: int = BLOOM_FILTER_WORDS) -> DataFrame:
    """Build a blocked Bloom filter of each day's users as (dt, word_no, bits) rows.

    Empty words are omitted. At the default size, a day takes at most 128 MiB. The false positive
    rate is below 1 in 100,000 with three million users, and the filter remains useful up to about
    a hundred million.
    """
    by_word = _with_bloom_filter_bits(events, num_words).groupBy("dt", "word_no")
    return by_word.agg(F.bit_or("bits").alias("bits"))


def user_probes(events: DataFrame, num_words: int = BLOOM_FILTER_WORDS) -> DataFrame:
    """Build Bloom filter probes (dt, word_no, bits) for a uniform sample of each day's users.

    At most 8,192 users are sampled per day.
    """
    visits = (
        events.select("dt", "user_id")
        .distinct()
        .withColumn("luck", F.xxhash64("user_id"))
    )
    sharded = visits.withColumn("shard", F.struct("dt", F.pmod("luck", _SAMPLE_SHARDS)))
    sample = top_n_per_group(sharded, "shard", ["luck"], _USERS_PER_SHARD, "place")
    return _with_bloom_filter_bits(sample, num_words)


def estimate_retention_curves(
    probes: DataFrame,
    bloom_filters: DataFrame,
    max_offset: int = 30,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Estimate retention at day offsets 1 to `max_offset` for each cohort in `probes`.

    A cohort's entire sample is probed against the later day's Bloom filter, so a small cohort is
    measured as accurately against a high-traffic day as against a low-traffic one. Hit counts are
    corrected for the false positives expected from the filter's fill ratio.
    """
    false_positive_rate = (
        F.sum(F.pow(F.bit_count("bits") / 64, _BITS_PER_USER)) / num_words
    )
    filter_stats = bloom_filters.groupBy(F.col("dt").alias("later_dt")).agg(
        false_positive_rate.alias("admits")
    )
    is_hit = F.col("later_bits").bitwiseAND(F.col("bits")) == F.col("bits")
    retained = F.round(
        ratio(F.col("hits") - F.col("tried") * F.col("admits"), 1 - F.col("admits"))
    )
    retention_rate = F.greatest(retained, F.lit(0.0)) / F.col("tried")
    return (
        probes.withColumn(
            "day_offset", F.explode(F.sequence(F.lit(1), F.lit(max_offset)))
        )
        .withColumn("later_dt", F.date_add("dt", F.col("day_offset")))
        .join(
            bloom_filters.selectExpr("dt AS later_dt", "word_no", "bits AS later_bits"),
            ["later_dt", "word_no"],
            "left",
        )
        .groupBy("dt", "day_offset", "later_dt")
        .agg(F.count("*").alias("tried"), F.count_if(is_hit).alias("hits"))
        .join(filter_stats, "later_dt", "left")
        .select("dt", "day_offset", retention_rate.alias("retention_rate"))
    )


def find_heavy_hitters(events: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find the items that receive at least `1 / inverse_support` of all views.

    Memory use depends only on `inverse_support`. The first pass uses a frequent-items summary to
    find at most `2 * inverse_support` candidates, with no false negatives. The second pass counts
    each candidate and groups all other items together, so `pv_estimate` is in fact exact.
    """
    views = events.filter(is_view())
    (candidates,) = views.stat.freqItems(["item_id"], 1 / (2 * inverse_support)).first()
    candidates_sql = ", ".join(f"{item}L" for item in candidates) or "NULL"
    counts = views.groupBy(
        F.when(F.expr(f"item_id IN ({candidates_sql})"), F.col("item_id")).alias(
            "item_id"
        )
    ).agg(F.count("*").alias("pv_estimate"))
    return counts.withColumn(
        "total_pv", F.sum("pv_estimate").over(Window.partitionBy())
    ).filter(
        F.col("item_id").isNotNull()
        & (F.col("pv_estimate") * inverse_support >= F.col("total_pv"))
    )
