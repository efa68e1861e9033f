"""The warehouse data dictionary: definitions of all stored columns and tables.

A column name has the same meaning in every table, so its type and comment are declared once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from shoptrail.sources.csv_files import CSV_COLUMNS, CSV_OPTIONS
from shoptrail.sources.inputs import EVENT_COLUMNS, FEED_SCHEMA

COLUMNS = {
    # Events
    "user_id": ("bigint", "The user"),
    "item_id": ("bigint", "The item"),
    "category_id": ("bigint", "The item's category as logged with the event"),
    "behavior_type": ("string", "The action: pv, fav, cart or buy"),
    "event_ts": ("bigint", "Epoch seconds by the device's clock"),
    "timestamp": (
        "bigint",
        "Epoch seconds by the device's clock, as CSV headers call it",
    ),
    "event_date": ("date", "Day of the event"),
    "event_hour": ("int", "Hour of the event, 0 to 23"),
    "dt": ("date", "The day that the row describes"),
    "record_id": (
        "bigint",
        "The feed's number for the event; null for events from the log",
    ),
    "received_at": ("timestamp", "When the collector first got the record"),
    "file_name": ("string", "The uploaded file"),
    "line_text": ("string", "The line as it was uploaded"),
    "outcome": ("string", "The first cleaning rule that the row breaks"),
    # Traffic and funnel
    "pv": ("bigint", "Page views"),
    "uv": ("bigint", "Users with any action"),
    "visit_depth": ("double", "Page views per user"),
    "bounce_rate": ("double", "Share of viewers with exactly one view"),
    "pv_uv": ("bigint", "Users who viewed"),
    "fav_cart_uv": ("bigint", "Users who viewed and also favourited or carted"),
    "buy_uv": ("bigint", "Users who viewed, favourited or carted, and also bought"),
    "pv_2_fav_cart_rate": ("double", "fav_cart_uv over pv_uv"),
    "fav_cart_2_buy_rate": ("double", "buy_uv over fav_cart_uv"),
    "overall_rate": ("double", "buy_uv over pv_uv"),
    # Retention and repurchase
    "active_uv": ("bigint", "Size of the day's cohort: users with any action"),
    "retention_1d": ("double", "Share of the cohort active exactly one day later"),
    "retention_3d": ("double", "Share of the cohort active exactly three days later"),
    "retention_7d": ("double", "Share of the cohort active exactly seven days later"),
    "buy_user_uv": (
        "bigint",
        "Of the users that the table covers, the buyers of the last 30 days",
    ),
    "repurchase_user_uv": (
        "bigint",
        "Those of them with two or more purchases in these days",
    ),
    "repurchase_rate": ("double", "repurchase_user_uv over buy_user_uv"),
    # Buyers and items
    "r_value": ("bigint", "Recency: days since the buyer's last purchase"),
    "f_value": ("bigint", "Frequency: all the buyer's purchases so far"),
    "segment_label": ("string", "Value segment by recency and frequency"),
    "first_buy_dt": ("date", "Day of the buyer's earliest purchase"),
    "last_buy_dt": ("date", "Day of the buyer's latest purchase"),
    "user_cnt": ("bigint", "Users"),
    "event_cnt": ("bigint", "Events of any kind"),
    "pv_cnt": ("bigint", "Views"),
    "fav_cart_cnt": ("bigint", "Favourites and cart additions"),
    "buy_cnt": ("bigint", "Purchases"),
    "buy_user_cnt": ("bigint", "Distinct buyers"),
    "item_rank": ("bigint", "Rank by purchases; ties share a rank and leave gaps"),
    "sketch": ("binary", "Mergeable summary of the day's users"),
    "word_no": ("int", "Which 64-bit word of the day's membership filter"),
    "bits": ("bigint", "The bits that are set in that word"),
    # Operational metadata
    "check_name": ("string", "The quality rule"),
    "subject": ("string", "The metric, column or table that was checked"),
    "observed": ("double", "What the rule measured"),
    "passed": ("boolean", "Whether the rule held"),
    "as_of": ("date", "The day as of which the tables were expired"),
    "job": ("string", "The job"),
    "step": ("string", "A piece of work that the job has finished"),
    "finished_at": ("timestamp", "When the step was finished"),
    "version": ("int", "Number of batches applied before the one that wrote the row"),
    "created_in": ("int", "The version that added the buyer"),
    "changed_in": ("int", "The latest version that changed the buyer"),
    # Streaming
    "batch_id": ("bigint", "The micro-batch that wrote the row"),
    "complete": (
        "boolean",
        "Whether the partition also holds all earlier batches of its day",
    ),
    "bounce_uv": ("bigint", "Users with exactly one view"),
    "back_1": ("bigint", "Users of the cohort active exactly one day later"),
    "back_3": ("bigint", "Users of the cohort active exactly three days later"),
    "back_7": ("bigint", "Users of the cohort active exactly seven days later"),
    "slot_start": ("bigint", "First epoch second of the chart's time slot"),
    "window_start": ("bigint", "First epoch second of the chart's window"),
    "start_ts": ("bigint", "Epoch seconds of the session's first event"),
    "end_ts": ("bigint", "Epoch seconds of the session's last event"),
    "bounced": ("boolean", "Whether the session is a single view"),
    "cart_ts": ("bigint", "Epoch seconds of the cart addition"),
    "buy_ts": ("bigint", "Epoch seconds of the matching purchase; null if abandoned"),
    "settled_before": (
        "bigint",
        "Cart additions before this epoch second have their outcome",
    ),
    # Models
    "model_name": ("string", "The model"),
    "model_path": ("string", "Where the trained model is saved"),
    "measure": ("string", "How quality was measured"),
    "model_value": ("double", "The measure for the model"),
    "baseline_value": (
        "double",
        "The measure for the simple rule that the model should beat",
    ),
    "cluster_id": ("int", "The learned buyer segment"),
    "centre": ("array<double>", "The cluster's centre in scaled recency and frequency"),
    "means": ("array<double>", "Means of log recency and log frequency, for scaling"),
    "deviations": ("array<double>", "Their standard deviations, for scaling"),
    "rec_rank": ("int", "Place in the user's list, from 1"),
    "score": ("double", "Learned preference"),
    "forecast": ("double", "Expected purchases"),
    "embedding": ("array<float>", "The item's vector, of length 1"),
}


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    `small_partitions` declares that each partition holds only a few rows regardless of input size,
    so a single task can write it. Otherwise, partitions are split across tasks by size.
    """

    name: str
    comment: str
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ("dt",)
    small_partitions: bool = False
    file_format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()

    @property
    def data_columns(self) -> tuple[str, ...]:
        """The non-partition columns, which are stored in the data files."""
        return tuple(name for name in self.columns if name not in self.partition_by)


def _csv_table(name: str, comment: str) -> Table:
    options = tuple(CSV_OPTIONS.items())
    return Table(name, comment, CSV_COLUMNS, (), file_format="csv", options=options)


# Raw layer
RAW = Table("raw", "Events as delivered", EVENT_COLUMNS, ())
MALFORMED_LINES = Table(
    "malformed_lines",
    "Uploaded lines that are not events",
    ("file_name", "line_text"),
    (),
)
REJECTED_EVENTS = Table(
    "rejected_events", "Raw rows that cleaning drops", (*EVENT_COLUMNS, "outcome"), ()
)
RAW_EXPORT = _csv_table("raw_export", "Raw events as CSV files")
EVENT_SAMPLE = _csv_table("event_sample", "A uniform sample of raw events as CSV files")
USER_SAMPLE = Table(
    "user_sample", "All raw events of a sample of users", EVENT_COLUMNS, ()
)

# Detail layer
DETAIL = Table(
    "detail",
    "Cleaned events",
    (
        "record_id",
        "user_id",
        "item_id",
        "category_id",
        "behavior_type",
        "event_date",
        "event_hour",
        "dt",
    ),
)

# Metric layer
TRAFFIC = Table(
    "traffic",
    "Daily page views, visitors, visit depth and bounce rate",
    ("dt", "pv", "uv", "visit_depth", "bounce_rate"),
    small_partitions=True,
)
FUNNEL = Table(
    "funnel",
    "Daily conversion from view to favourite or cart to purchase",
    (
        "dt",
        "pv_uv",
        "fav_cart_uv",
        "buy_uv",
        "pv_2_fav_cart_rate",
        "fav_cart_2_buy_rate",
        "overall_rate",
    ),
    small_partitions=True,
)
RETENTION = Table(
    "retention",
    "Share of each day's users who return",
    ("dt", "active_uv", "retention_1d", "retention_3d", "retention_7d"),
    small_partitions=True,
)
REPURCHASE = Table(
    "repurchase",
    "Rolling 30-day repeat-buyer rate among each day's users",
    ("dt", "buy_user_uv", "repurchase_user_uv", "repurchase_rate"),
    small_partitions=True,
)
RFM = Table(
    "rfm",
    "Daily snapshot of every buyer's recency, frequency and segment",
    ("dt", "user_id", "r_value", "f_value", "segment_label"),
)
ITEM_RANK = Table(
    "item_rank",
    "Daily ranking of all bought items",
    ("dt", "item_id", "buy_cnt", "buy_user_cnt", "item_rank"),
)

# Report layer
SUMMARY_PARTS = (TRAFFIC, FUNNEL, RETENTION, REPURCHASE)
SUMMARY = Table(
    "summary",
    "Traffic, funnel, retention and repurchase among each day's users, in one wide row",
    ("dt", *(name for table in SUMMARY_PARTS for name in table.data_columns)),
    small_partitions=True,
)
SEGMENT_COUNTS = Table(
    "segment_counts",
    "Buyers per value segment and day",
    ("dt", "segment_label", "user_cnt"),
    small_partitions=True,
)
TOP_ITEMS = Table(
    "top_items", "Each day's 50 best sellers, ties included", ITEM_RANK.columns
)

DERIVED_TABLES = (
    DETAIL,
    *SUMMARY_PARTS,
    RFM,
    ITEM_RANK,
    SUMMARY,
    SEGMENT_COUNTS,
    TOP_ITEMS,
)

# State retained after detail partitions expire
BUYER_STATE = Table(
    "buyer_state",
    "Every buyer's lifetime purchases, in versions",
    (
        "user_id",
        "first_buy_dt",
        "last_buy_dt",
        "f_value",
        "created_in",
        "changed_in",
        "version",
    ),
    ("version",),
)
RFM_CARRIED = replace(
    RFM,
    name="rfm_carried",
    comment="The buyers on the last expired day, if no snapshot was kept",
)
COUNT_SKETCHES = Table(
    "user_count_sketches",
    "Each day's users as a HyperLogLog sketch",
    ("dt", "sketch"),
    small_partitions=True,
)
USER_FILTERS = Table(
    "user_filters",
    "Each day's users as a Bloom filter of fixed size",
    ("dt", "word_no", "bits"),
)
USER_PROBES = replace(
    USER_FILTERS,
    name="user_probes",
    comment="The filter bits of a sample of each day's users",
)

# Operations
VERDICTS = Table(
    "quality_verdicts",
    "Outcome of each quality rule in each daily run",
    ("dt", "check_name", "subject", "observed", "passed"),
    small_partitions=True,
)
ALERTS = Table(
    "quality_alerts",
    "What failed in the latest audit by each quality rule",
    ("check_name", "dt", "subject", "observed"),
    ("check_name",),
)
EXPIRIES = Table(
    "expiries",
    "The last day that each expiry retired",
    ("dt", "as_of"),
    small_partitions=True,
)
JOURNAL = Table(
    "job_journal",
    "Finished work, for jobs that resume",
    ("job", "step", "finished_at"),
    ("job", "step"),
)


def _batch_partitioned_table(name: str, comment: str, *columns: str) -> Table:
    """Define a streaming table partitioned by batch ID, so a replay overwrites its own partitions."""
    partition_cols = ("dt", "batch_id") if "dt" in columns else ("batch_id",)
    return Table(name, comment, (*columns, "batch_id"), partition_cols)


def _tally_table(name: str, comment: str, *columns: str) -> Table:
    """Define the state table for a `tallies.IncrementalAggregate`."""
    partition_cols = ("dt", "batch_id", "complete")
    return Table(name, comment, (*columns, *partition_cols), partition_cols)


def _small_tally_table(name: str, comment: str, *columns: str) -> Table:
    return replace(_tally_table(name, comment, *columns), small_partitions=True)


# Streaming: ingestion tables
UPLOADED_EVENTS = _batch_partitioned_table(
    "raw_uploads",
    "Events as uploaded, with their file; dt is null for those without a valid time",
    *("dt", "file_name", *EVENT_COLUMNS),
)
MALFORMED_UPLOADS = _batch_partitioned_table(
    "malformed_uploads", MALFORMED_LINES.comment, *MALFORMED_LINES.columns
)
REJECTED_RECORDS = Table(
    "rejected_records",
    "Feed records that cleaning drops, by day of arrival",
    (*FEED_SCHEMA.names, "outcome", "dt"),
)
UNTIMELY_RECORDS = Table(
    "untimely_records",
    "Feed records too late or too early for the live views, by day of arrival",
    (*FEED_SCHEMA.names, "dt"),
)

# Streaming: state tables
TRAFFIC_RECORDS = _tally_table(
    "live_traffic_records", "Records counted so far", "record_id"
)
HOURLY_RECORDS = replace(TRAFFIC_RECORDS, name="live_hours_records")
CART_RECORDS = replace(TRAFFIC_RECORDS, name="live_cart_records")
BUYER_RECORDS = replace(TRAFFIC_RECORDS, name="buyer_state_records")

_ACTIVITY = ("user_id", "pv_cnt", "fav_cart_cnt", "buy_cnt")
TRAFFIC_USERS = _tally_table(
    "live_traffic_users", "Actions per user and day", *_ACTIVITY
)
HOURLY_USERS = _tally_table(
    "live_hours_users", "Actions per user and hour", "event_hour", *_ACTIVITY
)
RETENTION_USERS = _tally_table("live_retention_users", "Users seen per day", "user_id")
REPURCHASE_USERS = _tally_table(
    "live_repurchase_users", "Purchases per user and day", "user_id", "buy_cnt"
)
CHART_USERS = _tally_table(
    "live_chart_users",
    "Purchases per time slot, item and user",
    *("slot_start", "item_id", "user_id", "buy_cnt"),
)

TRAFFIC_TOTALS = _small_tally_table(
    "live_traffic_totals",
    "The counts behind each day's traffic and funnel",
    *("pv", "uv", "bounce_uv", "pv_uv", "fav_cart_uv", "buy_uv"),
)
HOURLY_TOTALS = _small_tally_table(
    "live_hours_totals", "The counts of each hour", "event_hour", "pv", "buy_cnt", "uv"
)
RETENTION_TOTALS = _small_tally_table(
    "live_retention_totals",
    "Cohorts and their returns",
    "active_uv",
    "back_1",
    "back_3",
    "back_7",
)
REPURCHASE_TOTALS = _small_tally_table(
    "live_repurchase_totals",
    "All buyers of each window",
    "buy_user_uv",
    "repurchase_user_uv",
)
CHART_TOTALS = _tally_table(
    "live_chart_totals",
    "Sales per window and item",
    *("window_start", "item_id", "buy_cnt", "buy_user_cnt"),
)

CART_EVENTS = _batch_partitioned_table(
    "live_cart_state",
    "On-time cart additions and purchases",
    *("dt", "record_id", "user_id", "item_id", "behavior_type", "event_ts"),
)
CART_PROGRESS = _batch_partitioned_table(
    "live_cart_progress", "How far carts are settled", "settled_before"
)

# Streaming: output tables
LIVE_TRAFFIC = Table(
    "live_traffic",
    "Each day's traffic and funnel so far",
    (*TRAFFIC.columns, "pv_uv", "fav_cart_uv", "buy_uv"),
    small_partitions=True,
)
LIVE_RETENTION = replace(RETENTION, name="live_retention")
LIVE_REPURCHASE = replace(
    REPURCHASE,
    name="live_repurchase",
    comment="Repeat-buyer rate among all buyers of each window",
)
LIVE_CHART = Table(
    "live_chart",
    "Best sellers of sliding windows, by the day on which the window starts",
    ("dt", "window_start", *ITEM_RANK.data_columns),
)
LIVE_HOURS = Table(
    "live_hours",
    "Each hour's on-time views, purchases and visitors so far",
    ("dt", "event_hour", "pv", "buy_cnt", "uv"),
    small_partitions=True,
)
SESSIONS = _batch_partitioned_table(
    "sessions",
    "Finished visits",
    *("user_id", "start_ts", "end_ts", "event_cnt", "pv_cnt", "buy_cnt", "bounced"),
)
CART_OUTCOMES = _batch_partitioned_table(
    "cart_outcomes",
    "Cart additions whose waiting time is over",
    *("record_id", "user_id", "item_id", "cart_ts", "buy_ts"),
)

# Models; dt is the training cutoff date (inclusive)
MODEL_RUNS = Table(
    "model_runs",
    "The latest training run of each model and cutoff, with its quality on held-out data",
    ("model_name", "dt", "model_path", "measure", "model_value", "baseline_value"),
    ("model_name", "dt"),
)
CLUSTER_CENTRES = Table(
    "buyer_cluster_centres",
    "Scaling and centres of the learned buyer segments",
    ("dt", "cluster_id", "centre", "means", "deviations"),
    small_partitions=True,
)
RECOMMENDATIONS = Table(
    "recommendations",
    "New items for each buyer",
    ("dt", "user_id", "rec_rank", "item_id", "score"),
)
DEMAND_FORECAST = Table(
    "demand_forecast",
    "Expected purchases per category and day",
    ("category_id", "dt", "forecast"),
)
ITEM_VECTORS = Table(
    "item_vectors", "A vector per browsed item", ("item_id", "embedding"), ()
)
