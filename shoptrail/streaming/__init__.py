"""Structured Streaming jobs that incrementally update the warehouse's metrics.

Each job is a function that takes a warehouse and a streaming DataFrame and returns a `StreamJob`.
Checkpoints are stored in the warehouse and all writes are idempotent, so a job can restart without
data loss or duplicates.

Sessionization uses Spark's state store, with watermark-based eviction. The other jobs keep their
state in date-partitioned tables and read only the partitions that a batch affects, so they can
process arbitrarily late events.
"""
