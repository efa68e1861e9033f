"""Buyer value segmentation by recency (R, days since the last purchase) and frequency (F)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_BUYER = "non_buyer"
FIRST_TIME = "first_time"


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds and labels for recency/frequency segmentation.

    A buyer is *recent* if R <= `recency_days` and *frequent* with at least `min_frequency` purchases.
    `labels` names the four segments in business order: recent and frequent, only recent, only
    frequent, neither.
    """

    recency_days: int = 30
    min_frequency: int = 5
    labels: tuple[str, str, str, str] = (
        "high_value",
        "developing",
        "retain",
        "ordinary",
    )

    def label(
        self, recency: Column, frequency: Column, default_label: str = "other"
    ) -> Column:
        """Return the segment label, or `default_label` if recency or frequency is null."""
        is_recent = recency <= self.recency_days
        is_frequent = frequency >= self.min_frequency
        both, only_recent, only_frequent, neither = self.labels
        return (
            F.when(is_recent & is_frequent, both)
            .when(is_recent & ~is_frequent, only_recent)
            .when(~is_recent & is_frequent, only_frequent)
            .when(~is_recent & ~is_frequent, neither)
            .otherwise(default_label)
        )

    def business_order(self, label: Column) -> Column:
        """Return a sort key that puts the most valuable segment first and unknown labels last."""
        position = F.array_position(F.lit(list(self.labels)), label)
        return F.when(position > 0, position).otherwise(len(self.labels) + 1)


DEFAULT_RULE = SegmentRule()
