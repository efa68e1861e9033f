"""Constants and predicates for the four event types in the shop's log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The values of behavior_type, in funnel order. They are matched exactly.
VIEW = "pv"
FAVOURITE = "fav"
CART = "cart"
BUY = "buy"
BEHAVIORS = (VIEW, FAVOURITE, CART, BUY)


def is_view() -> Column:
    """Return whether the event is a page view."""
    return F.col("behavior_type") == VIEW


def is_intent() -> Column:
    """Return whether the event is a favourite or a cart addition (the middle funnel stage)."""
    return F.col("behavior_type").isin(FAVOURITE, CART)


def is_cart() -> Column:
    """Return whether the event is a cart addition."""
    return F.col("behavior_type") == CART


def is_buy() -> Column:
    """Return whether the event is a purchase."""
    return F.col("behavior_type") == BUY
