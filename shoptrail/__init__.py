"""Behaviour analytics for an online shop, built on Spark.

From a raw log of views, favourites, cart additions and purchases the library computes traffic,
funnels, retention, repurchase, value segments, best sellers and co-purchase rules, and stores them
in a date-partitioned warehouse.
"""

from shoptrail.session import build_session
from shoptrail.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
