"""Threshold labels. Each ladder tests from the top down, so a value exactly on a threshold
gets the higher label, and a NULL value falls through to the lowest one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def order_tier(amount: Column | str, high: float = 500, low: float = 100) -> Column:
    """'Premium' at or above `high`, 'Standard' at or above `low`, else 'Basic' (NULL too)."""
    a = _c(amount)
    return F.when(a >= high, "Premium").when(a >= low, "Standard").otherwise("Basic")


def spend_segment(spent: Column | str, vip: float = 2000, regular: float = 500) -> Column:
    """'VIP' at or above `vip`, 'Regular' at or above `regular`, else 'Occasional' (NULL too)."""
    s = _c(spent)
    return F.when(s >= vip, "VIP").when(s >= regular, "Regular").otherwise("Occasional")


def sentiment(score: Column | str) -> Column:
    """'unknown' for NULL, 'positive' at 4 or more, 'neutral' at exactly 3, else 'negative'."""
    s = _c(score)
    return (
        F.when(s.isNull(), "unknown")
        .when(s >= 4, "positive")
        .when(s == 3, "neutral")
        .otherwise("negative")
    )


def skew_level(percentage: Column | str, severe: float = 50, suspect: float = 30) -> Column:
    """'severe' above `severe` percent of rows, 'suspect' above `suspect`, else 'ok'."""
    p = _c(percentage)
    return F.when(p > severe, "severe").when(p > suspect, "suspect").otherwise("ok")
