"""Delivery measures, order flags and money expressions of the facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start, end, rounding: str = "trunc") -> Column:
    """Whole 24-hour periods from ``start`` to ``end``.

    ``trunc`` rounds toward zero (six hours early is 0); ``floor`` rounds down
    (six hours early is -1).  NULL when either side is NULL.
    """
    start, end = _col(start), _col(end)
    if rounding == "trunc":
        return F.timestamp_diff("DAY", start, end).cast("int")
    if rounding == "floor":
        micros = F.timestamp_diff("MICROSECOND", start, end)
        return F.floor(micros / F.lit(86_400_000_000)).cast("int")
    raise ValueError(f"unknown rounding {rounding!r}")


def delivered_days(delivered, purchased, rounding: str = "trunc") -> Column:
    return whole_days(purchased, delivered, rounding)


def estimated_gap_days(delivered, estimated, rounding: str = "trunc") -> Column:
    """Days late against the promised time; negative when early."""
    return whole_days(estimated, delivered, rounding)


def on_time_flag(delivered, estimated) -> Column:
    """1 when delivered at or before the estimate, 0 when later, NULL if either is NULL."""
    return (_col(delivered) <= _col(estimated)).cast("smallint")


def is_canceled(status) -> Column:
    """1 only for the exact status text ``canceled``; anything else, NULL included, is 0."""
    return F.when(_col(status) == F.lit("canceled"), F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def item_gmv(price, freight) -> Column:
    """Price plus freight; NULL when either is NULL."""
    return (_col(price) + _col(freight)).cast(MONEY)


def safe_percent(numerator, denominator) -> Column:
    """100 * n / d as a double, 0.0 when the denominator is 0 or NULL."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))
