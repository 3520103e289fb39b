"""Calendar attributes of a date and the gap-free day spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def iso_week_parts(d) -> tuple[Column, Column, Column]:
    """ISO week-numbering year, ISO week and the Monday that starts the week."""
    d = _col(d)
    monday = F.date_sub(d, F.weekday(d))
    # The ISO year is the calendar year of the week's Thursday.
    iso_year = F.year(F.date_add(monday, 3))
    return iso_year, F.weekofyear(d), monday


def calendar_columns(d) -> list[Column]:
    """The eleven calendar attributes of a date, in mart order."""
    d = _col(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).cast("smallint").alias("is_weekend"),
        (d == F.trunc(d, "month")).cast("smallint").alias("is_month_start"),
        (d == F.last_day(d)).cast("smallint").alias("is_month_end"),
    ]


def date_spine(bounds: DataFrame, lo: str, hi: str, name: str = "date_id",
               step: str = "day") -> DataFrame:
    """Every day (or month start) between two bound columns of a one-row frame,
    both ends included.  NULL bounds give no rows."""
    if step == "day":
        seq = F.sequence(F.col(lo), F.col(hi))
    elif step == "month":
        seq = F.sequence(F.trunc(F.col(lo), "month"), F.trunc(F.col(hi), "month"),
                         F.expr("interval 1 month"))
    else:
        raise ValueError(step)
    return (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(seq).alias(name)))
