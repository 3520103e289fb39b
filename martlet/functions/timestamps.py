"""Reading export time text (``yyyy-MM-dd HH:mm:ss``, no zone) as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
# Exact shape of export time text: four-digit year, two-digit fields, 24-hour clock.
# \z is the very end; $ would also match before a final line break.
_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_timestamp(c) -> Column:
    """Text to ``timestamp_ntz``; anything that is not a real date and time in the
    export layout (empty text, February 30, month 00, other layouts) is NULL."""
    c = _col(c)
    return F.when(c.rlike(_SHAPE), c.try_cast("timestamp_ntz"))


def is_well_formed(c) -> Column:
    """True for text that parses, NULL for NULL, False for malformed text."""
    c = _col(c)
    return F.when(c.isNotNull(), try_parse_timestamp(c).isNotNull())


def parse_timestamp(c, name: str | None = None) -> Column:
    """Strict parse: NULL stays NULL and malformed text fails the job."""
    c = _col(c)
    label = name or "time"
    parsed = try_parse_timestamp(c)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {label}: "), c))
                  ).otherwise(parsed).cast("timestamp_ntz")
