"""Column expressions: time parsing, delivery measures, flags and calendar parts.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from martlet.functions.calendar import (calendar_columns, date_spine, iso_week_parts,
                                        month_start)
from martlet.functions.measures import (delivered_days, estimated_gap_days, is_canceled,
                                        item_gmv, on_time_flag, safe_percent, whole_days)
from martlet.functions.timestamps import (TIME_LAYOUT, is_well_formed, parse_timestamp,
                                          try_parse_timestamp)

__all__ = [
    "TIME_LAYOUT", "calendar_columns", "date_spine", "delivered_days", "estimated_gap_days",
    "is_canceled", "is_well_formed", "iso_week_parts", "item_gmv", "month_start",
    "on_time_flag", "parse_timestamp", "safe_percent", "try_parse_timestamp", "whole_days",
]
