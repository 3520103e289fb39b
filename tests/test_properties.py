"""Property tests of the day measures and flags against plain Python."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.functions import is_canceled, on_time_flag, whole_days

times = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1))
pairs = st.lists(st.tuples(st.one_of(st.none(), times), st.one_of(st.none(), times)),
                 min_size=1, max_size=40)


def _expected(a, b, rounding):
    if a is None or b is None:
        return None
    seconds = (b - a).total_seconds()
    days = seconds / 86400
    return math.trunc(days) if rounding == "trunc" else math.floor(days)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_whole_days_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(whole_days("a", "b", "trunc").alias("t"), whole_days("a", "b", "floor")
                    .alias("f"), on_time_flag("b", "a").alias("on_time")).collect()
    for (a, b), r in zip(rows, got):
        assert r["t"] == _expected(a, b, "trunc")
        assert r["f"] == _expected(a, b, "floor")
        assert r["on_time"] == (None if a is None or b is None else int(b <= a))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(
    ["canceled", "Canceled", "canceled ", " canceled", "delivered", "unavailable", ""])),
    min_size=1, max_size=20))
def test_cancel_flag_is_exact(spark, statuses):
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    got = [r[0] for r in df.select(is_canceled(F.col("s"))).collect()]
    assert got == [1 if s == "canceled" else 0 for s in statuses]
