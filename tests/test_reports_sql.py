"""Every report job against its expected-result SQL on DuckDB, on a sample and on
the copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from martlet.plans import reports
from martlet.plans.report_sql import REPORT_SQL
from tests.compare import assert_same_rows, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    root = os.path.join(data_root, request.param)
    return root, duck_for(root)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, sample, name):
    root, con = sample
    got = getattr(reports, name)(spark, root).collect()
    want = con.execute(REPORT_SQL[name]).fetchall()
    assert_same_rows(got, want, name)
