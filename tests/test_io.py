"""Round trips of the CSV export, header-bound CSV reads and staging modes."""

import os

import pytest
from martlet.schemas import RAW_SCHEMAS
from martlet.sources.raw import csv_scan
from tests import edge_data


@pytest.fixture
def edge_root(spark, scratch):
    return edge_data.write_raw(spark, os.path.join(scratch, "raw"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_scan_binds_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "lookup")
    os.makedirs(folder)
    # Made-up lookup rows, written as delivered: byte-order mark, CRLF, no final newline.
    text = "product_category_name_english,product_category_name\r\nbed_bath,cama_banho\r\n,vazio"
    with open(os.path.join(folder, "lookup.csv"), "wb") as fh:
        fh.write(b"\xef\xbb\xbf" + text.encode("utf-8"))
    rows = sorted(csv_scan(spark, folder, RAW_SCHEMAS["raw_category_translation"]).collect(),
                  key=lambda r: r[0])
    assert [tuple(r) for r in rows] == [("cama_banho", "bed_bath"), ("vazio", None)]
