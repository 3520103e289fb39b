"""Hard negatives and residue products against plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import residues
from martlet.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<double>, label string, row string, size int"


@pytest.mark.parametrize("size, most", [(0, 1), (1, 10), (64, 300), (65, 2**20), (200, 50_000)])
def test_products_are_exact(size, most):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-most, most + 1, (30, size)), rng.integers(-most, most + 1, (40, size))
    assert (residues.inner_products(a, b) == a @ b.T).all()
    assert (residues.inner_products(np.full((1, size), most), np.full((1, size), -most)) == -size * most**2).all()


def test_too_large_scores_stop_the_job():
    with pytest.raises(ValueError, match="too large"):
        residues.inner_products(np.full((1, 9), 1 << 40), np.full((1, 9), 1 << 40))


def plain(rows, positives, negatives, low, high):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for me, (anchor, v, label) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other, n) for n, (i, w, other) in enumerate(usable)
                        if n != me and len(w) == len(v))
        for p, positive, _, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            found += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 4096])
def test_negatives_equal_plain_search(spark, block):
    rng = random.Random(block)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], rng.choice("aaab")) for i in range(120)]
    rows += [(200, None, "a"), (210, [1.0, None, 1.0, 1.0], "a"), (220, [float("nan")] * 4, "b"), (230, [1.0] * 4, None),
             (240, [1.0, 1.0], "a"), (241, [1.0, 1.0], "a"), (242, [0.5, 0.5], "b"), (250, [float("inf")] * 4, "a"),
             (260, [], "a"), (10, [1.0] * 4, "a"), (11, [1.0] * 4, "a"), (11, [1.0] * 4, "a")]
    df = spark.createDataFrame([(*r, "mine", 1) for r in rows], ROWS)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 4, (20, 95), block=block)
    assert sorted(map(tuple, got.collect())) == plain(rows, 3, 4, 20, 95)


def test_no_rows_no_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], "a", "", 1)], ROWS)
    assert hard_negatives(df, F.col("vec_id") > 5).count() == 0
    assert hard_negatives(df.where("vec_id > 5"), F.col("vec_id") > 0).count() == 0
