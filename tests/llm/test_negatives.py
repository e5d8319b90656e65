"""Hard negatives against a brute-force version."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderscope.llm import negatives
from orderscope.llm.heaps import Heaps
from orderscope.llm.negatives import LEAF, TILE, hard_negatives, mine_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for shape, most in (((3, 5, 2), 9), ((LEAF + 1, 2 * LEAF + 3, LEAF + 6), 2 ** 9), ((70, 129, 67), 2 ** 28)):
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert (strassen(a, b) == a @ b).all()


def test_whole_numbers_in_doubles_have_exact_products():
    rng = np.random.default_rng(2)
    for most in (2 ** 9, 2 ** 19, 2 ** 24):  # the last one needs 64-bit integers
        a, b = rng.integers(-most, most, (70, 130)), rng.integers(-most, most, (TILE + 40, 130))
        scores = [s for _, s in negatives.score_tiles(a, b)]
        assert all(s.dtype == np.int64 for s in scores) and (np.hstack(scores) == a @ b.T).all()


def test_positives_are_sought_among_rows_of_the_same_label_only(monkeypatch):
    compared = []
    monkeypatch.setattr(negatives, "strassen", lambda a, b: compared.append(a.shape[0] * b.shape[1]) or strassen(a, b))
    rng = np.random.default_rng(3)
    rows = pa.table({"vec_id": range(400), "label": [i % 8 for i in range(400)], "embedding": rng.uniform(-1, 1, (400, 5)).tolist()})
    found = negatives.nearest_positives(rows.slice(0, 80), rows, 2)
    assert found.num_rows == 160 and sum(compared) == 80 * 50


@pytest.mark.parametrize("order", ["any", "rising", "equal"])
def test_heaps_keep_the_best_of_all_tiles(order):
    scores = np.random.default_rng(4).integers(-50, 50, (6, 300))
    scores = {"any": scores, "rising": np.sort(scores, axis=1), "equal": scores * 0}[order]
    allowed, ids, heaps = scores % 3 != 1, np.arange(300)[::-1], Heaps(4)
    allowed[2], allowed[3, 2:] = False, False
    for i in range(0, 300, 70):
        heaps.add(scores[:, i:i + 70], allowed[:, i:i + 70], ids[i:i + 70])
    want = [(r, -s, i) for r in range(6) for s, i in sorted((-scores[r, c], ids[c]) for c in np.flatnonzero(allowed[r]))[:4]]
    assert list(zip(heaps.row, heaps.scores, heaps.ids)) == want


def brute_force(rows, every, k=5, m=3):
    whole = {}
    for i, label, v in rows:
        if None in (i, label, v) or any(x is None or not math.isfinite(x) for x in v):
            continue
        whole.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, i in [(-s, i) for s, i, other in scored if other == label][:k]:
            near = [(-s, j) for s, j, other in scored if other != label and 50 * p <= -100 * s <= 95 * p][:m]
            out |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("blocks", [(4096, 8192), (3, 20)], ids=["one cell", "many cells"])
def test_equals_brute_force(spark, blocks):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.uniform(-0.2, 1) for _ in range(6)]) for i in range(150)]
    rows += [(i, i % 2, [0.5, 0.5, 0.5]) for i in range(150, 190)]  # ties and shorter vectors
    rows += [(200, None, [1.0]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")]), (204, 1, [float("inf")]),
             (None, 1, [1.0]), (205, 1, []), rows[0], rows[10], rows[151]]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = mine_negatives(df, F.col("vec_id") % 5 == 0, anchor_block=blocks[0], row_block=blocks[1]).collect()
    want = brute_force(rows, 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def test_without_rows(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    assert mine_negatives(spark.createDataFrame([(5, 1, [1.0], "x")], SCHEMA), F.lit(True)).count() == 0


def test_every_negative_lies_in_its_window(spark, odd):
    found = hard_negatives(spark, odd)
    assert found.count() > 0
    outside = (50 * F.col("positive_score") > 100 * F.col("negative_score")) | (100 * F.col("negative_score") > 95 * F.col("positive_score"))
    assert found.where(outside | (F.col("anchor_id") % 50 != 0)).count() == 0
