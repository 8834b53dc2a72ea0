"""SMOTE: neighbour search equals brute force; counts and the segment law hold."""

import math
import random

import pytest
from pyspark.sql import functions as F

from payrisk.operators.resampling import nearest_positives, smote


@pytest.mark.parametrize(("width", "leaf_size"), [(2, 4096), (2, 4), (19, 4096), (19, 12)])
def test_neighbours_equal_brute_force(spark, width, leaf_size):
    rnd = random.Random(3)
    # made-up points in clusters, with repeated vectors, many equal values and a far outlier
    pts = [tuple(round(rnd.gauss(3 * (i % 4), 1), 1 if c % 2 else 6) for c in range(width)) for i in range(90)]
    pts += [pts[0], pts[0], pts[5], (0.0,) * width, (90.0,) * width]
    vec = {}
    for i, p in enumerate(pts):
        vec.setdefault(p, []).append(i)
    cols = [f"x{c}" for c in range(width)]
    rows = [(min(ids), len(ids), *p) for p, ids in vec.items()]
    df = spark.createDataFrame([*rows, (500, 1, None, *[0.0] * (width - 1))], "vid long, m long, " + ", ".join(f"{c} double" for c in cols))
    k = 5
    found = {}
    for r in nearest_positives(df, cols, k, leaf_size).collect():
        found.setdefault(r["vid"], []).append((r["rank"], r["nid"]))
    coords = {r[0]: r[2:] for r in rows}
    assert set(found) == set(coords)
    for vid, x in coords.items():
        # brute force over points (a vector stands for m points; itself for m - 1)
        want = sorted(math.dist(x, coords[n]) for n, m, *_ in rows for _ in range(m - (n == vid)))[:k]
        assert [rank for rank, _ in sorted(found[vid])] == list(range(k))
        assert [math.dist(x, coords[n]) for _, n in sorted(found[vid])] == pytest.approx(want)


def test_smote_counts_and_segments(spark):
    rnd = random.Random(5)
    # made-up standardized training rows: 6 positives, 30 negatives
    rows = [(i, 1 if i < 6 else 0, rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(36)]
    df = spark.createDataFrame(rows, "payment_id long, label int, a double, b double")
    out = smote(df, ["a", "b"], ratio=1.0, k_max=5, seed=42)
    syn = out.where(F.col("synthetic"))
    assert syn.count() == 30 - 6
    assert out.where(~F.col("synthetic")).count() == 36
    pos = [(r["a"], r["b"]) for r in df.where("label = 1").collect()]
    for r in syn.collect():
        p = (r["a"], r["b"])
        on_segment = any(
            abs(math.dist(x, p) + math.dist(p, y) - math.dist(x, y)) < 1e-9 for x in pos for y in pos if x != y
        )
        assert on_segment


def test_smote_skips_under_two_positives(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (2, 0, 1.0), (3, 0, 2.0)], "payment_id long, label int, a double")
    assert smote(df, ["a"]).count() == 3
