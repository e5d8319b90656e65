"""Segmentation: standardisation, k-means laws, planted clusters, profiles, names, samples."""

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from orderscope.operators import segments
from orderscope.plans import queries


def _check_nearest_mean_law(rows, zcols=segments.Z_COLUMNS):
    pts = np.array([[r[c] for c in zcols] for r in rows])
    lab = np.array([r["segment"] for r in rows])
    means = {s: pts[lab == s].mean(axis=0) for s in set(lab)}
    for p, s in zip(pts, lab):
        own = ((p - means[s]) ** 2).sum()
        for other, m in means.items():
            assert own <= ((p - m) ** 2).sum() * (1 + 1e-9) + 1e-12


def test_standardize_example(spark):
    df = spark.createDataFrame([("a", 1, 1, 5), ("b", 2, 1, 5), ("c", 3, 1, 5), ("d", None, 1, 5)],
                               "customer_id string, recency int, frequency long, monetary int")
    got = {r.customer_id: (r.recency_z, r.frequency_z) for r in segments.standardize(df).collect()}
    assert set(got) == {"a", "b", "c"}
    assert math.isclose(got["a"][0], -1.224744871391589) and got["b"][0] == 0 and got["c"][1] == 0.0


def test_planted_clusters_recovered(spark):
    rng = np.random.default_rng(3)
    centres = [(-6, -6, -6), (6, 6, 6), (-6, 6, 0), (6, -6, 0)]
    rows = []
    for g, c in enumerate(centres):
        for i in range(60):
            p = np.array(c) + rng.normal(0, 0.3, 3)
            rows.append((f"{g}-{i}", g, *map(float, p)))
    df = spark.createDataFrame(rows, "customer_id string, truth int, recency_z double, frequency_z double, "
                                     "monetary_z double")
    out = segments.segment(df, k=4).collect()
    pairs = {(r.truth, r.segment) for r in out}
    assert len(pairs) == 4 and len({p[1] for p in pairs}) == 4
    _check_nearest_mean_law(out)


def test_segments_on_tables_follow_laws(spark, sf001):
    rows = queries._segmented(spark, sf001).collect()
    assert len({r.segment for r in rows}) == 4
    _check_nearest_mean_law(rows)


def test_elbow_decreases(spark, sf001):
    feats = queries.standardized_rfm(spark, sf001)
    got = [r.inertia for r in segments.kmeans_elbow(feats, ks=range(2, 6), n_init=3).orderBy("k").collect()]
    assert all(a >= b for a, b in zip(got, got[1:]))


def test_profile_names_actions_sample(spark, sf001):
    seg = queries._segmented(spark, sf001).persist()
    prof = segments.segment_profile(seg).collect()
    assert sum(r.buyers for r in prof) == seg.count()
    assert abs(sum(r.revenue_pct for r in prof) - 100) < 0.5
    named = segments.segment_names(seg).join(seg.select("customer_id", "monetary"), "customer_id")
    means = {r.segment_name: r.m for r in named.groupBy("segment_name").agg(
        F.avg(F.col("monetary").cast("double")).alias("m")).collect()}
    ordered = [means[n] for n in segments.SEGMENT_NAMES if n in means]
    assert ordered == sorted(ordered, reverse=True)
    acts = {r.segment_name: r.action for r in segments.segment_actions(segments.segment_names(seg)).collect()}
    assert all(acts[n] == segments.SEGMENT_ACTIONS[n] for n in acts)
    sizes = {r.segment: r.n for r in seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    s1 = segments.sample_per_segment(seg, n=50, seed=9)
    s2 = segments.sample_per_segment(seg.repartition(5), n=50, seed=9)
    got = {r.segment: r.n for r in s1.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {s: min(50, n) for s, n in sizes.items()}
    assert sorted(s1.collect()) == sorted(s2.collect())
    seg.unpersist()


def _numpy_lloyd(x, c, tol=1e-4, max_iter=300):
    """Plain Lloyd's iteration with the same stopping rule, for comparison."""
    threshold = tol * float(x.var(axis=0).mean())
    sse = None
    for _ in range(max_iter):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        j = d.argmin(axis=1)
        sse = float(d[np.arange(len(x)), j].sum())
        new = np.array([x[j == cl].mean(axis=0) if (j == cl).any() else c[cl] for cl in range(len(c))])
        shift = float(((new - c) ** 2).sum())
        c = new
        if shift <= threshold:
            break
    return c, sse


def test_lloyd_matches_numpy_for_several_runs_at_once(spark):
    # Made-up points in three loose groups; two runs of different k advance in the same passes.
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(m, 1.0, size=(120, 3)) for m in (-3.0, 0.0, 4.0)])
    df = spark.createDataFrame([(f"b{i}", *map(float, p)) for i, p in enumerate(x)],
                               "customer_id string, " + ", ".join(f"{c} double" for c in segments.Z_COLUMNS))
    inits = [x[[0, 200]].copy(), x[[5, 150, 300, 359]].copy()]
    got = segments.lloyd(df, inits)
    for (centres, sse), init in zip(got, inits):
        want_c, want_sse = _numpy_lloyd(x, init.copy())
        assert np.allclose(centres, want_c, rtol=0, atol=1e-9)
        assert math.isclose(sse, want_sse, rel_tol=1e-9)


def _points(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, recency_z double, frequency_z double, monetary_z double")


def test_small_far_group_gets_its_own_segment(spark):
    # Made-up points: one loose crowd and three points far away, one row in ten thousand.
    rng = np.random.default_rng(5)
    rows = [(f"b{i}", *map(float, p)) for i, p in enumerate(rng.normal(0, 1, size=(30_000, 3)))]
    rows += [(f"far{i}", 900.0 + i, 900.0, 900.0) for i in range(3)]
    got = segments.segment(_points(spark, rows), k=2, n_init=2).collect()
    assert {r.customer_id for r in got if r.segment == 0} == {"far0", "far1", "far2"}


def test_no_segment_stays_empty(spark):
    places = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 5.0, 0.0), (0.0, 0.0, 9.0)]
    df = _points(spark, [(f"b{i}", *places[min(i, 3)]) for i in range(40)])
    assert len({r.segment for r in segments.segment(df, k=4, n_init=1).collect()}) == 4
    # Two centres in one place: one of them has no points and moves to the farthest point.
    stuck = np.array([[0.0, 0.0, 0.0]] * 2 + [[0.0, 5.0, 0.0], [0.0, 0.0, 9.0]])
    (centres, sse), = segments.lloyd(df, [stuck])
    assert sse == 0 and {tuple(c) for c in centres} == set(places)
    label, _ = segments._settle(df, stuck.tolist(), segments.Z_COLUMNS)
    assert df.select(label).distinct().count() == 4


def test_fewer_points_than_segments(spark):
    assert segments.segment(_points(spark, []), k=3).collect() == []
    same = segments.segment(_points(spark, [("a", 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0)]), k=3).collect()
    assert len({r.segment for r in same}) == 1


def test_few_distances_are_in_memory_at_once():
    rng = np.random.default_rng(8)
    x, centers = rng.normal(size=(10_000, 3)), rng.normal(size=(500, 3))
    tracemalloc.start()
    nearest, distance = segments._nearest_centers(x, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 << 20
    d = segments._squared_distances(x, centers)
    assert (nearest == d.argmin(axis=1)).all() and (distance == d.min(axis=1)).all()
