"""Buyer segmentation: standardised RFM features, k-means, profiles and names.

Clustering is Lloyd's k-means run as Spark aggregations over the cached
feature table. Several seeded starts (k-means|| over all rows) advance
together, one pass over the data per iteration, and the start with the lowest
within-cluster sum of squares wins. Its centres are refined until every buyer
is nearest to the mean of its own segment. Only centres and per-cluster sums
travel to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.core import exact_ratio, round_half_even

RFM_COLUMNS = ("recency", "frequency", "monetary")
Z_COLUMNS = tuple(f"{c}_z" for c in RFM_COLUMNS)

# Segment names by rank of mean spend, highest first.
SEGMENT_NAMES = ("core_high_value", "growth_potential", "churn_warning", "low_value_one_time")

# Planned action for each named segment.
SEGMENT_ACTIONS = {
    "core_high_value": "vip_service",
    "growth_potential": "coupons_and_bundles",
    "churn_warning": "win_back",
    "low_value_one_time": "low_priority",
}


def standardize(rfm: DataFrame, cols: tuple[str, ...] = RFM_COLUMNS) -> DataFrame:
    """Z-scores with the population standard deviation; rows with a NULL are dropped first.

    A column with zero deviation gives 0. All means and deviations come from
    one aggregate job over the kept rows; its single row is then applied as
    literals, so the feature table does not recompute them per use.
    """
    kept = rfm.dropna(subset=list(cols))
    stats = kept.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    zs = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd <= 0:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
        zs.append(z.alias(f"{c}_z"))
    return kept.select(*kept.columns, *zs)


# Points drawn per seeding pass, and the number of passes. Every row takes part in every pass.
CANDIDATES_PER_PASS = 100
SEEDING_PASSES = 5


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((x[:, i, None] - centers[None, :, i]) ** 2 for i in range(x.shape[1]))


def _nearest_centers(x: np.ndarray, centers: np.ndarray, most: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point and the squared distance, with at most ``most`` distances in memory at once."""
    nearest, distance, step = np.zeros(len(x), np.int64), np.zeros(len(x)), max(1, most // len(centers))
    for i in range(0, len(x), step):
        d = _squared_distances(x[i:i + step], centers)
        nearest[i:i + step] = d.argmin(axis=1)
        distance[i:i + step] = d.min(axis=1)
    return nearest, distance


def _coordinates(batch: pa.RecordBatch, cols: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols])


def _farthest_draws(centers: np.ndarray, zcols: tuple[str, ...], n: int, salt: int):
    """mapInArrow function: each task's ``n`` first draws, with chances in proportion to squared distance.

    A point draws an exponential waiting time whose rate is its squared
    distance to the nearest centre; the shortest times are a sample without
    replacement. The randomness comes from the point's hash, so the draw does
    not depend on how the points are partitioned.
    """
    cols = list(zcols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 1 + len(cols)))
        for batch in batches:
            x = _coordinates(batch, cols)
            if len(x) == 0:
                continue
            d2 = _nearest_centers(x, centers)[1]
            h = batch.column("_hash").to_numpy().view(np.uint64) ^ np.uint64(salt)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
            u = ((h >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53
            far = d2 > 0
            drawn = np.column_stack([-np.log(u[far]) / d2[far], x[far]])
            kept = np.concatenate([kept, drawn])
            kept = kept[np.argsort(kept[:, 0], kind="stable")[:n]]
        yield pa.record_batch([pa.array(c) for c in kept.T], names=["wait", *cols])

    return run, "wait double, " + ", ".join(f"{c} double" for c in zcols)


def _summary(points: DataFrame, zcols: tuple[str, ...], id_col: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A few hundred weighted points that stand for all points, for seeding (k-means||).

    Starting from one point, each pass draws more from all rows with chances
    in proportion to the squared distance from those drawn so far, so a small
    far-off group is found however rare it is. A last pass gives each drawn
    point the mean and the number of the rows nearest to it.
    """
    hashed = points.select(F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash"),
                           *[F.col(c).cast("double").alias(c) for c in zcols])
    first = hashed.agg(F.min_by(F.struct(*zcols), "_hash").alias("p")).first()["p"]
    if first is None:
        return np.zeros((0, len(zcols))), np.zeros(0)
    drawn = np.array([list(first)], dtype=float)
    for step in range(SEEDING_PASSES):
        fn, schema = _farthest_draws(drawn, zcols, CANDIDATES_PER_PASS, (step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
        more = hashed.mapInArrow(fn, schema).orderBy("wait", *zcols).limit(CANDIDATES_PER_PASS).collect()
        if not more:
            break
        drawn = np.concatenate([drawn, [[r[c] for c in zcols] for r in more]])
    fn, schema = _partial_sums([drawn], zcols)
    cells = (hashed.mapInArrow(fn, schema).groupBy("cluster")
             .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in zcols]).orderBy("cluster").collect())
    weights = np.array([r["n"] for r in cells], dtype=float)
    return np.array([[r[c] for c in zcols] for r in cells]) / weights[:, None], weights


def _kmeanspp(x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on weighted points."""
    centers = [x[rng.choice(len(x), p=weights / weights.sum())]]
    for _ in range(1, k):
        mass = weights * _squared_distances(x, np.array(centers)).min(axis=1)
        centers.append(x[rng.choice(len(x), p=mass / mass.sum())] if mass.sum() > 0 else x[rng.integers(len(x))])
    return np.array(centers, dtype=float)


def _weighted_lloyd(x: np.ndarray, weights: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Lloyd's iteration on the weighted summary until no point changes its centre."""
    c, before = centers.copy(), None
    while True:
        j = _squared_distances(x, c).argmin(axis=1)
        if before is not None and (j == before).all():
            return c
        n = np.bincount(j, weights=weights, minlength=len(c))
        sums = np.stack([np.bincount(j, weights=weights * x[:, d], minlength=len(c)) for d in range(x.shape[1])], axis=1)
        c = np.where(n[:, None] > 0, sums / np.where(n > 0, n, 1)[:, None], c)
        before = j


def _partial_sums(centers_by_run: list[np.ndarray], zcols: tuple[str, ...]):
    """mapInArrow function: nearest centre of every run for each point, summed per task.

    Each task returns one small frame of (slot, cluster, n, sse, coordinate
    sums, and the distance and place of the run's farthest point on the row
    of its cluster); ties go to the lowest centre index.
    """
    runs = [np.asarray(c, dtype=float) for c in centers_by_run]
    cols = list(zcols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[int, int], np.ndarray] = {}
        farthest: dict[tuple[int, int], tuple[float, list[float]]] = {}
        for batch in batches:
            x = _coordinates(batch, cols)
            if len(x) == 0:
                continue
            for slot, c in enumerate(runs):
                j, dmin = _nearest_centers(x, c)
                k = len(c)
                i = int(dmin.argmax())
                if dmin[i] > farthest.get((slot, int(j[i])), (-1.0,))[0]:
                    farthest[slot, int(j[i])] = float(dmin[i]), x[i].tolist()
                n = np.bincount(j, minlength=k)
                sse = np.bincount(j, weights=dmin, minlength=k)
                sums = [np.bincount(j, weights=x[:, i], minlength=k) for i in range(x.shape[1])]
                for cl in np.nonzero(n)[0]:
                    vec = np.array([n[cl], sse[cl], *[sm[cl] for sm in sums]], dtype=float)
                    key = (slot, int(cl))
                    acc[key] = acc[key] + vec if key in acc else vec
        rows = [(slot, cl, int(v[0]), float(v[1]), *map(float, v[2:]), *farthest.get((slot, cl), (0.0, None)))
                for (slot, cl), v in acc.items()]
        kinds = (pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * (len(cols) + 2), pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                              names=["slot", "cluster", "n", "sse", *cols, "far", "far_point"])

    schema = ("slot int, cluster int, n long, sse double, " + ", ".join(f"{c} double" for c in cols)
              + ", far double, far_point array<double>")
    return run, schema


def lloyd(points: DataFrame, inits: list[np.ndarray], zcols: tuple[str, ...] = Z_COLUMNS,
          max_iter: int = 300, tol: float = 1e-4) -> list[tuple[np.ndarray, float]]:
    """Run several k-means (Lloyd) problems over the same points at once.

    Each iteration is one pass: every task assigns its points in every active
    run with NumPy (Arrow batches) and emits per-cluster sums, which Spark
    combines by (run, cluster). Only the centres come back to the driver.
    A run stops when the summed squared movement of its centres is at most
    ``tol`` times the mean variance of the features (the usual k-means rule),
    or after ``max_iter`` passes. A centre without points moves to the point
    farthest from its own centre.
    Returns the final centres and within-cluster sum of squares of each run.
    """
    centers = [c.copy() for c in inits]
    inertia = [float("inf")] * len(inits)
    active = list(range(len(inits)))
    pts = points.select(*[F.col(c).cast("double").alias(c) for c in zcols])
    variances = pts.agg(*[F.var_pop(c).alias(c) for c in zcols]).first()
    threshold = tol * float(np.mean([variances[c] or 0.0 for c in zcols])) if variances else 0.0
    for _ in range(max_iter):
        if not active:
            break
        fn, schema = _partial_sums([centers[r] for r in active], zcols)
        sums = (pts.mapInArrow(fn, schema).groupBy("slot", "cluster")
                .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(c).alias(c) for c in zcols],
                     F.max("far").alias("far"), F.max_by("far_point", "far").alias("far_point"))
                .collect())
        sse = {slot: 0.0 for slot in range(len(active))}
        moved = {slot: 0.0 for slot in range(len(active))}
        new = {slot: centers[r].copy() for slot, r in enumerate(active)}
        for row in sums:
            slot, j = row["slot"], row["cluster"]
            sse[slot] += row["sse"]
            mean = np.array([row[c] / row["n"] for c in zcols])
            moved[slot] += float(((mean - new[slot][j]) ** 2).sum())
            new[slot][j] = mean
        for slot, r in enumerate(active):
            own = [row for row in sums if row["slot"] == slot]
            unused = sorted(set(range(len(centers[r]))) - {row["cluster"] for row in own})
            far = max(own, key=lambda row: row["far"], default=None)
            if unused and far is not None and far["far"] > 0:
                new[slot][unused[0]] = far["far_point"]
                moved[slot] = float("inf")
        still = []
        for slot, r in enumerate(active):
            inertia[r] = sse[slot]
            centers[r] = new[slot]
            if moved[slot] > threshold:
                still.append(r)
        active = still
    return [(centers[r], inertia[r]) for r in range(len(inits))]


def _starts(points: DataFrame, ks: list[int], n_init: int, seed: int, id_col: str,
            zcols: tuple[str, ...]) -> list[tuple[int, np.ndarray]]:
    """``n_init`` seeded sets of centres for each k, fitted to a summary of all points."""
    x, weights = _summary(points, zcols, id_col, seed)
    if len(x) == 0:
        return []
    starts = []
    for k in ks:
        for i in range(n_init):
            rng = np.random.default_rng(seed * 1_000_003 + k * 1_009 + i)
            starts.append((k, _weighted_lloyd(x, weights, _kmeanspp(x, weights, k, rng))))
    return starts


def kmeans_elbow(features: DataFrame, ks=range(2, 11), n_init: int = 10, seed: int = 42, max_iter: int = 300,
                 zcols: tuple[str, ...] = Z_COLUMNS, id_col: str = "customer_id") -> DataFrame:
    """Within-cluster sum of squares for each k, best of ``n_init`` seeded starts.

    All ``len(ks) * n_init`` runs advance together, one pass over the cached
    features per iteration.
    """
    spark: SparkSession = features.sparkSession
    points = features.select(id_col, *zcols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = _starts(points, list(ks), n_init, seed, id_col, zcols)
        results = lloyd(points, [c for _, c in starts], zcols, max_iter)
    finally:
        points.unpersist()
    best: dict[int, float] = {}
    for (k, _), (_, sse) in zip(starts, results):
        best[k] = min(best.get(k, float("inf")), sse)
    return spark.createDataFrame([(int(k), float(v)) for k, v in sorted(best.items())], "k int, inertia double")


def _distances(centers: list[list[float]], zcols: tuple[str, ...]) -> Column:
    return F.array(*[sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, center)) for center in centers])


def _nearest(centers: list[list[float]], zcols: tuple[str, ...]) -> Column:
    distances = _distances(centers, zcols)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _settle(points: DataFrame, centers: list[list[float]], zcols: tuple[str, ...]) -> tuple[Column, list[list[float]]]:
    """Repeat Lloyd's step until every point is nearest to the mean of its own label.

    Returns the label column and the means. One pass both checks the means of
    the labels so far and computes the next ones. Distances within a relative
    1e-9 count as equal, so rounding cannot keep the steps going. A label
    without points moves to the point farthest from its mean.
    """
    label, means = None, centers
    while True:
        nearest, distances = _nearest(means, zcols), _distances(means, zcols)
        best = F.array_min(distances)
        nearer = F.lit(True) if label is None else F.element_at(distances, label + 1) > best * (1 + 1e-9)
        rows = points.groupBy(nearest.alias("_s")).agg(
            F.count_if(nearer).alias("_moved"), F.max(best).alias("_far"),
            F.max_by(F.array(*zcols), best).alias("_far_point"), *[F.avg(c).alias(c) for c in zcols]).collect()
        found = {r["_s"]: [r[c] for c in zcols] for r in rows}
        unused = [j for j in range(len(means)) if j not in found]
        far = max(rows, key=lambda r: r["_far"])
        refill = bool(unused) and far["_far"] > 0
        if label is not None and not refill and sum(r["_moved"] for r in rows) == 0:
            return label, means
        label, means = nearest, [found.get(j, means[j]) for j in range(len(means))]
        if refill:
            label, means[unused[0]] = None, list(far["_far_point"])


def segment(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10, max_iter: int = 300,
            zcols: tuple[str, ...] = Z_COLUMNS, id_col: str = "customer_id") -> DataFrame:
    """Add ``segment`` (0..k-1): k-means on the z columns, best of ``n_init`` seeded starts.

    The winning centres are refined until each point is nearest to the mean
    of its own segment. Segments are numbered by descending mean of the last
    z column (spend): segment 0 spends most. With at least k distinct points
    no segment is empty.
    """
    base = features.select(id_col, *zcols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = _starts(base, [k], n_init, seed, id_col, zcols)
        if not starts:
            return features.withColumn("segment", F.lit(None).cast("int"))
        results = lloyd(base, [c for _, c in starts], zcols, max_iter)
        best_centers = min(results, key=lambda cs: cs[1])[0]
        label, means = _settle(base, [list(map(float, c)) for c in best_centers], zcols)
    finally:
        base.unpersist()
    order = sorted(range(k), key=lambda j: (-means[j][-1], j))
    rank = F.array(*[F.lit(order.index(j)) for j in range(k)])
    return features.withColumn("segment", F.element_at(rank, label + 1).cast("int"))


def segment_profile(seg: DataFrame) -> DataFrame:
    """Size, mean recency, frequency and spend, revenue and shares per segment (half-even, 1 decimal)."""
    g = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("recency").alias("r_sum"), F.count("recency").alias("r_n"),
        F.sum("frequency").alias("f_sum"), F.count("frequency").alias("f_n"),
        F.sum("monetary").alias("revenue"), F.count("monetary").alias("m_n"))
    everyone = Window.partitionBy()
    return g.select(
        "segment", "buyers",
        round_half_even(exact_ratio("r_sum", "r_n"), 1).alias("avg_recency"),
        round_half_even(exact_ratio("f_sum", "f_n"), 1).alias("avg_frequency"),
        round_half_even(exact_ratio("revenue", "m_n"), 1).alias("avg_monetary"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        round_half_even(exact_ratio("revenue", F.sum("revenue").over(everyone), 100), 1).alias("revenue_pct"),
        round_half_even(exact_ratio("buyers", F.sum("buyers").over(everyone), 100), 1).alias("buyer_pct"),
    ).orderBy("segment")


def segment_names(seg: DataFrame, labels: tuple[str, ...] = SEGMENT_NAMES) -> DataFrame:
    """Name segments by rank of mean spend, highest first (ties by segment number)."""
    ranks = seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("m")).select(
        "segment", F.row_number().over(Window.orderBy(F.desc("m"), F.asc("segment"))).alias("rank"))
    names = ranks.select("segment", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("rank"))
                         .alias("segment_name"))
    # One row per segment: bounded by k.
    return seg.join(F.broadcast(names), "segment").select("customer_id", "segment", "segment_name")


def segment_actions(named: DataFrame, actions: dict[str, str] = SEGMENT_ACTIONS) -> DataFrame:
    """Audience size, share (half-even, 1 decimal) and planned action per named segment."""
    lookup = F.create_map(*[F.lit(x) for kv in actions.items() for x in kv])
    g = named.groupBy("segment_name").agg(F.count(F.lit(1)).alias("buyers"))
    return g.select("segment_name", "buyers",
                    round_half_even(exact_ratio("buyers", F.sum("buyers").over(Window.partitionBy()), 100), 1)
                    .alias("pct"),
                    F.element_at(lookup, F.col("segment_name")).alias("action"))


def sample_per_segment(seg: DataFrame, n: int = 400, seed: int = 42) -> DataFrame:
    """Up to ``n`` buyers per segment, chosen by a seeded hash of the buyer id.

    The choice depends only on the seed and the ids, not on partitioning. The
    ``row_number() <= n`` filter lets Spark keep at most ``n`` rows per
    segment in each task before the shuffle, so a large segment never lands
    whole in one task.
    """
    order = Window.partitionBy("segment").orderBy(F.xxhash64(F.lit(seed), F.col("customer_id")), "customer_id")
    return (seg.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= n)
            .select("customer_id", "recency", "frequency", "monetary", "segment"))
