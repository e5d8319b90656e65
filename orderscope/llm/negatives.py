"""Hard negatives for training embedding models.

An anchor's positives are its nearest rows of the same label. A hard negative
is a row of another label whose score comes close to that of a positive without
passing it. Scores are exact integer inner products, so every rerun and every
partitioning ranks rows alike.

The score matrix is cut into cells of a block of anchors and a block of rows.
Each cell is multiplied tile by tile with Strassen's recursion and keeps only a
short heap for each anchor, and heaps of different cells merge by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.heaps import HIGHEST, LOWEST, Heaps

SCALE = 256
# Columns of a score tile, and the smallest side at which Strassen's recursion stops.
TILE, LEAF = 256, 32


def largest(x: np.ndarray) -> float:
    return max(-float(x.min(initial=0)), float(x.max(initial=0)))


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer matrix product, in doubles where every partial sum is below 2**53."""
    if a.dtype != float and largest(a) * largest(b) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def even(x: np.ndarray) -> np.ndarray:
    """``x`` with a row or column of zeros more where their number is odd."""
    return np.pad(x, [(0, n % 2) for n in x.shape])


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` with seven products of half the size instead of eight, of int64 matrices or of whole numbers in doubles.

    Integer additions wrap around like the product itself, so the result is
    exact wherever it fits into 64 bits.
    """
    m, n = a.shape[0], b.shape[1]
    if min(m, n, a.shape[1]) <= LEAF:
        return exact_product(a, b)
    a, b = even(a), even(b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p = [strassen(x, y) for x, y in (
        (a11 + a22, b11 + b22), (a21 + a22, b11), (a11, b12 - b22), (a22, b21 - b11),
        (a11 + a12, b22), (a21 - a11, b11 + b12), (a12 - a22, b21 + b22))]
    out = np.empty((2 * i, 2 * j), a.dtype)
    out[:i, :j] = p[0] + p[3] - p[4] + p[6]
    out[:i, j:] = p[2] + p[4]
    out[i:, :j] = p[1] + p[3]
    out[i:, j:] = p[0] - p[1] + p[2] + p[5]
    return out[:m, :n]


def integer_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer vectors of a block, sorted by id; shorter vectors are padded with zeros.

    Of rows that share an id, the one with the smallest label and vector counts.
    """
    ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
    vectors = table.column("embedding").combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    matrix = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(SCALE * flat)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*matrix.T[::-1], labels, ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
    return ids[order], labels[order], matrix[order]


def score_tiles(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of all anchors with the next ``TILE`` rows."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
    # A level of the recursion at most doubles the sums inside it, and there are too few levels to multiply them by the width.
    if largest(anchors) * largest(rows) * width ** 2 < 2 ** 53:
        anchors, rows = anchors.astype(float), rows.astype(float)
    for i in range(0, len(rows), TILE):
        yield slice(i, i + TILE), strassen(anchors, rows[i:i + TILE].T).astype(np.int64)


def nearest_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one cell that share an anchor's label."""
    anchor_ids, anchor_labels, a = integer_rows(anchors)
    ids, labels, b = integer_rows(rows)
    found = [(np.zeros(0, np.int64),) * 3]
    for label in np.intersect1d(anchor_labels, labels):
        of, among = anchor_labels == label, labels == label
        own, others, heaps = anchor_ids[of], ids[among], Heaps(k)
        for part, scores in score_tiles(a[of], b[among]):
            heaps.add(scores, own[:, None] != others[part], others[part])
        found.append((own[heaps.row], heaps.ids, heaps.scores))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["anchor_id", "positive_id", "positive_score"])


def window_negatives(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """The ``k`` best rows of one cell with another label, for each positive of an anchor.

    A negative's score lies between ``low`` and ``high`` percent of the positive's.
    """
    anchor_ids, anchor_labels, a = integer_rows(anchors)
    found = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("positives").to_pylist()))
    positives = [found[i] for i in anchor_ids.tolist()]
    ids, labels, b = integer_rows(rows)
    # The n-th positive of every anchor, and the range of its negatives' scores, which is empty if there is no such positive.
    shape = max(map(len, positives), default=0), len(a)
    positive_ids, positive_scores, has = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, bool)
    for i, of_anchor in enumerate(positives):
        for n, p in enumerate(of_anchor):
            positive_ids[n, i], positive_scores[n, i], has[n, i] = p["id"], p["score"], True
    least = np.where(has, -(-low * positive_scores // 100), HIGHEST)
    most = np.where(has, high * positive_scores // 100, LOWEST)
    slots = [Heaps(k) for _ in has]
    for part, scores in score_tiles(a, b):
        other = anchor_labels[:, None] != labels[part]
        for n, heaps in enumerate(slots):
            heaps.add(scores, other & (scores >= least[n][:, None]) & (scores <= most[n][:, None]), ids[part])
    columns = [(anchor_ids[h.row], positive_ids[n, h.row], positive_scores[n, h.row], h.ids, h.scores) for n, h in enumerate(slots)]
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *(c[i] for c in columns)]) for i, name in enumerate(names)})


def cells(anchors: DataFrame, rows: DataFrame, across: int, down: int):
    """Cogroups of every block of anchors with every block of rows; all rows of one id share a block."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Anchors are taken from the same rows; renewed columns tell the two sides apart.
    a = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block(across).alias("_anchors"), every(down).alias("_rows"))
    b = rows.withColumn("_rows", block(down)).withColumn("_anchors", every(across))
    return a.groupBy("_anchors", "_rows").cogroup(b.groupBy("_anchors", "_rows"))


def best_of(df: DataFrame, keys: list[str], score: str, id_col: str, k: int) -> DataFrame:
    """The first ``k`` rows of each key with their ``rank``; Spark drops later ones before the shuffle too."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, anchor_block: int = 4096, row_block: int = 8192) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` best positives of every anchor.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Every component counts as ``floor(256 * x)``. A negative has
    another label and a score between ``low`` and ``high`` percent of the
    positive's. Equal scores rank by smaller id.

    Rows without an id, label or vector, and vectors with a null or non-finite
    component, take no part. Of several rows with one id, one counts. Vectors
    of different lengths are compared as if the shorter one ended in zeros.
    An anchor without positives, or a positive without a negative in range,
    has no rows, and neither has an empty table.

    Every anchor is compared with every row, in cells of ``anchor_block`` by
    ``row_block``, so one task holds two blocks whatever the labels are.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"))
    anchors = rows.where(is_anchor)
    n, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    size = max(1, -(-n_anchors // anchor_block)), max(1, -(-n // row_block))
    near = cells(anchors, rows, *size).applyInArrow(
        lambda a, b: nearest_positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    chosen = best_of(near, ["anchor_id"], "positive_score", "positive_id", positives)
    pair = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(pair).alias("positives"))
    found = cells(anchors.join(chosen, "vec_id"), rows, *size).applyInArrow(
        lambda a, b: window_negatives(a, b, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = best_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th vector of ``folder``; every 7th vector carries a wrong label, as noisy data does."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
