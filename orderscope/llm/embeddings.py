"""Near-duplicate embeddings by an exact range search over cells of vectors.

Every vector is at home in the cell of its nearest pivot, and large cells are
divided into blocks. The distance to the border between two cells tells which
other blocks can hold a vector in range. Two blocks meet in one task with only
those rows that can have a partner in the other one, and all their cosines are
computed, so every link is found and counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components, local_components
from orderscope.llm.flat import mix
from orderscope.plans.jobs import shared_root


def unit_rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors as unit rows in double precision."""
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reachable(rows: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit row, and which cells can hold a vector with a cosine of at least ``least`` to it.

    A vector in range lies within ``sqrt(2 - 2 * least)`` of the row, so its
    inner products with two pivots differ from the row's by at most that
    distance times the distance between the pivots.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    radius = np.sqrt(max(2 - 2 * least, 0))
    return home, near[np.arange(len(rows)), home][:, None] - near <= radius * apart + 1e-7


def link_blocks(table: pa.Table, least: float, some: int = 512) -> pa.Table:
    """Links between the rows of two blocks, or inside one: their number for each row, counting copies, and its group."""
    ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    rows = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    ids, copies, own, rows = ids[order], copies[order].astype(np.float64), own[order], rows[order]
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    links, labels = np.zeros(len(ids)), np.arange(len(ids))
    for i in range(0, len(left), some):
        part = left[i:i + some]
        near = rows[part] @ rows[right].T >= least
        if low == high:
            near[np.arange(len(part)), np.arange(i, i + len(part))] = False
        else:
            links[right] += copies[part] @ near
        links[part] += near @ copies[right]
        one, two = np.nonzero(near & (labels[part][:, None] != labels[right]))
        labels = local_components(len(ids), part[one], right[two], labels)
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "joined": ids[labels[linked]]})


def embedding_groups(vectors: DataFrame, least: float = 0.98, cluster_rows: int = 1000, most_pivots: int = 8192) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. Vectors that are null, empty or zero, or hold null or non-finite
    numbers, and rows without a label, link with nothing. Exact copies are
    searched once and counted in full. The pivots are a sample of one in
    ``cluster_rows`` vectors, at most about ``most_pivots``; cells above twice
    ``cluster_rows`` are divided.
    """
    spark: SparkSession = vectors.sparkSession
    shared_root(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
             & F.exists("embedding", lambda x: x != 0))
    key = F.when(sound, F.concat_ws(" ", F.col("label").cast("string"), F.size("embedding")))
    rows = rows.select("vec_id", key.alias("space"), "embedding")
    firsts = (rows.where("space is not null").groupBy("space", "embedding")
              .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    count = firsts.count()
    chance = min(1.0, min(most_pivots, count / cluster_rows) / max(1, count))
    pivots: dict[str, list] = {}
    for r in firsts.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < chance * (1 << 30)).select("space", "embedding").collect():
        pivots.setdefault(r.space, []).append(r.embedding)
    shared = spark.sparkContext.broadcast({k: unit_rows(pa.array(v)) for k, v in pivots.items()})

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
        """(space, rows, unit vectors, home cells, cells in reach) of a few rows of one space at a time."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            spaces = np.array(table.column("space").to_pylist(), object)
            for space in sorted(set(spaces)):
                every = np.flatnonzero(spaces == space)
                for i in range(0, len(every), 256):
                    part = table.take(every[i:i + 256])
                    rows = unit_rows(part.column("embedding").combine_chunks())
                    yield space, part, rows, *reachable(rows, shared.value.get(space, rows[:1] * 0), least)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, part, _, home, _ in homes(batches):
            yield pa.record_batch({"space": pa.array([space] * len(home), pa.string()), "cell": home})

    large = (firsts.mapInArrow(measure, "space string, cell long").groupBy("space", "cell").count()
             .where(F.col("count") > 2 * cluster_rows).collect())
    sizes: dict[str, dict[int, int]] = {}
    for r in large:
        sizes.setdefault(r.space, {})[r.cell] = -(-r["count"] // (2 * cluster_rows))
    divided = spark.sparkContext.broadcast(sizes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, part, rows, home, reach in homes(batches):
            blocks = np.ones(reach.shape[1], np.int64)
            for cell, n in divided.value.get(space, {}).items():
                blocks[cell] = n
            ids = part.column("id").to_numpy()
            nth = (mix(ids.astype(np.uint64)) % blocks[home].astype(np.uint64)).astype(np.int64)
            own = (np.cumsum(blocks) - blocks)[home] + nth
            who, other = np.nonzero(np.repeat(reach, blocks, axis=1))
            units, copies = np.array([r.tobytes() for r in rows], object), part.column("copies").to_numpy()
            for i in range(0, len(who), 8192):
                w, o = who[i:i + 8192], other[i:i + 8192]
                yield pa.record_batch({
                    "space": pa.array([space] * len(w), pa.string()), "low": np.minimum(own[w], o), "high": np.maximum(own[w], o),
                    "own": own[w], "id": ids[w], "copies": copies[w], "unit": pa.array(units[w], pa.binary())})

    found = (firsts.mapInArrow(deal, "space string, low long, high long, own long, id long, copies long, unit binary")
             .groupBy("space", "low", "high").applyInArrow(lambda t: link_blocks(t, least), "id long, links long, joined long").checkpoint())
    groups = connected_components(found, "id", "joined")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (firsts.join(links, "id", "left").join(groups, firsts.id == groups.node, "left")
             .select("space", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(named, ["space", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding of ``folder``."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
