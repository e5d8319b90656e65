"""Connected components of a distributed link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.plans.jobs import shared_root


def local_components(n: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes, given links between indices.

    ``labels`` continues from the result of an earlier call.
    """
    labels = np.arange(n) if labels is None else labels
    while len(left):
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            break
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels = jumped
    return labels


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link; component is the smallest node reachable.

    Alternates two local rewrites of the link table (hook larger neighbours to
    the smallest one, then smaller neighbours) until it holds only stars.
    Minima combine before the shuffle, so a node with very many links is no
    hot spot. Each pass is cut from its lineage by a checkpoint in the shared
    folder. Self links and repeated links are allowed; an empty table gives no
    rows.
    """
    shared_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi > lo").distinct().checkpoint())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == seen or now[0] == 0:
            return (edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
                    .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
        seen = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = small.union(least.select("hi", "m")).distinct().checkpoint()
