"""Ranked lexical search: the best documents for many queries at once.

Queries share words, so they are answered together. Sets of terms that several
queries hold are found first, and each set's scores are added up once for a
document. Queries then combine these sums along a graph in which every node is
the sum of two earlier ones.

Scores are BM25 (saturation 0.8, length weight 0.9) in integers, so that every
rerun and every partitioning ranks documents alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.flat import flat_bytes, row_blocks, row_words, word_hashes
from orderscope.llm.heaps import Heaps
from orderscope.sources.io import stored

# Bytes that belong to terms: digits, letters and everything beyond ASCII. Capitals A-Z count as small letters.
TERM_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LAST_ID = np.iinfo(np.int64).max
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, row after the last, row of each term within the block, its 64-bit hash)."""
    data, offsets = flat_bytes(texts)
    for i, j in row_blocks(offsets):
        part = LOWER[data[offsets[i]:offsets[j]]]
        starts, ends, row = row_words(TERM_BYTE[part], offsets[i:j] - offsets[i])
        yield i, j, row, word_hashes(part, starts, ends)


def find_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which of the sorted ``vocabulary`` it holds how often."""
    for batch in batches:
        sizes, held, times, ends = [], [], [], [np.zeros(1, np.int64)]
        for i, j, row, hashes in text_terms(batch.column("text")):
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            pair, count = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
            sizes.append(np.bincount(row, minlength=j - i))
            held.append(pair % len(vocabulary))
            times.append(count)
            ends.append(ends[-1][-1] + np.searchsorted(pair // len(vocabulary), np.arange(j - i), "right"))
        if sizes:
            at = pa.array(np.concatenate(ends), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate(x), pa.int32())) for x in (held, times)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(sizes)), *lists],
                                  names=["doc_id", "n", "terms", "counts"])


@dataclass
class QueryGraph:
    """Terms 0 to ``terms`` - 1, then nodes that each add two earlier ones, and the nodes of every query.

    ``levels`` holds (left, right) arrays; the nodes of one level need only earlier levels.
    """

    terms: int
    queries: list[list[int]]
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def __post_init__(self) -> None:
        """Give neighbours that several queries share a node of their own until no such pair is left."""
        common = Counter(t for q in self.queries for t in q)
        queries = [sorted(q, key=lambda t: (-common[t], t)) for q in self.queries]
        self.nodes = self.terms
        while True:
            pairs = Counter(p for q in queries for p in zip(q, q[1:]))
            shared = {p: self.nodes + i for i, p in enumerate(p for p, n in pairs.items() if n > 1)}
            if not shared:
                break
            self.nodes += len(shared)
            self.levels.append(tuple(np.array(side) for side in zip(*shared)))
            queries = [self._merge(q, shared) for q in queries]
        self.queries = queries

    @staticmethod
    def _merge(query: list[int], shared: dict[tuple[int, int], int]) -> list[int]:
        out, i = [], 0
        while i < len(query):
            node = shared.get(tuple(query[i:i + 2]))
            out.append(query[i] if node is None else node)
            i += 1 if node is None else 2
        return out

    def sums(self, scores: np.ndarray) -> np.ndarray:
        """Total of each query over a matrix with one row for each term and one column for each document."""
        sums = np.zeros((self.nodes, scores.shape[1]), np.int64)
        sums[:self.terms], at = scores, self.terms
        for left, right in self.levels:
            sums[at:at + len(left)] = sums[left] + sums[right]
            at += len(left)
        starts = np.cumsum([0, *map(len, self.queries)])[:-1]
        return np.add.reduceat(sums[np.concatenate(self.queries)], starts, axis=0)


def rank_documents(batches: Iterator[pa.RecordBatch], graph: QueryGraph, weights: np.ndarray, documents: int, length: int,
                   k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each query, from the terms that documents hold."""
    heaps, step = Heaps(k), max(1, (4 << 20) // (graph.nodes + len(graph.queries)))
    for whole in batches:
        for first in range(0, whole.num_rows, step):
            batch = whole.slice(first, step)
            terms, counts = batch.column("terms"), batch.column("counts")
            n = batch.column("n").to_numpy()
            document = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy(zero_copy_only=False))
            times = counts.flatten().to_numpy().astype(np.int64)
            long = 10 + 90 * n * documents // length
            term = terms.flatten().to_numpy()
            scores = np.zeros((graph.terms, len(n)), np.int64)
            scores[term, document] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long[document]))
            total = graph.sums(scores)
            heaps.add(total, total > 0, batch.column("doc_id").to_numpy())
    yield pa.record_batch([pa.array(heaps.row, pa.int32()), pa.array(heaps.ids), pa.array(heaps.scores)],
                          names=["query", "doc_id", "score"])


def answer(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``(query, rank, doc_id, score)`` of queries that fit into memory; ``query`` is the place in ``items``."""
    spark = docs.sparkSession
    of, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for i, _, row, found in text_terms(pa.array([r.text for r in items], pa.string())):
        of, hashes = np.concatenate((of, row + i)), np.concatenate((hashes, found))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "query int, rank int, doc_id long, score long")
    asked = np.unique(of)
    graph = QueryGraph(len(vocabulary), [np.unique(term[of == i]).tolist() for i in asked])

    postings = stored(docs.mapInArrow(lambda b: find_terms(b, vocabulary), POSTINGS))
    documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), int)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()])
    plan = spark.sparkContext.broadcast((graph, weights, documents, max(length, 1), k))
    best = postings.where("size(terms) > 0").mapInArrow(lambda b: rank_documents(b, *plan.value), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    places = spark.createDataFrame([(i, int(at)) for i, at in enumerate(asked)], "query int, place int")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(places), "query").select(F.col("place").alias("query"), "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters beyond ASCII; only A-Z is folded. An item's repeated terms count
    once. Equal scores rank by smaller id, and a document that shares no term
    with an item is not listed for it.

    A null text has no terms. A document without an id ranks after others of
    its score and has a null id in the result. Repeated documents rank one by
    one; items that are equal in id and text are answered once, and items that
    only share an id are answered each. Empty tables give no rows.

    Items are answered in blocks of about ``block_bytes`` of text, each with a
    pass over the documents, so what a task knows of them is bounded.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    parts = []
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ids = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(some)],
                                                T.StructType([T.StructField("query", T.IntegerType()), items.schema["item_id"]]))
        parts.append(answer(docs, some, k).join(F.broadcast(ids), "query"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.select("item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``folder`` that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
