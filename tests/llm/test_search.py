"""Ranked search against a brute-force version."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from orderscope.llm.search import QueryGraph, benchmark_search, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(small)


def brute_force(docs, items, k=10):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            long = 100 - 90 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * long))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return sorted(out, key=str)


DOCS = [(1, "The cat sat on the mat. THE END"), (2, "a cat and a dog"), (3, None), (4, ""), (5, "cat " * 5000 + "rare"),
        (6, "Ünïcode straße 42"), (7, "a cat and a dog"), (None, "a cat and a dog"), (2, "a cat and a dog"), (9, "!!! ..."), (10, "dog2 dog")]
ITEMS = [("x", "cat dog a"), ("y", "the cat, a dog"), ("z", None), ("e", "?"), ("u", "STRASSE straße ünïcode Ünïcode 42"), ("r", "rare rare end"),
         ("x", "cat dog a"), ("n", "nowhere")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20], ids=["one block", "many blocks"])
def test_equals_brute_force(spark, block_bytes):
    docs = spark.createDataFrame([(*d, "other") for d in DOCS], "doc_id long, text string, score string")
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id string, text string, rank int")
    got = sorted([tuple(r) for r in search(docs, items, k=4, block_bytes=block_bytes).collect()], key=str)
    assert got == brute_force(DOCS, dict(ITEMS).items(), k=4)


def test_equals_brute_force_on_stored_tables(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    items = {tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()}
    assert sorted([tuple(r) for r in benchmark_search(spark, odd).collect()], key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0


def test_queries_share_sums():
    rng = np.random.default_rng(3)
    queries = [sorted(set(rng.integers(0, 12, rng.integers(1, 9)).tolist())) for _ in range(40)]
    graph = QueryGraph(12, queries)
    scores = rng.integers(0, 99, (12, 7))
    assert (graph.sums(scores) == [scores[q].sum(axis=0) for q in queries]).all()
    added = sum(len(left) for left, _ in graph.levels) + sum(len(q) - 1 for q in graph.queries)
    assert added < sum(len(q) - 1 for q in queries)
