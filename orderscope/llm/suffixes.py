"""Remove text that earlier documents have already, by a suffix array over repeated places.

Suffixes are ordered by deep-shallow sorting: a multikey quicksort on eight
bytes at a time orders them to a shallow depth, and blind tries order the
groups that still agree there, which share long prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.flat import flat_bytes, row_blocks, word_bounds
from orderscope.llm.repeats import Windows, covered, spread, with_repeats

SHALLOW = 3  # multikey passes of eight bytes


def byte_units(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = flat_bytes(texts)
    for i, j in row_blocks(offsets):
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]


class BlindTrie:
    """A trie that stores only the places where keys branch.

    A descent looks at the branching bytes alone and may end at a wrong leaf;
    one comparison with that leaf then gives the true common prefix.
    """

    def __init__(self):
        self.root = None

    def add(self, key: bytes) -> bytes:
        """Insert a key of the common length; returns the equal key that was there before, or ``key``."""
        if self.root is None:
            self.root = key
            return key
        node = self.root
        while type(node) is tuple:
            depth, branches = node
            node = branches.get(key[depth]) or next(iter(branches.values()))
        if node == key:
            return node
        apart = int.from_bytes(key, "big") ^ int.from_bytes(node, "big")
        common = len(key) - (apart.bit_length() + 7) // 8
        above, byte, here = None, None, self.root
        while type(here) is tuple and here[0] < common:
            above, byte = here[1], key[here[0]]
            here = above[byte]
        if type(here) is tuple and here[0] == common:
            here[1][key[common]] = key
        else:
            split = (common, {node[common]: here, key[common]: key})
            if above is None:
                self.root = split
            else:
                above[byte] = split
        return key

    def __iter__(self) -> Iterator[bytes]:
        """All keys in order."""
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if type(node) is tuple:
                stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
            else:
                yield node


def suffix_order(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes that start at ``at``, compared on ``size`` bytes, and the rank of each in it.

    Equal suffixes share a rank. ``size`` is at least 8 * SHALLOW.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for depth in range(SHALLOW):
        # Only suffixes in groups that still agree are looked at again.
        key = np.ascontiguousarray(eight[at[order[tied]] + 8 * depth]).view(">u8").ravel().astype(np.uint64)
        sort = np.lexsort((key, group[tied]))
        order[tied] = order[tied][sort]
        key, own = key[sort], group[tied]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])))
        # A group is named by the place of its first member.
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        again = np.concatenate((group[1:] == group[:-1], [False])) | np.concatenate(([False], group[1:] == group[:-1]))
        tied = np.flatnonzero(again)
        if not len(tied):
            break
    if len(tied):
        raw, deep = data.tobytes(), 8 * SHALLOW
        edges = np.append(np.flatnonzero(np.concatenate(([True], group[tied][1:] != group[tied][:-1]))), len(tied)).tolist()
        places, where = tied.tolist(), at[order[tied]].tolist()
        for a, b in zip(edges, edges[1:]):
            keys = [raw[p + deep:p + size] for p in where[a:b]]
            if keys.count(keys[0]) == len(keys):
                continue
            trie = BlindTrie()
            for k in keys:
                trie.add(k)
            rank = {k: i for i, k in enumerate(trie)}
            ranks = [rank[k] for k in keys]
            sort = sorted(range(b - a), key=ranks.__getitem__)
            order[tied[a:b]] = order[tied[a:b]][sort]
            begin = places[a]
            for i, s in enumerate(sort):
                if i and ranks[s] != ranks[sort[i - 1]]:
                    begin = places[a] + i
                group[places[a] + i] = begin
    rank = np.empty(len(at), np.int64)
    rank[order] = group
    return order, rank


def match_suffixes(units: np.ndarray, starts: np.ndarray, counts: np.ndarray, documents: np.ndarray, _: np.ndarray, size: int) -> np.ndarray:
    """Whether each window equals one in a document with a smaller number."""
    at, document = spread(starts, counts), np.repeat(documents, counts)
    order, rank = suffix_order(units, at, size)
    new = np.flatnonzero(np.concatenate(([True], np.diff(rank[order]) != 0)))
    smallest = np.repeat(np.minimum.reduceat(document[order], new), np.diff(np.append(new, len(order))))
    out = np.empty(len(at), bool)
    out[order] = smallest < document[order]
    return out


def remove_repeated_bytes(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove each byte covered by a ``size``-byte string (32 or more) that a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept``, the remaining bytes; a cut may fall inside a
    character, so ``kept`` is binary. Strings are judged on the texts as given.
    Null texts are empty; rows with a null id come after all others. Extra
    columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            removed, runs, kept = [], [], []
            for i, spans in enumerate(batch.column(2).to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                gone = covered(len(text), spans) if spans else np.zeros(0, bool)
                removed.append(int(gone.sum()))
                runs.append(len(word_bounds(gone)[0]))
                kept.append((text[~gone] if spans else text).tobytes())
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed, pa.int64()),
                                   "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    w = Windows(size, min(20, size // 2), byte_units, partial(match_suffixes, size=size), "u1")
    found = with_repeats(docs, w).select("doc_id", "text", "spans")
    return (found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1))))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without 50-byte strings of earlier ones, as digests."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"), 50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
