"""Remove passages that earlier documents have already, with suffix automata of the earlier text.

Documents stream through an automaton of the reference text that may share a
passage with them. At every word the automaton knows the longest match that
ends there; where it reaches the window length, the window repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.flat import flat_bytes, row_blocks, row_words, word_hashes
from orderscope.llm.repeats import Windows, covered, with_repeats


def words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of runs other than ASCII white space."""
    return row_words(~((data == 32) | ((data >= 9) & (data <= 13))), cuts)


def word_units(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = flat_bytes(texts)
    for i, j in row_blocks(offsets):
        part = data[offsets[i]:offsets[j]]
        starts, ends, row = words(part, offsets[i:j] - offsets[i])
        yield i, j, word_hashes(part, starts, ends), np.searchsorted(row, np.arange(j - i + 1))


class SuffixAutomaton:
    """All substrings of the sequences added to it, as a minimal automaton."""

    def __init__(self):
        self.step, self.link, self.length = [{}], [-1], [0]

    def _state(self, step: dict, link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, p: int, q: int, item: int) -> int:
        """The state of the longest string of p followed by ``item``, cut off from q if q holds longer ones."""
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._state(dict(self.step[q]), self.link[q], self.length[p] + 1)
        self.link[q] = clone
        while p >= 0 and self.step[p].get(item) == q:
            self.step[p][item] = clone
            p = self.link[p]
        return clone

    def add(self, sequence: list[int]) -> None:
        last = 0
        for item in sequence:
            if item in self.step[last]:
                last = self._split(last, self.step[last][item], item)
                continue
            state, p = self._state({}, 0, self.length[last] + 1), last
            while p >= 0 and item not in self.step[p]:
                self.step[p][item] = state
                p = self.link[p]
            if p >= 0:
                self.link[state] = self._split(p, self.step[p][item], item)
            last = state

    def matches(self, sequence: list[int]) -> list[int]:
        """Matching statistics: length of the longest known substring that ends at each item."""
        state, length, out = 0, 0, []
        for item in sequence:
            while state and item not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if item in self.step[state]:
                state = self.step[state][item]
                length += 1
            out.append(length)
        return out


def match_automaton(units: np.ndarray, starts: np.ndarray, counts: np.ndarray, documents: np.ndarray, anchors: np.ndarray, size: int) -> np.ndarray:
    """Whether each window is known to the automaton of the documents with smaller numbers.

    Slices with the same anchor form one reference shard, which takes up its
    documents in the order of their numbers, each after it has been compared.
    """
    flags, offsets = np.zeros(int(counts.sum()), bool), np.cumsum(counts) - counts
    order = np.lexsort((documents, anchors))
    shard, known, waiting, last = None, None, [], None
    for i in order.tolist():
        if anchors[i] != shard:
            shard, known, waiting = anchors[i], SuffixAutomaton(), []
        elif documents[i] != last:
            for sequence in waiting:
                known.add(sequence)
            waiting = []
        last = documents[i]
        sequence = units[starts[i]:starts[i] + counts[i] + size - 1].tolist()
        if len(known.step) > 1:
            flags[offsets[i]:offsets[i] + counts[i]] = np.array(known.matches(sequence)[size - 1:]) >= size
        waiting.append(sequence)
    return flags


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word covered by ``size`` consecutive words (5 or more) that a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Words are runs of anything but ASCII white
    space and are compared as they are; windows are judged on the texts as
    given. Null texts have no words; rows with a null id come after all others.
    Extra columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                own = text.split()
                counts.append(len(own))
                if spans:
                    gone = covered(len(own), spans).tolist()
                    own = [x for x, g in zip(own, gone) if not g]
                removed.append(counts[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    w = Windows(size, min(5, size // 2 + 1), word_units, partial(match_automaton, size=size), "u8")
    found = with_repeats(docs, w).select("doc_id", "text", "spans")
    return (found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1))))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without 13-word windows of earlier ones, as digests."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), 13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
