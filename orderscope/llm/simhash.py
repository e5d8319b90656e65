"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64 bits over word shingles. Two documents link when their
fingerprints differ in few bits; links are found with an inverted index over
byte positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components, local_components
from orderscope.plans.jobs import shared_root

SEED = 42


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of one text: a bit is 1 if set in over half of the shingle hashes.

    A-Z is lower-cased; words are runs of bytes other than ASCII white space.
    A text with fewer words than a shingle counts as one shingle, a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(words_per_shingle)] if len(words) >= words_per_shingle else [[b" ".join(words)]]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        rows = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer. Null texts are empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", words_per_shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, fingerprint long")


def covering_positions(shared: int, index_bytes: int) -> list[tuple[int, ...]]:
    """Sets of ``index_bytes`` of the 8 byte positions such that any ``shared`` positions include one.

    With 3 of 4 the sets follow Turan's construction (20 sets): positions are
    dealt to three groups, and a set lies in one group or has two positions in
    a group and one in the next. Otherwise all combinations are used.
    """
    if (shared, index_bytes) != (4, 3):
        return list(combinations(range(8), index_bytes))
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    chosen = []
    for s in combinations(range(8), 3):
        count = [sum(group[p] == g for p in s) for g in range(3)]
        if 3 in count or any(count[g] == 2 and count[(g + 1) % 3] == 1 for g in range(3)):
            chosen.append(s)
    return chosen


def link_postings(table: pa.Table, most_bits: int) -> pa.Table:
    """Links that span every group of near fingerprints among postings of one bucket.

    Postings with the same key share indexed bytes. For each pair in a posting
    list, the count filter tallies all equal byte positions and needs at least
    ``8 - most_bits``; pairs that pass are verified on the differing bits. A
    large group of near copies gives one link for each member, not one for each
    pair.
    """
    slot, key, prints, ids = (table.column(c).to_numpy() for c in ("slot", "key", "fingerprint", "id"))
    order = np.lexsort((ids, key, slot))
    slot, key, prints, ids = slot[order], key[order], prints[order].astype(np.int64).view(np.uint64), ids[order]
    new = np.concatenate(([True], (slot[1:] != slot[:-1]) | (key[1:] != key[:-1]))) if len(ids) else np.zeros(0, bool)
    run = np.cumsum(new)
    labels, left, step = np.arange(len(ids)), np.arange(len(ids)), 0
    while True:
        step += 1
        left = left[left + step < len(ids)]
        left = left[run[left] == run[left + step]]
        if not len(left):
            break
        pair = left[labels[left] != labels[left + step]]
        apart = prints[pair] ^ prints[pair + step]
        equal_bytes = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        pair, apart = pair[equal_bytes >= 8 - most_bits], apart[equal_bytes >= 8 - most_bits]
        pair = pair[np.bitwise_count(apart) <= most_bits]
        labels = local_components(len(ids), pair, pair + step, labels)
    linked = labels != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[labels[linked]]})


def simhash_groups(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = 4, index_bytes: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest doc_id reachable through links of at most
    ``most_bits`` (up to 7) differing bits. Equal fingerprints collapse to one
    index entry first, so groups of copies, however large, add no work.
    ``index_bytes=4`` makes the posting lists shorter for corpora of billions
    of documents, at 70 entries for each fingerprint instead of 20. Extra
    columns are ignored; an empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    shared_root(spark)
    prints = fingerprints(docs, words_per_shingle).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    shared = 8 - most_bits
    index_bytes = min(index_bytes, shared)
    masks = [sum(0xFF << 8 * p for p in s) for s in covering_positions(shared, index_bytes)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    postings = firsts.select("fingerprint", "id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key"))
        for i, m in enumerate(signed)])).alias("p")).select("fingerprint", "id", "p.slot", "p.key")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (postings.withColumn("bucket", F.pmod(F.xxhash64("slot", "key"), F.lit(buckets))).groupBy("bucket")
             .applyInArrow(lambda table: link_postings(table, most_bits), "a long, b long"))
    groups = connected_components(links)
    named = (firsts.join(groups, firsts.id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``folder``."""
    found = simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), words_per_shingle=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
