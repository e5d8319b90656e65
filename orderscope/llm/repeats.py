"""Find what each document repeats of documents with smaller ids, in windows of fixed length.

A document is a sequence of units, bytes or words. The work has three steps,
none of which brings all text or all windows together:

1. Every window names one anchor, the run of ``gram`` units with the smallest
   hash in it. Equal windows name equal anchors, so a window can only repeat
   if its anchor occurs in two documents. Short anchor hashes are enough to
   find those.
2. Around such anchors the windows themselves are sent to the partition of the
   anchor, and an exact matcher compares them.
3. The matched stretches return to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.flat import gram_hashes, mix, word_hashes

# units(texts) yields (first row, row after the last, units, n + 1 offsets of the rows among them).
Units = Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]
# match(units, starts, counts, documents, anchors) tells for every window whether an equal one with the same
# anchor lies in a document with a smaller number. Slice i holds counts[i] windows from starts[i] on.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    size: int
    gram: int
    units: Units
    match: Matcher
    unit: str


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def anchors(units: np.ndarray, offsets: np.ndarray, w: Windows, step: int = 1 << 19) -> tuple[np.ndarray, ...]:
    """(row, first window, last window, anchor hash) of runs of windows that name the same anchor."""
    place = np.uint64((1 << 24) - 1)
    found = []
    for s in range(0, len(units) - w.size + 1, step):
        hashes = gram_hashes(units[s:s + step + w.size - 1], w.gram)
        lowest = sliding_minimum((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), w.size - w.gram + 1)
        row = np.searchsorted(offsets, np.arange(s, s + len(lowest)), "right") - 1
        start = np.flatnonzero(np.arange(s, s + len(lowest)) + w.size <= offsets[row + 1])
        if len(start):
            at = (lowest[start] & place).astype(np.int64)
            new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (row[start[1:]] != row[start[:-1]]))))
            last = start[np.append(new[1:], len(start)) - 1]
            found.append((row[start[new]], start[new] + s, last + s, hashes[at[new]]))
    if not found:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive stretches of an array as binary values."""
    ends = np.concatenate(([0], np.cumsum(lengths))) * data.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binaries`: all values end to end, and how many items each has."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), kind), np.array([len(p) for p in parts], np.int64) // np.dtype(kind).itemsize


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all stretches [start, start + length), end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def by_bucket(bucket: np.ndarray, owner: np.ndarray, ids: np.ndarray, keys: np.ndarray,
              fields: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack items bound for the same bucket into one row; each row has its own short list of documents."""
    order = np.lexsort((owner, bucket))
    bucket, owner = bucket[order], owner[order]
    new = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(order)])
    sizes = np.diff(np.append(new, len(order)))
    first = np.concatenate(([True], (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])))[:len(order)]
    counts = np.add.reduceat(first, new) if len(new) else new
    local = np.cumsum(first) - 1
    columns = {"bucket": pa.array(bucket[new], pa.int32()), "ids": binaries(ids[owner[first]], counts), "keys": binaries(keys[owner[first]], counts),
               "owner": binaries((local - np.repeat(local[new], sizes)).astype(np.uint32), sizes)}
    return order, columns | {k: binaries(v[order], sizes) for k, v in fields.items()}


PACKED = "bucket int, ids binary, keys binary, owner binary"


def by_part(ids: np.ndarray, keys: np.ndarray, owner: np.ndarray, parts: int, name: str, values: np.ndarray) -> pa.Table:
    """Pack values on their way back to their documents: one row for each group of documents."""
    part = (mix(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return pa.table(by_bucket(part[owner], owner, ids, keys, {name: values})[1])


def gather(table: pa.Table, name: str, kind) -> pa.Table:
    """One row for each document with all the values that :func:`by_part` sent to it."""
    ids, keys, owner = unpack(table)
    values, _ = joined(table.column(name), kind)
    order = np.lexsort((ids, keys))
    new = np.concatenate(([True], (keys[order][1:] != keys[order][:-1]) | (ids[order][1:] != ids[order][:-1])))
    document = np.empty(len(order), np.int64)
    document[order] = np.cumsum(new) - 1
    first, owner = order[new], document[owner]
    order = np.argsort(owner, kind="stable")
    return pa.table({"doc_id": ids[first], "key": keys[first], name: binaries(values[order], np.bincount(owner, minlength=len(first)))})


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids and keys, and the document index of every packed item."""
    ids, counts = joined(table.column("ids"), np.int64)
    keys, _ = joined(table.column("keys"), np.int32)
    owner, sizes = joined(table.column("owner"), np.uint32)
    return ids, keys, owner.astype(np.int64) + np.repeat(np.cumsum(counts) - counts, sizes)


def anchor_batches(batches: Iterator[pa.RecordBatch], w: Windows, buckets: int) -> Iterator[pa.RecordBatch]:
    """Step 1, map side: anchor hashes by bucket.

    An anchor found in several documents of a block is known to repeat. Two of
    its documents go to its bucket, to vouch for it there; the others pass
    through buckets below 0, which are not looked at again. So an anchor that
    is in a third of all documents does not gather them in one place. Rows with
    the same id and text are one document and cannot vouch for each other.
    """
    n = 0
    for batch in batches:
        ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        order = np.lexsort((keys, ids))
        new = np.concatenate(([True], (ids[order][1:] != ids[order][:-1]) | (keys[order][1:] != keys[order][:-1])))[:len(order)]
        document = np.empty(len(order), np.int64)
        document[order] = order[new][np.cumsum(new) - 1]
        for i, _, units, offsets in w.units(batch.column(2)):
            owner, _, _, hashes = anchors(units, offsets, w)
            owner = document[owner + i]
            order = np.lexsort((owner, hashes))
            owner, hashes = owner[order], hashes[order]
            twice = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])))[:len(owner)]
            owner, hashes = owner[~twice], hashes[~twice]
            if not len(owner):
                continue
            n += 1
            nth = np.arange(len(owner))
            nth -= np.maximum.accumulate(np.where(np.concatenate(([True], hashes[1:] != hashes[:-1])), nth, 0))
            bucket = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
            bucket = np.where(nth > 1, -1 - n % buckets, bucket)
            _, columns = by_bucket(bucket, owner, ids, keys, {"hashes": (hashes >> np.uint64(32)).astype(np.uint32)})
            yield pa.record_batch(columns)


def repeated_anchors(table: pa.Table, parts: int) -> pa.Table:
    """Step 1, reduce side: the anchors of each document that occur in another document too."""
    ids, keys, owner = unpack(table)
    hashes, _ = joined(table.column("hashes"), np.uint32)
    if table.column("bucket")[0].as_py() >= 0:
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        of, text = ids[owner], keys[owner]
        several = (np.minimum.reduceat(of, new) != np.maximum.reduceat(of, new)) | (np.minimum.reduceat(text, new) != np.maximum.reduceat(text, new))
        keep = np.repeat(several, np.diff(np.append(new, len(hashes))))
        hashes, owner = hashes[keep], owner[keep]
    return by_part(ids, keys, owner, parts, "hashes", hashes)


def slice_batches(batches: Iterator[pa.RecordBatch], w: Windows, buckets: int) -> Iterator[pa.RecordBatch]:
    """Step 2, map side: the units of all windows with a repeated anchor, by bucket.

    Neighbouring windows overlap, so the units are compressed.
    """
    shrink = zstandard.ZstdCompressor()
    for batch in batches:
        ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        wanted = [np.frombuffer(x, np.uint32) for x in batch.column(3).to_pylist()]
        for i, j, units, offsets in w.units(batch.column(2)):
            row, first, last, hashes = anchors(units, offsets, w)
            short = (hashes >> np.uint64(32)).astype(np.int64)
            sought = np.concatenate([(np.int64(r) << 32) | x.astype(np.int64) for r, x in enumerate(wanted[i:j])])
            keep = np.isin((row << 32) | short, sought)
            if not keep.any():
                continue
            row, first, last, hashes = row[keep], first[keep], last[keep], hashes[keep]
            bucket = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
            order, columns = by_bucket(bucket, row + i, ids, keys, {
                "hashes": (hashes >> np.uint64(32)).astype(np.uint32), "first": (first - offsets[row]).astype(np.uint32),
                "count": (last - first + 1).astype(np.uint8)})
            lengths = (last - first + w.size)[order]
            edges = np.searchsorted(bucket[order], np.append(columns["bucket"].to_numpy(), buckets))
            total = np.concatenate(([0], np.cumsum(lengths)))
            found = binaries(units[spread(first[order], lengths)], np.diff(total[edges])).to_pylist()
            columns["units"] = pa.array(map(shrink.compress, found), pa.binary())
            yield pa.record_batch(columns)


def slice_hashes(units: np.ndarray, starts: np.ndarray, lengths: np.ndarray, some: int = 1 << 13) -> np.ndarray:
    """Content hashes of consecutive slices, ``some`` at a time to save memory."""
    parts = [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), some):
        begin, size = starts[i:i + some] - starts[i], lengths[i:i + some]
        parts.append(word_hashes(units[starts[i]:starts[i] + begin[-1] + size[-1]], begin, begin + size))
    return np.concatenate(parts)


def matched_stretches(table: pa.Table, w: Windows, parts: int) -> pa.Table:
    """Step 2, reduce side: stretches covered by windows that a document with a smaller id has too.

    Slices equal as a whole are compared once: all but those of the smallest
    document are covered. Only anchors with different surroundings, at the
    edges of repeated passages, need the matcher.
    """
    ids, keys, owner = unpack(table)
    anchor, _ = joined(table.column("hashes"), np.uint32)
    first, _ = joined(table.column("first"), np.uint32)
    count = joined(table.column("count"), np.uint8)[0].astype(np.int64)
    grow = zstandard.ZstdDecompressor()
    units = np.frombuffer(b"".join(map(grow.decompress, table.column("units").to_pylist())), w.unit)
    lengths = count + w.size - 1
    starts = np.cumsum(lengths) - lengths
    content, document = slice_hashes(units, starts, lengths), ids[owner]
    order = np.lexsort((document, content, anchor))
    new = np.concatenate(([True], (content[order][1:] != content[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])))
    model = np.empty(len(order), np.int64)
    model[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = document > document[model]
    firsts = order[new]
    _, group, sizes = np.unique(anchor[firsts], return_inverse=True, return_counts=True)
    open_slices = firsts[sizes[group] > 1]
    covered_from = np.cumsum(count) - count
    hit = np.zeros(int(count.sum()), bool)
    if len(open_slices):
        flags = w.match(units, starts[open_slices], count[open_slices], document[open_slices], anchor[open_slices])
        hit[spread(covered_from[open_slices], count[open_slices])] = flags
    # Copies take over the result of their model, or are covered whole.
    hit = hit[spread(covered_from[model], count)] | np.repeat(later, count)
    slice_of, window = np.repeat(np.arange(len(count)), count), spread(np.zeros(len(count), np.int64), count)
    slice_of, window = slice_of[hit], window[hit]
    new = np.concatenate(([True], (slice_of[1:] != slice_of[:-1]) | (window[1:] != window[:-1] + 1))) if len(window) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(window)) - 1 if len(begin) else begin
    at = first[slice_of[begin]] + window[begin]
    spans = np.stack((at, first[slice_of[begin]] + window[end] + w.size), axis=1).astype(np.int32).reshape(-1).view(np.int64)
    return by_part(ids, keys, owner[slice_of[begin]], parts, "spans", spans)


def covered(n: int, spans: bytes | None) -> np.ndarray:
    """Which of ``n`` units lie in one of the packed spans."""
    change = np.zeros(n + 1, np.int32)
    if spans:
        ends = np.frombuffer(spans, np.int32).reshape(-1, 2)
        np.add.at(change, ends[:, 0], 1)
        np.add.at(change, ends[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def with_repeats(docs: DataFrame, w: Windows) -> DataFrame:
    """``(doc_id, key, text, spans)``: every document with the packed stretches to remove.

    A null id counts as the largest one, a null text as empty. Rows with the
    same id and different texts keep separate results.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                        F.hash("text").alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    repeated = (texts.mapInArrow(lambda b: anchor_batches(b, w, buckets), PACKED + ", hashes binary").groupBy("bucket")
                .applyInArrow(lambda t: repeated_anchors(t, buckets), PACKED + ", hashes binary").groupBy("bucket")
                .applyInArrow(lambda t: gather(t, "hashes", np.uint32), "doc_id long, key int, hashes binary"))
    spans = (texts.join(repeated, ["doc_id", "key"]).select("doc_id", "key", "text", "hashes")
             .mapInArrow(lambda b: slice_batches(b, w, buckets), PACKED + ", hashes binary, first binary, count binary, units binary")
             .groupBy("bucket").applyInArrow(lambda t: matched_stretches(t, w, buckets), PACKED + ", spans binary")
             .groupBy("bucket").applyInArrow(lambda t: gather(t, "spans", np.int64), "doc_id long, key int, spans binary"))
    return texts.join(spans, ["doc_id", "key"], "left").select("doc_id", "key", "text", "spans")
