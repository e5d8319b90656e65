"""Range-partition documents into shards of nearly equal bytes.

A size-weighted sample of keys gives the splitters between ranges, ranges are
measured exactly, and overfull ones are divided. By default the key is the
text's hash: equal texts stay in one shard unless together they would overfill
it. With another key, rows keep its order within a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.plans.jobs import shared_root

OVERHEAD = 8


def pick(values: list[int], index: Column, kind: str) -> Column:
    """The element of a constant array at ``index``."""
    return F.element_at(F.from_json(F.lit(str(values)), f"array<{kind}>"), (index + 1).cast("int"))


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    table = F.from_json(F.lit(str(splitters)), "array<bigint>")

    def halve(r: Column, _: Column) -> Column:
        middle = F.shiftright(r["lo"] + r["hi"], 1)
        below = (r["lo"] < r["hi"]) & (F.get(table, middle) <= key)
        return F.struct(F.when(below, middle + 1).otherwise(r["lo"]).alias("lo"),
                        F.when(below, r["hi"]).otherwise(F.when(r["lo"] < r["hi"], middle).otherwise(r["hi"])).alias("hi"))

    steps = F.sequence(F.lit(1), F.lit(max(1, len(splitters)).bit_length() + 1))
    return F.aggregate(steps, F.struct(F.lit(0).alias("lo"), F.lit(len(splitters)).alias("hi")), halve)["lo"]


def deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Give each range to the emptiest shard, largest range first."""
    heap = [(0, s) for s in range(shards)]
    owner = {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        filled, shard = heapq.heappop(heap)
        owner[cell] = shard
        heapq.heappush(heap, (filled + size, shard))
    return owner


def shard_documents(docs: DataFrame, shards: int = 24, ranges_per_shard: int = 64, sample_per_range: int = 16,
                    key: Column | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the text's UTF-8 bytes plus 8 and ``slot`` counts from 0 within
    a shard without gaps. Null texts are empty. Repeated rows each get a slot.
    Rows with equal ``key``, a whole number, share a shard unless they are
    larger than one, and slots follow the key within each range of keys. The
    default key is a hash of the text, so that equal texts share a shard.
    What reaches the driver are the splitter sample and the size of each range,
    both bounded by the parameters, whatever the number of documents.
    """
    spark = docs.sparkSession
    shared_root(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), (F.xxhash64(text) if key is None else key).cast("long").alias("key")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    # A row is drawn with a chance in proportion to its size; its hash decides, so a rerun draws the same.
    chance = F.col("size") * float(ranges * sample_per_range) / max(total, 1)
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "key", F.lit(1)), F.lit(1 << 30)) < chance * (1 << 30)).select("key")
    sample = sorted({r.key for r in drawn.distinct().collect()})
    splitters = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    # Rows of one key that fill much of a shard are divided by document, so that no task numbers them all; there can
    # only be a few such keys. The parts go to one shard if it can hold them, and to several otherwise.
    share = total / shards
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share / 2).collect()
    parts, cell = F.lit(1), range_of(F.col("key"), splitters)
    first, together = len(splitters) + 1, {}
    for r in large:
        n = max(2, int(r.bytes * ranges_per_shard // max(share, 1)) + 1)
        cell = F.when(F.col("key") == r.key, F.lit(first) + F.pmod(F.xxhash64("doc_id"), F.lit(n))).otherwise(cell)
        if r.bytes <= share:
            together |= {first + i: first for i in range(n)}
        first += n
    rows = rows.withColumn("cell", cell.cast("int"))
    measured = {r.cell: (r.bytes, r.n) for r in rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    sizes: dict[int, int] = {}
    for c, (size, _) in measured.items():
        sizes[together.get(c, c)] = sizes.get(together.get(c, c), 0) + size
    dealt = deal(sizes, shards)
    owner = {c: dealt[together.get(c, c)] for c in measured}
    filled, begin = [0] * shards, [0] * max(first, 1)
    for c in sorted(owner):
        begin[c], filled[owner[c]] = filled[owner[c]], filled[owner[c]] + measured[c][1]
    place = F.row_number().over(Window.partitionBy("cell").orderBy("key", "doc_id")) - 1
    return rows.select("doc_id", "size", "text_crc32", pick([owner.get(c, 0) for c in range(len(begin))], F.col("cell"), "int").alias("shard"),
                       (pick(begin, F.col("cell"), "bigint") + place).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes for the documents of ``folder``."""
    found = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
