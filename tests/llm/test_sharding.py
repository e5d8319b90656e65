"""Shards of texts with many copies."""

from pyspark.sql import functions as F

from orderscope.llm.sharding import shard_documents


def test_copies_share_a_shard_if_they_fit(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), F.col("id") + 100000).alias("text"))
    # Copies of one text fill 0.6 of a shard, those of another one 2 shards.
    copies = spark.range(10000, 10250).select("id", F.lit("a text of 26 bytes in all.")).union(spark.range(20000, 20830).select("id", F.lit("another one of 26 bytes....")))
    found = shard_documents(texts.union(copies), shards=10).cache()
    spread = {k: found.where(F.col("doc_id").between(k, k + 9999)).select("shard").distinct().count() for k in (10000, 20000)}
    assert spread[10000] == 1 and spread[20000] > 1
    sizes = [r.s for r in found.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 10 and max(sizes) < 1.1 * min(sizes)
    gaps = found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("top"), F.count_distinct("slot").alias("d"))
    assert gaps.where("n <> top + 1 or n <> d").count() == 0
