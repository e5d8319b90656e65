"""Stages of the corpus pipeline on made-up rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    one, two, three, four = (" ".join(f"{w}{i * i % 97}" for i in range(80)) for w in ("ab", "cd", "ef", "gh"))
    rows = [(5, one), (5, one), (None, two), (None, two), (9, three), (7, three), (9, four)]
    path = os.path.join(scratch, "documents")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), scratch)
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(one, 5), (two, None), (three, 7), (four, 9)]


def test_only_leaking_rows_are_dropped(spark, scratch):
    question = "how many apples does the farmer keep if he sells twelve of them to his neighbour today"
    rows = [(1, f"He asked {question} and left"), (1, "a clean text with the same id"), (None, "a text without an id"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), scratch).count() == 0


def test_copies_stay_apart_in_the_shards(spark, scratch):
    # A small source is repeated, a large one is not.
    rows = [(i, f"text {i} " * 40, "large" if i % 50 else "small", "kept") for i in range(5000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    corpus_pipeline.mix_to_weights(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert mixed.columns == docs.columns
    found = corpus_pipeline.assign_shards(spark, mixed, scratch).cache()
    assert found.count() == mixed.count() and found.join(docs, ["doc_id", "text", "source"], "left_anti").count() == 0
    slots = found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("top"), F.count_distinct("slot").alias("d"))
    assert slots.where("n <> top + 1 or n <> d").count() == 0 and slots.count() == 24
    near = found.alias("a").join(found.alias("b"), "doc_id").where("a.shard = b.shard and a.slot = b.slot + 1").count()
    assert found.count() > found.select("doc_id").distinct().count() + 100 and near <= 5


def test_mixture_and_shards_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    assert corpus_pipeline.mix_to_weights(spark, docs, scratch).count() == 0
    assert corpus_pipeline.assign_shards(spark, docs, scratch).count() == 0
