"""Personal data, licences, language, benchmark leaks, mixing, shards and the pipeline, on made-up rows."""

import math
import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderscope.llm.langid import document_languages, identify_language
from orderscope.llm.licenses import rules, scan_licenses
from orderscope.llm.mixing import mix_sources
from orderscope.llm.pii import find_pii
from orderscope.llm.sharding import shard_documents


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")


def test_personal_data_by_format(spark):
    texts = ["é mail a.b+c@ex-1.co.uk, 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "+1 (017) 555-7713 or +12", None, "", "x" * 50_000 + "@" + "y" * 50_000, "1" * 100_000, "a@b.c_d@e.f"]
    got = {r.doc_id: r for r in find_pii(_docs(spark, texts)).collect()}
    assert got[0].base_spans == ["email:7:23", "ip:25:35"]
    assert got[1].base_spans == ["card:5:24"] and got[2].base_spans == ["phone:0:17"]
    assert all(not got[i].base_spans for i in (3, 4, 5, 6)) and got[7].n_email == 2
    assert find_pii(_docs(spark, texts).limit(0)).count() == 0


def test_contexts_of_known_entities_find_others(spark):
    texts = [f"Please call phone: +1 (017) 555-77{i:02d} today" for i in range(8)]
    texts += ["Please call phone: 555-0199-22 today", "the part number is 555-0199-23 here"]
    got = {r.doc_id: r.spans for r in find_pii(_docs(spark, texts)).collect()}
    assert got[8] == ["context:19:30"] and got[9] == []


def test_licenses(spark):
    texts = ["Released under the MIT License.", "SPDX-License-Identifier: GPL-3.0-or-later", "the mit\n license, MIT-License", None, "",
             "This work is licensed under CC BY-NC 4.0.", "the licensed driver sat under the tree", "Kalt ÉMIT license"]
    got = {r.doc_id: r for r in scan_licenses(_docs(spark, texts)).collect()}
    assert [got[i].labels for i in range(8)] == ["mit", "gpl", "mit", "", "", "cc-by-nc", "", ""]
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (5, 2, 1, 3)
    assert (got[0].base_labels, got[1].base_labels, got[3].n_words, got[3].first_word) == ("mit", "", 0, None)
    assert got[1].score == 1.0 and got[6].score == 0.0 and len(rules()) > 200


def test_language_of_held_out_documents(spark, sf001):
    rows = document_languages(spark, sf001).where("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_language_of_odd_texts(spark):
    texts = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("", None), ("123 … !", None), ("日本語", None),
             ("the" * 10_000, None), ("ET LE CHIEN", None)]
    df = spark.createDataFrame([(i, t, k, "x") for i, (t, k) in enumerate(texts)], "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in identify_language(df, F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 6, 7)] == ["en", "fr", "und", "und", "und", "en", "fr"]
    assert got[5].lang_pred in ("en", "fr") and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_language(df.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()} == {"und"}


def test_mixing_meets_entropy_and_repeats(spark):
    sizes = {"a": 3000, "b": 300, "c": 60, None: 30}
    rows = [(i, "word " * 40, s, 1.0) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, weight double")
    got = mix_sources(df, entropy=0.7, most_repeats=100.0, block_tokens=5000).groupBy("source").agg(
        F.sum("_tokens").alias("n"), F.max("_weight").alias("w"), F.max("_copy").alias("c")).collect()
    total = sum(r.n for r in got)
    assert abs(total - 50 * len(rows)) < 0.01 * total and all(abs(r.n / total - r.w) < 0.01 for r in got)
    assert abs(-sum(r.w * math.log(r.w) for r in got) / math.log(4) - 0.7) < 1e-3
    few = mix_sources(df, entropy=1.0, most_repeats=2.0).groupBy("source").agg(F.max("_copy").alias("c")).collect()
    assert max(r.c for r in few) <= 2
    assert mix_sources(df.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = [None, "", *[f"text {i} " * (1 + i % 50) for i in range(3000)], *["copy"] * 40]
    got = shard_documents(_docs(spark, texts), shards=24).collect()
    shards = {}
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(got) == len(texts) and len(shards) == 24 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert len({r.shard for r in got if r.doc_id > 3001}) == 1
    hot = shard_documents(_docs(spark, ["the same text"] * 2400), shards=24).groupBy("shard").count().collect()
    assert len(hot) == 24 and max(r[1] for r in hot) <= 1.2 * min(r[1] for r in hot)
    assert shard_documents(_docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_keeps_and_drops(spark, data_root, table):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() and result.join(docs, "doc_id", "left_anti").count() == 0
