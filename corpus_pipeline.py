"""Prepare a document table for training: language, duplicates, benchmark leaks, mixture and shards.

Each stage takes the documents its predecessor kept. :func:`run` stores the
result of every stage as Parquet in the folder that ``spark.checkpoint.dir``
names, so a lost executor costs one task and not the stages before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.decontaminate import contaminated
from orderscope.llm.langid import UNDETERMINED, identify_language
from orderscope.llm.mixing import mix_sources
from orderscope.llm.sharding import shard_documents
from orderscope.llm.simhash import simhash_groups
from orderscope.plans.jobs import shared_root
from orderscope.sources.io import join_path


def document_id() -> Column:
    """The document's id, or one made from its text where the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no single language."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = identify_language(docs.select("text", "lang", others), learn_from=F.lit(True), keep_text=True)
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5))
    return known.select("text", "others.*").select(*docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Stored Parquet rows with ``_row``, a number that no other row has and that is the same in every scan."""
    files = sorted(r.file_path for r in docs.select("_metadata.file_path").distinct().collect())
    numbers = spark.createDataFrame([(path, i << 40) for i, path in enumerate(files)], "_file string, _first long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    return placed.join(F.broadcast(numbers), "_file").select(*docs.columns, (F.col("_first") + F.col("_at")).alias("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows are told apart by their place in the stored table, since ids can be
    null or repeated.
    """
    rows = number_rows(spark, docs)
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words_per_shingle=4, most_bits=4)
    named = rows.select("_row", document_id().alias("id")).join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    kept = named.groupBy("component_id").agg(F.min(F.struct("id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark, also with other numbers or names.

    Rows are told apart by their place in the stored table: a clean document that shares its id with a leak stays.
    """
    benchmark = spark.read.parquet(join_path(folder, "benchmark.parquet"))
    rows = number_rows(spark, docs)
    leaks = contaminated(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row"))
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as the mixture asks for; a document can come several times or not at all.

    Rows are stored in training order: block after block, each with the target mixture.
    """
    mixed = mix_sources(docs)
    return mixed.orderBy("_block", F.xxhash64("doc_id", "text", "_copy")).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``shard`` and their ``slot`` there.

    A shard takes whole stretches of the stored order and keeps them in order,
    so the copies of a document stay as far apart as the mixture has put them.
    """
    rows = number_rows(spark, docs)
    placed = shard_documents(rows.select(F.col("_row").alias("doc_id"), "text"), shards=24, key=F.col("doc_id"))
    placed = placed.withColumnRenamed("doc_id", "_row")
    kept = [c for c in docs.columns if c not in placed.columns]
    return rows.select("_row", *kept).join(placed, "_row").drop("_row")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns what the last one returns."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    target = join_path(shared_root(spark), "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        path = join_path(target, f"stage={k}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
