"""Mix document sources to target weights for a token budget.

Source shares are raised to a power between 0 (all equal) and 1 (as they are).
Bisection finds the power that meets a target entropy without repeating any
source too often. Each source then fills its part of the budget with whole
passes over its documents and one partial pass, every pass in its own
permuted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderscope.plans.jobs import shared_root

BITS = 40
# A plan of at most this many sources goes to every task, so that documents stay where they are.
MOST_SHARED = 100_000
ADDED = ("_copy", "_block", "_tokens", "_weight")


def tokens_of(text: Column) -> Column:
    """Estimated tokens: one for every four bytes, at least one, so that empty texts are carried along."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text.cast("string"), F.lit(""))) / 4)).cast("long")


def source_weights(tokens: DataFrame, budget_ratio: float, entropy: float, most_repeats: float) -> DataFrame:
    """Weights of ``(source_key, tokens)`` rows: ``exponent``, ``weight`` and ``repeats`` for each source.

    ``entropy`` is the target as a share of the largest possible entropy. The
    exponent is the largest that reaches it, but not so small that a source
    would repeat more than ``most_repeats`` times: the repetition limit wins.
    """
    def moment(a: Column) -> Column:
        """Sums of p^a and of p^a ln p over all sources."""
        return F.aggregate("shares", F.struct(F.lit(0.0).alias("z"), F.lit(0.0).alias("s")), lambda t, p: F.struct(
            (t["z"] + F.pow(p, a)).alias("z"), (t["s"] + F.pow(p, a) * F.log(p)).alias("s")))

    def bisect(too_large) -> Column:
        """Largest exponent in [0, 1] at which ``too_large`` still fails, given that it holds above it."""
        def halve(r: Column, _: Column) -> Column:
            middle = (r["lo"] + r["hi"]) / 2
            over = too_large(middle)
            return F.struct(F.when(over, r["lo"]).otherwise(middle).alias("lo"), F.when(over, middle).otherwise(r["hi"]).alias("hi"))

        inside = F.aggregate(F.sequence(F.lit(1), F.lit(40)), F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi")), halve)["lo"]
        return F.when(too_large(F.lit(1.0)), inside).otherwise(1.0)

    def low_entropy(a: Column) -> Column:
        m = moment(a)
        return F.log(m["z"]) - a * m["s"] / m["z"] < entropy * F.log(F.size("shares")) - 1e-9

    def repeats_fit(a: Column) -> Column:
        return budget_ratio * F.pow(F.array_min("shares"), a - 1) / moment(a)["z"] <= most_repeats

    total = tokens.agg(F.sum("tokens").alias("total"), F.collect_list(F.col("tokens").cast("double")).alias("all"))
    shares = total.select("total", F.transform("all", lambda n: n / F.col("total")).alias("shares"))
    # With every source at its own share repeats are lowest, so the limit bounds the exponent from below.
    least = F.when(repeats_fit(F.lit(0.0)), 0.0).otherwise(bisect(repeats_fit))
    exponent = shares.select("total", "shares", F.greatest(bisect(low_entropy), least).alias("exponent"))
    norm = exponent.select("total", "exponent", moment(F.col("exponent"))["z"].alias("z"))
    weight = F.pow(F.col("tokens") / F.col("total"), F.col("exponent")) / F.col("z")
    return (tokens.crossJoin(F.broadcast(norm)).withColumn("weight", weight)
            .withColumn("repeats", F.col("weight") * budget_ratio * F.col("total") / F.col("tokens"))
            .select("source_key", "tokens", "exponent", "weight", "repeats"))


def order_in_pass(nth: Column, seed: int) -> Column:
    """Pseudo-random place of a document in pass ``nth``; equal rows share a place."""
    return F.pmod(F.xxhash64(F.lit(seed), nth.cast("int"), "content"), F.lit(1 << BITS))


def mix_sources(docs: DataFrame, budget_ratio: float = 1.0, entropy: float = 0.95, most_repeats: float = 4.0,
                block_tokens: int = 1 << 20, seed: int = 42) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture takes it, possibly never.

    The budget is ``budget_ratio`` times all tokens. Added columns: ``_copy``
    (the pass, from 0), ``_block`` (where the copy goes in the training order;
    every block has the target mixture), ``_tokens`` and ``_weight``. Rows
    without a source form one source of their own. Rows equal in id and text
    are taken together. An empty table gives no rows. Columns of ``docs`` that
    have the name of an added one are replaced.

    A source of any size is cut into cells of its permuted order; only the one
    cell in which its budget ends is sorted. Documents stay where they are read
    unless there are more than MOST_SHARED sources.
    """
    shared_root(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ADDED]
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(F.struct(*columns).alias("_row"), F.xxhash64("doc_id", "text").alias("content"),
                       key.alias("source_key"), tokens_of(F.col("text")).alias("tokens"))
    totals = rows.groupBy("source_key").agg(F.sum("tokens").alias("tokens")).checkpoint()
    share = F.broadcast if totals.count() <= MOST_SHARED else lambda table: table
    plan = (source_weights(totals, budget_ratio, entropy, most_repeats)
            .withColumn("passes", F.floor("repeats").cast("int"))
            .withColumn("rest", F.round((F.col("repeats") - F.col("passes")) * F.col("tokens"))))
    last = (rows.join(share(plan.select("source_key", "passes", "rest")), "source_key")
            .select("source_key", "tokens", "rest", order_in_pass(F.col("passes"), seed).alias("place"))
            .withColumn("cell", F.shiftright("place", BITS - 10)))
    by_cell = Window.partitionBy("source_key").orderBy("cell")
    cells = (last.groupBy("source_key", "cell", "rest").agg(F.sum("tokens").alias("n"))
             .withColumn("upto", F.sum("n").over(by_cell)).withColumn("before", F.col("upto") - F.col("n")))
    edge = cells.where("before <= rest and upto > rest").select("source_key", "cell", "before")
    in_cell = Window.partitionBy("source_key").orderBy("place")
    cut = (last.join(share(edge), ["source_key", "cell"]).withColumn("upto", F.col("before") + F.sum("tokens").over(in_cell))
           .groupBy("source_key").agg(F.coalesce(F.min(F.when(F.col("upto") > F.col("rest"), F.col("place"))), F.lit(1 << BITS)).alias("stop")))
    plan = plan.join(cut, "source_key", "left").withColumn("stop", F.coalesce("stop", F.lit(1 << BITS)))
    blocks = F.greatest(F.lit(1), F.ceil(F.sum("tokens").over(Window.partitionBy(F.lit(1))) * budget_ratio / block_tokens))
    plan = plan.withColumn("blocks", blocks).drop("tokens").checkpoint()
    copies = (rows.join(share(plan), "source_key").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("passes"))))
              .withColumn("place", order_in_pass(F.col("_copy"), seed)).where("_copy < passes or place < stop"))
    spot = (F.col("_copy") + F.col("place") / float(1 << BITS)) / F.col("repeats") * F.col("blocks")
    return copies.select("_row.*", "_copy", F.least(F.floor(spot), F.col("blocks") - 1).cast("long").alias("_block"),
                         F.col("tokens").alias("_tokens"), F.col("weight").alias("_weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of the documents of ``folder``: which document is read in which pass and block."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", F.col("_copy").alias("copy"), F.col("_block").alias("block"),
                                    F.col("_tokens").alias("tokens"), F.col("_weight").alias("weight"))
