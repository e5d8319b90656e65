"""Keyword answers: tag review messages with the first matching keyword.

The ordered keyword list is small and does not grow with the data, so it is
packed into one array value and every message is matched
locally with higher-order functions: no shuffle of the messages, which can be
thousands of characters long, and every message is read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _first_match(text: Column, rules: Column) -> Column:
    hits = F.filter(rules, lambda r: F.instr(text, r["keyword"]) > 0)
    return F.try_element_at(hits, F.lit(1))


def match_keywords(texts: DataFrame, keywords: DataFrame, text_col: str, id_cols: list[str]) -> DataFrame:
    """Add ``keyword`` and ``answer`` of the first keyword (by priority) found in ``text_col``.

    Matching is a case-sensitive substring test without trimming or Unicode
    normalisation. Texts with no match get NULLs. Every text keeps its own row,
    also where ids repeat.
    """
    rules = keywords.agg(F.sort_array(F.collect_list(F.struct("priority", "keyword", "answer")))).scalar()
    hit = _first_match(F.col(text_col), F.col("_rules"))
    return (texts.select(*id_cols, text_col, rules.alias("_rules"))
            .select(*id_cols, hit["keyword"].alias("keyword"), hit["answer"].alias("answer")))


def tag_review_keywords(t) -> DataFrame:
    """First matching keyword and its answer for every first review record with a message."""
    reviews = t.first_reviews_with("review_id", "review_comment_message").filter(
        F.col("review_comment_message").isNotNull())
    return match_keywords(reviews, t.faq_keywords, "review_comment_message", ["review_id"])


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Keyword answers from a file with one JSON object of ``keyword: answer`` pairs, tried in the object's order.

    A keyword that occurs twice keeps its first place and its last answer.
    """
    pairs = (spark.read.text(path, wholetext=True)
             .select(F.posexplode(F.map_entries(F.from_json("value", "map<string,string>"))).alias("place", "pair")))
    kept = pairs.groupBy(F.col("pair.key").alias("keyword")).agg(
        F.min("place").alias("place"), F.max_by("pair.value", "place").alias("answer"))
    return kept.select(F.row_number().over(Window.orderBy("place")).alias("priority"), "keyword", "answer")


def answer_reviews(t, keywords: DataFrame, default: str) -> DataFrame:
    """``(review_id, keyword, answer)`` of every first review record with a message; ``default`` where nothing matches."""
    reviews = t.first_reviews_with("review_id", "review_comment_message").where("review_comment_message is not null")
    return match_keywords(reviews, keywords, "review_comment_message", ["review_id"]).withColumn(
        "answer", F.when(F.col("keyword").isNull(), default).otherwise(F.col("answer")))


def answer_usage(answers: DataFrame, keywords: DataFrame, default: str) -> DataFrame:
    """Messages that each keyword answered, in matching order; the default answer comes last, without a keyword."""
    served = answers.groupBy(F.col("keyword").alias("served")).agg(F.count("*").alias("n"))
    last = keywords.agg((F.count("*") + 1).cast("int").alias("priority"), F.lit(None).cast("string").alias("keyword"),
                        F.lit(default).alias("answer"))
    return (keywords.union(last).join(served, F.col("keyword").eqNullSafe(F.col("served")), "left")
            .select(F.col("priority").alias("position"), "keyword", "answer", F.coalesce("n", F.lit(0)).alias("messages")))


TAG_REVIEW_KEYWORDS_SQL = """
WITH r AS (
  SELECT review_id, review_comment_message AS msg FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1),
m AS (
  SELECT r.review_id, k.keyword, k.answer,
         row_number() OVER (PARTITION BY r.review_id ORDER BY k.priority, k.keyword) AS rk
  FROM r JOIN faq_keywords k ON strpos(r.msg, k.keyword) > 0)
SELECT r.review_id, m.keyword, m.answer
FROM r LEFT JOIN m ON m.review_id = r.review_id AND m.rk = 1
WHERE r.msg IS NOT NULL
"""
