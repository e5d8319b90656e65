"""Search for many phrases at once, with one pass over each text.

All phrases go into an automaton that reads a text once, however many phrases
there are. Phrases are sent to the tasks in blocks of bounded size, so the list
may grow with the data; each block costs one more pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters of phrases sent at once. The automaton takes about 50 bytes for each.
BLOCK_CHARACTERS = 2 << 20


def automaton(phrases: list[tuple[int, str]]) -> ahocorasick.Automaton:
    """Automaton that reports the smallest number given for each phrase."""
    out = ahocorasick.Automaton()
    for number, phrase in sorted(phrases, reverse=True):
        out.add_word(phrase, number)
    out.make_automaton()
    return out


def phrase_blocks(phrases: DataFrame, number: str, phrase: str, characters: int) -> Iterator[list[tuple[int, str]]]:
    """The (number, phrase) rows in blocks of about ``characters``; empty phrases are left out."""
    phrases = phrases.select(number, phrase).where(F.length(phrase) > 0)
    blocks = 1 + (phrases.agg(F.sum(F.length(phrase))).first()[0] or 0) // characters
    for block in range(blocks):
        found = phrases.where(F.pmod(F.xxhash64(phrase), F.lit(blocks)) == block).collect()
        if found:
            yield [tuple(r) for r in found]


def match_many_keywords(texts: DataFrame, keywords: DataFrame, text_col: str, id_cols: list[str],
                        characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Like ``match_keywords``, for keyword lists of any length: the first keyword by priority that a text holds.

    Keywords of equal priority are tried in alphabetical order. An empty
    keyword matches every text, as any text contains it.
    """
    ranked = keywords.select(F.struct("priority", "keyword", "answer").alias("rule")).distinct()
    ranked = ranked.select(F.xxhash64("rule").alias("_id"), "rule.*")
    empty = ranked.where("keyword = ''").agg(F.min(F.struct("priority", "keyword"))).first()[0]
    rows = texts.select(*id_cols, F.col(text_col).alias("_text"), F.lit(empty.priority if empty else None).cast("long").alias("_priority"),
                        F.lit("" if empty else None).cast("string").alias("_keyword"))
    spark = texts.sparkSession
    for block in phrase_blocks(ranked, "priority", "keyword", characters):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            lowest: dict[str, int] = {}
            for priority, keyword in sent.value:
                lowest[keyword] = min(priority, lowest.get(keyword, priority))
            order = sorted((p, k) for k, p in lowest.items())
            found = automaton([(i, k) for i, (_, k) in enumerate(order)])
            for batch in batches:
                *ids, texts, priorities, words = batch.columns
                best = []
                for text, *old in zip(texts.to_pylist(), priorities.to_pylist(), words.to_pylist()):
                    at = min((i for _, i in found.iter(text)), default=None) if text else None
                    hits = [x for x in (tuple(old), at is not None and order[at]) if x and x[0] is not None]
                    best.append(min(hits, default=(None, None)))
                yield pa.record_batch([*ids, texts, pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())],
                                      names=batch.schema.names)

        rows = rows.mapInArrow(search, rows.schema)
    answers = keywords.groupBy(F.col("priority").cast("long").alias("_priority"), F.col("keyword").alias("_keyword")).agg(F.min("answer").alias("answer"))
    return rows.drop("_text").join(answers, ["_priority", "_keyword"], "left").select(*id_cols, F.col("_keyword").alias("keyword"), "answer")


def count_phrases(texts: DataFrame, phrases: DataFrame, text_col: str, flag: Column, characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``(phrase, texts, flagged)``: how many texts hold each phrase, and how many of them meet ``flag``.

    ``phrases`` has one column. A text counts once for each phrase, and phrases inside other phrases count too.
    """
    name = phrases.columns[0]
    rows = texts.select(F.col(text_col).alias("text"), F.coalesce(flag, F.lit(False)).alias("flag")).where("text is not null")
    schema = T.StructType([T.StructField("phrase", T.StringType()), T.StructField("texts", T.LongType()), T.StructField("flagged", T.LongType())])
    out = texts.sparkSession.createDataFrame([], schema)
    numbered = phrases.select(F.lit(0).alias("number"), F.col(name).alias("phrase")).distinct()
    for block in phrase_blocks(numbered, "number", "phrase", characters):
        sent = texts.sparkSession.sparkContext.broadcast([phrase for _, phrase in block])

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            found = automaton(list(enumerate(sent.value)))
            held, flagged = Counter(), Counter()
            for batch in batches:
                for text, flag in zip(*(c.to_pylist() for c in batch.columns)):
                    hits = {i for _, i in found.iter(text)}
                    held.update(hits)
                    if flag:
                        flagged.update(hits)
            yield pa.record_batch([pa.array([sent.value[i] for i in held], pa.string()), pa.array(held.values(), pa.int64()),
                                   pa.array([flagged[i] for i in held], pa.int64())], names=schema.names)

        out = out.union(rows.mapInArrow(count, schema))
    return out.groupBy("phrase").agg(F.sum("texts").alias("texts"), F.sum("flagged").alias("flagged"))


def faq_gaps(t, most_score: int = 3) -> DataFrame:
    """Phrases that recur in review messages which no keyword answers.

    Buyers' own review titles serve as candidate phrases, so no list of
    phrases has to be written. ``low_rated`` counts the messages with a score
    of at most ``most_score``.
    """
    reviews = t.first_reviews_with("review_id", "review_score", "review_comment_title", "review_comment_message")
    rules = t.faq_keywords.agg(F.collect_list("keyword")).scalar()
    held = F.exists("_rules", lambda k: F.instr(F.col("review_comment_message"), k) > 0)
    open_messages = reviews.where("review_comment_message is not null").withColumn("_rules", rules).where(~held)
    titles = reviews.select(F.col("review_comment_title").alias("phrase")).where(F.length(F.trim("phrase")) > 0).distinct()
    found = count_phrases(open_messages, titles, "review_comment_message", F.col("review_score") <= most_score)
    return found.select("phrase", F.col("texts").alias("messages"), F.col("flagged").alias("low_rated"))


FAQ_GAPS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
                 FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1),
m AS (SELECT review_comment_message AS msg, review_score FROM r
      WHERE msg IS NOT NULL AND NOT EXISTS (SELECT 1 FROM faq_keywords k WHERE contains(r.review_comment_message, k.keyword))),
p AS (SELECT DISTINCT review_comment_title AS phrase FROM r WHERE trim(review_comment_title, ' ') <> '')
SELECT phrase, count(*) AS messages, count(*) FILTER (WHERE review_score <= 3) AS low_rated
FROM p JOIN m ON contains(m.msg, p.phrase) GROUP BY 1
"""
