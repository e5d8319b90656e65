"""Find personal data: fixed formats first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by format.
These seed entities teach patterns: the words before them ("phone:", "card no.")
and whether digits alone or letters too follow. Patterns that mostly introduce
known entities, and whose words seldom stand before anything else, point to
further identifiers in other formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.spans import match_spans
from orderscope.plans.jobs import shared_root

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where its first run of characters begins or where the
# last match ended. Saying so keeps the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_VALUE = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
# An identifier of unknown format: digits in groups with single marks or brackets between them, or 6 or more letters,
# digits and joining marks with a digit among them.
DIGITS = r"[0-9]++(?![A-Za-z@])"
NUMBER = rf"\(?{DIGITS}(?:(?:\)[\x20-]?|[\x20.-]\(?){DIGITS})*+"
IDENTIFIER = rf"(?<![A-Za-z0-9@._+-])(?:{NUMBER}|(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9](?:[._@-]?[A-Za-z0-9]){{5,}}+)"
# The contexts of an entity are the last word and the last two words before it, with the marks between them.
LETTER = r"A-Za-z\x{C0}-\x{24F}"
CONTEXTS = (rf"[{LETTER}]+[^0-9{LETTER}]{{0,4}}$", rf"[{LETTER}]+[^0-9{LETTER}]{{1,3}}[{LETTER}]+[^0-9{LETTER}]{{0,4}}$")
# Marks that can stand before a word without a space between them.
OPENING = "([{<\"'*_-"
# Words are first looked up by so many hash values, a table of bounded size that every task can hold.
BUCKETS = 1 << 18
ENTITY = "array<struct<kind:int,start:int,end:int,value:string,contexts:array<string>>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def contexts_of(before: Column) -> Column:
    """Lower-cased words that lead up to an entity: the last one and the last two, as far as there are any."""
    near = F.lower(F.regexp_replace(F.substring(before, -60, 60), r"\s+", " "))
    return F.filter(F.array(*[F.regexp_extract(near, c, 0) for c in CONTEXTS]), lambda c: c != "")


def identifying(value: Column) -> Column:
    """Whether a value of unknown format can identify someone: numbers of 7 to 15 digits that are no wrong IP address."""
    number = F.length(digits(value)).between(7, 15) & ~value.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    return value.rlike("[A-Za-z]") | number


def entities(text: Column, kind: int, pattern: str, valid) -> Column:
    spans = F.filter(match_spans(text, pattern), lambda s: valid(s["value"]))
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        contexts_of(s["before"]).alias("contexts"))).cast(ENTITY)


def format_entities(text: Column) -> Column:
    """Entities found by format, ordered by kind and place."""
    valid = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(IP_VALUE),
        "card": lambda v: F.length(digits(v)).between(16, 19) & luhn(digits(v)),
        "phone": lambda v: F.length(digits(v)).between(8, 15),
    }
    gates = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    numeric = text.rlike("[0-9]")
    nothing = F.array().cast(ENTITY)
    return F.concat(*[F.when(gates.get(k, numeric), entities(text, i, PATTERNS[k], valid[k])).otherwise(nothing)
                      for i, k in enumerate(KINDS)])


def telling_words(seen: DataFrame, texts: DataFrame, least_values: int, least_share: float) -> DataFrame:
    """``last``: hashes of words with enough values after them, at no less than ``least_share`` of the word's places.

    This leaves out words such as "the", which stand before anything.
    """
    often = (seen.groupBy("last").agg(F.count_distinct("row", "start").alias("n"), F.approx_count_distinct("value").alias("values"))
             .where(F.col("values") >= least_values).checkpoint())
    bucket = F.pmod("last", F.lit(BUCKETS)).alias("bucket")
    words = texts.select(F.explode(F.split(F.translate("text", "\t\r\n", "   "), " ")).alias("word")).where("word <> ''")
    places = (words.select(F.xxhash64(F.lower(F.ltrim("word", F.lit(OPENING)))).alias("last")).select("last", bucket)
              .join(F.broadcast(often.select(bucket).distinct()), "bucket", "left_semi")
              .groupBy("last").agg(F.count("*").alias("places")))
    return often.join(places, "last", "left").where(F.col("n") >= least_share * F.coalesce("places", F.lit(0))).select("last")


def learn_contexts(seen: DataFrame, rounds: int, least_values: int, confidence: float) -> DataFrame:
    """``(context, numeric)`` of the patterns that introduce personal data.

    ``seen`` has ``(context, numeric, value, seed)`` rows, the edges of the graph
    of patterns and values. A pattern's trust is the mean trust of its distinct
    values; a value's trust is 1 for seeds, else that of its best pattern, so
    trust spreads from seeds to values that share their patterns and on to
    further patterns. Patterns with fewer than ``least_values`` values or less
    than ``confidence`` get no say.
    """
    pattern = ["context", "numeric"]
    edges = seen.groupBy(*pattern, "value").agg(F.max("seed").alias("seed")).checkpoint()
    trusted = edges.withColumn("trust", F.col("seed").cast("double"))
    for k in range(rounds):
        contexts = (trusted.groupBy(*pattern).agg(F.count("*").alias("n"), F.avg("trust").alias("trust"))
                    .where((F.col("n") >= least_values) & (F.col("trust") >= confidence)).select(*pattern, "trust"))
        if k + 1 < rounds:
            best = edges.join(contexts, pattern).groupBy("value").agg(F.max("trust").alias("best"))
            trusted = edges.join(best, "value", "left").withColumn(
                "trust", F.greatest(F.col("seed").cast("double"), F.coalesce("best", F.lit(0.0))))
    return contexts.select(*pattern)


def find_pii(docs: DataFrame, rounds: int = 3, least_values: int = 3, confidence: float = 0.7, least_share: float = 0.2) -> DataFrame:
    """Personal data of every document, one row each.

    Counts the entities found by format, lists them (``base_spans``) and lists
    all ``spans`` including identifiers that follow a trusted context of one or
    two words (kind ``context``), as ``kind:start:end`` in code points with
    exclusive ends. A context counts only if identifiers follow its last word
    at no less than ``least_share`` of the word's places in all texts. Numbers that fail the check of
    their format, such as card numbers, are never taken. Null and empty
    texts hold nothing. Repeated ids stay separate rows; extra columns are
    ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", format_entities(F.col("text")).alias("base"),
        F.when(F.col("text").rlike("[0-9]"), entities(F.col("text"), len(KINDS), IDENTIFIER, identifying))
        .otherwise(F.array().cast(ENTITY)).alias("maybe"))
    free = F.filter("maybe", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    # The row number in its partition tells apart rows with the same id.
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", free.alias("maybe")).checkpoint()
    pattern = [F.explode("e.contexts").alias("words"), (~F.col("e.value").rlike("[A-Za-z]")).alias("numeric")]
    seen = (rows.select("row", F.explode(F.concat("base", "maybe")).alias("e"))
            .select(*pattern, F.xxhash64(F.trim(F.get("e.contexts", F.lit(0)))).alias("last"), "row", "e.start", F.xxhash64("e.value").alias("value"), (F.col("e.kind") < len(KINDS)).cast("int").alias("seed"))
            .withColumn("context", F.xxhash64("words")))
    telling = telling_words(seen, docs.select(text.alias("text")), least_values, least_share)
    contexts = learn_contexts(seen.join(telling, "last", "left_semi"), rounds, least_values, confidence)
    found = (rows.where(F.size("maybe") > 0).select("row", F.explode("maybe").alias("e")).select("row", "e", *pattern)
             .withColumn("context", F.xxhash64("words")).join(contexts, ["context", "numeric"], "left_semi")
             .groupBy("row").agg(F.array_sort(F.collect_set("e")).alias("more")))
    names = F.array(*map(F.lit, (*KINDS, "context")))

    def write(c: Column) -> Column:
        return F.transform(c, lambda e: F.concat_ws(":", F.get(names, e["kind"]), e["start"], e["end"]))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda e: e["kind"] == kind)).cast("long")

    more = F.coalesce("more", F.array().cast(ENTITY))
    return rows.join(found, "row", "left").select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        write(F.col("base")).alias("base_spans"), write(F.concat("base", more)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of ``folder``, with a digest of the spans found by format."""
    found = find_pii(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(F.array_join("base_spans", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
