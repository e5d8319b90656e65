"""Language-model scores of texts, from word counts and a hashed maximum-entropy model.

The model predicts every word from hashed features of the words before it:
the last word, the one before that (a skip feature) and both together. A word
is predicted in two steps, its class and then its place in the class, so one
prediction weighs two short lists instead of the whole vocabulary. Words
outside the model's vocabulary share one place in a class of its own, which the
first step settles, and their counts tell them apart.

Word counts cover all training texts and stay distributed. Weights are trained
in passes: every task follows the gradient over its own texts, and the changes
of all tasks are averaged where they touch the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.flat import flat_bytes, mix, row_blocks, row_words, word_hashes
from orderscope.sources.io import stored

WORD_BYTE = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Hashes that stand for the end of a text and for what precedes its first word.
END, START = np.uint64(0), np.uint64(1)
# Classes and places in a class, weight rows of each of the two steps, and predictions made at once.
SIDE, ROWS, STEP = 48, 1 << 14, 4096
# Weight rows that are averaged as one piece.
PIECE = 256
# Step size of the gradient.
RATE = np.float32(0.1)


def text_tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, row after the last, row of each token within the block, its hash).

    Tokens are the words of a text and then its end.
    """
    data, offsets = flat_bytes(texts)
    for i, j in row_blocks(offsets):
        part = LOWER[data[offsets[i]:offsets[j]]]
        starts, ends, row = row_words(WORD_BYTE[part], offsets[i:j] - offsets[i])
        last = np.cumsum(np.bincount(row, minlength=j - i)) + np.arange(j - i)
        tokens = np.full(len(row) + j - i, END)
        is_word = np.ones(len(tokens), bool)
        is_word[last] = False
        tokens[is_word] = word_hashes(part, starts, ends)
        yield i, j, np.repeat(np.arange(j - i), np.diff(last, prepend=-1)), tokens


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens for _, _, _, tokens in text_tokens(batch.column("text"))]
        if found:
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(token.view(np.int64)), pa.array(n)], names=["token", "n"])


@dataclass
class Model:
    """Frequent tokens with their counts and places, and the weights of the features.

    ``tokens`` is sorted. ``place`` is the token's class times SIDE plus its
    place there; tokens without a place of their own have ``other``. ``start``
    holds the frequencies of the classes and, below, of the places in each class.
    """

    tokens: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    other: int
    start: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, tokens: np.ndarray, counts: np.ndarray, total: int) -> Model:
        """A model that predicts each word by its frequency, whatever precedes it."""
        order = np.lexsort((tokens, -counts))[:SIDE * (SIDE - 1)]
        place = np.zeros(len(tokens), np.int64)
        place[order] = SIDE + np.arange(len(order))
        # Add one, so that a text with unknown words is never impossible.
        share = np.zeros(SIDE * SIDE)
        share[0], share[SIDE:SIDE + len(order)] = total - counts[order].sum() + 1.0, counts[order] + 1.0
        share = (share / share.sum()).reshape(SIDE, SIDE)
        start = np.vstack((share.sum(axis=1), share)).astype(np.float32)
        by_token = np.argsort(tokens)
        return cls(tokens[by_token], counts[by_token], place[by_token], 0, start,
                   np.zeros((2 * ROWS, SIDE), np.float32))

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token; only tokens with a place of their own are searched."""
        own = self.place != self.other
        known, place = np.append(self.tokens[own], END), np.append(self.place[own], self.other)
        at = np.searchsorted(known[:-1], tokens)
        return np.where(known[at] == tokens, place[at], self.other)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count or 0 if the token is not frequent, place) of each token."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), self.other)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.counts[at], 0), np.where(known, self.place[at], self.other)


def context_features(row: np.ndarray, tokens: np.ndarray) -> list[np.ndarray]:
    """Hashes of what precedes every token: the last word, the one before it, and both."""
    last, before = np.roll(tokens, 1), np.roll(tokens, 2)
    first = np.diff(row, prepend=-1) != 0
    last[first] = START
    before[first | np.roll(first, 1)] = START
    return [mix(last + np.uint64(2)), mix(before * np.uint64(3) + np.uint64(5)), mix(last * np.uint64(7) + mix(before))]


def predictions(model: Model, features: list[np.ndarray], place: np.ndarray) -> Iterator[tuple[slice, list]]:
    """Both steps of the next ``STEP`` predictions: (weight rows, odds of every choice, their sum, the right choice, which of them).

    Words without a place of their own need no second step, since they are alone in their class.
    """
    shift = np.uint64(64 - ROWS.bit_length() + 1)
    for k in range(0, len(place), STEP):
        part = slice(k, k + STEP)
        kind, at = np.divmod(place[part], SIDE)
        own = place[part] != model.other
        near, steps = [f[part] for f in features], []
        for salt, start, choice, which in ((np.uint64(0), model.start[0], kind, np.ones(len(kind), bool)),
                                           (kind[own].astype(np.uint64) + np.uint64(1), model.start[1 + kind[own]], at[own], own)):
            rows = [(mix((f[which] if steps else f) + salt) >> shift).astype(np.int64) + (ROWS if steps else 0) for f in near]
            logits = np.take(model.weights, rows[0], axis=0)
            for r in rows[1:]:
                logits += np.take(model.weights, r, axis=0)
            odds = np.exp(logits, out=logits)
            odds *= start
            steps.append((rows, odds, odds @ np.ones(SIDE, np.float32), choice, which))
        yield part, steps


def log_chance(rows: list[np.ndarray], odds: np.ndarray, total: np.ndarray, choice: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Log probability of the right choice in one step, 0 for predictions that the step leaves out."""
    out = np.zeros(len(which))
    out[which] = np.log(odds[np.arange(len(choice)), choice].astype(float) / total)
    return out


def sum_by_row(rows: np.ndarray, values: np.ndarray, few: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight rows in order and the sum of ``values`` of each; ``rows`` holds one or more rounds over ``values``.

    Rows that occur up to ``few`` times are summed together, one occurrence of each at a time, the others one by one.
    """
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows, order = rows[order], order % len(values)
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    n = np.diff(np.append(first, len(rows)))
    sums = np.take(values, order[first], axis=0)
    again = np.flatnonzero(n > 1)
    again = again[np.argsort(-n[again], kind="stable")]
    start, n, part = first[again], n[again], np.take(sums, again, axis=0)
    many = int(np.searchsorted(-n, -few))
    for i in range(many):
        part[i] = np.ones(n[i], values.dtype) @ np.take(values, order[start[i]:start[i] + n[i]], axis=0)
    for k in range(1, few):
        last = int(np.searchsorted(-n, -k))
        if last <= many:
            break
        part[many:last] += np.take(values, order[start[many:last] + k], axis=0)
    sums[again] = part
    return rows[first], sums


def follow_gradient(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Train on every word of the texts of one task; yields pieces of the changed weights and which rows changed."""
    old, model.weights = model.weights, model.weights.copy()
    size = np.zeros(len(old), np.float32)
    for batch in batches:
        for _, _, row, tokens in text_tokens(batch.column("text")):
            place = model.places(tokens)
            for _, steps in predictions(model, context_features(row, tokens), place):
                for rows, odds, total, choice, _ in steps:
                    if not len(choice):
                        continue
                    odds /= total[:, None]
                    odds[np.arange(len(choice)), choice] -= 1
                    changed, slope = sum_by_row(np.concatenate(rows), odds)
                    size[changed] += np.einsum("ij,ij->i", slope, slope) / SIDE
                    slope *= (RATE / np.sqrt(size[changed] + np.float32(1e-6)))[:, None]
                    model.weights[changed] -= slope
    change = model.weights - old
    for piece in range(0, len(old), PIECE):
        touched = (size[piece:piece + PIECE] > 0).astype(np.float32)
        if touched.any():
            yield pa.record_batch([pa.array([piece], pa.int32()), pa.array([touched.tobytes()]), pa.array([change[piece:piece + PIECE].tobytes()])],
                                  names=["piece", "touched", "change"])


def add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pieces of all tasks; all copies of a piece come to one task, which keeps only their sum."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for piece, *parts in zip(*(c.to_pylist() for c in batch.columns)):
            parts = [np.frombuffer(x, np.float32) for x in parts]
            sums[piece] = [a + b for a, b in zip(sums[piece], parts)] if piece in sums else parts
    touched, change = ([x[i].tobytes() for x in sums.values()] for i in (0, 1))
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(touched, pa.binary()), pa.array(change, pa.binary())],
                          names=["piece", "touched", "change"])


def train(texts: DataFrame, model: Model, passes: int) -> None:
    """Improve the weights; each pass takes its own part of the texts, so every text is used once."""
    spark, schema = texts.sparkSession, "piece int, touched binary, change binary"
    for k in range(passes):
        sent = spark.sparkContext.broadcast(model)
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        changes = part.mapInArrow(lambda b: follow_gradient(b, sent.value), schema)
        for r in changes.repartition(16, "piece").mapInArrow(add_changes, schema).collect():
            touched = np.maximum(np.frombuffer(r.touched, np.float32), 1)
            model.weights[r.piece:r.piece + PIECE] += np.frombuffer(r.change, np.float32).reshape(-1, SIDE) / touched[:, None]


SCORES = "n_tokens long, n_other long, n_known long, log_known double, log_other double, log_model double, rare array<long>"


def score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by sums over its tokens; tokens that are not frequent come back as ``rare``."""
    for batch in batches:
        parts = []
        for i, j, row, tokens in text_tokens(batch.column("text")):
            count, place = model.look_up(tokens)
            likely = np.empty(len(place))
            for part, steps in predictions(model, context_features(row, tokens), place):
                likely[part] = sum(log_chance(*step) for step in steps)
            other, log = place == model.other, np.log10(count + 1.0)
            add = lambda x: np.bincount(row, x, j - i)
            parts.append((add(None), add(other).astype(int), add(count > 0).astype(int), add(log), add(log * other), add(likely) / np.log(10),
                          np.bincount(row[count == 0], minlength=j - i), tokens[count == 0].view(np.int64)))
        if parts:
            *sums, sizes, rare = (np.concatenate(x) for x in zip(*parts))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(rare))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*(batch.column(n) for n in names), *map(pa.array, sums), lists],
                                  names=[*names, *(c.split()[0] for c in SCORES.split(", "))])


def frequent(counts: DataFrame, most: int) -> Column:
    """A condition on ``n`` that at most ``most`` rows of ``counts`` meet, those with the largest counts."""
    level = F.floor(F.log2("n") * 8)
    sizes, lowest = {r.level: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}, 0
    for k in sorted(sizes, reverse=True):
        most -= sizes[k]
        if most < 0:
            lowest = k + 1
            break
    return level >= lowest


def score_texts(docs: DataFrame, learn_from: Column, most_frequent: int = 1 << 18, passes: int = 1) -> DataFrame:
    """``docs`` without ``text``, with its log10 probability by word counts and by the model.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``train_tokens``, ``base_score`` and ``score``; columns of these names are
    replaced. Learns from the rows where ``learn_from`` holds. Words are runs
    without white space, A-Z counts as a-z, and the end of a text is a token,
    so a null or empty text has one. Repeated rows are scored alike, and each
    counts in training. Without training texts every score is 0.

    The ``most_frequent`` tokens are sent to every task. Counts of the others
    are joined to the texts that hold them, so the vocabulary may grow with the corpus.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = docs.drop("text", *added).columns
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    training = docs.where(learn_from).select(text)
    counts = stored(training.mapInArrow(count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent = frequent(counts, most_frequent)
    known = counts.where(is_frequent).toArrow()
    model = Model.from_counts(known.column("token").to_numpy().view(np.uint64), known.column("n").to_numpy(), total)
    train(training, model, passes)

    sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.select(F.struct(*others).alias("others"), text)
    schema = T.StructType([rest.schema["others"], *T._parse_datatype_string(SCORES).fields])
    scored = stored(rest.mapInArrow(lambda b: score_batches(b, sent.value), schema).withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts.where(~is_frequent), "token")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    # Words without a place in the model share its probability for them by their counts.
    placed = model.place != model.other
    other_total = total - int(model.counts[placed].sum()) + distinct - int(placed.sum()) + 1
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "others.*", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_known") + log_rare - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("log_model") + F.col("log_other") + log_rare - F.col("n_other") * float(np.log10(other_total))).alias("score"))


def held_out() -> Column:
    """The seventh of the documents that the model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document of ``folder``, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))
