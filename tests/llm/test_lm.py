"""Language-model scores: counts against brute force, held-out texts against the baseline."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderscope.llm import lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(small), None]


def base_scores(rows):
    """(tokens, known tokens, training tokens, baseline) of each (id, text, training) row."""
    counts = Counter(t for _, text, training in rows if training for t in tokens(text))
    total = counts.total()
    for i, text, _ in rows:
        found = tokens(text)
        yield i, (len(found), sum(counts[t] > 0 for t in found), total, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found))


ROWS = [(1, "The cat  sat\n on THE mat", True), (2, None, True), (3, "", False), (4, "cat Ünder É é", True), (4, "cat Ünder É é", True),
        (5, "unseen words and the cat", False), (None, "a " * 9000 + "b", True), (7, " \t ", False)]


@pytest.mark.parametrize("most_frequent", [1 << 18, 3], ids=["all frequent", "rare words joined"])
def test_baseline_equals_brute_force(spark, most_frequent):
    df = spark.createDataFrame([(*r, 0.5) for r in ROWS], "doc_id long, text string, training boolean, score double")
    found = lm.score_texts(df, F.col("training"), most_frequent=most_frequent).collect()
    want = sorted(base_scores(ROWS), key=str)
    assert found[0].__fields__ == ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    for r, (i, exact) in zip(sorted(found, key=lambda r: str((r.doc_id, r.n_tokens))), want, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (i, *exact[:3])
        assert r.base_score == pytest.approx(exact[3]) and r.score < 0


def test_stored_documents_equal_brute_force(spark, odd):
    docs = lm.document_scores(spark, odd).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score").collect()
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", (~lm.held_out()).alias("training")).collect()
    want = dict(base_scores([tuple(r) for r in texts]))
    assert len(docs) == len(texts)
    for r in docs:
        assert tuple(r)[2:5] == want[r.doc_id][:3] and r.base_score == pytest.approx(want[r.doc_id][3])


def test_model_learns_the_order_of_words(spark):
    # Made-up texts for the test: every word has two followers out of 60.
    rng = random.Random(2)

    def text():
        out = [rng.randrange(60)]
        while len(out) < 60:
            out.append((7 * out[-1] + rng.randrange(2)) % 60)
        return " ".join(f"w{i}" for i in out)

    df = spark.createDataFrame([(i, text(), i % 5 > 0) for i in range(2000)], "doc_id long, text string, training boolean")
    held = lm.score_texts(df, F.col("training")).where("not training").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert held[0] > 0.6 * held[1]


def test_every_word_of_a_text_is_trained_on():
    # Made-up text: only one place of it tells what follows "b", wherever that place lies.
    for before in range(8):
        words = ["a"] * before + ["b", "c"] + ["a"] * 20
        found = next(lm.text_tokens(pa.array([" ".join(words)])))[3]
        token, n = np.unique(found, return_counts=True)
        model = lm.Model.from_counts(token, n, len(found))
        old = model.weights
        sums = list(lm.follow_gradient(iter([pa.record_batch([pa.array([" ".join(words)])], names=["text"])]), model))
        assert sums and not old.any() and (model.places(found) == model.look_up(found)[1]).all()
        features = [f[before + 1:before + 2] for f in lm.context_features(np.zeros(len(found), int), found)]
        place = model.look_up(found[before + 1:before + 2])[1]
        chance = [np.exp(sum(lm.log_chance(*step) for step in next(lm.predictions(m, features, place))[1]))[0]
                  for m in (lm.Model.from_counts(token, n, len(found)), model)]
        assert chance[1] > chance[0]


def test_sums_of_equal_rows():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, lm.SIDE)).astype(np.float32)
    rows = np.concatenate([np.zeros(300, int), rng.integers(0, 40, 300), rng.integers(0, 2 * lm.ROWS, 300)])
    want = np.zeros((2 * lm.ROWS, lm.SIDE))
    np.add.at(want, rows, np.concatenate([values] * 3))
    changed, sums = lm.sum_by_row(rows, values)
    assert changed.tolist() == sorted(set(rows.tolist())) and np.allclose(sums, want[changed], atol=1e-4)


def test_probabilities_of_all_words_sum_to_one():
    model = lm.Model.from_counts(np.arange(5, 3005, dtype=np.uint64), np.arange(3000, 0, -1), 3000 * 3001 // 2 + 40)
    model.weights[:] = np.random.default_rng(1).normal(size=model.weights.shape)
    features = [np.full(lm.SIDE ** 2, x, np.uint64) << np.uint64(50) for x in (3, 9, 11)]
    logs = [sum(lm.log_chance(*step) for step in steps) for _, steps in lm.predictions(model, features, np.arange(lm.SIDE ** 2))]
    assert np.exp(np.concatenate(logs)).sum() == pytest.approx(1, abs=1e-4)


def test_without_rows_or_training_texts(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(df.limit(0), F.lit(True)).count() == 0
    r = lm.score_texts(df, F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (3, 0, 0) and r.base_score == 0 and r.score == pytest.approx(0, abs=1e-6)
