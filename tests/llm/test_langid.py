"""Word probabilities against a plain sum over all segmentations."""

import base64
import math

import numpy as np
import pyarrow as pa
import pytest

from orderscope.llm.langid import PieceModel, read_pieces, word_table


def all_segmentations(word, chance):
    """Log of the summed probability, one byte after the other, rescaled at each."""
    sums, scale = {0: 1.0}, 0.0
    for end in range(1, len(word) + 1):
        sums[end] = sum(sums.get(i, 0.0) * chance.get(word[i:end], 0.0) for i in range(max(0, end - 40), end))
        top = max(sums[i] for i in range(max(0, end - 40), end + 1))
        sums = {i: x / top for i, x in sums.items() if i > end - 40}
        scale += math.log(top)
    return math.log(sums[len(word)]) + scale


@pytest.fixture()
def vocabulary(scratch):
    # Made-up pieces for the test, one longer than 30 bytes.
    pieces = ["ab", "abc", "bca", "caab", "abcabcabcabcabcabcabcabcabcabcabcabc", "é", "日本", "日本語", "x1", "A"]
    with open(f"{scratch}/ranks", "w") as f:
        f.writelines(f"{base64.b64encode(p.encode()).decode()} {i}\n" for i, p in enumerate(pieces))
    return read_pieces(f"{scratch}/ranks")


def test_every_segmentation_counts_in_words_of_any_length(vocabulary):
    assert {len(p) for p in vocabulary} >= {1, 2, 36} and b"x1" not in vocabulary
    model, rng = PieceModel(vocabulary, ["a", "b"]), np.random.default_rng(1)
    model.weight = model.is_piece[:, None] * rng.random(model.weight.shape)
    model.weight /= model.weight.sum(axis=0)
    node = {}
    for p in vocabulary:
        at = 1
        for b in p:
            at = model.step[at, b - 97 if b < 128 else b - 102]
        node[p] = at
    texts = ["abc " + "abc" * 70, "日本語" * 300, "caab é", "", None, "".join(rng.choice(list("abc"), 5000))]
    for i, j, row, index, words in word_table(pa.array(texts)):
        logs = model.score(words)
        found = [w.encode() for t in texts for w in (t or "").split()]
        assert len(found) == len(row)
        for k in range(2):
            chance = {p: model.weight[n, k] for p, n in node.items()}
            assert logs[index, k] == pytest.approx([all_segmentations(w, chance) for w in found], rel=1e-9)


def test_fit_raises_the_probability_of_what_it_has_seen(vocabulary):
    model = PieceModel(vocabulary, ["a", "b"])
    _, _, row, index, words = next(word_table(pa.array(["abcabc" * 400, "caabcaab é"])))
    counts = np.stack([np.bincount(index[row == k], minlength=len(words.lengths)) for k in (0, 1)], axis=1)
    before = (model.score(words) * counts).sum(axis=0)
    model.fit(words, counts, rounds=3)
    after = (model.score(words) * counts).sum(axis=0)
    assert np.isfinite(model.weight).all() and (after > before).all()
