"""Removal of repeated text against brute force, on made-up texts."""

import random

import numpy as np
import pytest

from orderscope.llm.automata import SuffixAutomaton, remove_repeated_passages
from orderscope.llm.suffixes import BlindTrie, remove_repeated_bytes, suffix_order

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


def _texts():
    pick = random.Random(3)
    def prose(n):
        return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))

    passage, line = prose(60), prose(16)
    docs = [prose(40) + " " + passage + " " + prose(5), passage, prose(9) + " " + passage[:200], None, "", "short", " \n\t ",
            "a" * 400, "b" + "a" * 300, line + "\n" + prose(30), *[prose(3) + " " + line + " " + prose(3) for _ in range(12)], prose(3000)]
    docs += [docs[0], docs[0].replace("alpha", "omega")]
    order = list(range(len(docs)))
    pick.shuffle(order)
    return [(i * 7, docs[k], f"extra{i}") for i, k in enumerate(order)]


def _brute(docs, units, size):
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        own = units(text or "")
        for i in range(len(own) - size + 1):
            first.setdefault(own[i:i + size], doc_id)
    for doc_id, text, _ in docs:
        own = units(text or "")
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - size + 1):
            if first[own[i:i + size]] < doc_id:
                gone[i:i + size] = True
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        yield doc_id, len(own), int(gone.sum()), runs, [u for u, g in zip(own, gone) if not g]


@pytest.mark.parametrize("parts", [1, 5])
def test_bytes_match_brute_force(spark, parts):
    docs = _texts()
    df = spark.createDataFrame(docs, "doc_id long, text string, spans string").repartition(parts)
    got = {tuple(r) for r in remove_repeated_bytes(df, 50).collect()}
    assert got == {(d, n, r, s, bytes(k)) for d, n, r, s, k in _brute(docs, str.encode, 50)}


@pytest.mark.parametrize("parts", [1, 5])
def test_passages_match_brute_force(spark, parts):
    docs = _texts()
    df = spark.createDataFrame(docs, "doc_id long, text string, key string").repartition(parts)
    got = {tuple(r) for r in remove_repeated_passages(df, 13).collect()}
    assert got == {(d, n, r, " ".join(k)) for d, n, r, _, k in _brute(docs, lambda t: tuple(t.split()), 13)}


def test_repeated_and_missing_ids(spark):
    text = " ".join(WORDS) * 3
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(df).collect())
    n = len(text.encode())
    assert got == [(0, 0, 0), (0, n, n), (1, n, 0), (1, n, 0)]
    assert remove_repeated_bytes(df.limit(0)).count() == remove_repeated_passages(df.limit(0)).count() == 0


def test_a_document_stored_twice_does_not_hide_its_copies(spark):
    text = " ".join(WORDS) * 3
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").coalesce(1)
    for remove, units in ((remove_repeated_bytes, len(text.encode())), (remove_repeated_passages, len(text.split()))):
        assert sorted((r[0], r[1], r[2]) for r in remove(df).collect()) == [(1, units, 0), (1, units, 0), (2, units, units)]


def test_suffix_order_and_trie():
    pick = np.random.default_rng(1)
    data = np.tile(pick.integers(97, 99, 300).astype(np.uint8), 3)
    at, raw = np.arange(len(data) - 60), data.tobytes()
    order, rank = suffix_order(data, at, 60)
    keys = [raw[i:i + 60] for i in at]
    assert [keys[i] for i in order] == sorted(keys)
    assert all((rank[i] == rank[j]) == (keys[i] == keys[j]) for i in range(0, 800, 7) for j in range(0, 800, 11))
    trie = BlindTrie()
    for key in keys:
        trie.add(key)
    assert list(trie) == sorted(set(keys))


def test_matching_statistics():
    pick = random.Random(2)
    known = [[pick.randrange(3) for _ in range(30)] for _ in range(4)]
    automaton = SuffixAutomaton()
    for sequence in known:
        automaton.add(sequence)
    text = [pick.randrange(3) for _ in range(80)]
    inside = {tuple(s[i:j]) for s in known for i in range(30) for j in range(i, 31)}
    want = [max(n for n in range(i + 2) if tuple(text[i + 1 - n:i + 1]) in inside) for i in range(80)]
    assert automaton.matches(text) == want
