"""SimHash and embedding groups, and connected components, against brute force."""

from itertools import combinations

import numpy as np
import xxhash

from orderscope.llm.components import connected_components, local_components
from orderscope.llm.embeddings import embedding_groups
from orderscope.llm.simhash import covering_positions, fingerprint, simhash_groups


def _components(ids, linked):
    labels = local_components(len(ids), *(np.array(x, int) for x in (zip(*linked) if linked else ([], []))))
    return {i: min(j for j, g in zip(ids, labels) if g == own) for i, own in zip(ids, labels)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 4), (300, 299)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_four_equal_bytes_share_an_index_key():
    chosen = covering_positions(4, 3)
    assert len(chosen) == 20
    assert all(any(set(c) <= set(four) for c in chosen) for four in combinations(range(8), 4))


def test_fingerprint_counts_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d a", b"c d a b")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint("A b\tC  d a b".encode(), 4) == want
    assert fingerprint(b"Two words", 4) == sum(1 << b for b in range(64) if xxhash.xxh64_intdigest(b"two words", 42) >> b & 1)
    assert fingerprint(b" \n", 4) == 0


def test_simhash_groups_match_brute_force(spark):
    pick = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in pick.integers(0, 500, 400)) for _ in range(8)]
    texts = [None, "", "x", *base, *base[:3]]
    for t in base:
        for _ in range(6):
            words = t.split()
            words[pick.integers(0, len(words))] = "changed"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(int(3 * i), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = [fingerprint((t or "").encode(), 4) for t in texts]
    linked = [(i, j) for i, j in combinations(range(len(texts)), 2) if bin(prints[i] ^ prints[j]).count("1") <= 4]
    want = _components([3 * i for i in range(len(texts))], linked)
    for index_bytes in (3, 4):
        assert {r.doc_id: r.component_id for r in simhash_groups(df, index_bytes=index_bytes).collect()} == want
    assert simhash_groups(df.limit(0)).count() == 0


def test_embedding_groups_match_brute_force(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(60, 24))
    rows = [(int(i), (centres[i % 60] + pick.normal(size=24) * 0.08).tolist(), int(i % 3)) for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(50)]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 24, 1), (3003, [float("nan")] * 24, 1), (3004, [None] + [1.0] * 23, 1),
           (3005, rows[0][1], None), (3006, [float("inf")] + [1.0] * 23, 1), (3007, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_groups(df, cluster_rows=200).collect()}
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found = sum(got[r[0]].n_links for r in rows)
    assert 0.99 * near.sum() <= found <= near.sum()
    assert all(got[r[0]].n_links <= n for r, n in zip(rows, near.sum(axis=1)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    assert embedding_groups(df.limit(0)).count() == 0
