"""Embedding links in large groups of different near copies, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from orderscope.llm.embeddings import embedding_groups


def test_every_link_of_a_large_group_is_found(spark):
    pick = np.random.default_rng(6)
    group = pick.normal(size=64) * 8 + pick.normal(size=(30_000, 64)) * 0.9
    rows = np.concatenate((group, pick.normal(size=(2000, 64))))
    near = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = np.concatenate([(near[i:i + 1000] @ near.T >= 0.98).sum(axis=1) - 1 for i in range(0, len(near), 1000)])
    assert 0.5 < want[:30_000].mean() / 30_000 < 1
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    got = {r.vec_id: r for r in embedding_groups(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == want.tolist()
    assert {got[i].component_id for i in np.flatnonzero(want)} == {int(np.flatnonzero(want)[0])}
