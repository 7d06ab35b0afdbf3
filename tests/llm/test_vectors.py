"""Vector operators against brute force, with copies, ties and unusable vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarescore.llm import near_vectors, neighbours

VECTORS = "vec_id bigint, embedding array<float>, label int"


def made_up(n=400, width=8, seed=1):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, width))
    rows = centres[random.integers(0, 12, n)] + random.normal(size=(n, width)) * random.choice([0.05, 0.3, 1.5], (n, 1))
    rows[50:90] = rows[50]
    rows = rows.astype(np.float32)
    odd = [None, [0.0] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] + [1.0] * (width - 1), []]
    return rows, [(i + 1, r.tolist(), 0) for i, r in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("per_cell,block", [(8192, 4096), (40, 30)])
def test_embedding_groups(spark, monkeypatch, per_cell, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rows, table = made_up()
    x = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    close = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.where(close, label, len(x)).min(1)
    got = {r.vec_id: r for r in near_vectors.embedding_groups(spark.createDataFrame(table, VECTORS), rows_per_cell=per_cell).collect()}
    assert len(got) == len(table)
    for i in range(len(x)):
        assert (got[i + 1].n_links, got[i + 1].component_id) == (close[i].sum() - 1, label[i] + 1)
        assert got[i + 1].kept == (label[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in got if i >= 1000)


def test_nearest_neighbours_are_ranked_and_mostly_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rows, table = made_up(3000, 16)
    found = neighbours.nearest_neighbours(spark.createDataFrame(table, VECTORS), F.col("vec_id") % 20 == 0, k=10).collect()
    scores, hits, queries = rows.astype(float) @ rows.astype(float).T, 0, 0
    for query in {r.query_id for r in found}:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.vec_id != query and r.vec_id < 1000 + 3000 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(scores[query - 1, r.vec_id - 1], rel=1e-12) for r in own)
        best = np.delete(scores[query - 1], query - 1)
        hits += sum(r.score >= np.partition(best, -10)[-10] - 1e-9 for r in own)
        queries += 1
    assert queries == 150 and hits / (10 * queries) >= 0.9


def test_few_or_no_vectors(spark):
    _, table = made_up(100)
    some = spark.createDataFrame(table[:5], VECTORS)
    assert neighbours.nearest_neighbours(some, F.col("vec_id") == 2).count() == 4
    for none in (some.where("false"), spark.createDataFrame(table[100:], VECTORS)):
        assert neighbours.nearest_neighbours(none, F.lit(True)).count() == 0
        assert near_vectors.embedding_groups(none).where("kept").count() == none.count()


def test_short_vectors_end_in_zeros(spark):
    table = [(1, [1.0, 1.0], 0), (2, [1.0, 1.0, 0.0], 0), (3, [0.0, 0.0, 1.0], 0)]
    got = near_vectors.embedding_groups(spark.createDataFrame(table, VECTORS)).collect()
    assert {(r.vec_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 3)}
