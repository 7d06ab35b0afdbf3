"""Approximate nearest neighbours by learned partitions.

On a bounded sample of the vectors the graph of nearest neighbours is cut into
parts of equal size with few edges between them.  A small classifier learns
from a vector in which parts its neighbours lie.  It then assigns every row of
the table to its likeliest part, and sends every query to its few likeliest
ones, where all rows are ranked by their true inner product.  How many parts a
query visits is chosen on the sample, to reach a stated recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarescore.llm.tables import read_corpus, stored
from rarescore.llm.vectors import BLOCK_ROWS, compare_blocks, matrix, usable, width_of


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows of largest inner product with each query, in no order."""
    found = [np.argpartition(-(part @ rows.T), k - 1, 1)[:, :k] for part in np.array_split(queries, len(queries) // 512 + 1)]
    return np.concatenate(found)


def balanced_parts(links: np.ndarray, rows: np.ndarray, parts: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph (row -> its neighbours) into ``parts`` of nearly equal size.

    Rows start with the closest of some seeds.  Then each round offers every
    row the part holding most of its neighbours, in both directions; the rows
    that gain most choose first, as long as there is room.
    """
    random = np.random.default_rng(seed)
    room = -(-len(rows) * 21 // (20 * parts))
    part = np.full(len(rows), -1)
    pull = rows @ rows[random.choice(len(rows), parts, replace=False)].T
    for _ in range(rounds):
        sizes, order = np.zeros(parts, np.int64), np.argsort(np.partition(pull, -2, 1)[:, -2] - pull.max(1))
        for row in order:
            choices = np.argsort(-pull[row])
            part[row] = next(p for p in choices if sizes[p] < room)
            sizes[part[row]] += 1
        pull = random.random((len(rows), parts)) * 1e-3
        own = np.repeat(np.arange(len(rows)), links.shape[1])
        np.add.at(pull, (own, part[links.ravel()]), 1.0)
        np.add.at(pull, (links.ravel(), part[own]), 1.0)
    return part


class Router(NamedTuple):
    """A classifier with one hidden layer, and the number of parts that a query visits."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    visits: int = 1

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """A score of each part for each row."""
        scaled = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        return np.maximum(scaled @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias


def _fit(rows: np.ndarray, wanted: np.ndarray, seed: int, units: int = 128, epochs: int = 30) -> Router:
    """Train on the share of each row's neighbours in each part (cross-entropy, Adam)."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 1, (rows.shape[1], units)), np.zeros(units), random.normal(0, units**-0.5, (units, wanted.shape[1])), np.zeros(wanted.shape[1])]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    scaled, steps = rows / np.linalg.norm(rows, axis=1, keepdims=True), 0
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), len(rows) // 256 + 1):
            steps += 1
            x, hidden = scaled[batch], np.maximum(scaled[batch] @ weights[0] + weights[1], 0)
            logits = hidden @ weights[2] + weights[3]
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - wanted[batch]) / len(batch)
            back = (error @ weights[2].T) * (hidden > 0)
            for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                rate = 0.01 * (1 - epoch / epochs)
                weights[i] -= rate * mean[i] / (1 - 0.9**steps) / (np.sqrt(square[i] / (1 - 0.99**steps)) + 1e-8)
    return Router(*weights)


def learn_router(sample: np.ndarray, k: int, parts: int, recall: float, seed: int = 5) -> Router:
    """Partition a sample and learn to route; a tenth of it chooses how many parts to visit."""
    order = np.random.default_rng(seed).permutation(len(sample))
    tests, rows = sample[order[: len(sample) // 10]], sample[order[len(sample) // 10 :]]
    parts = max(1, min(parts, len(rows) // (4 * k)))
    if parts == 1:
        width = sample.shape[1]
        return Router(np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))
    links = nearest(rows, rows, k)
    part = balanced_parts(links, rows, parts, seed)
    wanted = np.zeros((len(rows), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(rows)), k), part[links.ravel()]), 1 / k)
    router = _fit(rows, wanted, seed)
    homes = router.scores(rows).argmax(1)
    ranks = np.argsort(np.argsort(-router.scores(tests), 1), 1)
    needed = np.take_along_axis(ranks, homes[nearest(tests, rows, k)], 1)
    reached = [(needed < visits).mean() for visits in range(1, parts + 1)]
    return router._replace(visits=1 + next(i for i, share in enumerate(reached) if share >= recall))


def _best(k: int):
    def kernel(home: tuple, streaming: Iterator) -> Iterator[pa.RecordBatch]:
        """The ``k`` best of the kept rows for each query, ties to smaller ids."""
        order = np.argsort(home[0], kind="stable")
        ids, rows = home[0][order], home[2][order]
        for queries, vectors in streaming:
            scores = vectors @ rows.T
            scores[queries[:, None] == ids[None]] = -np.inf
            most = min(k, len(ids))
            least = -np.partition(-scores, most - 1, 1)[:, most - 1 : most]
            # Everything above the k-th score, then ties from the smallest id on.
            above, tied = scores > least, scores == least
            take = above | (tied & (np.cumsum(tied, 1) <= most - above.sum(1, keepdims=True)))
            q, r = np.nonzero(take & np.isfinite(scores))
            yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(ids[r]), pa.array(scores[q, r])], names=["query_id", "vec_id", "score"])

    return kernel


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    parts: int = 32,
    recall: float = 0.97,
    max_sample: int = 10_000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` rows of largest inner product with each query.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    those with the query's id.  The index is fitted on the ``max_sample`` rows
    of smallest hash and then holds every row.  Scores are exact; ties go to
    the smaller id.  Vectors that are null, zero or not finite, and rows
    without an id, take no part; shorter vectors count as ending in zeros.
    """
    rows = vectors.where(usable(vector) & F.col(vec_id).isNotNull())
    rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    width = width_of(rows, "vector")
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("vector").toArrow()
    sample = matrix(picked["vector"], width) if len(picked) else np.zeros((0, width))
    router = learn_router(sample, k, parts, recall)

    @F.arrow_udf("array<int>")
    def likeliest(lists: pa.Array) -> pa.Array:
        ranked = np.argsort(-router.scores(matrix(lists, width)), 1, kind="stable")[:, : router.visits].astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(ranked) + 1, dtype=np.int32) * ranked.shape[1], ranked.ravel())

    placed = stored(rows.withColumn("parts", likeliest("vector")), "routed")
    crowd = {r.part: r["count"] for r in placed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    splits = F.array(*(F.lit(-(-crowd.get(p, 0) // BLOCK_ROWS)) for p in range(router.out.shape[1])))
    number = lambda part, split: (part.cast("bigint") * F.lit(2**32) + split).alias("block")
    weight = F.lit(1).alias("weight")
    own, count = F.col("parts")[0], splits[F.col("parts")[0]]
    kept = placed.select(number(own, F.pmod(F.xxhash64("id"), count)), F.lit(False).alias("streams"), "id", weight, "vector")
    asked = placed.where("asks").select("id", "vector", F.explode("parts").alias("part")).where(splits[F.col("part")] > 0)
    asked = asked.select("id", "vector", "part", F.explode(F.sequence(F.lit(0), splits[F.col("part")] - 1)).alias("split"))
    asked = asked.select(number(F.col("part"), F.col("split")), F.lit(True).alias("streams"), "id", weight, "vector")
    found = compare_blocks(kept.unionByName(asked), _best(k), "query_id bigint, vec_id bigint, score double", width)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    return nearest_neighbours(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
