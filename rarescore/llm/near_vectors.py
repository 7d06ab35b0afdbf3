"""Near-duplicate embeddings by an exact metric range join.

Vectors on the unit sphere are as far apart as the angle between them, so
cosine at least c means an angle of at most r = arccos(c).  Some vectors serve
as pivots; every vector lives in the cell of its closest pivot.  By the
triangle inequality a vector x at angle a from its own pivot can have a partner
in another cell only if that cell's pivot is within a + 2r of x, and within r
plus the cell's radius; x is copied to those cells alone.  Cells are then
joined independently of each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.components import connected_components
from rarescore.llm.tables import NO_ID, known_id, read_corpus, stored
from rarescore.llm.vectors import BLOCK_ROWS, compare_blocks, matrix, unit, usable, width_of

# Added to every bound on angles, against rounding.
SLACK = 1e-6


def _linked(least: float):
    def kernel(home: tuple, streaming: Iterator) -> Iterator[pa.RecordBatch]:
        """For each passing vector, the rows behind its links in this block, and one link.

        Kept rows that share a passing neighbour are joined in ``label``; one
        link of each row and one edge per kept row then connect as much as all
        links would.
        """
        ids, weights, rows = home[0], home[1], unit(home[2])
        label = np.arange(len(ids))
        for queries, vectors in streaming:
            close = unit(vectors) @ rows.T >= least
            some = close.any(1)
            first = close.argmax(1)
            lowest = np.where(close, label, len(ids)).min(1)
            highest = np.where(close, label, -1).max(1)
            for row in np.flatnonzero(some & (lowest < highest)):
                joined = np.unique(label[close[row]])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
            yield _rows(queries[some], ids[first[some]], (close @ weights)[some])
        yield _rows(ids, ids[label], np.zeros(len(ids), np.int64))

    return kernel


def _rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], names=["a", "b", "n"])


def embedding_groups(
    vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding", rows_per_cell: int = 8192
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked if their cosine is ``least`` or more.  ``n_links``
    counts a row's linked rows, ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the row with that id.  Vectors that are null,
    zero or not finite link with nothing; shorter ones count as ending in
    zeros.  A null id is smaller than any other; different vectors under one id
    fall into one group.

    Copies are compared once.  The result is exact for any data; how many cells
    a vector is copied to depends on how well the vectors cluster.
    """
    width = width_of(vectors, vector)
    rows = vectors.select(F.col(vec_id), known_id(vec_id).alias("id"), F.when(usable(vector), F.col(vector)).alias("vector"))
    distinct = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")),
        "vectors",
    )
    cells = max(1, -(-distinct.count() // rows_per_cell))
    picked = distinct.orderBy(F.xxhash64("vector"), "id").limit(cells).select("vector").toArrow()
    pivots = unit(matrix(picked["vector"], width)) if len(picked) else np.ones((1, width))
    reach = float(np.arccos(least)) + SLACK

    @F.arrow_udf("array<double>")
    def angles(lists: pa.Array) -> pa.Array:
        found = np.arccos(np.clip(unit(matrix(lists, width)) @ pivots.T, -1, 1))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(pivots), found.ravel())

    placed = distinct.withColumn("angles", angles("vector")).withColumn("near", F.array_min("angles"))
    placed = stored(placed.withColumn("cell", F.array_position("angles", F.col("near")).cast("int") - 1), "cells")
    sizes = {r.cell: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("near").alias("radius")).collect()}
    blocks = F.array(*(F.lit(-(-sizes[c].n // BLOCK_ROWS) if c in sizes else 0) for c in range(cells)))
    radius = F.array(*(F.lit(sizes[c].radius if c in sizes else 0.0) for c in range(cells)))
    number = lambda cell, split: (cell.cast("bigint") * F.lit(2**32) + split).alias("block")

    kept = placed.select(
        number(F.col("cell"), F.pmod(F.xxhash64("id"), blocks[F.col("cell")])), F.lit(False).alias("streams"), "id", "weight", "vector"
    )
    reached = placed.select("id", "weight", "vector", "near", F.posexplode("angles").alias("cell", "angle")).where(
        (F.col("angle") <= F.col("near") + 2 * reach) & (F.col("angle") <= radius[F.col("cell")] + reach) & (blocks[F.col("cell")] > 0)
    )
    passing = reached.withColumn("split", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")] - 1))).select(
        number(F.col("cell"), F.col("split")), F.lit(True).alias("streams"), "id", "weight", "vector"
    )
    links = stored(compare_blocks(kept.unionByName(passing), _linked(least), "a bigint, b bigint, n bigint", width), "links")

    # Every vector meets itself once, so its links are the rows found less one.
    counts = links.groupBy("a").agg((F.sum("n") - 1).alias("n_links"))
    groups = connected_components(links.where("a <> b").select("a", "b")).withColumnRenamed("node", "a")
    named = distinct.withColumnRenamed("id", "a").join(counts, "a").join(groups, "a", "left")
    named = named.select("vector", "n_links", F.coalesce("component", "a").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(named, "vector", "left").select(
        vec_id,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(component != NO_ID, component).alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def corpus_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of every vector of ``embeddings`` at cosine 0.9."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"))
