"""Comparing vectors block by block: fixed rows stay in memory while others stream past."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a block keeps in memory; a crowded cell is split into blocks of about this size.
BLOCK_ROWS = 4096


def usable(column: str) -> Column:
    """Whether a vector has no null or non-finite component and is not all zeros."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; scaled by their largest component first, against overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def width_of(vectors: DataFrame, column: str) -> int:
    return vectors.agg(F.coalesce(F.max(F.size(column)), F.lit(1))).first()[0]


def compare_blocks(rows: DataFrame, kernel: Callable, schema: str, width: int) -> DataFrame:
    """Run ``kernel`` on each block of ``rows (block, streams, id, weight, vector)``.

    A block's rows with ``streams`` false are kept; those with true go past
    them in batches.  The kernel gets the kept ``(ids, weights, matrix)`` and
    an iterator of ``(ids, matrix)`` and yields record batches.  Memory is
    bounded by the kept rows, however many stream.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["block"].to_numpy() * 2 + batch["streams"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield int(keys[a]) // 2, bool(keys[a] % 2), batch.slice(a, b - a)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = runs(batches)
        run = next(source, None)
        while run:
            number, kept = run[0], []
            while run and run[0] == number and not run[1]:
                kept.append(run[2])
                run = next(source, None)

            def streaming() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                nonlocal run
                while run and run[0] == number:
                    for start in range(0, len(run[2]), 512):
                        part = run[2].slice(start, 512)
                        yield part["id"].to_numpy(), matrix(part["vector"], width)
                    run = next(source, None)

            if kept:
                table = pa.Table.from_batches(kept)
                home = table["id"].to_numpy(), table["weight"].to_numpy(), matrix(table["vector"], width)
                yield from kernel(home, streaming())
            for _ in streaming():
                pass

    return rows.repartition("block").sortWithinPartitions("block", "streams").mapInArrow(compare, schema)
