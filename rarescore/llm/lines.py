"""Dropping lines that many documents share, by probing a sharded minimal perfect hash.

1. Every line of some length is hashed, and the number of documents and the
   largest document id are summed per distinct hash.
2. The distinct hashes are cut into shards of bounded size.  Each becomes a
   minimal perfect hash with compact arrays beside it: a fingerprint, a
   saturating count and, for repeated lines only, the document that keeps them.
3. Documents send the hashes of their lines to the shards, where they stream
   past the arrays; only lines to drop travel back.

A line found in a large share of all documents would crowd one shard.  Lines
holding more than 1/``HEAVY_SHARE`` of all occurrences are at most
``HEAVY_SHARE`` in number, so they are sent to every task instead.

Lines are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarescore.llm.tables import known_id, read_corpus, stored

BLANKS = " \t\n\v\f\r"
HEAVY_SHARE = 1000
LINES_PER_SHARD = 200_000


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys, another set for each salt."""
    x = keys ^ np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash(NamedTuple):
    """Numbers ``n`` distinct keys from 0 to n-1 in about four bits a key.

    On each level the keys left hash into a bit array; those alone on their
    bit are placed there, the others go on to the next level.  A key's number
    is the rank of its bit.
    """

    levels: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, ranks, placed = [], [], 0
        while len(keys):
            slots = _mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            alone = np.bincount(slots.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(alone)
            ranks.append(placed + np.cumsum(alone) - 1)
            placed = int(ranks[-1][-1]) + 1
            keys = keys[~alone[slots.astype(np.int64)]]
        return cls(levels, ranks)

    @classmethod
    def unpack(cls, bits: bytes, sizes: list[int]) -> PerfectHash:
        flat = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        rank = np.cumsum(flat) - 1
        cuts = np.cumsum(sizes)[:-1]
        return cls(np.split(flat, cuts), np.split(rank, cuts))

    def pack(self) -> tuple[bytes, list[int]]:
        flat = np.concatenate(self.levels) if self.levels else np.empty(0, bool)
        return np.packbits(flat).tobytes(), [len(level) for level in self.levels]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for depth, (level, rank) in enumerate(zip(self.levels, self.ranks)):
            slots = (_mixed(keys[left], depth) % np.uint64(len(level))).astype(np.int64)
            hit = level[slots]
            out[left[hit]] = rank[slots[hit]]
            left = left[~hit]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 77) >> np.uint64(48)).astype(np.uint16)


SHARD_TYPE = "shard int, bits binary, sizes array<int>, fingerprints binary, counts binary, keepers binary"


def _shard_arrays(least: int):
    def build(shard: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        keys = lines["line"].to_numpy().view(np.uint64)
        counts, keepers = lines["n_docs"].to_numpy(), lines["keeper"].to_numpy()
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.numbers(keys))
        # Counts only have to reach the limit they are compared with.
        kind = np.min_scalar_type(least)
        counts = np.minimum(counts[order], np.iinfo(kind).max).astype(kind)
        bits, sizes = hashed.pack()
        row = {
            "shard": [shard[0].as_py()],
            "bits": [bits],
            "sizes": [sizes],
            "fingerprints": [_fingerprints(keys[order]).tobytes()],
            "counts": [counts.tobytes()],
            "keepers": [keepers[order][counts >= least].tobytes()],
        }
        types = [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

    return build


class _Shard:
    """One shard's arrays, ready to be probed."""

    def __init__(self, row: dict, least: int):
        self.hashed = PerfectHash.unpack(row["bits"], row["sizes"])
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint16)
        self.repeated = np.frombuffer(row["counts"], np.min_scalar_type(least)) >= least
        self.keeper_at = np.cumsum(self.repeated) - 1
        self.keepers = np.frombuffer(row["keepers"], np.int64)

    def dropped(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which of the lines ``keys`` of the documents ``ids`` go."""
        at = self.hashed.numbers(keys)
        found = (at >= 0) & (self.fingerprints[at] == _fingerprints(keys)) & self.repeated[at]
        out = np.zeros(len(keys), bool)
        out[found] = self.keepers[self.keeper_at[at[found]]] != ids[found]
        return out


def _probe(least: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard, the arrays of a shard ahead of its probes."""
        number, shard = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            start = 0
            heads = np.flatnonzero(batch["bits"].is_valid().to_numpy(zero_copy_only=False))
            for head in [*heads.tolist(), len(batch)]:
                if head > start:
                    part = batch.slice(start, head - start)
                    lines, ids = part["line"].to_numpy(), part["id"].to_numpy()
                    assert shard is not None and (shards[start:head] == number).all()
                    gone = shard.dropped(lines.view(np.uint64), ids)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[gone]), pa.array(lines[gone])], names=["id", "line"])
                if head < len(batch):
                    number, shard = shards[head], _Shard(batch.slice(head, 1).to_pylist()[0], least)
                start = head + 1

    return probe


def _keys(text: str | None, min_chars: int) -> Iterator[tuple[str, int | None]]:
    """Each line of a text and the signed 64-bit hash of its key; None for short lines."""
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS)
        long = len(key) >= min_chars
        yield line, xxhash.xxh3_64_intdigest(key.encode().lower()) - 2**63 if long else None


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without blanks at both ends and without the case of
    A-Z; shorter ones than ``min_chars`` always stay.  The document with the
    largest id keeps all its copies of a line.  ``n_lines`` counts the lines
    before dropping; a null text counts as one empty line and becomes empty.
    Rows are documents: rows sharing an id count one by one, and if it is the
    largest all of them keep the line.  A null id is smaller than any other.
    """

    @F.arrow_udf("array<bigint>")
    def line_hashes(texts: pa.Array) -> pa.Array:
        rows = [list({k for _, k in _keys(t.as_py(), min_chars) if k is not None}) for t in texts]
        return pa.array(rows, pa.list_(pa.int64()))

    occurrences = docs.select(known_id(doc_id).alias("id"), F.explode(line_hashes(F.col(text).cast("string"))).alias("line"))
    lines = stored(
        occurrences.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper")), "lines"
    )
    n_lines, n_occurrences = lines.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    heavy_rows = lines.where((F.col("n_docs") > n_occurrences / HEAVY_SHARE) & (F.col("n_docs") >= min_docs)).collect()
    heavy = {row.line: row.keeper for row in heavy_rows}

    shard = F.pmod(F.xxhash64("line"), F.lit(max(1, -(-n_lines // LINES_PER_SHARD)))).cast("int").alias("shard")
    arrays = lines.select(shard, "*").groupBy("shard").applyInArrow(_shard_arrays(min_docs), SHARD_TYPE)
    probes = occurrences.where(~F.col("line").isin(list(heavy))) if heavy else occurrences
    gone = (
        arrays.unionByName(probes.select(shard, "*"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("bits").isNull())
        .mapInArrow(_probe(min_docs), "id bigint, line bigint")
        .groupBy("id")
        .agg(F.collect_set("line").alias("__gone"))
    )

    cleaned_type = T.StructType.fromDDL("text string, n_lines bigint, n_dropped bigint")

    @F.arrow_udf(cleaned_type)
    def cleaned(texts: pa.Array, ids: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, before, after = [], [], []
        for value, own, drops in zip(texts, ids.to_pylist(), dropped.to_pylist()):
            drops = set(drops or ())
            lines = list(_keys(value.as_py(), min_chars))
            stay = [line for line, key in lines if key not in drops and heavy.get(key, own) == own]
            kept.append("\n".join(stay))
            before.append(len(lines))
            after.append(len(stay))
        n_before = np.array(before, np.int64)
        arrays = [pa.array(kept, pa.string()), pa.array(n_before), pa.array(n_before - np.array(after, np.int64))]
        return pa.StructArray.from_arrays(arrays, names=cleaned_type.names)

    joined = docs.withColumn("__id", known_id(doc_id)).join(
        gone.withColumnRenamed("id", "__id").hint("shuffle_hash"), "__id", "left"
    )
    result = joined.withColumn("__clean", cleaned(F.col(text).cast("string"), "__id", "__gone"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(
        *(F.col("__clean.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns),
        "__clean.n_lines",
        "__clean.n_dropped",
    )


def corpus_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)`` of every document after dropping shared lines."""
    cleaned = drop_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
