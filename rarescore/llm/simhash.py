"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``distance`` bits are found by a generalised pigeonhole
rule.  The 64 bits are dealt into parts and each part i gets a threshold t_i,
-1 leaving the part out; if the sum of (t_i + 1) is distance + 1, two
fingerprints within the distance agree up to t_i bits on some part i.  Bits
that tend to agree share a part, as spreading them would make every part less
selective.  The number of parts and the thresholds come from a dynamic program
over the pairs expected to collide, given how often each bit is set in the
whole corpus.  Candidates meet in a join on a part's bits and are verified on
all 64.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.components import connected_components
from rarescore.llm.tables import NO_ID, known_id, read_corpus, stored

BITS = 64
# What one more probe row costs, in candidate pairs.
PROBE_COST = 4.0


def simhash(text: str | None, shingle: int, seed: int) -> int:
    """The fingerprint of a text: bit i is set if it is in over half of the shingle hashes.

    Shingles are runs of ``shingle`` words without the case of A-Z, repeats
    included; a shorter text is one shingle, one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, seed) for run in map(b" ".join, runs)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536]
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, text: str = "text") -> DataFrame:
    """``docs`` with the SimHash of each whole text as a signed 64-bit ``fingerprint``."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle, seed) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col(text).cast("string")))


class Part(NamedTuple):
    bits: tuple[int, ...]
    threshold: int


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together; the diagonal counts single bits."""
    together = np.zeros((BITS, BITS))
    for batch in batches:
        ones = np.unpackbits(batch["fingerprint"].to_numpy().copy().view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones = ones.astype(np.float32)
        together += ones.T @ ones
    cells = np.arange(BITS * BITS, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(together.ravel().astype(np.int64))], names=["cell", "n"])


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into parts of equal size, each taking the bits closest to those it has."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (sum(correlation[b, o] for o in left), -b))]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: (correlation[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[Part]:
    """Parts and thresholds of least expected cost for ``n`` fingerprints with these bit counts."""
    share = np.clip(np.diag(together) / max(n, 1), 1e-9, 1 - 1e-9)
    spread = np.sqrt(share * (1 - share))
    correlation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] = (np.inf, [])
    for count in range(1, distance + 2):
        costs: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(correlation, count):
            apart = np.zeros(distance + 1)
            apart[0] = 1.0
            for b in bits:
                apart = apart * (1 - differ[b]) + np.concatenate([[0.0], apart[:-1]]) * differ[b]
            step: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, chosen) in costs.items():
                for t in range(-1, distance - spent + 1):
                    probes = sum(comb(len(bits), d) for d in range(t + 1))
                    total = cost + n * n / 2 * apart[: t + 1].sum() + PROBE_COST * n * probes
                    if total < step.get(spent + t + 1, (np.inf,))[0]:
                        step[spent + t + 1] = (total, [*chosen, Part(bits, t)])
            costs = step
        best = min(best, costs[distance + 1], key=lambda c: c[0])
    return [part for part in best[1] if part.threshold >= 0]


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - 2**64 if value >= 2**63 else value


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct ``fingerprint`` values at most ``distance`` bits apart."""
    cells = prints.mapInArrow(_bit_counts, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for cell in cells:
        together[cell.cell] = cell.n
    parts = plan_parts(together.reshape(BITS, BITS), prints.count(), distance)

    def flips(bits: tuple[int, ...], most: int) -> list[int]:
        """Masks of up to ``most`` of the bits."""
        return [_signed(chosen) for size in range(most + 1) for chosen in combinations(bits, size)]

    def keyed(name: str, flips_of) -> DataFrame:
        """One row per fingerprint, part and flip: the part's bits after the flip."""
        keys = [(i, _signed(p.bits), flip) for i, p in enumerate(parts) for flip in flips_of(p)]
        key = F.explode(F.array(*(F.struct(*map(F.lit, k)) for k in keys))).alias("key")
        bits = F.col(name).bitwiseAND(F.col("key.col2")).bitwiseXOR(F.col("key.col3"))
        return prints.select(F.col("fingerprint").alias(name), key).select(name, F.col("key.col1").alias("part"), bits.alias("bits"))

    stays = keyed("b", lambda part: [0])
    probes = keyed("a", lambda part: flips(part.bits, part.threshold))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(stays, ["part", "bits"]).where(close).select("a", "b").distinct()


def _grouped(docs: DataFrame, shingle: int, distance: int, seed: int) -> DataFrame:
    """``(doc_id, copy, fingerprint, component, smallest)`` of every row: a hash of its text, the
    smallest fingerprint of its group and the group's smallest id, ``NO_ID`` for null."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    prints = stored(with_fingerprints(texts, shingle, seed).drop("text"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(known_id("doc_id")).alias("first_id")), "distinct-prints")
    groups = connected_components(near_pairs(distinct.select("fingerprint"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("smallest"))
    return prints.join(rooted.join(smallest, "component").drop("first_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included.  Texts without words have fingerprint
    zero and link like any other.  Rows with a null id take part; their group
    has a null ``component_id``, as a missing id counts as the smallest.

    Copies share a fingerprint and are compared once.
    """
    component_id = F.when(F.col("smallest") != NO_ID, F.col("smallest")).alias("component_id")
    return _grouped(docs, shingle, distance, seed).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicate_groups`: the one with the smallest id.

    If several rows of a group share that id, one of them stays.
    """
    members = _grouped(docs, shingle, distance, seed).where(known_id("doc_id") == F.col("smallest"))
    stay = members.groupBy("component").agg(F.min("copy").alias("__copy"), F.min("smallest").alias("__id"))
    keyed = docs.withColumn("__id", known_id("doc_id")).withColumn("__copy", F.xxhash64("text"))
    return keyed.join(stay, ["__id", "__copy"], "left_semi").dropDuplicates(["__id", "__copy"]).select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document, the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
