"""Removing passages that another document already holds, with compressed full-text indexes.

A passage counts from ``window`` words on.  Documents are cut into segments:
runs of windows that share an anchor, the word triple of smallest hash in the
window.  Equal windows have equal anchors, so sending each segment to the shard
of its anchor brings them together, and no shard has to see all documents.

A shard indexes its segments in an FM-index: the Burrows-Wheeler transform of
their words, held in a wavelet matrix of packed bits.  The segments stream
through it again; backward search extends each match word by word, drops it as
soon as it has no second occurrence, and reports the windows matched in full
with the smallest document holding them.

Triples found very often, as in a notice that many documents carry, serve as
anchors only if a window has no other.  The edges of such a notice then
scatter by the words around it, and its inner segments are equal and counted
once.  At most ``HEAVY_SHARE`` triples can be that frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.tables import known_id, read_corpus, stored

GRAM = 3
HEAVY_SHARE = 20_000
SEGMENTS_PER_SHARD = 150_000
# Segments that a task packs together before it sends them off.
PACKED = 200_000
# Words that are cut into segments at a time.
BLOCK = 300_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def encoded_words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a text with one space after each, and where each begins and the last one ends."""
    edges = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1)
    words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text)])
    return words.dictionary_encode(), edges


def run_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words, from differences of one weighted prefix sum over all of them."""
    inverse = np.uint64(pow(int(FACTORS[0]), -1, 2**64))
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), f, np.uint64))) for f in (FACTORS[0], inverse))
    sums = np.append(np.uint64(0), np.cumsum(codes * up[:-1]))
    return ((sums[ends] - sums[begins]) * down[begins]).view(np.int64)


class Block:
    """Whole texts, or parts of very long ones, end to end, with a hash of each word and each triple."""

    def __init__(self, owners: list[int], skipped: list[int], parts: list[list[bytes]]):
        self.text = b" ".join([w for part in parts for w in part]) + b" "
        words, self.edges = encoded_words(self.text)
        known = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
        self.codes = known[words.indices.to_numpy()]
        lengths = np.array([len(part) for part in parts])
        self.part = np.repeat(np.arange(len(parts)), lengths)
        self.owners, self.offsets = np.array(owners, np.int64), np.array(skipped) - np.cumsum(lengths) + lengths
        total = sum(self.codes[i : len(self.codes) - GRAM + 1 + i] * FACTORS[i] for i in range(GRAM))
        self.grams = (total ^ (total >> np.uint64(29))) * FACTORS[0] >> np.uint64(1)

    def within(self, size: int) -> np.ndarray:
        """Where ``size`` words in a row belong to one text."""
        return np.flatnonzero(self.part[: len(self.part) - size + 1] == self.part[size - 1 :])

    def segments(self, heavy: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word, the end and the anchor of each segment."""
        keys = self.grams
        if len(heavy):
            low = np.uint64(0xFFFFF)
            maybe = np.zeros(int(low) + 1, bool)
            maybe[heavy & low] = True
            at = np.flatnonzero(maybe[keys & low])
            at = at[heavy[np.minimum(np.searchsorted(heavy, keys[at]), len(heavy) - 1)] == keys[at]]
            keys = keys.copy()
            keys[at] |= np.uint64(1 << 63)
        # The smallest key of each window and its first place, from spans that double.
        least, place, span, wanted = keys, np.arange(len(keys)), 1, window - GRAM + 1
        while span < wanted:
            step = min(span, wanted - span)
            later = least[step:] < least[:-step]
            least = np.where(later, least[step:], least[:-step])
            place = np.where(later, place[step:], place[:-step])
            span += step
        windows = self.within(window)
        place = place[windows]
        first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
        last = np.append(first[1:], len(place)) - 1
        return windows[first], windows[last] + window, keys[place[first]]


def blocks(batch: pa.RecordBatch, window: int) -> Iterator[Block]:
    """The texts of a batch that have a window.  Parts of a text overlap so that each window is in one of them."""
    owners, skipped, parts, held = [], [], [], 0
    for owner, value in zip(batch["id"].to_pylist(), batch["text"]):
        words = (value.as_py() or b"").split()
        for at in range(0, len(words) - window + 1, BLOCK):
            parts.append(words[at : at + BLOCK + window - 1])
            owners.append(owner)
            skipped.append(at)
            held += len(parts[-1])
            if held >= BLOCK:
                yield Block(owners, skipped, parts)
                owners, skipped, parts, held = [], [], [], 0
    if parts:
        yield Block(owners, skipped, parts)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The triples that are frequent in a batch, and under key -1 how many there are in all."""
    for batch in batches:
        found = [block.grams[block.within(GRAM)] for block in blocks(batch, GRAM)]
        keys, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        often = counts * HEAVY_SHARE > counts.sum()
        columns = np.append(keys[often].astype(np.int64), -1), np.append(counts[often], counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "n"])


class FmIndex:
    """Backward search over a sequence of small integers, for patterns of up to ``longest`` of them."""

    def __init__(self, text: np.ndarray, longest: int = 16):
        rank, depth = text.astype(np.int64), 1
        while depth < longest:
            bits = int(rank.max()).bit_length()
            taken = min(62 // bits, GRAM + 1)
            joined = rank
            for i in range(1, taken):
                joined = joined << bits | np.roll(rank, -i * depth)
            order = np.argsort(joined)
            ordered = joined[order]
            rank = np.empty_like(joined)
            rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            if depth == 1:
                # Searches start from the interval of this many symbols.
                self.seed, self.seeds = taken, rank
                self.bounds = np.append(0, np.cumsum(np.bincount(rank)))
            depth *= taken
        self.order = order
        self.first = np.append(0, np.cumsum(np.bincount(text)))
        symbols, transformed = np.arange(int(text.max()) + 1), text[order - 1]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (transformed >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            transformed = np.concatenate([transformed[~ones], transformed[ones]])
        self.base = np.zeros(len(symbols), np.int64)
        self.base = self._descend(symbols, np.zeros(len(symbols), np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the first ``place`` entries of the transform leave off in the last level's run of each symbol."""
        for bit, packed, before, zeros in self.levels:
            block, offset = place >> 6, (place & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << offset) - np.uint64(1)))
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``symbol`` followed by those from ``low`` to ``high``."""
        shift = self.first[symbol] - self.base[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)


def repeated_windows(texts: list[bytes], owners: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each segment the smallest owner of a segment that holds it."""
    lengths = np.array([t.count(b" ") + 1 for t in texts])
    flat = encoded_words(b" ".join(texts) + b" ")[0].indices.to_numpy() + 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    text[inside] = flat
    index, owner = FmIndex(text, max(window, 16)), np.repeat(owners, lengths + 1)
    windows = lengths - window + 1
    ends = np.repeat(starts + window - 1 - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    least = np.repeat(owners, windows)
    alive = np.arange(len(ends))
    seeds = index.seeds[ends - index.seed + 1]
    low, high = index.bounds[seeds], index.bounds[seeds + 1]
    for step in range(index.seed, window):
        again = high - low > 1
        alive, low, high = alive[again], low[again], high[again]
        if not len(alive):
            break
        low, high = index.extend(text[ends[alive] - step], low, high)
    if len(alive):
        # Intervals of equal length patterns are equal or apart.
        places, which = np.unique(low, return_inverse=True)
        tops = np.zeros(len(places), np.int64)
        tops[which] = high
        cuts = np.stack([places, tops], 1).ravel()
        smallest = np.minimum.reduceat(np.append(owner[index.order], 2**63 - 1), cuts)[::2]
        least[alive] = smallest[which]
    return np.split(least, np.cumsum(windows)[:-1])


def _index_shard(window: int):
    def index(key: tuple, packs: pa.Table) -> pa.Table:
        """Segments found in several documents: their hash and the smallest document of each window."""
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [t for pack in packs["texts"] for t in unpack(pack.as_py()).split(b"\n")]
        rest = [np.frombuffer(unpack(pack.as_py()), np.int64).reshape(4, -1) for pack in packs["rest"]]
        hashes, owners, counts, anchors = np.concatenate(rest, 1)
        order = np.lexsort((owners, hashes))
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        counts, order = np.add.reduceat(counts[order], first), order[first]
        # A segment alone with its anchor and its document shares no window.
        _, which, sharing = np.unique(anchors[order], return_inverse=True, return_counts=True)
        chosen = (counts > 1) | (sharing[which] > 1)
        counts, order = counts[chosen], order[chosen]
        least = repeated_windows([texts[i] for i in order.tolist()], owners[order], window) if len(order) else []
        found = [(h, w) for h, o, n, w in zip(hashes[order].tolist(), owners[order], counts, least) if n > 1 or (w < o).any()]
        columns = pa.array([h for h, _ in found], pa.int64()), pa.array([w for _, w in found], pa.list_(pa.int64()))
        return pa.table(columns, names=["segment", "holders"])

    return index


def drop_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words in any ``window`` words (four or more) that a document of smaller id also has in a row.

    Words are separated by ASCII white space and compared as they are; those
    that stay are joined by single spaces.  ``n_words`` counts them before, and
    ``n_removed`` what went.  Windows are judged on the given texts, not on
    what is left of them.  A null text is empty; a null id is smaller than any
    other, and rows sharing an id are one document to each other.
    """
    assert window > GRAM
    source = docs.select(known_id(doc_id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    counts = source.mapInArrow(_frequent, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "grams")
    total = counts.where("gram = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counts.where((F.col("gram") >= 0) & (F.col("n") * HEAVY_SHARE > total)).collect()
    heavy = np.sort(np.array([r.gram for r in often], np.uint64))
    shards = 1 + total // (SEGMENTS_PER_SHARD * (window - GRAM + 2) // 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The segments by shard, each text once with its smallest document."""
        squeeze = zstandard.ZstdCompressor(1).compress
        texts, rest = [], []

        def packed() -> pa.RecordBatch:
            hashes, owners, anchors = np.concatenate(rest, 1)
            shard = (anchors.view(np.uint64) % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((owners, hashes, shard))
            first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
            counts, order = np.diff(np.append(first, len(order))), order[first]
            numbers = np.stack([hashes[order], owners[order], counts, anchors[order]])
            cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)).tolist()
            spans = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(order)])]
            columns = [
                pa.array(shard[order][cuts]),
                pa.array([squeeze(b"\n".join([texts[i] for i in order[s].tolist()])) for s in spans], pa.binary()),
                pa.array([squeeze(numbers[:, s].tobytes()) for s in spans], pa.binary()),
            ]
            texts.clear()
            rest.clear()
            return pa.RecordBatch.from_arrays(columns, names=["shard", "texts", "rest"])

        for batch in batches:
            for block in blocks(batch, window):
                begins, ends, anchors = block.segments(heavy, window)
                text, edges = block.text, block.edges
                texts += [text[a:b] for a, b in zip(edges[begins].tolist(), (edges[ends] - 1).tolist())]
                rest.append(np.stack([run_hashes(block.codes, begins, ends), block.owners[block.part[begins]], anchors.view(np.int64)]))
                if len(texts) >= PACKED:
                    yield packed()
        if texts:
            yield packed()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each document has which segment."""
        for batch in batches:
            for block in blocks(batch, window):
                begins, ends, _ = block.segments(heavy, window)
                part = block.part[begins]
                columns = block.owners[part], begins + block.offsets[part], run_hashes(block.codes, begins, ends)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "start", "segment"])

    packs = source.mapInArrow(pack, "shard bigint, texts binary, rest binary")
    repeats = packs.groupBy("shard").applyInArrow(_index_shard(window), "segment bigint, holders array<bigint>")
    repeats = stored(repeats, "repeats")
    places = source.mapInArrow(locate, "id bigint, start bigint, segment bigint").join(repeats, "segment")
    late = F.transform("holders", lambda holder, i: F.when(holder < F.col("id"), F.col("start") + i))
    gone = places.select("id", F.array_compact(late).alias("late")).where(F.size("late") > 0)
    gone = gone.groupBy(F.col("id").alias("__id")).agg(F.flatten(F.collect_set("late")).alias("__late"))

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def kept(texts: pa.Array, late: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for value, starts in zip(texts, late):
            words = (value.as_py() or "").encode().split()
            n_words.append(len(words))
            if starts.is_valid:
                at = starts.values.to_numpy()
                at = at[at <= len(words) - window]
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            out.append(b" ".join(words).decode())
            n_removed.append(n_words[-1] - len(words))
        columns = [pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_words", "n_removed"])

    joined = docs.withColumn("__id", known_id(doc_id)).join(gone.hint("shuffle_hash"), "__id", "left")
    result = joined.withColumn("__kept", kept(F.col(text).cast("string"), "__late"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(
        *(F.col("__kept.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns), "__kept.n_words", "__kept.n_removed"
    )


def corpus_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` of every document after dropping passages of 13 words and more."""
    cleaned = drop_repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
