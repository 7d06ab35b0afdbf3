"""Finding periodic runs in texts and collapsing them.

A run is a stretch of words that repeats its first few words over and over, such
as a menu or a stuck sentence.  Take one with period q that starts at word s:
the texts from s and from s + q agree on all words of the run but its last q,
and differ in the word before and in the word after.  Such a maximal pair is
all there is to a run, so runs are read off the pairs without extending
anything:

1. The suffixes of a text are sorted by their words, with the number of words
   that neighbours share.  Only shared stretches long enough for a run count.
2. These numbers nest into a tree of intervals, each one standing for a
   repeated stretch.  From the bottom up, every interval lists the places of its
   stretch in order, together with the class of the word to the left.
3. Where two lists meet, places that become neighbours, differ to the left and
   lie close enough for the stretch they share form a run.  A smaller period
   would put another place between them, so the distance is the smallest period.

Many texts are sorted at once.  Their words are numbered apart, so no stretch is
shared between texts, and memory grows with the longest text alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are sorted together up to about this many words.
PACKED_WORDS = 300_000
RUN_FIELDS = ("start", "length", "period")
COLLAPSED = "text string, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>"


def _regrouped(old: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New ranks of suffixes sorted by ``old`` rank, then ``key``, and which of them share theirs.

    A rank is the place of a group's first suffix in the final order, so it only
    changes for groups that come apart.
    """
    at = np.arange(len(key))
    heads = np.ones(len(key), bool)
    heads[1:] = key[1:] != key[:-1]
    groups = np.ones(len(key), bool)
    groups[1:] = old[1:] != old[:-1]
    first = np.maximum.accumulate(np.where(heads, at, 0))
    last_of_group = np.append(heads[1:], True)
    return old + first - np.maximum.accumulate(np.where(groups, at, 0)), ~(heads & last_of_group)


def shared_stretches(symbols: np.ndarray, least: int) -> Iterator[tuple[list[int], list[int]]]:
    """Places in suffix order, and how many symbols neighbours share, cut where that is under ``least``.

    The last symbol, and every other one that ends a text, occurs only once.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    ranks = np.empty(n, np.int64)
    ranks[order], tied = _regrouped(np.zeros(n, np.int64), symbols[order])
    left, width, coarse = order[tied], 1, ranks.copy()
    while len(left):
        key = ranks[left] * n + ranks[left + width]
        by = np.argsort(key)
        left = left[by]
        ranks[left], tied = _regrouped(ranks[left], key[by])
        left, width = left[tied], 2 * width
        if width <= least:
            coarse = ranks.copy()

    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    close = np.flatnonzero(coarse[order[1:]] == coarse[order[:-1]]) + 1
    before = dict(zip(order[close].tolist(), order[close - 1].tolist()))
    # In text order, a suffix shares at most one symbol less with its neighbour than the last one did.
    symbol, shared, size, last = symbols.tolist(), {}, 0, -2
    for place in sorted(before):
        size = size - 1 if place == last + 1 and size else 0
        last, other = place, before[place]
        while symbol[place + size] == symbol[other + size]:
            size += 1
        if size >= least:
            shared[place] = size

    places, sizes = [], []
    for place in order[close].tolist():
        size = shared.get(place)
        if size is None:
            continue
        if not places or places[-1] != before[place]:
            if places:
                yield places, sizes
            places, sizes = [before[place]], []
        places.append(place)
        sizes.append(size)
    if places:
        yield places, sizes


def _joined(parts: list[list[int]]) -> tuple[list[int], list[int]]:
    """The places of an interval in order, and those that did not come from its largest part."""
    parts.sort(key=len)
    places = parts.pop()
    new = parts[0] if len(parts) == 1 else sorted(place for part in parts for place in part)
    if 16 * len(new) > len(places):
        return sorted(places + new), new
    for place in new:
        insort(places, place)
    return places, new


def maximal_pairs(places: list[int], sizes: list[int], symbols: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(start, distance, shared)`` of neighbouring places that share ``shared`` symbols and none beyond.

    Walks the interval tree of one stretch of the suffix order from the bottom up.
    """
    open_intervals: list[tuple[int, list[list[int]]]] = []
    done = [places[0]]
    for place, size in zip([*places[1:], -1], [*sizes, 0]):
        while open_intervals and open_intervals[-1][0] > size:
            shared, parts = open_intervals.pop()
            parts.append(done)
            done, new = _joined(parts)
            for one in new:
                at = bisect_left(done, one)
                for low, high in zip(done[max(at - 1, 0) : at + 1], done[max(at, 1) : at + 2]):
                    if symbols[low - 1] != symbols[high - 1] and symbols[low + shared] != symbols[high + shared]:
                        yield low, high - low, shared
        if size and open_intervals and open_intervals[-1][0] == size:
            open_intervals[-1][1].append(done)
        else:
            open_intervals.append((size, [done]))
        done = [place]


def periodic_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order."""
    least = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))
    found, listed = set(), symbols.tolist()
    for places, sizes in shared_stretches(symbols, least):
        for start, period, shared in maximal_pairs(places, sizes, listed):
            if shared + period >= max(min_length, min_repeats * period):
                found.add((start, shared + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _packs(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    pack, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if pack and size + len(words) > PACKED_WORDS:
            yield pack
            pack, size = [], 0
        pack.append(words)
        size += len(words)
    if pack:
        yield pack


def _pack_runs(pack: list[list[bytes]], min_length: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text of a pack."""
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in pack])
    symbols = np.fromiter(
        (number for words in pack for number in (*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0)),
        np.int64,
        ends[-1],
    )
    symbols += np.repeat(np.arange(len(pack)), np.diff(ends, prepend=0)) * (len(numbers) + 1)
    out: list[list[tuple[int, int, int]]] = [[] for _ in pack]
    for start, length, period in periodic_runs(symbols, min_length, min_repeats):
        text = int(np.searchsorted(ends, start, side="right"))
        out[text].append((start - (int(ends[text - 1]) if text else 0), length, period))
    return out


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        stay = np.ones(len(words), bool)
        for start, length, period in runs:
            stay[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(stay)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with every periodic run cut down to its first period, plus ``n_words`` and ``runs``.

    Words are separated by ASCII white space and compared as they are.  A run has
    at least ``min_length`` words and repeats its period at least ``min_repeats``
    (two or more) times; ``runs`` lists start (a word number from 0), length and
    smallest period, by start and period, for the text as it was.  The kept words
    are joined by single spaces; a word goes if any run holds it after that run's
    first period.  A null or empty text becomes empty and has no runs.  Every row
    is judged alone, whatever its id.  Other columns pass through, but for those
    already called ``n_words`` or ``runs``, which are replaced.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    @F.arrow_udf(COLLAPSED)
    def collapsed(texts: pa.Array) -> pa.Array:
        kept, n_words, runs = [], [], []
        for pack in _packs(texts):
            found = _pack_runs(pack, min_length, min_repeats)
            kept += map(_collapsed, pack, found)
            n_words += map(len, pack)
            runs += found
        flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(column) for column in flat.T.copy()], names=list(RUN_FIELDS))
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)]).astype(np.int32), fields)
        columns = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), lists]
        return pa.StructArray.from_arrays(columns, names=["text", "n_words", "runs"])

    columns = [c for c in docs.columns if c not in ("n_words", "runs")]
    return docs.withColumn("__runs", collapsed(F.col(text).cast("string"))).select(
        *(F.col("__runs.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns),
        "__runs.n_words",
        "__runs.runs",
    )


def most_repeated(runs: str = "runs") -> Column:
    """The run with the greatest length over period, compared exactly; the first one on ties, null without runs."""
    better = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)`` per document.

    ``start`` to ``exponent_milli`` describe the most repeated run.
    """
    collapsed = collapse_runs(docs.select("doc_id", "text")).withColumn("best", most_repeated())
    line = lambda run: F.concat(F.concat_ws(",", *(run[f].cast("string") for f in RUN_FIELDS)), F.lit("\n"))
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"best.{f}") for f in RUN_FIELDS),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


