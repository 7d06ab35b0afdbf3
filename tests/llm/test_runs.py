"""Periodic runs against a search by definition, on made-up texts."""

import random

import pytest

from rarescore.llm import runs

DOCS = "doc_id bigint, text string, runs string"


def by_definition(words, min_length=6, min_repeats=4):
    """Longest stretches of each period; a stretch counts for its smallest period only."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, min_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def texts(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(150):
        alphabet, words = ["a", "B", "é", "字", "e"][: rng.choice([1, 2, 2, 3, 5])], []
        for _ in range(rng.randint(0, 7)):
            words += rng.choices(alphabet, k=rng.randint(1, 4)) * rng.choice([1, 1, 3, 5, 9])
        out.append(words)
    return out


@pytest.mark.parametrize("min_length,min_repeats", [(6, 4), (2, 2), (12, 3)])
def test_runs_match_their_definition(min_length, min_repeats):
    pack = texts(min_repeats)
    want = [by_definition(words, min_length, min_repeats) for words in pack]
    assert runs._pack_runs(pack, min_length, min_repeats) == want and sum(map(len, want)) > 50


def test_collapsing_keeps_one_period_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(runs, "PACKED_WORDS", 100)
    rows = [(i, " ".join(words), "own") for i, words in enumerate(texts(9))]
    rows += [(None, "x " * 7, None), (500, None, None), (501, " \t\n", None), (502, "go on " * 30_000 + "end", None), rows[3], rows[3]]
    got = runs.collapse_runs(spark.createDataFrame(rows, DOCS).repartition(3))
    assert got.columns == ["doc_id", "text", "n_words", "runs"]
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        own = [(0, 60_000, 2)] if doc_id == 502 else by_definition(words)
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        want.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), own))
    assert sorted(((*r[:3], [tuple(x) for x in r.runs]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_report_picks_the_most_repeated_run(spark):
    text = "a b a b a b a b a c c c c c c d d d d d d"
    row = runs.run_report(spark.createDataFrame([(1, text, None), (2, "no run", None)], DOCS)).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 6, 1, 6000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert runs.run_report(spark.createDataFrame([], DOCS)).count() == 0
