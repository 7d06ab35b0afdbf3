"""Passage removal against a dictionary of all windows; the texts are made up."""

import random

import numpy as np
import pytest

from rarescore.llm import passages

DOCS = "doc_id bigint, text string, n_words string"


def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["é", "字", "A", "a"]
    shared = [" ".join(rng.choices(words, k=rng.choice([13, 14, 30, 60]))) for _ in range(8)]
    rows = []
    for i in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 % 151, rng.choice([" ", "\n", " \t"]).join(parts), "x"))
    rows += [(500, rows[3][1], None), (501, None, None), (502, "", None), (None, shared[0] + " tail", None), rows[10]]
    return [*rows, (600, "same " * 3000, None), (601, "same " * 2000 + shared[1], None)]


def by_hand(rows, window=13):
    low = lambda i: -(2**63) if i is None else i
    split = [(t or "").encode().split() for _, t, _ in rows]
    holder = {}
    for (doc_id, *_), words in zip(rows, split):
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            holder[key] = min(holder.get(key, 2**63), low(doc_id))
    out = []
    for (doc_id, *_), words in zip(rows, split):
        gone = {j for i in range(len(words) - window + 1) if holder[tuple(words[i : i + window])] < low(doc_id) for j in range(i, i + window)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("share,per_shard,packed,block", [(20_000, 150_000, 200_000, 300_000), (50, 20, 100, 70)])
def test_passages_of_smaller_documents_go(spark, monkeypatch, share, per_shard, packed, block):
    for name, value in (("HEAVY_SHARE", share), ("SEGMENTS_PER_SHARD", per_shard), ("PACKED", packed), ("BLOCK", block)):
        monkeypatch.setattr(passages, name, value)
    rows = texts()
    out = passages.drop_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(4))
    got = sorted(map(tuple, out.select("doc_id", "n_words", "n_removed", "text").collect()), key=str)
    want = by_hand(rows)
    assert got == want and sum(r[2] for r in want) > 1000


def test_long_windows(spark):
    rows = texts()
    out = passages.drop_repeated_passages(spark.createDataFrame(rows, DOCS), window=50)
    got = sorted(map(tuple, out.select("doc_id", "n_words", "n_removed", "text").collect()), key=str)
    want = by_hand(rows, 50)
    assert got == want and sum(r[2] for r in want) > 100


def test_backward_search_counts_patterns():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 6, 3000), 0)
    index = passages.FmIndex(text)
    for size in (1, 2, 5, 13):
        for start in rng.integers(0, 2900, 30):
            pattern = text[start : start + size]
            low, high = index.first[pattern[-1:]], index.first[pattern[-1:] + 1]
            for symbol in pattern[-2::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            views = np.lib.stride_tricks.sliding_window_view(text, size)
            assert high[0] - low[0] == (views == pattern).all(1).sum()


def test_no_documents(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
