"""Toxicity scores from a weighted lexicon matched in one pass over each text.

Texts are folded first: lookalike letters of other scripts, accents, and digits
or signs standing for letters become plain letters, everything else a space.
The lexicon holds word beginnings and whole words that labelled toxic texts use
far more often than clean ones; its exceptions are phrases around such a word
that only clean texts use.  An Aho-Corasick automaton finds all of them at
once.  The weights found, less those inside an exception, are set against the
length of the text and turned into a probability.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.tables import held_out, read_corpus, stored

# Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = dict(zip("абвгеікмнорстухѕјԁɡαβεικνορτυχω", "abbreikmhopctyxsjdgabeiknoptuxw"))
# Digits and signs written for letters.
SUBSTITUTES = dict(zip("01345789", "oieastbg"))
SIGNS = dict(zip("@$!|", "asil"))
SIGN_IN_WORD = re.compile(r"(?<=[^\W_])[@$!|](?=[^\W_])")
SHORTEST, LONGEST = 4, 10


class _Folds(dict):
    """What each character becomes; worked out when first met."""

    def __missing__(self, code: int) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c))
        folded = "".join(SUBSTITUTES.get(c) or LOOKALIKES.get(c) or (c if c.isalpha() else " ") for c in plain)
        self[code] = folded
        return folded


FOLDS = _Folds()


def fold(text: str | None) -> str:
    """The plain words of a text, each between single spaces."""
    signs = SIGN_IN_WORD.sub(lambda m: SIGNS[m[0]], text or "")
    return f" {' '.join(signs.translate(FOLDS).split())} "


class Lexicon(NamedTuple):
    """Weighted terms, exception phrases, and the coefficients that turn matches into a probability."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), 0.0))
    for term, weight in terms:
        found.add_word(term, (len(term), weight))
    found.make_automaton()
    return found


def matched(text: str | None, lexicon: Lexicon) -> tuple[float, int]:
    """The summed weight of the terms in a text outside all exceptions, and its number of words."""
    folded = fold(text)
    words = folded.count(" ") - 1
    if not lexicon.terms:
        return 0.0, words
    hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in _automaton(*lexicon[:2]).iter(folded)]
    free = sorted((a, b) for a, b, weight in hits if not weight)
    starts, reach = [a for a, _ in free], list(accumulate((b for _, b in free), max))
    inside = lambda a, b: (i := bisect_right(starts, a)) > 0 and reach[i - 1] >= b
    return sum(w for a, b, w in hits if w and not inside(a, b)), max(words, 0)


def _features(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A constant, the weight found, and the weight for a hundred words."""
    return np.stack([np.ones(len(weights)), np.log1p(weights), np.log1p(100 * weights / np.maximum(words, 1))], 1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and word beginning occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(fold(text.as_py()).split())
            terms = {f" {w} " for w in words if len(w) >= SHORTEST - 1}
            terms |= {f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
            counts[toxic].update(terms)
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array([c[t] for t in terms], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], names=["term", "clean", "toxic"])


def _phrase_counts(lexicon: Lexicon):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many toxic and clean texts each term occurs with the word before or after it."""
        automaton = _automaton(*lexicon[:2])
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                folded, phrases = fold(text.as_py()), set()
                for end, (size, _) in automaton.iter(folded):
                    start, stop = end + 1 - size, folded.find(" ", end if folded[end] == " " else end + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
                    phrases |= {folded[before : stop + 1]} if before >= 0 else set()
                    phrases |= {folded[start : after + 1]} if after >= 0 else set()
                counts[toxic].update(phrases)
            terms = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array([c[t] for t in terms], pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], names=["term", "clean", "toxic"])

    return count


def _choose_terms(rows: list, n_clean: int, n_toxic: int) -> tuple[tuple[str, float], ...]:
    """The strongest terms, none of them the beginning of another."""
    scored = []
    for row in rows:
        weight = float(np.log((row.toxic + 0.5) / (n_toxic + 1)) - np.log((row.clean + 0.5) / (n_clean + 1)))
        scored.append((-row.toxic * weight, -len(row.term), row.term, weight))
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for _, _, term, weight in sorted(scored):
        starts = {term[:n] for n in range(1, len(term) + 1)}
        if term not in begun and not starts & chosen.keys():
            chosen[term] = weight
            begun |= starts
    return tuple(chosen.items())


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_clean: int = 8000, least: int = 6) -> Lexicon:
    """A lexicon from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    It is fitted on a bounded sample: the ``max_toxic`` toxic and ``max_clean``
    clean labels of smallest hash, so that only their texts are read further, weighted back to their true shares.  A term
    needs ``least`` toxic texts and eight times the clean rate; an exception
    needs ``least`` clean texts and no toxic one; the sample alone bounds their number.  Rows with a null label teach
    nothing, and without both labels every text scores the share of toxic rows.
    """
    rows = labels.where("toxic in (0, 1)").withColumn("toxic", F.col("toxic").cast("int"))
    shares = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    picked = [
        rows.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((0, max_clean), (1, max_toxic))
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]).distinct())
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled")
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Lexicon((), (), (6.0 if counts.get(1) else -6.0, 0.0, 0.0))

    def tallied(counter) -> DataFrame:
        table = sample.mapInArrow(counter, "term string, clean bigint, toxic bigint")
        return table.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    telling = (F.col("toxic") >= least) & (F.col("toxic") * counts[0] > 8 * (F.col("clean") + 0.5) * counts[1])
    best = tallied(_term_counts).where(telling).collect()
    lexicon = Lexicon(_choose_terms(best, counts[0], counts[1]), ())
    if lexicon.terms:
        harmless = tallied(_phrase_counts(lexicon)).where((F.col("clean") >= least) & (F.col("toxic") == 0))
        lexicon = lexicon._replace(exceptions=tuple(sorted(r.term for r in harmless.collect())))
    found = with_matches(sample, lexicon).select("toxic", "__match.*").collect()
    labels = np.array([r.toxic for r in found], float)
    features = _features(np.array([r.weight for r in found]), np.array([r.words for r in found]))
    importance = np.array([shares[r.toxic] / counts[r.toxic] for r in found])
    importance *= len(found) / importance.sum()
    curve = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        slope = features.T @ (importance * (labels - p)) - 0.1 * curve
        bend = (features * (importance * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        step = np.linalg.solve(bend, slope)
        curve += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return lexicon._replace(curve=tuple(map(float, curve)))


def with_matches(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a struct ``__match``: the weight found in each whole text, its words and its score."""

    @F.arrow_udf("weight double, words bigint, score double")
    def match(texts: pa.Array) -> pa.Array:
        pairs = [matched(t.as_py(), lexicon) for t in texts]
        weights, words = np.array([p[0] for p in pairs], float), np.array([p[1] for p in pairs], np.int64)
        scores = 1 / (1 + np.exp(-np.clip(_features(weights, words) @ np.array(lexicon.curve), -30, 30)))
        return pa.StructArray.from_arrays([pa.array(weights), pa.array(words), pa.array(scores)], ["weight", "words", "score"])

    return docs.withColumn("__match", match(F.col("text").cast("string")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts score like any text without a match.
    """
    scored = with_matches(docs, lexicon).withColumn("score", F.col("__match.score")).drop("__match")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document, learned from labelled rows not held out."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    scored = score_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
