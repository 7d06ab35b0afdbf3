"""Per-feature statistics and the feature selection they drive.

All statistics of a table come from one aggregate: every task folds its rows
into a count, mean and second moment per feature, and only those partial
states are shuffled (a few numbers per feature per task).  The choice of
columns is then made on the driver from one small row per feature, which is
the only data-dependent decision in the plan: the model's input schema
depends on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.columns import clean_value
from rarescore.session import short_methods

REL_TOL = 1e-12


@dataclass(frozen=True)
class FeatureStat:
    position: int
    feature: str
    n_values: int
    mean: float | None
    variance: float | None
    fingerprint: tuple[int, int] | None = None

    @property
    def std(self) -> float | None:
        if self.variance is None:
            return None
        return max(self.variance, 0.0) ** 0.5


def _long_stats(df: DataFrame, cols: list[Column], fingerprints: bool) -> dict[int, dict]:
    """Count, mean and variance per position of ``cols``, from one row per value.

    However many columns there are, the aggregate has the same few buffers, so
    it stays generated code.  A fingerprint combines each value with a number
    that only its row has; the order of rows does not enter, and two columns
    share theirs when they hold the same value in every row.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.array(*[c.cast("double") for c in cols]).alias("v"))
    long = rows.select("row", F.posexplode("v").alias("position", "value"))
    v = clean_value("value")
    aggs = [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        # Exactly 0 for a constant, where merged partial results leave a rounding remainder.
        F.when(F.min(v) == F.max(v), F.lit(0.0)).otherwise(F.var_samp(v)).alias("variance"),
    ]
    if fingerprints:
        same = F.col("value") + F.lit(0.0)  # -0.0 becomes 0.0
        aggs += [F.bit_xor(F.xxhash64("row", same)).alias("first"), F.bit_xor(F.xxhash64(same, "row")).alias("second")]
    return {row["position"]: row.asDict() for row in long.groupBy("position").agg(*aggs).collect()}


def feature_stats(
    df: DataFrame,
    features: list[str],
    exprs: dict[str, Column] | None = None,
    extra: dict[str, Column] | None = None,
    clean: bool = False,
    fingerprints: bool = False,
):
    """Count, mean and sample variance of each feature over its non-null, non-NaN values.

    ``exprs`` maps a feature name to the expression that computes it, for
    derived features not yet materialised.  ``extra`` adds other aggregates
    to the same pass; when given, their values are returned as a second
    result.  ``fingerprints`` lets :func:`select_exact` find equal features.

    ``clean=True`` promises that no value is null or NaN (rows that passed
    quarantine).  The statistics then come from a single vector
    ``Summarizer`` aggregate -- one compact buffer per task however wide the
    layout -- instead of three aggregate functions per feature, which stop
    being code-generated beyond a hundred or so buffers.
    """
    exprs = exprs or {}
    cols = [exprs.get(f, F.col(f)) for f in features]
    more = [c.alias(name) for name, c in (extra or {}).items()]
    if clean and features and df.isEmpty():
        empty = [FeatureStat(i + 1, f, 0, None, None) for i, f in enumerate(features)]
        if extra is None:
            return empty
        return empty, {name: value for name, value in df.agg(*more).first().asDict().items()}
    if clean and features:
        vec = array_to_vector(F.array(*[c.cast("double") for c in cols]))
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(vec).alias("__s")
        with short_methods(df.sparkSession):
            row = df.agg(summary, *more).first()
        s = row["__s"]
        n = int(s["count"]) if s is not None else 0
        means = s["mean"].toArray() if n else [None] * len(features)
        constant = s["min"].toArray() == s["max"].toArray() if n else False
        vars_ = np.where(constant, 0.0, s["variance"].toArray()) if n else [None] * len(features)
        out = [
            FeatureStat(i + 1, f, n, float(means[i]) if n else None, float(vars_[i]) if n >= 2 else None)
            for i, f in enumerate(features)
        ]
    else:
        found = _long_stats(df, cols, fingerprints) if features else {}
        row = df.agg(*more).first() if more else {}
        out = []
        for i, f in enumerate(features):
            s = found.get(i, {"n": 0, "mean": None, "variance": None})
            mark = (s["first"], s["second"]) if "first" in s else None
            out.append(FeatureStat(i + 1, f, s["n"], s["mean"], s["variance"] if s["n"] >= 2 else None, mark))
    if extra is None:
        return out
    return out, {name: row[name] for name in extra}


def _same(v: float, w: float, rel_tol: float) -> bool:
    return abs(v - w) <= rel_tol * max(abs(v), abs(w))


@dataclass(frozen=True)
class Choice:
    stat: FeatureStat
    kept: bool
    duplicate_of: str | None


def select_by_variance(
    stats: list[FeatureStat], rel_tol: float = REL_TOL, always_keep: tuple[str, ...] = ()
) -> list[Choice]:
    """Scan features in order; keep one when it varies and its variance differs
    (relatively, by more than ``rel_tol``) from every earlier kept feature's.

    Equal variance alone counts as a duplicate, so a shifted or mirrored copy
    of a column is dropped too.  ``always_keep`` names features exempt from
    selection.
    """
    kept: list[FeatureStat] = []
    out = []
    for s in stats:
        if s.feature in always_keep:
            out.append(Choice(s, True, None))
            continue
        v = s.variance
        if v is None or not v > 0:
            out.append(Choice(s, False, None))
            continue
        dup = next((k.feature for k in kept if _same(v, k.variance, rel_tol)), None)
        if dup is None:
            kept.append(s)
        out.append(Choice(s, dup is None, dup))
    return out


def select_exact(stats: list[FeatureStat]) -> list[Choice]:
    """Scan features in order; keep one when it varies and equals no earlier kept feature.

    Features are equal when they hold the same number in every row, with
    null = null, NaN = NaN and -0.0 = 0.0.  They meet by their 128-bit
    fingerprints (see :func:`feature_stats`), never pair by pair.
    """
    kept: dict[tuple[int, int], str] = {}
    out = []
    for s in stats:
        if s.variance is None or not s.variance > 0:
            out.append(Choice(s, False, None))
            continue
        twin = kept.setdefault(s.fingerprint, s.feature)
        out.append(Choice(s, twin == s.feature, None if twin == s.feature else twin))
    return out


def kept_features(choices: list[Choice]) -> list[str]:
    return [c.stat.feature for c in choices if c.kept]
