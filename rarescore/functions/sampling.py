"""Reproducible Poisson draws as column expressions.

A row's draw depends only on ``(seed, round, key)``: a 64-bit xxhash of those
values gives a uniform number ``u`` in [0, 1), and the draw is the smallest
``k`` whose Poisson CDF exceeds ``u`` (inverse-transform sampling).  No state
or random generator is involved, so the sample does not change with
partitioning, row order or task retries, and every round is an independent
draw because its number enters the hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest CDF table that is written out as a CASE chain; longer tables are
# searched with an array filter instead.
_CASE_LIMIT = 256


def poisson_cdf(mean: float) -> list[float]:
    """Poisson(mean) CDF values P(X <= k) for k = 0, 1, ... up to the far tail.

    The table stops once the remaining tail is below double precision, so its
    length grows like ``mean + 12 * sqrt(mean)``.
    """
    if mean < 0 or math.isnan(mean):
        raise ValueError(f"Poisson mean must be >= 0, got {mean}")
    if mean == 0:
        return [1.0]
    cdf: list[float] = []
    total = 0.0
    k = 0
    log_mean = math.log(mean)
    stop = mean + 12.0 * math.sqrt(mean) + 30
    while True:
        total += math.exp(-mean + k * log_mean - math.lgamma(k + 1))
        cdf.append(min(total, 1.0))
        if k > stop or (k > mean and 1.0 - total < 1e-17):
            break
        k += 1
    return cdf


def keyed_uniform(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) fixed by the seed and the key columns."""
    cols = [F.lit(int(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def poisson_count(u: Column, mean: float) -> Column:
    """Inverse-CDF Poisson draw for the uniform ``u``."""
    cdf = poisson_cdf(mean)
    if len(cdf) <= _CASE_LIMIT:
        expr = None
        for k, c in enumerate(cdf):
            expr = F.when(u < F.lit(c), F.lit(k)) if expr is None else expr.when(u < F.lit(c), F.lit(k))
        return expr.otherwise(F.lit(len(cdf)))
    table = F.array(*[F.lit(c) for c in cdf])
    return F.size(F.filter(table, lambda c: c <= u))
