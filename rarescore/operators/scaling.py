"""Scaling features by statistics computed once over a table.

The statistics (one mean and one standard deviation per feature) are
literals in the projection, so applying them is a narrow, code-generated map
with no join and no second pass over the statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarescore.operators.selection import FeatureStat


def scaled(x: Column, stat: FeatureStat, center: bool) -> Column:
    """``x / s`` or ``(x - m) / s``; 0.0 when ``s`` is 0 or undefined.

    Null stays null and NaN stays NaN.
    """
    x = x.cast("double")
    s = stat.std
    if s is None or s == 0.0:
        return F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x).otherwise(F.lit(0.0))
    if center:
        return (x - F.lit(float(stat.mean))) / F.lit(s)
    return x / F.lit(s)
