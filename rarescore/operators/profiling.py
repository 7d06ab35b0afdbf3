"""Per-feature profiles, histograms, quantiles and single-feature AUC.

Wide per-feature summaries are computed on the long form ``(feature, value)``
produced by a narrow unpivot: the explode happens inside the scan's stage and
is folded by a map-side aggregate right away, so the shuffle carries one
record per distinct (feature, value) per task instead of one per cell.  This
avoids Spark's expansion of many ``count(DISTINCT ...)`` aggregates into one
copy of the table per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.operators.evaluation import auc_by_group


def unpivot_features(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(*keep, position, feature, value)`` with every value as a double."""
    keep = keep or []
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            for i, f in enumerate(features)
        ]
    )
    return df.select(*keep, F.explode(cells).alias("__c")).select(*keep, "__c.position", "__c.feature", "__c.value")


def feature_profile(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: nulls, NaN, zeros, distinct values (NaN one value, -0.0 equal to 0.0), range and mean."""
    long = unpivot_features(df, features)
    # grouping normalises -0.0 to 0.0 and gathers every NaN into one group
    per_value = long.groupBy("position", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    clean = v.isNotNull() & ~F.isnan(v)
    return per_value.groupBy("position", "feature").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.isnan(v), F.col("n")).otherwise(0)).cast("bigint").alias("n_nan"),
        F.sum(F.when(v == 0, F.col("n")).otherwise(0)).cast("bigint").alias("n_zero"),
        F.count_if(v.isNotNull()).alias("n_distinct"),
        F.min(F.when(clean, v)).alias("min_value"),
        F.max(F.when(clean, v)).alias("max_value"),
        (F.sum(F.when(clean, v * F.col("n"))) / F.sum(F.when(clean, F.col("n")))).alias("mean_value"),
    ).select(F.col("position").cast("int"), "feature", "n_null", "n_nan", "n_zero", "n_distinct", "min_value", "max_value", "mean_value")


def feature_auc(df: DataFrame, features: list[str], label_col: str, positive=1) -> DataFrame:
    """Per feature: rows with a value, positives among them and the AUC of the raw value as a score.

    A feature without any value has 0 rows and no AUC."""
    long = unpivot_features(df, features, keep=[label_col])
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    scored = auc_by_group(long, ["feature"], "value", label_col, positive)
    every = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return every.join(scored, "feature", "left").select("feature", count("n_rows"), count("n_positive"), "auc")


def approx_quantiles(df: DataFrame, features: list[str], probs: list[float], accuracy: int = 1000) -> DataFrame:
    """``(feature, q, value)``: Greenwald-Khanna quantiles of each feature's non-null, non-NaN values.

    Every returned value is one of the feature's values and its rank is
    within ``n / accuracy`` of ``q * n``.  Each feature's sketches meet in
    a task of their own, bounded by ``accuracy`` and not by the row count.
    """
    qs = F.array(*[F.lit(float(q)) for q in probs])
    long = unpivot_features(df, features).where(F.col("value").isNotNull() & ~F.isnan("value"))
    sketched = long.groupBy("feature").agg(F.percentile_approx("value", qs, F.lit(accuracy)).alias("vals"))
    every = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    pairs = F.explode(F.arrays_zip(qs.alias("q"), F.coalesce("vals", F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("value")))
    return every.join(sketched, "feature", "left").select("feature", pairs.alias("__p")).select("feature", F.col("__p.q").alias("q"), F.col("__p.value").alias("value"))


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, how its distribution in the scoring export differs from training.

    Over non-null, non-NaN values of each export: counts, means, shares of
    zeros, and the two-sample Kolmogorov-Smirnov statistic ``ks`` = the
    largest gap between the two empirical CDFs.  The CDFs come from counts
    per distinct value and the distributed prefix sum of
    :func:`rarescore.operators.evaluation.running_total_below`, so the
    statistic is exact and no feature is gathered into one task.
    """
    from rarescore.operators.evaluation import running_total_below

    a = unpivot_features(train, features).withColumn("__a", F.lit(1)).withColumn("__b", F.lit(0))
    b = unpivot_features(test, features).withColumn("__a", F.lit(0)).withColumn("__b", F.lit(1))
    v = F.col("value")
    cells = a.unionByName(b).where(v.isNotNull() & ~F.isnan(v))
    per_value = cells.groupBy("feature", "value").agg(
        F.sum("__a").cast("bigint").alias("__na"), F.sum("__b").cast("bigint").alias("__nb")
    )
    below = running_total_below(per_value, ["feature"], "value", ["__na", "__nb"], ["__ca", "__cb"])
    totals = per_value.groupBy("feature").agg(
        F.sum("__na").alias("n_train"), F.sum("__nb").alias("n_test"),
        F.sum(F.col("value") * F.col("__na")).alias("__sa"), F.sum(F.col("value") * F.col("__nb")).alias("__sb"),
        F.sum(F.when(F.col("value") == 0, F.col("__na")).otherwise(0)).alias("__za"),
        F.sum(F.when(F.col("value") == 0, F.col("__nb")).otherwise(0)).alias("__zb"),
    )
    gap = below.join(totals.select("feature", "n_train", "n_test"), "feature").select(
        "feature",
        F.abs(
            F.try_divide((F.col("__ca") + F.col("__na")).cast("double"), F.col("n_train").cast("double"))
            - F.try_divide((F.col("__cb") + F.col("__nb")).cast("double"), F.col("n_test").cast("double"))
        ).alias("__gap"),
    )
    ks = gap.groupBy("feature").agg(F.max("__gap").alias("ks"))
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i + 1))])
    return totals.join(ks, "feature", "left").select(
        order[F.col("feature")].cast("int").alias("position"),
        "feature",
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        F.try_divide(F.col("__sa"), F.col("n_train").cast("double")).alias("mean_train"),
        F.try_divide(F.col("__sb"), F.col("n_test").cast("double")).alias("mean_test"),
        F.try_divide(F.col("__za").cast("double"), F.col("n_train").cast("double")).alias("zero_share_train"),
        F.try_divide(F.col("__zb").cast("double"), F.col("n_test").cast("double")).alias("zero_share_test"),
        "ks",
    )
