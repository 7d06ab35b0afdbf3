"""Combining round scores and measuring them by ROC AUC.

AUC is the chance that a random positive outranks a random negative, ties
counting one half (the Mann-Whitney statistic).  It is computed exactly from
counts per distinct score: for each score, the negatives strictly below it.
That running total is a distributed prefix sum -- rows are range-partitioned
by (group, score) and checkpointed to the shared checkpoint folder, each
partition sums its own rows, and a table with one row per (partition, group)
supplies the offsets -- so no group is ever gathered into a single task,
however many distinct scores it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def average_rounds(scores: DataFrame, id_col: str = "id", round_col: str = "round") -> DataFrame:
    """One score per id: the mean over rounds, with the number of rounds."""
    return scores.groupBy(id_col).agg(
        F.avg("probability").alias("probability"),
        F.count(F.lit(1)).cast("int").alias("n_rounds"),
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total_below(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str | list[str],
    out_col: str | list[str],
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same group with a
    strictly smaller ``order_col``.  ``df`` holds one row per (group, order value).
    Several value columns may be summed at once (lists of equal length)."""
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    n = _partitions(df)
    # Both uses below must see the same partition of every row, so the
    # range-partitioned rows are checkpointed once: two separate range
    # exchanges could sample different bounds.
    ranged = (
        df.repartitionByRange(n, *group_cols, order_col)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = (
        Window.partitionBy("__pid", *group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(local_w), F.lit(0)).alias(f"__local{i}") for i, v in enumerate(values)]
    )
    totals = ranged.groupBy("__pid", *group_cols).agg(*[F.sum(v).alias(f"__ptot{i}") for i, v in enumerate(values)])
    off_w = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *group_cols, *[F.coalesce(F.sum(f"__ptot{i}").over(off_w), F.lit(0)).alias(f"__off{i}") for i in range(len(values))]
    )
    joined = local.join(offsets, ["__pid", *group_cols], "inner")
    for i, o in enumerate(outs):
        joined = joined.withColumn(o, F.col(f"__off{i}") + F.col(f"__local{i}"))
    return joined.drop("__pid", *[f"__local{i}" for i in range(len(values))], *[f"__off{i}" for i in range(len(values))])


def auc_by_group(
    df: DataFrame,
    group_cols: list[str],
    score_col: str,
    label_col: str,
    positive=1,
) -> DataFrame:
    """Per group: rows used, positives and the exact ROC AUC (null when a class is empty).

    Rows with a null score are left out.  Equal scores tie (-0.0 equals 0.0).
    """
    is_pos = F.col(label_col) == F.lit(positive)
    counts = (
        df.where(F.col(score_col).isNotNull())
        .groupBy(*group_cols, F.col(score_col).cast("double").alias("__s"))
        .agg(F.count_if(is_pos).alias("__pos"), F.count_if(~is_pos).alias("__neg"))
    )
    ranked = running_total_below(counts, group_cols, "__s", "__neg", "__below")
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("__pos") + F.col("__neg")).cast("bigint").alias("n_rows"),
        F.sum("__pos").cast("bigint").alias("n_positive"),
        F.sum("__neg").cast("bigint").alias("__n_neg"),
        F.sum(F.col("__pos").cast("double") * (F.col("__below") + 0.5 * F.col("__neg"))).alias("__num"),
    )
    denom = F.col("n_positive").cast("double") * F.col("__n_neg").cast("double")
    return agg.select(
        *group_cols,
        "n_rows",
        "n_positive",
        F.when(denom > 0, F.col("__num") / denom).alias("auc"),
    )


def roc_auc(df: DataFrame, score_col: str, label_col: str, positive=1) -> float | None:
    """The exact ROC AUC of a whole table (ties count one half); None when a class is empty."""
    row = auc_by_group(df, [], score_col, label_col, positive).first()
    return None if row is None else row["auc"]


# Scores that agree to this many decimals count as equal.
SCORE_DECIMALS = 12


def _ranked_scores(df: DataFrame, score_col: str, label_col: str, positive) -> DataFrame:
    """One row per distinct score: its rows and positives, those of all smaller scores, and both totals."""
    counts = (
        df.where(F.col(score_col).isNotNull())
        .groupBy(F.round(score_col, SCORE_DECIMALS).alias("score"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label_col) == F.lit(positive)).alias("pos"),
            F.sum(score_col).alias("total"),
        )
    )
    ranked = running_total_below(counts, [], "score", ["n", "pos"], ["n_below", "pos_below"])
    n_all, pos_all = ranked.agg(F.sum("n"), F.sum("pos")).first()
    return ranked.withColumns({"n_all": F.lit(n_all), "pos_all": F.lit(pos_all)})


def score_calibration(df: DataFrame, score_col: str, label_col: str, positive=1) -> DataFrame:
    """Per decile of the score: rows, positives, score range and mean, and the observed positive rate.

    A row with k rows scoring strictly lower is in decile 1 + floor(10 k / n), so
    equal scores share a decile and a decile can be missing.  Rows without a
    score are left out.
    """
    ranked = _ranked_scores(df, score_col, label_col, positive)
    return (
        ranked.groupBy((1 + F.floor(10 * F.col("n_below") / F.col("n_all"))).cast("int").alias("decile"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("pos").alias("n_positive"),
            F.min("score").alias("min_probability"),
            F.max("score").alias("max_probability"),
            (F.sum("total") / F.sum("n")).alias("mean_probability"),
        )
        .withColumn("observed_rate", F.col("n_positive") / F.col("n_rows"))
    )


def contact_thresholds(df: DataFrame, score_col: str, label_col: str, positive=1) -> DataFrame:
    """For every distinct score as a cut-off: who would be contacted, and how many positives reached.

    ``recall`` is null without positives and ``false_alarm_rate`` without negatives.
    """
    ranked = _ranked_scores(df, score_col, label_col, positive)
    contacted, reached = F.col("n_all") - F.col("n_below"), F.col("pos_all") - F.col("pos_below")
    return ranked.select(
        F.col("score").alias("threshold"),
        contacted.alias("n_contacted"),
        reached.alias("n_reached"),
        (reached / contacted).alias("precision"),
        F.try_divide(reached, F.col("pos_all")).alias("recall"),
        F.try_divide(contacted - reached, F.col("n_all") - F.col("pos_all")).alias("false_alarm_rate"),
    )


def undo_undersampling(probability: str | Column, negative_rate: float) -> Column:
    """The chance of being positive among all rows, from a model that saw each negative ``negative_rate`` times."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return negative_rate * p / (negative_rate * p + 1 - p)
