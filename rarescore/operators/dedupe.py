"""Merging training rows with identical features and resolving their labels.

Rows are grouped on the feature columns themselves, never on a hash, so two
different rows can never merge.  Spark normalises grouping keys, so null
matches null, NaN matches NaN and -0.0 matches 0.0.  Every aggregate here is
partial (computed per task before the shuffle), so a feature profile shared
by a large share of the rows costs one row per task in the exchange rather
than a hot reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.columns import fractional, is_negative_zero
from rarescore.spec import DEFAULT_SPEC, ExportSpec


def _positive(spec: ExportSpec):
    return F.when(F.col(spec.label_col) == spec.positive, 1).otherwise(0)


def duplicate_groups(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC, features: list[str] | None = None) -> DataFrame:
    """One row per group of rows with equal features.

    Output: ``min_id``, ``n_rows`` (repeated rows counted each time),
    ``n_positive`` and ``label_sum``.
    """
    features = features or spec.features(df)
    return df.groupBy(*features).agg(
        F.min(spec.id_col).alias("min_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_positive(spec)).cast("bigint").alias("n_positive"),
        F.sum(spec.label_col).cast("bigint").alias("label_sum"),
    )


def resolve_labels(groups: DataFrame, positive: int = 1, negative: int = 0) -> DataFrame:
    """Majority vote per group with ties going to the positive class.

    Counting positives rather than summing labels makes the vote independent
    of how the negative class is coded (0 or -1).
    """
    return groups.withColumn(
        "resolved",
        F.when(2 * F.col("n_positive") >= F.col("n_rows"), F.lit(positive)).otherwise(F.lit(negative)),
    )


def conflicting_groups(groups: DataFrame) -> DataFrame:
    """Groups holding both a positive and a non-positive row."""
    return groups.where((F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_rows")))


def group_size_histogram(groups: DataFrame) -> DataFrame:
    """How many groups have each size, and how many of those have conflicting labels."""
    conflict = (F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_rows"))
    return groups.groupBy(F.col("n_rows").alias("group_rows")).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_if(conflict).alias("n_conflicting"),
    )


def deduplicate(
    df: DataFrame,
    spec: ExportSpec = DEFAULT_SPEC,
    features: list[str] | None = None,
    keep_counts: bool = True,
) -> DataFrame:
    """One representative row per feature profile, carrying the resolved label.

    The representative is the group's smallest-id row and keeps its own
    feature values exactly.  Rows of a group differ only in the signs of their
    zeros, so each row carries its id and those signs beside the grouping
    columns, and every feature is shuffled once.  The label is the group's
    majority vote, ties positive.  Output: id, label, the features in export
    order, then ``n_rows`` and ``n_positive`` when ``keep_counts``.
    """
    counts = F.count(F.lit(1)), F.sum(_positive(spec)).cast("bigint")
    return _merged_profiles(df, spec, features or spec.features(df), *counts, keep_counts)


def merge_again(merged: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Tables made by :func:`deduplicate` from different rows, stacked, as one merged table of all those rows."""
    features = [c for c in spec.features(merged) if c not in ("n_rows", "n_positive")]
    counts = F.sum("n_rows").cast("bigint"), F.sum("n_positive").cast("bigint")
    return _merged_profiles(merged, spec, features, *counts, keep_counts=True)


def _merged_profiles(
    df: DataFrame, spec: ExportSpec, features: list[str], n_rows: Column, n_positive: Column, keep_counts: bool
) -> DataFrame:
    label_type = df.schema[spec.label_col].dataType
    signs = _zero_signs(df, features)
    groups = df.groupBy(*features).agg(
        F.min(spec.id_col).alias("__id"),
        *[F.min_by(bits, spec.id_col).alias(f"__signs{i}") for i, (bits, _) in enumerate(signs)],
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
    )
    stored = {}
    for i, (_, names) in enumerate(signs):
        for place, name in enumerate(names):
            negative = F.col(f"__signs{i}").bitwiseAND(1 << place) != 0
            stored[name] = F.when(negative, F.lit(-0.0)).otherwise(F.col(name)).cast(df.schema[name].dataType).alias(name)
    label = F.when(2 * F.col("n_positive") >= F.col("n_rows"), F.lit(spec.positive)).otherwise(F.lit(0))
    cols = [
        F.col("__id").alias(spec.id_col),
        label.cast(label_type).alias(spec.label_col),
        *[stored.get(f, F.col(f)) for f in features],
    ]
    if keep_counts:
        cols += [F.col("n_rows"), F.col("n_positive")]
    return groups.select(*cols)


def _zero_signs(df: DataFrame, features: list[str]) -> list[tuple[Column, list[str]]]:
    """Which features of a row are stored as -0.0: one number with a bit each for up to 60 features."""
    names = fractional(df, features)
    parts = [names[i : i + 60] for i in range(0, len(names), 60)]
    bit = lambda name, place: F.when(is_negative_zero(name), F.lit(1 << place)).otherwise(F.lit(0)).cast("bigint")
    return [(reduce(Column.bitwiseOR, [bit(n, i) for i, n in enumerate(part)]), part) for part in parts]


def _profile_marks(df: DataFrame, features: list[str]) -> list[Column]:
    """128 bits that stand for a row's features, by the same rules as grouping on them."""
    values = [F.col(f).cast("double") + F.lit(0.0) for f in features]  # -0.0 becomes 0.0
    gaps = [F.isnull(f) for f in features]  # hashing skips nulls
    return [F.xxhash64(F.lit(i), *values, *gaps).alias(f"__mark{i}") for i in (1, 2)]


def seen_profiles(train: DataFrame, test: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Scoring ids whose features equal those of some training row, and how those rows were labelled.

    Output: id, ``train_id`` (the smallest one), ``n_rows``, ``n_positive`` and
    ``resolved``, the majority label.  Training rows are merged per profile first
    and both sides meet by 128-bit marks, so no feature travels to the join and a
    profile shared by many customers adds one row per scoring id.
    """
    features = spec.features(train)
    groups = resolve_labels(duplicate_groups(train, spec, features), spec.positive)
    groups = groups.select(
        *_profile_marks(groups, features), F.col("min_id").alias("train_id"), "n_rows", "n_positive", "resolved"
    )
    ids = test.select(spec.id_col, *_profile_marks(test, features)).distinct()
    return ids.join(groups, ["__mark1", "__mark2"]).drop("__mark1", "__mark2")
