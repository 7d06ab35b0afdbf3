"""Reports on training rows that share one feature profile.

Two rows share a profile when every feature (all columns but id and label)
matches, null matching null, NaN matching NaN and -0.0 matching 0.0.  Such
groups come from dormant customers with a default profile and from customers
exported under a second id; their labels can disagree, and the tree
workflow merges each group into one row with a voted label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarescore.operators.dedupe import (
    conflicting_groups,
    deduplicate,
    duplicate_groups,
    group_size_histogram,
    resolve_labels,
    seen_profiles,
)
from rarescore.session import new_work_dir
from rarescore.sources.exports import read_table
from rarescore.sources.sinks import write_table
from rarescore.spec import DEFAULT_SPEC

# Profiles of the training export: smallest id, size, positives, label sum.
DUPLICATE_GROUPS_SQL = """
SELECT min_id, n_rows, n_positive, label_sum FROM (
  SELECT COLUMNS(* EXCLUDE (id, target)),
         min(id) AS min_id,
         count(*) AS n_rows,
         CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
         CAST(sum(target) AS BIGINT) AS label_sum
  FROM bank_train GROUP BY ALL)
"""

# Majority vote per profile, ties positive.
RESOLVE_LABELS_SQL = """
SELECT min_id, n_rows, n_positive,
       CAST(CASE WHEN 2 * n_positive >= n_rows THEN 1 ELSE 0 END AS INTEGER) AS resolved
FROM (""" + DUPLICATE_GROUPS_SQL + """)
"""

# Profiles whose rows carry both labels.
CONFLICTING_LABEL_GROUPS_SQL = """
SELECT min_id, n_rows, n_positive FROM (""" + DUPLICATE_GROUPS_SQL + """)
WHERE n_positive > 0 AND n_positive < n_rows
"""

# Scoring customers whose profile occurs in training.
SEEN_PROFILES_SQL = """
SELECT unnest(ids) AS id, train_id, n_rows, n_positive,
       CAST(CASE WHEN 2 * n_positive >= n_rows THEN 1 ELSE 0 END AS INTEGER) AS resolved
FROM (
  SELECT COLUMNS(* EXCLUDE (id, target)),
         min(id) FILTER (target IS NOT NULL) AS train_id,
         count(target) AS n_rows,
         count(*) FILTER (target = 1) AS n_positive,
         list(DISTINCT id) FILTER (target IS NULL) AS ids
  FROM (SELECT * FROM bank_train UNION ALL BY NAME SELECT * FROM bank_test) GROUP BY ALL)
WHERE n_rows > 0
"""

# Histogram of profile sizes.
DUPLICATE_GROUP_SIZES_SQL = """
SELECT n_rows AS group_rows, count(*) AS n_groups, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE n_positive > 0 AND n_positive < n_rows) AS n_conflicting
FROM (""" + DUPLICATE_GROUPS_SQL + """) GROUP BY n_rows
"""

# Class balance after merging profiles.
CLASS_BALANCE_DEDUPLICATED_SQL = """
SELECT count(*) AS n_groups,
       count(*) FILTER (WHERE 2 * n_positive >= n_rows) AS n_positive,
       count(*) FILTER (WHERE 2 * n_positive < n_rows) AS n_negative,
       CASE WHEN count(*) FILTER (WHERE 2 * n_positive < n_rows) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE 2 * n_positive >= n_rows))::DOUBLE
                 / (count(*) FILTER (WHERE 2 * n_positive < n_rows)) END AS ratio
FROM (""" + DUPLICATE_GROUPS_SQL + """)
"""

# One representative per profile with the voted label.
DEDUPLICATE_TRAINING_SQL = """
SELECT min_id AS id,
       CAST(CASE WHEN 2 * n_positive >= n_rows THEN 1 ELSE 0 END AS INTEGER) AS target,
       n_rows
FROM (""" + DUPLICATE_GROUPS_SQL + """)
"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_train")


def duplicate_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(min_id, n_rows, n_positive, label_sum)`` per feature profile of ``bank_train``."""
    return duplicate_groups(_train(spark, data_dir)).select("min_id", "n_rows", "n_positive", "label_sum")


def resolved_profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(min_id, n_rows, n_positive, resolved)``: each profile's majority label, ties positive."""
    groups = resolve_labels(duplicate_groups(_train(spark, data_dir)))
    return groups.select("min_id", "n_rows", "n_positive", F.col("resolved").cast("int"))


def conflicting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(min_id, n_rows, n_positive)`` for profiles holding both labels."""
    return conflicting_groups(duplicate_groups(_train(spark, data_dir))).select("min_id", "n_rows", "n_positive")


def profile_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(group_rows, n_groups, n_rows, n_conflicting)`` per profile size."""
    return group_size_histogram(duplicate_groups(_train(spark, data_dir)))


def deduplicated_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_groups, n_positive, n_negative, ratio)`` of the merged training table."""
    groups = resolve_labels(duplicate_groups(_train(spark, data_dir)))
    pos = F.count_if(F.col("resolved") == 1)
    neg = F.count_if(F.col("resolved") != 1)
    return groups.agg(
        F.count(F.lit(1)).alias("n_groups"), pos.alias("n_positive"), neg.alias("n_negative")
    ).select(
        "n_groups",
        "n_positive",
        "n_negative",
        F.try_divide(F.col("n_positive").cast("double"), F.col("n_negative").cast("double")).alias("ratio"),
    )


def deduplicated_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged training table and return ``(id, target, n_rows)`` from it.

    The written table has the id, every feature in export order with the
    representative row's own values, the voted label and the group size.
    """
    train = _train(spark, data_dir)
    features = DEFAULT_SPEC.features(train)
    merged = deduplicate(train, DEFAULT_SPEC, keep_counts=True).select(
        "id", *features, "target", "n_rows"
    )
    path = new_work_dir(spark, "merged-train")
    write_table(merged, path)
    return spark.read.parquet(path).select("id", F.col("target").cast("int"), "n_rows")


def approximate_profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_profiles``: a HyperLogLog estimate of the distinct feature profiles.

    Each row's profile is hashed (with a null marker per column, and -0.0
    folded into 0.0) and the hashes are counted with a sketch of 0.5%
    relative standard error, so the cost is one pass with no shuffle of
    rows, however wide the table.
    """
    train = _train(spark, data_dir)
    features = DEFAULT_SPEC.features(train)
    kinds = {f.name: f.dataType for f in train.schema.fields}
    parts = []
    for f in features:
        c = F.col(f)
        if isinstance(kinds[f], (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts += [F.col(f).isNull(), c]
    profile_hash = F.xxhash64(*parts)
    return train.agg(F.approx_count_distinct(profile_hash, rsd=0.005).cast("bigint").alias("n_profiles"))


def scoring_profiles_seen_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, train_id, n_rows, n_positive, resolved)``: scoring customers whose whole profile occurs in
    training; they flatter any held-out evaluation."""
    return seen_profiles(read_table(spark, data_dir, "bank_train"), read_table(spark, data_dir, "bank_test"))
