"""Class balance, label indexing and the reproducible samples the trees train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.operators.models import index_labels
from rarescore.operators.sampling import class_balance, poisson_sample, undersample
from rarescore.sources.exports import read_table
from rarescore.spec import DEFAULT_SPEC

# Positives, negatives and their ratio.
CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE target = 1) AS n_positive,
       count(*) FILTER (WHERE target IS DISTINCT FROM 1) AS n_negative,
       CASE WHEN count(*) FILTER (WHERE target IS DISTINCT FROM 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE target = 1))::DOUBLE
                 / count(*) FILTER (WHERE target IS DISTINCT FROM 1) END AS ratio
FROM bank_train
"""

# Class index by descending frequency, ties by the label's text.
INDEX_LABELS_SQL = """
SELECT target, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, CAST(target AS VARCHAR)) - 1 AS INTEGER) AS label_index
FROM (SELECT target, count(*) AS n_rows FROM bank_train GROUP BY target)
"""

# Expected draws per row of the plain sample; above 1, so rows repeat often.
SAMPLE_FRACTION = 1.5
SEED = 42


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_positive, n_negative, ratio)`` over every row of ``bank_train``."""
    return class_balance(read_table(spark, data_dir, "bank_train"))


def training_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(target, n_rows, label_index)``: label classes numbered by descending frequency."""
    train = read_table(spark, data_dir, "bank_train")
    return index_labels(train, "target").select(F.col("target").cast("int"), "n_rows", "label_index")


def poisson_training_sample(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """``(id, target)`` of a sample with replacement: every row of ``bank_train``
    appears ``Poisson(fraction)`` times, independently; repeated rows each get a draw."""
    train = read_table(spark, data_dir, "bank_train").select("id", "target")
    return poisson_sample(train, fraction, seed, ["id"], unique_key=False).select("id", "target")


def training_undersample(spark: SparkSession, data_dir: str, multiplier: float = 5.0, seed: int = SEED) -> DataFrame:
    """``(id, target)``: every positive once, each negative ``Poisson(multiplier * P / N)`` times."""
    train = read_table(spark, data_dir, "bank_train").select("id", "target")
    return undersample(train, DEFAULT_SPEC, multiplier=multiplier, seed=seed, unique_key=False).select("id", "target")


def training_undersample_rounds(
    spark: SparkSession, data_dir: str, multiplier: float = 5.0, rounds: int = 20, seed: int = SEED
) -> DataFrame:
    """``(round, id, target)``: ``rounds`` independent under-samples sharing the positives."""
    train = read_table(spark, data_dir, "bank_train").select("id", "target")
    out = undersample(train, DEFAULT_SPEC, multiplier=multiplier, seed=seed, rounds=rounds, unique_key=False)
    return out.select(F.col("round").cast("int"), "id", "target")
