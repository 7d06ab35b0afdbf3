"""Shared loading helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.tables import stack_splits
from rarescore.sources.exports import read_table


def raw_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bank_train"), read_table(spark, data_dir, "bank_test")


def prep_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prep_train"), read_table(spark, data_dir, "prep_test")


def raw_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = raw_exports(spark, data_dir)
    return stack_splits(train, test)


def prep_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = prep_exports(spark, data_dir)
    return stack_splits(train, test)
