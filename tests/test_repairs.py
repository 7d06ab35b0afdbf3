"""Constants at any row split, unchanged accepted rows, silent features, and resuming in place."""

import pytest
from pyspark.sql import functions as F

from rarescore.operators.profiling import approx_quantiles, feature_auc
from rarescore.operators.quality import read_quarantine_split, write_quarantine_split
from rarescore.operators.sampling import poisson_sample
from rarescore.operators.scaling import scaled
from rarescore.operators.selection import feature_stats, select_by_variance
from rarescore.plans.trees import deduplicated_trees
from rarescore.sources.exports import read_table


@pytest.mark.parametrize("clean", [False, True])
@pytest.mark.parametrize("rows,parts", [(7, 3), (1001, 7), (20_012, 13), (50_000, 4)])
def test_a_constant_has_no_variance_and_scales_to_zero(spark, clean, rows, parts):
    df = spark.range(0, rows, 1, parts).select(F.lit(3.1).alias("c"), F.col("id").cast("double").alias("x"))
    stats = feature_stats(df, ["c", "x"], clean=clean)
    assert stats[0].variance == 0 and [c.kept for c in select_by_variance(stats)] == [False, True]
    assert df.select(scaled(F.col("c"), stats[0], False).alias("s")).distinct().collect() == [(0.0,)]


def test_accepted_rows_are_written_as_exported(spark, sf0001, scratch):
    train = read_table(spark, sf0001, "bank_train")
    write_quarantine_split(train, f"{scratch}/first")
    again = spark.read.parquet(f"{scratch}/first/accepted")
    assert again.columns == train.columns
    write_quarantine_split(again, f"{scratch}/second")
    assert read_quarantine_split(spark, f"{scratch}/second", train.columns)[1].count() == 0


def test_features_without_values_are_reported(spark):
    df = spark.createDataFrame([(1.0, None, 1), (2.0, None, 0)], "a double, b double, target int")
    rows = {r.feature: (r.n_rows, r.auc) for r in feature_auc(df, ["a", "b"], "target").collect()}
    assert rows == {"a": (2, 0.0), "b": (0, None)}
    assert approx_quantiles(df, ["a", "b"], [0.1, 0.5]).where("value is null").count() == 2


def test_different_rows_under_one_id_draw_independently(spark):
    df = spark.range(2000).select("id", F.explode(F.array(F.lit(1), F.lit(2))).alias("v"))
    drawn = poisson_sample(df, 1.0, 3, ["id"], unique_key=False).groupBy("id").pivot("v", [1, 2]).count().fillna(0)
    assert drawn.where("`1` = `2`").count() / 2000 < 0.3  # 0.63 if they drew alike


def test_resuming_in_the_same_folder(spark, sf0001, scratch):
    from pathlib import Path

    train, test = read_table(spark, sf0001, "bank_train"), read_table(spark, sf0001, "bank_test")
    content = lambda: {str(p): p.read_bytes() for p in Path(scratch).rglob("*") if p.is_file()}
    deduplicated_trees(spark, train, test, scratch, rounds=2)
    first = content()
    result = deduplicated_trees(spark, train, test, scratch, rounds=3, resume=True)
    second = content()
    assert result.rounds_written == [2] and first.items() <= second.items()
    assert deduplicated_trees(spark, train, test, scratch, rounds=3, resume=True).scores.select("round").distinct().count() == 3
    assert content() == second
