import pytest
from pyspark.sql import functions as F

from rarescore.operators.quality import quarantine_summary, repeated_rows, split_valid_rows, validate_exports
from rarescore.operators.tables import stack_splits

SCHEMA = "id long, var3 int, amt double, var38 double, target int"


def _train(spark):
    # made-up rows for the test, deliberately broken: a null, a NaN, zero and
    # negative amounts, the region marker, a repeated row and a 64-bit id
    rows = [
        (1, 2, 0.0, 10.0, 1),
        (2, None, 0.0, 10.0, 0),
        (3, 2, float("nan"), 10.0, 0),
        (4, 2, 1.0, 0.0, 0),
        (5, -999999, 1.0, -3.0, 0),
        (6, 2, 1.0, 5.0, 0),
        (6, 2, 1.0, 5.0, 0),
        (2 ** 40, 2, 1.0, 5.0, 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _test(spark):
    return spark.createDataFrame([(6, 2, 1.0, 5.0), (9, 2, None, 5.0)], "id long, var3 int, amt double, var38 double")


def test_quarantine_reasons_and_counts(spark):
    train = _train(spark)
    ok, bad = split_valid_rows(train)
    assert ok.count() + bad.count() == train.count()
    got = {r.id: r.reason for r in quarantine_summary(bad, "bank_train").collect()}
    assert got == {2: "null_feature", 3: "nan_feature", 4: "nonpositive_amount", 5: "nonpositive_amount"}
    again_ok, again_bad = split_valid_rows(ok)
    assert again_bad.count() == 0 and sorted(again_ok.collect()) == sorted(ok.collect())


def test_validation_counts(spark):
    got = {(r.source, r.rule): r.n_rows for r in validate_exports(spark, _train(spark), _test(spark)).collect()}
    assert got[("bank_train", "all_rows")] == 8
    assert got[("bank_train", "repeated_row")] == 1
    assert got[("bank_train", "null_feature")] == 1
    assert got[("bank_train", "nan_feature")] == 1
    assert got[("bank_train", "nonpositive_amount")] == 2
    assert got[("bank_train", "sentinel_region")] == 1
    assert got[("bank_train", "id_clash")] == 2
    assert got[("bank_train", "wide_id")] == 1
    assert got[("bank_train", "positive")] == 1 and got[("bank_train", "negative")] == 7
    assert got[("bank_test", "id_clash")] == 1 and got[("bank_test", "null_feature")] == 1


def test_validation_fails_on_missing_class_or_mismatched_features(spark):
    with pytest.raises(ValueError):
        validate_exports(spark, _train(spark).where("target = 0"), _test(spark))
    with pytest.raises(ValueError):
        validate_exports(spark, _train(spark), _test(spark).withColumnRenamed("amt", "amount"))
    with pytest.raises(ValueError):
        stack_splits(_train(spark), _test(spark).withColumn("amt", F.col("amt").cast("float")))


def test_repeated_rows_identical_flag(spark):
    rows = [(1, 1.0), (1, 1.0), (2, float("nan")), (2, float("nan")), (3, None), (3, None), (4, 1.0), (4, 2.0), (5, 1.0)]
    df = spark.createDataFrame(rows, "id long, x double")
    got = {r.id: (r.copies, r.identical) for r in repeated_rows(df, "t").collect()}
    assert got == {1: (2, True), 2: (2, True), 3: (2, True), 4: (2, False)}


def test_quarantine_split_round_trip(spark, scratch):
    from rarescore.operators.quality import read_quarantine_split, write_quarantine_split

    train = _train(spark)
    write_quarantine_split(train, f"{scratch}/q")
    ok, bad = read_quarantine_split(spark, f"{scratch}/q", train.columns)
    assert ok.columns == train.columns
    assert ok.count() + bad.count() == train.count()
    assert sorted(ok.collect()) == sorted(split_valid_rows(train)[0].collect())


def test_repeated_rows_are_compared_without_moving_whole_rows(spark):
    nan = float("nan")
    rows = [(1, None, 0.0), (1, None, -0.0), (2, 1, nan), (2, 1, nan), (3, None, 1.0), (3, 0, 1.0), (4, 1, 1.0)]
    found = repeated_rows(spark.createDataFrame(rows, "id long, a int, b double"), "t")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert sorted((r.id, r.copies, r.identical) for r in found.collect()) == [(1, 2, True), (2, 2, True), (3, 2, False)]
