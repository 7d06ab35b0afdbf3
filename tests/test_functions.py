import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarescore.functions.columns import (
    bad_row_reason,
    is_negative_zero,
    log_amount,
    numeric_equal,
    replace_sentinel,
    zero_count,
)
from rarescore.functions.sampling import keyed_uniform, poisson_cdf, poisson_count
from rarescore.session import short_methods


def test_log_amount(spark):
    df = spark.createDataFrame([(100.0,), (1.0,), (0.0,), (-1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(log_amount("x")).collect()]
    assert math.isclose(got[0], math.log(100.0))
    assert got[1] == 0.0
    assert got[2:] == [None, None, None]


def test_replace_sentinel(spark):
    df = spark.createDataFrame([(-999999,), (2,), (7,), (None,)], "x int")
    assert [r[0] for r in df.select(replace_sentinel("x")).collect()] == [2.0, 2.0, 7.0, None]


def test_zero_count_counts_negative_zero_not_nan_or_null(spark):
    df = spark.createDataFrame([(0.0, -0.0, 1.0, float("nan"), None)], "a double, b double, c double, d double, e double")
    assert df.select(zero_count(list("abcde"))).first()[0] == 2


def test_negative_zero_and_numeric_equality(spark):
    df = spark.createDataFrame([(-0.0, 0.0), (0.0, 0.0), (float("nan"), float("nan")), (None, None), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(is_negative_zero("a")).collect()] == [True, False, False, None, False]
    assert [r[0] for r in df.select(numeric_equal("a", "b")).collect()] == [True, True, True, True, False]


def test_poisson_cdf_matches_closed_form():
    for mean in (0.2, 1.0, 3.5, 40.0):
        cdf = poisson_cdf(mean)
        exact = [sum(math.exp(-mean) * mean**j / math.factorial(j) for j in range(k + 1)) for k in range(min(len(cdf), 60))]
        assert np.allclose(cdf[: len(exact)], exact, rtol=1e-9, atol=1e-15)
        assert cdf[-1] > 1 - 1e-12


def test_poisson_draws_have_poisson_moments(spark):
    df = spark.range(200000).withColumn("k", poisson_count(keyed_uniform(7, "id"), 2.5))
    row = df.agg(F.avg("k"), F.var_samp("k"), F.avg((F.col("k") == 0).cast("double"))).first()
    assert abs(row[0] - 2.5) < 0.03
    assert abs(row[1] - 2.5) < 0.06
    assert abs(row[2] - math.exp(-2.5)) < 0.005


def test_keyed_uniform_ignores_partitioning(spark):
    a = spark.range(5000).repartition(7).select("id", keyed_uniform(3, "id").alias("u"))
    b = spark.range(5000).coalesce(1).select("id", keyed_uniform(3, "id").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_wide_checks_leave_the_session_as_it_was(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    with pytest.raises(KeyError), short_methods(spark):
        assert spark.conf.get(limit) == "8000"  # the longest method that Java compiles
        raise KeyError
    assert spark.conf.get(limit) == before


def test_checks_over_all_features_are_compiled(spark):
    rows = [(1, 0.0, 5.0), (None, math.nan, 5.0), (1, math.nan, 5.0), (1, -0.0, 0.0)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    out = df.select(bad_row_reason(["a", "b", "c"], ["b", "c"], "c").alias("reason"), zero_count(["a", "b", "c"]).alias("zeros"))
    assert [tuple(r) for r in out.collect()] == [
        (None, 1), ("null_feature", 0), ("nan_feature", 0), ("nonpositive_amount", 2)
    ]
    # Spark interprets functions that take a lambda
    assert "lambda" not in out._jdf.queryExecution().optimizedPlan().toString()
