"""Reports whose results are approximate or model-free, checked by their laws."""

import math

import numpy as np
import pyarrow.parquet as pq

from rarescore.jobs import duplicates, features, sampling
from rarescore.sources.exports import read_table


def test_deciles_are_values_with_ranks_close_to_target(spark, sf001):
    got = features.raw_feature_deciles(spark, sf001).collect()
    cols = {}
    for t in ("bank_train", "bank_test"):
        tb = pq.read_table(f"{sf001}/{t}.parquet")
        for name in tb.column_names:
            if name in ("id", "target"):
                continue
            a = tb.column(name).to_numpy(zero_copy_only=False).astype(float)
            cols.setdefault(name, []).append(a[~np.isnan(a)])
    for r in got:
        vals = np.concatenate(cols[r.feature])
        n = len(vals)
        assert r.value in set(vals.tolist())
        # with ties the value's ranks span an interval; q * n must fall in it, within 0.01 * n
        below, upto = np.sum(vals < r.value), np.sum(vals <= r.value)
        assert below - 0.01 * n <= r.q * n <= upto + 0.01 * n


def test_distinct_profile_estimate_within_two_percent(spark, sf001):
    est = duplicates.approximate_profile_count(spark, sf001).first()["n_profiles"]
    exact = duplicates.duplicate_profile_groups(spark, sf001).count()
    assert abs(est - exact) <= 0.02 * exact


def test_sample_with_replacement_size_and_coverage(spark, sf001):
    n = read_table(spark, sf001, "bank_train").count()
    out = sampling.poisson_training_sample(spark, sf001)
    f = sampling.SAMPLE_FRACTION
    assert abs(out.count() - f * n) <= 5 * math.sqrt(f * n) + 1
    again = sampling.poisson_training_sample(spark, sf001)
    assert sorted(out.collect()) == sorted(again.collect())


def test_feature_auc_of_a_negated_feature_is_mirrored(spark, sf001):
    from pyspark.sql import functions as F

    from rarescore.operators.profiling import feature_auc

    train = read_table(spark, sf001, "bank_train").withColumn("neg_var15", -F.col("var15"))
    got = {r.feature: r.auc for r in feature_auc(train, ["var15", "neg_var15"], "target").collect()}
    assert abs(got["var15"] + got["neg_var15"] - 1) < 1e-12
