from rarescore.operators.scaling import scaled
from rarescore.operators.selection import feature_stats, kept_features, select_by_variance, select_exact

COLS = ["a", "constant", "a_copy", "a_shifted", "a_doubled", "b"]
ROWS = [(1.0, 7.0, 1.0, 11.0, 2.0, 0.0), (2.0, 7.0, 2.0, 12.0, 4.0, 0.0), (3.0, 7.0, 3.0, 13.0, 6.0, 0.0), (4.0, 7.0, 4.0, 14.0, 8.0, 8.0)]


def _df(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} double" for c in COLS))


def test_variances(spark):
    stats = feature_stats(_df(spark), COLS)
    assert [round(s.variance, 9) for s in stats] == [round(v, 9) for v in (5 / 3, 0.0, 5 / 3, 5 / 3, 20 / 3, 16.0)]


def test_variance_selection_keeps_first_of_equal_variances(spark):
    choices = select_by_variance(feature_stats(_df(spark), COLS))
    assert kept_features(choices) == ["a", "a_doubled", "b"]
    assert {c.stat.feature: c.duplicate_of for c in choices}["a_shifted"] == "a"


def test_exact_selection_keeps_shifted_copy(spark):
    choices = select_exact(feature_stats(_df(spark), COLS, fingerprints=True))
    assert kept_features(choices) == ["a", "a_shifted", "a_doubled", "b"]
    assert {c.stat.feature: c.duplicate_of for c in choices}["a_copy"] == "a"


def test_nan_and_null_are_left_out_of_statistics(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    s = feature_stats(df, ["x"])[0]
    assert s.n_values == 2 and abs(s.variance - 2.0) < 1e-12


def test_scaling_and_standardising(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0.0), (3.0, 5.0, 0.0)], "x double, y double, z double")
    stats = feature_stats(df, ["x", "y", "z"])
    plain = [[r[i] for i in range(3)] for r in df.select(*[scaled(df[s.feature], s, center=False) for s in stats]).collect()]
    assert [round(v, 4) for v in plain[0]] == [0.7071, 0.0, 0.0] and [round(v, 4) for v in plain[1]] == [2.1213, 0.0, 0.0]
    z = [[r[i] for i in range(3)] for r in df.select(*[scaled(df[s.feature], s, center=True) for s in stats]).collect()]
    assert [round(v, 4) for v in z[0]] == [-0.7071, 0.0, 0.0] and [round(v, 4) for v in z[1]] == [0.7071, 0.0, 0.0]


def test_exact_copies_match_null_nan_and_negative_zero_but_not_reordered_values(spark):
    nan = float("nan")
    rows = [(0.0, -0.0, 0, None, 5.0), (5.0, 5.0, 5, 5.0, 0.0), (nan, nan, None, nan, nan), (None, None, None, None, None)]
    df = spark.createDataFrame(rows * 2, "a double, copy double, whole int, gap double, swapped double")
    choices = {c.stat.feature: c for c in select_exact(feature_stats(df.repartition(3), df.columns, fingerprints=True))}
    assert {f for f, c in choices.items() if c.kept} == {"a", "whole", "swapped"}
    assert choices["copy"].duplicate_of == "a" and choices["gap"].stat.variance == 0


def test_statistics_of_no_rows(spark):
    stats = feature_stats(_df(spark).limit(0), COLS, fingerprints=True)
    assert [(s.feature, s.n_values, s.variance) for s in stats] == [(c, 0, None) for c in COLS]
