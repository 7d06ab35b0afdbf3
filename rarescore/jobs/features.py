"""Feature statistics, selection decisions and derived columns of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.columns import log_amount, replace_sentinel, zero_count
from rarescore.jobs._io import prep_exports, prep_stack, raw_exports, raw_stack
from rarescore.operators.profiling import approx_quantiles, feature_auc, feature_drift
from rarescore.operators.scaling import scaled
from rarescore.operators.selection import (
    feature_stats,
    select_by_variance,
    select_exact,
)
from rarescore.operators.tables import SPLIT
from rarescore.plans.prepare import accepted_stack, log_layout, long_features, prepare_features, repaired_layout
from rarescore.session import new_work_dir
from rarescore.sources.sinks import write_table
from rarescore.spec import DEFAULT_SPEC

# Sample variance of every feature over both raw exports (NaN left out).
FEATURE_VARIANCES_SQL = """
WITH s AS (
  SELECT columns(* EXCLUDE (id, target))::DOUBLE FROM bank_train
  UNION ALL BY NAME
  SELECT columns(* EXCLUDE (id))::DOUBLE FROM bank_test),
l AS (UNPIVOT s ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT CAST(c.ordinal_position - 1 AS INTEGER) AS position, feature,
       count(v) FILTER (WHERE NOT isnan(v)) AS n_values,
       CASE WHEN count(v) FILTER (WHERE NOT isnan(v)) < 2 THEN NULL
            ELSE var_samp(v) FILTER (WHERE NOT isnan(v)) END AS variance
FROM l JOIN information_schema.columns c ON c.table_name = 'bank_train' AND c.column_name = l.feature
GROUP BY ALL
"""

# Constant features: kept only when the variance is above 0.
DROP_CONSTANT_FEATURES_SQL = """
SELECT position, feature, variance, coalesce(variance > 0, false) AS kept
FROM (""" + FEATURE_VARIANCES_SQL + """)
"""

# Equal-variance features: the first varying feature of each variance is kept.
DROP_DUPLICATE_FEATURES_SQL = """
WITH v AS (""" + FEATURE_VARIANCES_SQL + """),
d AS (
  SELECT a.position, min_by(b.feature, b.position) AS duplicate_of
  FROM v a JOIN v b
    ON b.position < a.position AND a.variance > 0 AND b.variance > 0
   AND abs(a.variance - b.variance) <= 1e-12 * greatest(abs(a.variance), abs(b.variance))
  GROUP BY a.position)
SELECT v.position, v.feature, v.variance,
       coalesce(v.variance > 0, false) AND d.duplicate_of IS NULL AS kept, d.duplicate_of
FROM v LEFT JOIN d USING (position)
"""

# The tree workflow's derived layout over both raw exports, and which features it keeps.
SELECTED_FEATURE_LIST_SQL = """
WITH raw AS (
  SELECT columns(* EXCLUDE (id, target)) FROM bank_train
  UNION ALL BY NAME
  SELECT columns(* EXCLUDE (id)) FROM bank_test),
d AS (
  SELECT columns(* EXCLUDE (var3, var38))::DOUBLE,
         CASE WHEN var38 > 0 THEN ln(var38) END AS log_var38,
         CASE WHEN var3 = -999999 THEN 2.0 ELSE var3::DOUBLE END AS var3_fixed
  FROM raw),
z AS (
  SELECT *, list_count(list_filter(list_value(*COLUMNS(*)), lambda x: x = 0))::DOUBLE AS zero_count FROM d),
u AS (FROM z UNPIVOT (v FOR feature IN (COLUMNS(*)))),
pos AS (
  SELECT column_name AS feature, CAST(ordinal_position - 2 AS INTEGER) AS position
  FROM information_schema.columns
  WHERE table_name = 'bank_train' AND column_name NOT IN ('id', 'target', 'var3', 'var38')
  UNION ALL SELECT 'log_var38', 91 UNION ALL SELECT 'var3_fixed', 92 UNION ALL SELECT 'zero_count', 93),
v AS (
  SELECT p.position, p.feature,
         CASE WHEN count(u.v) FILTER (WHERE NOT isnan(u.v)) < 2 THEN NULL
              ELSE var_samp(u.v) FILTER (WHERE NOT isnan(u.v)) END AS variance
  FROM pos p LEFT JOIN u USING (feature) GROUP BY ALL),
dup AS (
  SELECT a.position FROM v a JOIN v b
    ON b.position < a.position AND a.variance > 0 AND b.variance > 0
   AND abs(a.variance - b.variance) <= 1e-12 * greatest(abs(a.variance), abs(b.variance))
  GROUP BY a.position)
SELECT position, feature, variance,
       coalesce(variance > 0, false) AND position NOT IN (SELECT position FROM dup) AS kept
FROM v
"""

# Natural log of the amount, null unless positive.
LOG_AMOUNT_SQL = """
SELECT 'train' AS split, id, CASE WHEN var38 > 0 THEN ln(var38) END AS log_var38 FROM bank_train
UNION ALL
SELECT 'test', id, CASE WHEN var38 > 0 THEN ln(var38) END FROM bank_test
"""

# Region code with the unknown marker replaced by 2.
REPLACE_SENTINEL_SQL = """
SELECT 'train' AS split, id, CASE WHEN var3 = -999999 THEN 2.0 ELSE var3::DOUBLE END AS var3_fixed FROM bank_train
UNION ALL
SELECT 'test', id, CASE WHEN var3 = -999999 THEN 2.0 ELSE var3::DOUBLE END FROM bank_test
"""

# Per-row zero counts, and their histogram with the positive count.
ZERO_COUNTS_SQL = """
SELECT 'train' AS split, id, target,
       CAST(list_count(list_filter(list_value(*COLUMNS(* EXCLUDE (id, target))), lambda x: x::DOUBLE = 0)) AS INTEGER) AS n_zero
FROM bank_train
UNION ALL
SELECT 'test', id, NULL::INTEGER,
       CAST(list_count(list_filter(list_value(*COLUMNS(* EXCLUDE (id))), lambda x: x::DOUBLE = 0)) AS INTEGER)
FROM bank_test
"""

COUNT_ZEROS_SQL = "SELECT split, id, n_zero FROM (" + ZERO_COUNTS_SQL + ")"

ZERO_COUNT_HISTOGRAM_SQL = """
SELECT split, n_zero, count(*) AS n_rows,
       CASE WHEN split = 'train' THEN CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) END AS n_positive
FROM (""" + ZERO_COUNTS_SQL + """) GROUP BY split, n_zero
"""

# Distribution shift of every feature between the two exports.
FEATURE_DRIFT_SQL = """
WITH t AS (UNPIVOT (SELECT columns(* EXCLUDE (id, target))::DOUBLE FROM bank_train) ON COLUMNS(*) INTO NAME feature VALUE v),
s AS (UNPIVOT (SELECT columns(* EXCLUDE (id))::DOUBLE FROM bank_test) ON COLUMNS(*) INTO NAME feature VALUE v),
c AS (
  SELECT feature, v, sum(a) AS a, sum(b) AS b FROM (
    SELECT feature, v, 1 AS a, 0 AS b FROM t WHERE NOT isnan(v)
    UNION ALL SELECT feature, v, 0, 1 FROM s WHERE NOT isnan(v))
  GROUP BY feature, v),
w AS (
  SELECT feature, v, a, b,
         sum(a) OVER (PARTITION BY feature ORDER BY v) AS ca, sum(b) OVER (PARTITION BY feature ORDER BY v) AS cb,
         sum(a) OVER (PARTITION BY feature) AS na, sum(b) OVER (PARTITION BY feature) AS nb
  FROM c)
SELECT CAST(col.ordinal_position - 1 AS INTEGER) AS position, w.feature,
       CAST(max(na) AS BIGINT) AS n_train, CAST(max(nb) AS BIGINT) AS n_test,
       sum(v * a) / max(na) AS mean_train, sum(v * b) / max(nb) AS mean_test,
       sum(CASE WHEN v = 0 THEN a ELSE 0 END)::DOUBLE / max(na) AS zero_share_train,
       sum(CASE WHEN v = 0 THEN b ELSE 0 END)::DOUBLE / max(nb) AS zero_share_test,
       max(abs(ca::DOUBLE / na - cb::DOUBLE / nb)) AS ks
FROM w JOIN information_schema.columns col ON col.table_name = 'bank_train' AND col.column_name = w.feature
GROUP BY ALL
"""

# Pre-processed exports in long form with per-feature mean and standard deviation.
_PREP_LONG_SQL = """
WITH a AS (SELECT 'train' AS split, id, columns(* EXCLUDE (id, target))::DOUBLE FROM prep_train),
b AS (SELECT 'test' AS split, id, columns(* EXCLUDE (id))::DOUBLE FROM prep_test),
u AS (
  FROM a UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, id))))
  UNION ALL
  FROM b UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, id))))),
st AS (
  SELECT feature, avg(value) FILTER (WHERE NOT isnan(value)) AS m,
         stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS s
  FROM u GROUP BY feature)
SELECT split, id, feature, value, m, s FROM u JOIN st USING (feature)
"""

# Each pre-processed feature divided by its sample standard deviation.
SCALE_FEATURES_SQL = """
SELECT split, id, feature,
       CASE WHEN value IS NULL THEN NULL WHEN isnan(value) THEN value
            WHEN s IS NULL OR s = 0 THEN 0.0 ELSE value / s END AS value
FROM (""" + _PREP_LONG_SQL + """)
"""

# Each pre-processed feature as a z-score.
STANDARDIZE_FEATURES_SQL = """
SELECT split, id, feature,
       CASE WHEN value IS NULL THEN NULL WHEN isnan(value) THEN value
            WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (value - m) / s END AS value
FROM (""" + _PREP_LONG_SQL + """)
"""

# Both exports stacked with an origin marker.
STACK_SPLITS_SQL = """
SELECT 'train' AS split, id, target FROM bank_train
UNION ALL
SELECT 'test', id, NULL::INTEGER FROM bank_test
"""


def raw_feature_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, n_values, variance)`` over both raw exports."""
    rows = [(s.position, s.feature, s.n_values, s.variance) for s in _raw_stats(spark, data_dir)]
    return spark.createDataFrame(rows, "position int, feature string, n_values bigint, variance double")


def _choices_frame(spark: SparkSession, choices, with_variance: bool = True, with_dup: bool = True) -> DataFrame:
    rows = []
    for c in choices:
        row = [c.stat.position, c.stat.feature]
        if with_variance:
            row.append(c.stat.variance)
        row.append(c.kept)
        if with_dup:
            row.append(c.duplicate_of)
        rows.append(tuple(row))
    schema = "position int, feature string"
    schema += ", variance double" if with_variance else ""
    schema += ", kept boolean"
    schema += ", duplicate_of string" if with_dup else ""
    return spark.createDataFrame(rows, schema)


def _raw_stats(spark: SparkSession, data_dir: str, fingerprints: bool = False):
    train, _ = raw_exports(spark, data_dir)
    return feature_stats(raw_stack(spark, data_dir), DEFAULT_SPEC.features(train), fingerprints=fingerprints)


def constant_feature_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, variance, kept)``: a feature is kept only when its variance is above 0."""
    stats = _raw_stats(spark, data_dir)
    rows = [(s.position, s.feature, s.variance, bool(s.variance is not None and s.variance > 0)) for s in stats]
    return spark.createDataFrame(rows, "position int, feature string, variance double, kept boolean")


def variance_duplicate_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, variance, kept, duplicate_of)``: constant and equal-variance features dropped."""
    stats = _raw_stats(spark, data_dir)
    return _choices_frame(spark, select_by_variance(stats))


def exact_duplicate_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, kept, duplicate_of)``: constant features and exact copies of earlier kept ones dropped."""
    return _choices_frame(spark, select_exact(_raw_stats(spark, data_dir, fingerprints=True)), with_variance=False)


def derived_feature_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, variance, kept)`` over the tree workflow's derived layout.

    Layout: the features without the region code and the amount, then the
    log amount, the repaired region code and the zero count; selection by
    variance over both raw exports, repeats included.
    """
    train, _ = raw_exports(spark, data_dir)
    stacked = raw_stack(spark, data_dir)
    layout = repaired_layout(DEFAULT_SPEC.features(train))
    stats = feature_stats(stacked, layout.names, layout.exprs)
    return _choices_frame(spark, select_by_variance(stats), with_dup=False)


def log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, id, log_var38)`` for every row of both raw exports."""
    return raw_stack(spark, data_dir).select(SPLIT, "id", log_amount("var38").alias("log_var38"))


def repaired_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, id, var3_fixed)``: the region code as a double, marker replaced by 2."""
    spec = DEFAULT_SPEC
    return raw_stack(spark, data_dir).select(
        SPLIT, "id", replace_sentinel(spec.region_col, spec.sentinel, spec.sentinel_value).alias("var3_fixed")
    )


def _zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = raw_exports(spark, data_dir)
    features = DEFAULT_SPEC.features(train)
    return raw_stack(spark, data_dir).select(SPLIT, "id", "target", zero_count(features).alias("n_zero"))


def row_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, id, n_zero)``: how many stored features of each row equal 0."""
    return _zero_counts(spark, data_dir).select(SPLIT, "id", "n_zero")


def zero_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, n_zero, n_rows, n_positive)``; ``n_positive`` is null for scoring rows."""
    z = _zero_counts(spark, data_dir)
    return z.groupBy(SPLIT, "n_zero").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(F.col(SPLIT) == "train", F.count_if(F.col("target") == 1)).alias("n_positive"),
    )


def stacked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both raw exports stacked with ``split`` and every feature; return ``(split, id, target)``."""
    stacked = raw_stack(spark, data_dir)
    path = new_work_dir(spark, "stacked")
    write_table(stacked, path)
    return spark.read.parquet(path).select(SPLIT, "id", "target")


def _prep_long_scaled(spark: SparkSession, data_dir: str, center: bool) -> DataFrame:
    train, _ = prep_exports(spark, data_dir)
    features = DEFAULT_SPEC.features(train)
    stacked = prep_stack(spark, data_dir)
    stats = feature_stats(stacked, features)
    cells = F.array(
        *[F.struct(F.lit(s.feature).alias("feature"), scaled(F.col(s.feature), s, center).alias("value")) for s in stats]
    )
    return stacked.select(SPLIT, "id", F.explode(cells).alias("c")).select(SPLIT, "id", "c.feature", "c.value")


def prep_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, id, feature, value)``: each pre-processed feature divided by its standard deviation."""
    return _prep_long_scaled(spark, data_dir, center=False)


def prep_standardized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, id, feature, value)``: each pre-processed feature as a z-score over both exports."""
    return _prep_long_scaled(spark, data_dir, center=True)


def prepared_prep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready table of the pre-processed workflow; return it as
    ``(split, id, position, feature, value)``."""
    train, test = prep_exports(spark, data_dir)
    stacked = accepted_stack(train, test)
    layout = log_layout(DEFAULT_SPEC.features(train))
    prepared = prepare_features(stacked, layout, center=False, path=new_work_dir(spark, "prepared-prep"))
    return long_features(prepared)


def raw_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feature, q, value)`` for q = 0.1 ... 0.9 over both raw exports."""
    train, _ = raw_exports(spark, data_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx_quantiles(raw_stack(spark, data_dir), DEFAULT_SPEC.features(train), probs)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feature, n_rows, n_positive, auc)``: each raw feature used alone as a score."""
    train, _ = raw_exports(spark, data_dir)
    return feature_auc(train, DEFAULT_SPEC.features(train), "target")


def export_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, n_train, n_test, mean_train, mean_test, zero_share_train,
    zero_share_test, ks)``: how each raw feature's distribution moved between the
    training and the scoring export (two-sample Kolmogorov-Smirnov statistic)."""
    train, test = raw_exports(spark, data_dir)
    return feature_drift(train, test, DEFAULT_SPEC.features(train))
