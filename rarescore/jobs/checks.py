"""Input checks and profiles of the raw exports.

These answer the questions a scoring run depends on before any model is
fitted: which rows are usable, which ids repeat or clash between exports,
where marker values hide, and what each feature looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarescore.jobs._io import raw_exports
from rarescore.operators.profiling import feature_profile
from rarescore.operators.quality import (
    marker_value_report,
    quarantine_summary,
    read_quarantine_split,
    repeated_rows,
    split_id_overlap,
    validate_exports,
    write_quarantine_split,
)
from rarescore.session import new_work_dir
from rarescore.spec import DEFAULT_SPEC

# Ids in both exports with their row counts.
SPLIT_ID_OVERLAP_SQL = """
SELECT a.id, a.train_rows, b.test_rows
FROM (SELECT id, count(*) AS train_rows FROM bank_train GROUP BY id) a
JOIN (SELECT id, count(*) AS test_rows FROM bank_test GROUP BY id) b USING (id)
"""

# Ids repeated within one export, and whether their rows are identical.
REPEATED_ROWS_SQL = """
SELECT 'bank_train' AS source, id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM bank_train GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
UNION ALL
SELECT 'bank_test' AS source, id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM bank_test GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
"""

# Rows per region code in both exports.
REGION_VALUE_COUNTS_SQL = """
WITH t AS (
  SELECT var3, 1 AS tr, 0 AS te, CASE WHEN target = 1 THEN 1 ELSE 0 END AS pos FROM bank_train
  UNION ALL
  SELECT var3, 0, 1, 0 FROM bank_test)
SELECT var3, CAST(sum(tr) AS BIGINT) AS train_rows, CAST(sum(te) AS BIGINT) AS test_rows,
       CAST(sum(pos) AS BIGINT) AS n_positive,
       (sum(tr) + sum(te))::DOUBLE / (SELECT count(*) FROM t) AS share
FROM t GROUP BY var3
"""


# Marker, overflow, negative-zero, NaN and null counts per export and feature.
MARKER_VALUE_REPORT_SQL = """
WITH a AS (SELECT columns(* EXCLUDE (id, target))::DOUBLE FROM bank_train),
b AS (SELECT columns(* EXCLUDE (id))::DOUBLE FROM bank_test),
ua AS (FROM a UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))),
ub AS (FROM b UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))),
t AS (SELECT 'bank_train' AS source, feature, v FROM ua UNION ALL SELECT 'bank_test', feature, v FROM ub),
c AS (
  SELECT source, feature,
         count(*) FILTER (WHERE v = -999999) AS n_sentinel,
         count(*) FILTER (WHERE v = 9999999999) AS n_overflow,
         count(*) FILTER (WHERE v = 0 AND signbit(v)) AS n_negative_zero,
         count(*) FILTER (WHERE isnan(v)) AS n_nan,
         count(*) FILTER (WHERE v IS NULL) AS n_null
  FROM t GROUP BY source, feature)
SELECT * FROM c WHERE n_sentinel + n_overflow + n_negative_zero + n_nan + n_null > 0
"""


# Per-feature profile of the training export.
FEATURE_PROFILE_SQL = """
WITH a AS (SELECT columns(* EXCLUDE (id, target))::DOUBLE FROM bank_train),
u AS (FROM a UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*))))
SELECT CAST(c.ordinal_position - 1 AS INTEGER) AS position, u.feature,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE v = 0) AS n_zero,
       count(DISTINCT v) AS n_distinct,
       min(v) FILTER (WHERE NOT isnan(v)) AS min_value,
       max(v) FILTER (WHERE NOT isnan(v)) AS max_value,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean_value
FROM u JOIN information_schema.columns c ON c.table_name = 'bank_train' AND c.column_name = u.feature
GROUP BY ALL
"""


# Per export row: whether some feature is null or NaN (input to the two checks below).
_ROW_FLAGS_SQL = """
  SELECT 'bank_train' AS source, id, var3, var38, target,
         list_count(list_value(*COLUMNS(* EXCLUDE (id, target)))) < len(list_value(*COLUMNS(* EXCLUDE (id, target)))) AS has_null,
         list_count(list_filter(list_value(*COLUMNS(* EXCLUDE (id, target))), lambda x: isnan(x::DOUBLE))) > 0 AS has_nan
  FROM bank_train
  UNION ALL
  SELECT 'bank_test', id, var3, var38, NULL,
         list_count(list_value(*COLUMNS(* EXCLUDE (id)))) < len(list_value(*COLUMNS(* EXCLUDE (id)))),
         list_count(list_filter(list_value(*COLUMNS(* EXCLUDE (id))), lambda x: isnan(x::DOUBLE))) > 0
  FROM bank_test
"""

# Rows of each export breaking each input rule.
VALIDATE_EXPORTS_SQL = """
WITH f AS (""" + _ROW_FLAGS_SQL + """),
c AS (
  SELECT source,
         count(*) AS all_rows,
         count(*) FILTER (WHERE has_null) AS null_feature,
         count(*) FILTER (WHERE has_nan) AS nan_feature,
         count(*) FILTER (WHERE var38 <= 0) AS nonpositive_amount,
         count(*) FILTER (WHERE var3 = -999999) AS sentinel_region,
         count(*) FILTER (WHERE (source = 'bank_train' AND id IN (SELECT id FROM bank_test))
                             OR (source = 'bank_test' AND id IN (SELECT id FROM bank_train))) AS id_clash,
         count(*) FILTER (WHERE id < -2147483648 OR id > 2147483647) AS wide_id,
         count(*) FILTER (WHERE target = 1) AS positive,
         count(*) FILTER (WHERE target IS DISTINCT FROM 1) AS negative
  FROM f GROUP BY source),
r AS (
  SELECT 'bank_train' AS source, (SELECT count(*) FROM bank_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_train)) AS repeated_row
  UNION ALL
  SELECT 'bank_test', (SELECT count(*) FROM bank_test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_test))),
l AS (
  UNPIVOT (SELECT c.* EXCLUDE (positive, negative), r.repeated_row,
                  CASE WHEN c.source = 'bank_train' THEN positive END AS positive,
                  CASE WHEN c.source = 'bank_train' THEN negative END AS negative
           FROM c JOIN r USING (source))
  ON COLUMNS(* EXCLUDE (source)) INTO NAME rule VALUE n_rows)
SELECT source, rule, CAST(n_rows AS BIGINT) AS n_rows FROM l
"""

# Ids with a row the models cannot take, with the first reason that applies.
QUARANTINE_BAD_ROWS_SQL = """
WITH f AS (""" + _ROW_FLAGS_SQL + """),
b AS (
  SELECT source, id,
         CASE WHEN has_null THEN 1 WHEN has_nan THEN 2 WHEN var38 <= 0 THEN 3 END AS r
  FROM f)
SELECT source, id,
       CASE min(r) WHEN 1 THEN 'null_feature' WHEN 2 THEN 'nan_feature' ELSE 'nonpositive_amount' END AS reason,
       count(*) AS copies
FROM b WHERE r IS NOT NULL GROUP BY source, id
"""


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, id, copies, identical)`` for ids occurring more than once in an export."""
    train, test = raw_exports(spark, data_dir)
    return repeated_rows(train, "bank_train").unionByName(repeated_rows(test, "bank_test"))


def clashing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, train_rows, test_rows)`` for ids present in both exports."""
    train, test = raw_exports(spark, data_dir)
    return split_id_overlap(train, test)


def export_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, rule, n_rows)``: rows of each export breaking each input rule.

    Fails when the feature sets differ or the training export lacks a class.
    """
    train, test = raw_exports(spark, data_dir)
    return validate_exports(spark, train, test)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined rows of both exports; return the quarantine summary.

    Each export is scanned once: rows are tagged with the reason they cannot
    be used (or none) and written partitioned by ``status``, so the accepted
    rows (all columns unchanged, repeats kept) and the quarantined rows (with
    their reason) come out of a single write.  Returns ``(source, id,
    reason, copies)`` per id with a bad row.
    """
    train, test = raw_exports(spark, data_dir)
    base = new_work_dir(spark, "quarantine")
    out = []
    for source, df in (("bank_train", train), ("bank_test", test)):
        path = f"{base}/{source}"
        write_quarantine_split(df, path)
        _, bad = read_quarantine_split(spark, path, df.columns)
        out.append(quarantine_summary(bad, source))
    return out[0].unionByName(out[1])


def marker_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, feature, n_sentinel, n_overflow, n_negative_zero, n_nan, n_null)``."""
    train, test = raw_exports(spark, data_dir)
    return marker_value_report(train, "bank_train").unionByName(marker_value_report(test, "bank_test"))


def region_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(var3, train_rows, test_rows, n_positive, share)`` per region code, null and the marker included."""
    train, test = raw_exports(spark, data_dir)
    spec = DEFAULT_SPEC
    a = train.select(
        F.col(spec.region_col).alias("var3"),
        F.lit(1).alias("tr"),
        F.lit(0).alias("te"),
        F.when(F.col(spec.label_col) == spec.positive, 1).otherwise(0).alias("pos"),
    )
    b = test.select(F.col(spec.region_col).alias("var3"), F.lit(0).alias("tr"), F.lit(1).alias("te"), F.lit(0).alias("pos"))
    counts = a.unionByName(b).groupBy("var3").agg(
        F.sum("tr").cast("bigint").alias("train_rows"),
        F.sum("te").cast("bigint").alias("test_rows"),
        F.sum("pos").cast("bigint").alias("n_positive"),
    )
    # the total is taken over the grouped output, one row per distinct code
    total = F.sum(F.col("train_rows") + F.col("test_rows")).over(Window.partitionBy())
    return counts.withColumn("share", (F.col("train_rows") + F.col("test_rows")) / total)


def training_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, feature, n_null, n_nan, n_zero, n_distinct, min_value, max_value, mean_value)``."""
    train, _ = raw_exports(spark, data_dir)
    return feature_profile(train, DEFAULT_SPEC.features(train))
