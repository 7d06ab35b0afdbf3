"""Input checks: which rows the models can take, and what is wrong with the rest.

Every check is an aggregate or a semi-join, so each export is scanned a fixed
number of times whatever its size.  Whole rows are compared by 128-bit marks, so
only a few numbers per row are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.columns import any_nan, any_null, bad_row_reason, fractional, is_negative_zero
from rarescore.sources.exports import check_same_features
from rarescore.spec import DEFAULT_SPEC, ExportSpec

REASON = "reason"
REASONS = ["null_feature", "nan_feature", "nonpositive_amount"]
# Value written where an upstream division by zero overflowed.
MARKER_OVERFLOW = 9999999999.0
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def tag_bad_rows(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``reason``: why the row is set aside, or null when it is usable."""
    features = spec.features(df)
    return df.withColumn(REASON, bad_row_reason(features, fractional(df, features), spec.amount_col))


def split_valid_rows(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Split an export into accepted rows (columns unchanged) and quarantined rows with a reason."""
    tagged = tag_bad_rows(df, spec)
    accepted = tagged.where(F.col(REASON).isNull()).drop(REASON)
    quarantined = tagged.where(F.col(REASON).isNotNull())
    return accepted, quarantined


def accepted_rows(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    return split_valid_rows(df, spec)[0]


def write_quarantine_split(df: DataFrame, path: str, spec: ExportSpec = DEFAULT_SPEC) -> None:
    """Write the accepted rows to ``path/accepted``, exactly as exported, and the others to
    ``path/quarantined``, each with its reason."""
    from rarescore.sources.sinks import write_table

    accepted, quarantined = split_valid_rows(df, spec)
    write_table(accepted, f"{path}/accepted")
    write_table(quarantined, f"{path}/quarantined")


def read_quarantine_split(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The accepted rows with exactly ``columns`` (as exported), and the quarantined rows with their reason.

    Each side reads only its own folder.
    """
    accepted = spark.read.parquet(f"{path}/accepted").select(*columns)
    quarantined = spark.read.parquet(f"{path}/quarantined").select(*columns, REASON)
    return accepted, quarantined


def quarantine_summary(quarantined: DataFrame, source: str, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per id with a bad row: the first reason that applies and how many bad rows it has."""
    rank = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col(REASON))
    return (
        quarantined.groupBy(spec.id_col)
        .agg(F.min(rank).alias("__rank"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.lit(source).alias("source"),
            F.col(spec.id_col).alias("id"),
            F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("__rank").cast("int")).alias(REASON),
            "copies",
        )
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_marks(df: DataFrame) -> list[Column]:
    """128 bits that stand for a row: null matches null, NaN matches NaN and -0.0 matches 0.0."""
    floats = set(fractional(df, df.columns))
    values = [F.col(c) + F.lit(0.0).cast(df.schema[c].dataType) if c in floats else F.col(c) for c in df.columns]
    gaps = F.array(*[F.isnull(c) for c in df.columns])  # hashing skips nulls
    return [F.xxhash64(F.lit(i), *values, gaps).alias(f"__mark{i}") for i in (1, 2)]


def repeated_rows(df: DataFrame, source: str, id_col: str = "id") -> DataFrame:
    """Ids occurring more than once, and whether all their rows are identical.

    Rows are compared on every column by their marks (see :func:`row_marks`), so
    one aggregate with a few numbers per id does it, and no whole row is
    shuffled, sorted or held in memory.
    """
    one, two = F.col("__mark1"), F.col("__mark2")
    return (
        df.select(id_col, *row_marks(df))
        .repartition(_partitions(df), id_col)  # else a task that reads a large file would hold all its ids
        .groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            ((F.min(one) == F.max(one)) & (F.min(two) == F.max(two))).alias("identical"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), F.col(id_col).alias("id"), "copies", "identical")
    )


def repeated_row_count(df: DataFrame) -> DataFrame:
    """One row: how many rows repeat an earlier row equal in every column."""
    return (
        df.select(*row_marks(df))
        .repartition(_partitions(df), "__mark1", "__mark2")
        .groupBy("__mark1", "__mark2")
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("n"))
    )


def split_id_overlap(train: DataFrame, test: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids present in both exports, with their row count in each."""
    a = train.groupBy(id_col).agg(F.count(F.lit(1)).alias("train_rows"))
    b = test.groupBy(id_col).agg(F.count(F.lit(1)).alias("test_rows"))
    return a.join(b, id_col, "inner").select(
        F.col(id_col).alias("id"), "train_rows", "test_rows"
    )


def _rule_counts(df: DataFrame, other: DataFrame, spec: ExportSpec, labelled: bool) -> dict[str, int]:
    features = spec.features(df)
    floats = fractional(df, features)
    idc = F.col(spec.id_col)
    aggs = [
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(any_null(features)).alias("null_feature"),
        F.count_if(any_nan(floats)).alias("nan_feature"),
        F.count_if(F.col(spec.amount_col) <= 0).alias("nonpositive_amount"),
        F.count_if(F.col(spec.region_col) == spec.sentinel).alias("sentinel_region"),
        F.count_if((idc < INT32_MIN) | (idc > INT32_MAX)).alias("wide_id"),
    ]
    if labelled:
        lab = F.col(spec.label_col)
        aggs += [
            F.count_if(lab == spec.positive).alias("positive"),
            F.count_if(~(lab == spec.positive) | lab.isNull()).alias("negative"),
        ]
    counts = df.agg(*aggs).first().asDict()
    counts["repeated_row"] = repeated_row_count(df).first()["n"]
    counts["id_clash"] = df.join(other.select(spec.id_col).distinct(), spec.id_col, "left_semi").count()
    return counts


VALIDATION_RULES = [
    "all_rows",
    "repeated_row",
    "null_feature",
    "nan_feature",
    "nonpositive_amount",
    "sentinel_region",
    "id_clash",
    "wide_id",
]


def validate_exports(
    spark: SparkSession, train: DataFrame, test: DataFrame, spec: ExportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the rows of each export that break each input rule.

    Fails when the feature sets differ or the labelled export lacks a class.
    Output: ``(source, rule, n_rows)``, every rule listed, 0 included.
    """
    check_same_features(train, test, spec)
    c_train = _rule_counts(train, test, spec, labelled=True)
    c_test = _rule_counts(test, train, spec, labelled=False)
    if c_train["positive"] == 0 or c_train["negative"] == 0:
        raise ValueError(
            f"the labelled export needs both classes: {c_train['positive']} positive, "
            f"{c_train['negative']} negative rows"
        )
    rows = [("bank_train", r, int(c_train[r])) for r in VALIDATION_RULES + ["positive", "negative"]]
    rows += [("bank_test", r, int(c_test[r])) for r in VALIDATION_RULES]
    return spark.createDataFrame(rows, "source string, rule string, n_rows bigint")


def marker_value_report(df: DataFrame, source: str, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per feature, how often it holds the sentinel, the overflow marker, -0.0, NaN or null.

    The export is unpivoted to ``(feature, value)`` inside the scan's stage and
    counted per feature with map-side combining, so the work per row is the
    same however wide the table is.  Features whose counts are all zero are
    left out.
    """
    from rarescore.operators.profiling import unpivot_features

    v = F.col("value")
    counts = unpivot_features(df, spec.features(df)).groupBy("position", "feature").agg(
        F.count_if(v == spec.sentinel).alias("n_sentinel"),
        F.count_if(v == MARKER_OVERFLOW).alias("n_overflow"),
        F.count_if(is_negative_zero(v)).alias("n_negative_zero"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(v.isNull()).alias("n_null"),
    )
    cols = ["n_sentinel", "n_overflow", "n_negative_zero", "n_nan", "n_null"]
    return counts.where(" + ".join(cols) + " > 0").select(
        F.lit(source).alias("source"), "feature", *[F.col(c).cast("bigint").alias(c) for c in cols]
    )
