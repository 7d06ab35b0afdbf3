"""Declared schemas and readers for the bank customer exports.

Reading with a declared schema skips type inference, keeps the column order
that the feature-selection steps rely on, and lets Parquet prune columns and
push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarescore.spec import DEFAULT_SPEC, ExportSpec


def _seq(prefix: str, lo: int, hi: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(lo, hi + 1)]


# Feature columns of the raw exports, in export order.
RAW_FEATURES: list[str] = (
    ["var3", "var15"]
    + _seq("amt", 1, 20)
    + ["flag_1", "flag_2", "flag_3", "flag_4", "flag_4_copy", "flag_4_neg", "flag_const"]
    + _seq("flag", 5, 20)
    + ["cnt_1", "cnt_2", "cnt_2_copy", "cnt_const"]
    + _seq("cnt", 3, 14)
    + _seq("bal", 1, 20)
    + _seq("chg", 1, 8)
    + ["var21", "var36", "var38"]
)

# Feature columns of the pre-processed exports, in export order.
PREP_FEATURES: list[str] = (
    ["var3", "var15"]
    + _seq("amt", 1, 4)
    + ["flag_1", "flag_2", "flag_3", "flag_4", "flag_4_copy", "flag_const", "flag_5", "flag_6"]
    + _seq("cnt", 1, 4)
    + _seq("bal", 1, 5)
    + ["var36", "var38"]
)

_DOUBLE_PREFIXES = ("amt_", "bal_", "chg_")


def _feature_type(name: str) -> T.DataType:
    if name.startswith(_DOUBLE_PREFIXES) or name == "var38":
        return T.DoubleType()
    return T.IntegerType()


def export_schema(
    features: list[str], labelled: bool, spec: ExportSpec = DEFAULT_SPEC
) -> T.StructType:
    """Schema of an export: id, the features in order, then the label if any."""
    fields = [T.StructField(spec.id_col, T.LongType(), False)]
    fields += [T.StructField(f, _feature_type(f), True) for f in features]
    if labelled:
        fields.append(T.StructField(spec.label_col, T.IntegerType(), False))
    return T.StructType(fields)


def read_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Load an export from Parquet or from CSV with a header.

    With ``schema`` the declared types are used and nothing is inferred; CSV
    without a schema falls back to inference, as a one-off exploration aid.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        if schema is None:
            reader = reader.option("inferSchema", "true")
        return reader.option("header", "true").csv(path)
    df = reader.format(fmt).load(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files.

    The bank exports are read with their declared schema; other tables with
    the schema stored in the file.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schemas = {
        "bank_train": export_schema(RAW_FEATURES, labelled=True),
        "bank_test": export_schema(RAW_FEATURES, labelled=False),
        "prep_train": export_schema(PREP_FEATURES, labelled=True),
        "prep_test": export_schema(PREP_FEATURES, labelled=False),
    }
    return read_export(spark, path, schemas.get(name))


def check_same_features(
    train: DataFrame, test: DataFrame, spec: ExportSpec = DEFAULT_SPEC
) -> list[str]:
    """Fail unless both exports hold the same feature names and types in order.

    Returns the feature list.  Only schemas are compared, so no job runs.
    """
    a = [(f.name, f.dataType) for f in train.schema.fields if f.name not in (spec.id_col, spec.label_col)]
    b = [(f.name, f.dataType) for f in test.schema.fields if f.name not in (spec.id_col, spec.label_col)]
    if a != b:
        only_a = sorted({n for n, _ in a} - {n for n, _ in b})
        only_b = sorted({n for n, _ in b} - {n for n, _ in a})
        raise ValueError(
            "feature sets differ between the exports: "
            f"only in training {only_a}, only in scoring {only_b}, or types/order differ"
        )
    return [n for n, _ in a]
