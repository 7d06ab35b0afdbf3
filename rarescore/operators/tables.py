"""Stacking the two exports, row filters and id-based recovery of splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.sources.exports import check_same_features
from rarescore.spec import DEFAULT_SPEC, ExportSpec

SPLIT = "split"
TRAIN = "train"
TEST = "test"


def stack_splits(train: DataFrame, test: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Bag union of the labelled and the unlabelled export, marked by ``split``.

    The feature sets must agree in names, types and order, otherwise this
    fails.  Scoring rows get a null label.  Output columns: ``split``, the
    id, the label, then the features in export order.
    """
    features = check_same_features(train, test, spec)
    label_type = train.schema[spec.label_col].dataType
    a = train.select(
        F.lit(TRAIN).alias(SPLIT), spec.id_col, spec.label_col, *features
    )
    b = test.select(
        F.lit(TEST).alias(SPLIT),
        spec.id_col,
        F.lit(None).cast(label_type).alias(spec.label_col),
        *features,
    )
    return a.unionByName(b)
