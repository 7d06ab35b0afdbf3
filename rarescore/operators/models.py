"""Label indexing, tree and forest training, and scoring.

Models are Spark ML estimators trained on an assembled feature vector.  The
label handed to the estimator is 1.0 for the positive class and 0.0 for all
others, so class slot 1 of the probability vector always belongs to the
positive class: the score can never be silently inverted by a sample in which
positives happen to be the majority.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "__label"
# Share of the features a forest considers at each split.
FOREST_FEATURE_SUBSET = "0.5"


def index_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Class index of each label value by descending frequency.

    Equal counts are ordered by the value's decimal text, ascending, which is
    how Spark's ``StringIndexer(stringOrderType="frequencyDesc")`` numbers
    classes.  The window runs over the distinct labels only.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.desc("n_rows"), F.col(label_col).cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def binary_label(label_col: str, positive=1) -> Column:
    return F.when(F.col(label_col) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def array_features(col: str | Column) -> Column:
    """An ``array<double>`` column as an ML vector."""
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def fit_decision_tree(
    train: DataFrame,
    features_col: str = FEATURES,
    label_col: str = LABEL,
    seed: int = 42,
    max_depth: int = 5,
    max_bins: int = 32,
    min_instances_per_node: int = 1,
    impurity: str = "gini",
    weight_col: str | None = None,
) -> DecisionTreeClassificationModel:
    """One classification tree with Spark's default size (Gini, depth 5, 32 bins).

    ``weight_col`` says how often each row counts.
    """
    dt = DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances_per_node,
        impurity=impurity,
    )
    if weight_col is not None:
        dt = dt.setWeightCol(weight_col)
    return dt.fit(train)


def fit_random_forest(
    train: DataFrame,
    features_col: str = FEATURES,
    label_col: str = LABEL,
    num_trees: int = 10,
    seed: int = 42,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    feature_subset: str = FOREST_FEATURE_SUBSET,
    min_instances_per_node: int = 1,
    weight_col: str | None = None,
) -> RandomForestClassificationModel:
    """A random forest: bootstrap sample per tree, random feature subset per split.

    Each split draws half of the features by default.  With only ten trees
    the square-root subset that Spark uses by default makes each tree weak:
    on the bank exports it gave held-out AUC 0.63-0.67 against 0.72-0.73 for
    half the features (two seeds, 48,000 training rows).  ``weight_col`` says
    how often each row counts.
    """
    rf = RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        bootstrap=True,
        featureSubsetStrategy=feature_subset,
        minInstancesPerNode=min_instances_per_node,
    )
    if weight_col is not None:
        rf = rf.setWeightCol(weight_col)
    return rf.fit(train)


def positive_probability(probability_col: str = "probability", slot: int = 1) -> Column:
    """The positive-class entry of a probability vector."""
    return vector_to_array(F.col(probability_col))[slot]


def score_rows(model, df: DataFrame, id_col: str, features_col: str = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """``(id, probability)`` for every row of ``df``; no threshold or calibration.

    A model that saw only one class has a single probability slot; such a
    model is refused rather than silently scoring 0.
    """
    if model.numClasses < 2:
        raise ValueError("the model saw a single class; it cannot score the positive class")
    keep = keep or []
    scored = model.setFeaturesCol(features_col).transform(df.select(id_col, features_col, *keep))
    return scored.select(*keep, id_col, positive_probability().alias("probability"))
