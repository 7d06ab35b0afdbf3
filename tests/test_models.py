from pyspark.sql import functions as F

from rarescore.operators.models import LABEL, binary_label, fit_decision_tree, fit_random_forest, index_labels, score_rows
from rarescore.operators.evaluation import auc_by_group
from pyspark.ml.functions import array_to_vector


def _separable(spark, n=600, positives_every=3):
    df = spark.range(n).select(
        "id",
        (F.col("id") % positives_every == 0).cast("int").alias("y"),
    ).withColumn("features", F.array((F.col("y") * 2.0 + (F.col("id") % 5) / 10.0), (F.col("id") % 7).cast("double")))
    return df.select("id", "y", array_to_vector("features").alias("features"), binary_label("y").alias(LABEL))


def test_index_labels_by_frequency_then_text(spark):
    def idx(labels):
        df = spark.createDataFrame([(v,) for v in labels], "t int")
        return {r.t: r.label_index for r in index_labels(df, "t").collect()}

    assert idx([0, 0, 1])[1] == 1
    assert idx([0, 1, 1])[1] == 0
    assert idx([1, 0])[1] == 1


def test_tree_ranks_a_separable_label_perfectly_and_reads_the_positive_slot(spark):
    df = _separable(spark, positives_every=3)
    model = fit_decision_tree(df, seed=1)
    scores = score_rows(model, df, "id").join(df.select("id", "y"), "id")
    assert auc_by_group(scores.withColumn("g", F.lit(1)), ["g"], "probability", "y").first().auc == 1.0
    # positives are the majority here: the score must still be the positive class's
    maj = _separable(spark, 600, positives_every=1).unionByName(
        _separable(spark, 700, positives_every=10**6).where("id >= 650")
    )
    m2 = fit_decision_tree(maj, seed=1)
    s2 = score_rows(m2, maj, "id").join(maj.select("id", "y"), "id")
    assert s2.where("y = 1").agg(F.min("probability")).first()[0] > 0.5


def test_forest_has_requested_trees_and_bounded_scores(spark):
    df = _separable(spark)
    model = fit_random_forest(df, num_trees=10, seed=3)
    assert len(model.trees) == 10
    r = score_rows(model, df, "id").agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0
