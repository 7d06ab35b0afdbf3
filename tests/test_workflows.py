"""The end-to-end workflows on the smallest tables, checked by their laws."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from rarescore.jobs._io import prep_exports, raw_exports
from rarescore.operators.evaluation import auc_by_group, average_rounds
from rarescore.operators.models import score_rows
from rarescore.plans import trees
from rarescore.plans.trees import VECTOR, deduplicated_trees, score_with_models, undersampled_trees
from rarescore.plans.prepare import test_rows as scoring_rows
from rarescore.sources.exports import read_table


def test_undersampled_trees_scores_every_accepted_row_each_round(spark, sf0001, scratch):
    train, test = prep_exports(spark, sf0001)
    res = undersampled_trees(spark, train, test, scratch, rounds=3)
    scores = res.scores
    per_round = {r[0]: r[1] for r in scores.groupBy("round").count().collect()}
    accepted = res.prepared.table.where("split = 'test'").count()
    assert per_round == {0: accepted, 1: accepted, 2: accepted}
    stats = scores.groupBy("round").agg(F.min("probability"), F.max("probability"), F.countDistinct("probability")).collect()
    for r in stats:
        assert 0.0 <= r[1] <= r[2] <= 1.0 and r[3] <= 32
    assert res.prepared.kept[-1] == "zero_n"
    assert "flag_const" not in res.prepared.kept and "flag_4_copy" not in res.prepared.kept


def test_deduplicated_trees_beat_chance_on_held_out_labels(spark, sf001, scratch):
    train, test = raw_exports(spark, sf001)
    res = deduplicated_trees(spark, train, test, scratch, rounds=5)
    ids = res.scores.groupBy("round").agg(F.count("*"), F.countDistinct("id")).collect()
    assert all(r[1] == r[2] for r in ids)
    avg = average_rounds(res.scores)
    spread = res.scores.groupBy("id").agg(F.min("probability").alias("lo"), F.max("probability").alias("hi"))
    assert avg.join(spread, "id").where("probability < lo - 1e-12 or probability > hi + 1e-12").count() == 0
    solution = read_table(spark, sf001, "test_solution")
    auc = auc_by_group(avg.join(solution, "id"), ["board"], "probability", "target").collect()
    assert all(r.auc > 0.6 for r in auc)


def _held_out_auc(spark, folder, scores):
    solution = read_table(spark, folder, "test_solution")
    rows = auc_by_group(scores.join(solution, "id"), ["board"], "probability", "target").collect()
    return {r.board: r.auc for r in rows}


def test_trees_score_as_conditions_exactly_as_the_models_do(spark, sf0001, scratch):
    res = undersampled_trees(spark, *prep_exports(spark, sf0001), scratch, rounds=2)
    rows = scoring_rows(res.prepared.table)
    scores = score_with_models(res.models, rows)
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()
    vectors = rows.select("id", array_to_vector("features").alias("features"))
    for r, model in res.models.items():
        want = {tuple(x) for x in score_rows(model, vectors, "id").collect()}
        assert {tuple(x) for x in scores.where(F.col("round") == r).select("id", "probability").collect()} == want


def test_samples_hold_sparse_features_and_one_column_of_draws_per_round(spark, sf0001, scratch):
    undersampled_trees(spark, *prep_exports(spark, sf0001), scratch, rounds=2)
    samples = spark.read.parquet(f"{scratch}/samples")
    assert samples.columns == ["id", "target", "draws_0", "draws_1", VECTOR]
    assert any(isinstance(x[0], SparseVector) for x in samples.select(VECTOR).collect())


def test_conditions_of_trees_are_compiled_before_rounds_become_rows(spark, sf0001, scratch):
    res = undersampled_trees(spark, *prep_exports(spark, sf0001), scratch, rounds=2)
    scores = score_with_models(res.models, scoring_rows(res.prepared.table))
    plan = scores._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("CASE" in line for line in plan if "Generate" in line)
