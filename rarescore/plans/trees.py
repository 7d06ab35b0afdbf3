"""Under-sampled decision trees: the two tree workflows.

Both prepare features once and draw every round's under-sample in one narrow
pass (positives once, negatives a keyed Poisson number of times).  A drawn row
is stored once, however many rounds hold it, with its number of draws in each;
a round's tree is fitted with those numbers as weights.  Several fits run at the
same time, since a small fit cannot use a large cluster on its own.  All trees
score every scoring row in a single scan, and each round gets its own headerless
CSV.

* :func:`undersampled_trees` works on the pre-processed exports.
* :func:`deduplicated_trees` first merges training rows with identical
  features (majority vote, ties positive) and repairs the region code.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.operators.dedupe import deduplicate
from rarescore.operators.models import LABEL, binary_label, fit_decision_tree
from rarescore.operators.sampling import DRAWS, ROUND, WEIGHT, require_both_classes, round_draws
from rarescore.operators.tree_tables import tree_probability
from rarescore.plans.prepare import (
    FEATURES,
    Prepared,
    accepted_stack,
    log_layout,
    prepare_features,
    repaired_layout,
    test_rows,
    train_rows,
)
from rarescore.sources.exports import check_same_features
from rarescore.sources.sinks import finished_rounds, read_round_csvs, write_round_csvs, write_table
from rarescore.spec import DEFAULT_SPEC, ExportSpec

VECTOR = "__vec"
# Rows of the sample tables that trees fitted at the same time may share out between them.
# Each fit holds its own rows, so larger tables get fewer fits at once.
ROWS_AT_ONCE = 60_000_000


@dataclass
class RoundsResult:
    """Outcome of a tree workflow: the prepared features, the score folder, the scores and the trees just fitted."""

    prepared: Prepared | None
    scores_dir: str
    scores: DataFrame
    rounds_written: list[int]
    models: dict[int, object] = field(default_factory=dict)


def draw_round_samples(
    prepared: Prepared,
    path: str,
    multiplier: float,
    rounds: list[int],
    spec: ExportSpec = DEFAULT_SPEC,
    seed: int | None = None,
) -> DataFrame:
    """The training rows that any of ``rounds`` holds, written once, with a column of draws for each round.

    Every fit reads this table several times.  Most values are 0, so the features
    are stored as sparse vectors, and a fit reads the draws of its own round only.
    """
    counts = (prepared.n_positive, prepared.n_negative)
    train = train_rows(prepared.table).select(spec.id_col, spec.label_col, FEATURES)
    drawn = round_draws(train, rounds, spec, multiplier, seed, counts).select(
        spec.id_col,
        spec.label_col,
        array_to_vector(FEATURES).alias(FEATURES),
        *[F.col(DRAWS)[i].alias(_draws(r)) for i, r in enumerate(rounds)],
    )
    packed = VectorAssembler(inputCols=[FEATURES], outputCol=VECTOR).transform(drawn).drop(FEATURES)
    write_table(packed, path, rows_hint=sum(counts))
    return train.sparkSession.read.parquet(path)


def _draws(r: int) -> str:
    return f"{DRAWS}_{r}"


def fit_round_trees(
    samples: DataFrame,
    rounds: list[int],
    spec: ExportSpec = DEFAULT_SPEC,
    seed: int | None = None,
    parallelism: int = 8,
    **tree_params,
) -> dict[int, object]:
    """One decision tree per round; ``samples`` was drawn for the same ``rounds``.

    A fit passes over its rows several times, so they are held while it runs:
    the table, most of whose rows belong to other rounds, is read once per fit.
    """
    seed = spec.seed if seed is None else seed
    at_once = min(parallelism, len(rounds), max(2, ROWS_AT_ONCE // max(1, samples.count())))

    def fit(r: int):
        draws = F.col(_draws(r))
        part = samples.where(draws > 0).select(
            VECTOR,
            binary_label(spec.label_col, spec.positive).alias(LABEL),
            draws.cast("double").alias(WEIGHT),
        ).persist()
        try:
            return r, fit_decision_tree(
                part, features_col=VECTOR, label_col=LABEL, seed=seed, weight_col=WEIGHT, **tree_params
            )
        finally:
            part.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        return dict(pool.map(fit, rounds))


def score_with_models(models: dict[int, object], rows: DataFrame, id_col: str = "id") -> DataFrame:
    """``(round, id, probability)`` for every row and every model, in one scan of ``rows``.

    The trees become conditions on the features, which Spark compiles: a row is
    not turned into vectors once for every tree.  They stand in a projection of
    their own, as Spark interprets long conditions inside an explode.
    """
    rounds = sorted(models)
    for r in rounds:
        if models[r].numClasses < 2:
            raise ValueError(f"round {r}: the tree saw a single class")
    scored = rows.select(id_col, F.array(*[tree_probability(models[r], FEATURES) for r in rounds]).alias("__p"))
    return scored.select(id_col, F.posexplode("__p").alias("__i", "probability")).select(
        F.array(*map(F.lit, rounds))[F.col("__i")].cast("int").alias(ROUND), id_col, "probability"
    )


def run_rounds(
    prepared: Prepared,
    work_dir: str,
    scores_dir: str,
    multiplier: float,
    rounds: int,
    spec: ExportSpec = DEFAULT_SPEC,
    seed: int | None = None,
    distinct_test_ids: bool = False,
    resume: bool = False,
    parallelism: int = 8,
    files_per_round: int = 1,
) -> RoundsResult:
    """Sample, fit and score every round not yet written under ``scores_dir``.

    With ``resume=True`` finished rounds are left as they are and only the others
    are drawn and fitted; because the samples are keyed by (seed, round, id), a
    missing round is drawn exactly as an uninterrupted run would have drawn it.
    """
    spark = prepared.table.sparkSession
    done = finished_rounds(spark, scores_dir) if resume else {}
    todo = [r for r in range(rounds) if r not in done]
    written: list[int] = []
    models: dict[int, object] = {}
    if todo:
        samples = draw_round_samples(prepared, f"{work_dir}/samples", multiplier, todo, spec, seed)
        models = fit_round_trees(samples, todo, spec, seed, parallelism=parallelism)
        scores = score_with_models(models, test_rows(prepared.table, distinct_test_ids, spec.id_col), spec.id_col)
        written = write_round_csvs(
            scores, scores_dir, if_exists="skip" if resume else "error", rounds=todo, files_per_round=files_per_round
        )
    return RoundsResult(prepared, scores_dir, read_round_csvs(spark, scores_dir), written, models)


def undersampled_trees(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    work_dir: str,
    multiplier: float = 5.0,
    rounds: int = 20,
    seed: int = 42,
    spec: ExportSpec = DEFAULT_SPEC,
    files_per_round: int = 1,
) -> RoundsResult:
    """Score the pre-processed scoring export with ``rounds`` under-sampled trees.

    Preparation over both exports: the amount in log space (placed last), a
    zero count that is always kept, constant and equal-variance features
    dropped in column order, each feature divided by its standard deviation
    without centring.  Rows with a null or NaN feature or an amount <= 0 are
    set aside first and get no score.  Output rows: ``(round, id, probability)``.
    """
    spec = ExportSpec(**{**spec.__dict__, "seed": seed})
    features = check_same_features(train, test, spec)
    stacked = accepted_stack(train, test, spec)
    prepared = prepare_features(stacked, log_layout(features, spec), spec, center=False, path=f"{work_dir}/prepared")
    require_both_classes(prepared.n_positive, prepared.n_negative)
    return run_rounds(
        prepared, work_dir, f"{work_dir}/scores", multiplier, rounds, spec, seed, files_per_round=files_per_round
    )


def merge_training_rows(train: DataFrame, spec: ExportSpec, path: str | None = None) -> DataFrame:
    """Accepted training rows merged per feature profile, written to ``path`` when given."""
    merged = deduplicate(train, spec)
    if path is None:
        return merged
    write_table(merged, path)
    return train.sparkSession.read.parquet(path)


def prepare_deduplicated(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    work_dir: str,
    spec: ExportSpec = DEFAULT_SPEC,
    fit_on: str = "all",
) -> Prepared:
    """Quarantine, merge duplicate training rows, derive and scale features."""
    from rarescore.operators.quality import accepted_rows

    features = check_same_features(train, test, spec)
    merged = merge_training_rows(accepted_rows(train, spec), spec, f"{work_dir}/merged_train")
    merged = merged.select(spec.id_col, *features, spec.label_col)
    stacked = accepted_stack(merged, test, spec)
    prepared = prepare_features(
        stacked, repaired_layout(features, spec), spec, center=False, fit_on=fit_on, path=f"{work_dir}/prepared"
    )
    require_both_classes(prepared.n_positive, prepared.n_negative)
    return prepared


def deduplicated_trees(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    work_dir: str,
    multiplier: float = 6.0,
    rounds: int = 20,
    seed: int = 42,
    spec: ExportSpec = DEFAULT_SPEC,
    fit_on: str = "all",
    scores_dir: str | None = None,
    resume: bool = False,
    files_per_round: int = 1,
) -> RoundsResult:
    """Merge duplicate training customers, prepare both exports, score with ``rounds`` trees.

    Training rows equal in every feature become one row (smallest id, label
    by majority vote with ties positive); the region code's unknown marker
    is replaced and the zero count joins feature selection.  ``fit_on="train"``
    keeps scoring rows out of every fit.  ``resume=True`` continues a stopped
    run in its own ``work_dir``: finished rounds stay as they are, the tables
    of the missing ones go to a folder of their own, and a complete run writes
    nothing.  Output rows: ``(round, id,
    probability)``, one per round and distinct accepted scoring id.
    """
    spec = ExportSpec(**{**spec.__dict__, "seed": seed})
    scores_dir = scores_dir or f"{work_dir}/scores"
    if resume:
        if finished_rounds(spark, scores_dir).keys() >= set(range(rounds)):
            return RoundsResult(None, scores_dir, read_round_csvs(spark, scores_dir), [])
        work_dir = f"{work_dir}/resumed-{uuid.uuid4().hex[:12]}"
    prepared = prepare_deduplicated(spark, train, test, work_dir, spec, fit_on)
    return run_rounds(
        prepared,
        work_dir,
        scores_dir,
        multiplier,
        rounds,
        spec,
        seed,
        distinct_test_ids=True,
        resume=resume,
        files_per_round=files_per_round,
    )
