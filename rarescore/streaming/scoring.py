"""Scoring customers as their rows arrive.

A model is prepared once, in batch, from the training export only (merging,
feature derivation, selection, scaling and the tree never see a scoring
row), and saved, so that a restarted process scores with the same model.  The preparation is then a fixed projection -- derived expressions and
scaling constants as literals -- so the same code applies to each
micro-batch.  Two streaming queries read the arriving files: one appends
quarantined rows with their reason, the other drops repeated ids (a
streaming deduplication whose state holds the ids seen so far) and appends
``(id, probability)``.  Both sinks are Parquet file sinks, whose commit log
together with the checkpoint gives exactly-once output across stops and
restarts.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarescore.operators.models import array_features, positive_probability
from rarescore.operators.quality import REASON, accepted_rows, tag_bad_rows
from rarescore.operators.sampling import require_both_classes
from rarescore.operators.scaling import scaled
from rarescore.operators.selection import FeatureStat
from rarescore.operators.tables import SPLIT, TRAIN
from rarescore.plans.prepare import Layout, prepare_features, repaired_layout
from rarescore.plans.trees import draw_round_samples, fit_round_trees, merge_training_rows
from rarescore.session import path_exists, read_lines, set_aside, write_lines
from rarescore.spec import DEFAULT_SPEC, ExportSpec


CONSTANTS = "preparation.json"


@dataclass
class ScoringModel:
    """Everything needed to turn an arriving row into a score."""

    features: list[str]
    layout: Layout
    stats: dict[str, FeatureStat]
    kept: list[str]
    model: object

    def save(self, folder: str) -> None:
        """Write the tree and the constants of the preparation; the file of constants comes last."""
        spark = SparkSession.getActiveSession()
        self.model.write().save(f"{folder}/tree")
        constants = {"features": self.features, "kept": self.kept, "stats": [asdict(s) for s in self.stats.values()]}
        write_lines(spark, f"{folder}/{CONSTANTS}", [json.dumps(constants)])

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: ExportSpec = DEFAULT_SPEC) -> ScoringModel:
        constants = json.loads(read_lines(spark, f"{folder}/{CONSTANTS}")[0])
        stats = {s["feature"]: FeatureStat(**s) for s in constants["stats"]}
        tree = DecisionTreeClassificationModel.load(f"{folder}/tree")
        return cls(constants["features"], repaired_layout(constants["features"], spec), stats, constants["kept"], tree)

    def feature_array(self) -> Column:
        cols = [scaled(self.layout.exprs.get(f, F.col(f)), self.stats[f], center=False) for f in self.kept]
        return F.array(*cols)


def prepare_scoring_model(
    train: DataFrame,
    work_dir: str,
    spec: ExportSpec = DEFAULT_SPEC,
    multiplier: float = 6.0,
    seed: int = 42,
) -> ScoringModel:
    """The one-round tree workflow fitted on training rows only."""
    features = spec.features(train)
    merged = merge_training_rows(accepted_rows(train, spec), spec, f"{work_dir}/merged_train")
    stacked = merged.select(F.lit(TRAIN).alias(SPLIT), spec.id_col, spec.label_col, *features)
    layout = repaired_layout(features, spec)
    prepared = prepare_features(stacked, layout, spec, center=False, fit_on="train", path=f"{work_dir}/prepared")
    require_both_classes(prepared.n_positive, prepared.n_negative)
    samples = draw_round_samples(prepared, f"{work_dir}/sample", multiplier, [0], spec, seed)
    model = fit_round_trees(samples, [0], spec, seed)[0]
    if model.numClasses < 2:
        raise ValueError("the tree saw a single class")
    return ScoringModel(features, layout, {s.feature: s for s in prepared.stats}, prepared.kept, model)


def saved_scoring_model(train: DataFrame, work_dir: str, spec: ExportSpec = DEFAULT_SPEC, **params) -> ScoringModel:
    """The model kept under ``work_dir``; prepared from ``train`` and saved there on the first call only."""
    spark, name = train.sparkSession, "model"
    if not path_exists(spark, f"{work_dir}/{name}/{CONSTANTS}"):
        if path_exists(spark, f"{work_dir}/{name}"):
            set_aside(spark, f"{work_dir}/{name}", name)
        prepare_scoring_model(train, f"{work_dir}/{name}", spec, **params).save(f"{work_dir}/{name}")
    return ScoringModel.load(spark, f"{work_dir}/{name}", spec)


def score_rows_stream(rows: DataFrame, scoring: ScoringModel, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """``(id, probability)`` for accepted rows of a (streaming or batch) DataFrame, each id once."""
    accepted = tag_bad_rows(rows, spec).where(F.col(REASON).isNull())
    unique = accepted.dropDuplicates([spec.id_col])
    vec = unique.select(spec.id_col, array_features(scoring.feature_array()).alias("__vec"))
    model = scoring.model.copy()
    model.setFeaturesCol("__vec")
    return model.transform(vec).select(spec.id_col, positive_probability().alias("probability"))


def start_scoring_streams(
    spark: SparkSession,
    source: DataFrame,
    scoring: ScoringModel,
    scores_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    spec: ExportSpec = DEFAULT_SPEC,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the quarantine and scoring queries over an arriving-rows stream."""
    tagged = tag_bad_rows(source, spec)
    quarantined = tagged.where(F.col(REASON).isNotNull())
    q1 = _start(quarantined.writeStream.format("parquet").option("path", quarantine_dir)
                .option("checkpointLocation", f"{checkpoint_dir}/quarantine"), available_now)
    scores = score_rows_stream(source, scoring, spec)
    q2 = _start(scores.writeStream.format("parquet").option("path", scores_dir)
                .option("checkpointLocation", f"{checkpoint_dir}/scores").outputMode("append"), available_now)
    return [q1, q2]


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
