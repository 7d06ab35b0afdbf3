"""Feature preparation shared by the workflows.

Steps, in order: stack both exports with an origin marker, set aside rows a
model cannot take, derive the model layout (log amount, repaired region code,
zero count), compute every statistic in one aggregate, choose the features,
scale them, and write the result once as a table that every later step
(rounds, projection, clustering) reads back.  Writing the table cuts the
lineage, so a lost executor costs a re-read of that table rather than a
re-run of the whole preparation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.columns import log_amount, replace_sentinel, zero_count
from rarescore.operators.quality import REASON, tag_bad_rows
from rarescore.operators.selection import (
    Choice,
    FeatureStat,
    feature_stats,
    kept_features,
    select_by_variance,
)
from rarescore.operators.scaling import scaled
from rarescore.operators.tables import SPLIT, TEST, TRAIN, stack_splits
from rarescore.sources.sinks import write_table
from rarescore.spec import DEFAULT_SPEC, ExportSpec

FEATURES = "features"


@dataclass
class Layout:
    """Derived feature names in model order and the expression of each."""

    names: list[str]
    exprs: dict[str, Column] = field(default_factory=dict)
    always_keep: tuple[str, ...] = ()


def log_layout(features: list[str], spec: ExportSpec = DEFAULT_SPEC, zero_name: str = "zero_n") -> Layout:
    """Layout of the pre-processed exports: the features without the amount,
    then ``log_<amount>``, then the zero count of those values, always kept."""
    base = [f for f in features if f != spec.amount_col]
    log_name = f"log_{spec.amount_col}"
    exprs: dict[str, Column] = {f: F.col(f).cast("double") for f in base}
    exprs[log_name] = log_amount(spec.amount_col)
    derived = base + [log_name]
    exprs[zero_name] = zero_count([exprs[f] for f in derived])
    return Layout(derived + [zero_name], exprs, always_keep=(zero_name,))


def repaired_layout(features: list[str], spec: ExportSpec = DEFAULT_SPEC, zero_name: str = "zero_count") -> Layout:
    """Layout of the raw exports: the features without the region code and the
    amount, then ``log_<amount>``, then ``<region>_fixed`` with the unknown
    marker replaced, then the zero count of all preceding derived values."""
    base = [f for f in features if f not in (spec.amount_col, spec.region_col)]
    log_name = f"log_{spec.amount_col}"
    fixed_name = f"{spec.region_col}_fixed"
    exprs: dict[str, Column] = {f: F.col(f).cast("double") for f in base}
    exprs[log_name] = log_amount(spec.amount_col)
    exprs[fixed_name] = replace_sentinel(spec.region_col, spec.sentinel, spec.sentinel_value)
    derived = base + [log_name, fixed_name]
    exprs[zero_name] = zero_count([exprs[f] for f in derived])
    return Layout(derived + [zero_name], exprs)


@dataclass
class Prepared:
    """A prepared feature table and how it was made."""

    table: DataFrame
    layout: Layout
    stats: list[FeatureStat]
    choices: list[Choice]
    kept: list[str]
    n_positive: int
    n_negative: int
    path: str | None
    fit_on: str = "all"


def accepted_stack(train: DataFrame, test: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """Both exports stacked with ``split``, rows a model cannot take removed."""
    stacked = stack_splits(train, test, spec)
    return tag_bad_rows(stacked, spec).where(F.col(REASON).isNull()).drop(REASON)


def prepare_features(
    stacked: DataFrame,
    layout: Layout,
    spec: ExportSpec = DEFAULT_SPEC,
    center: bool = False,
    fit_on: str = "all",
    path: str | None = None,
) -> Prepared:
    """Select and scale the derived features of an accepted, stacked table.

    ``stacked`` must hold accepted rows only (see :func:`accepted_stack`),
    so no derived value is null or NaN.  Statistics (for selection and
    scaling alike) come from the rows of
    ``fit_on``: ``"all"`` uses both splits, ``"train"`` only training rows,
    so that scoring rows enter no fit.  The class counts of the training rows
    come from the same aggregate.  The output has ``split``, the id, the
    label, and ``features`` as ``array<double>`` in layout order; it is
    written to ``path`` and read back when a path is given.
    """
    fit_rows = stacked if fit_on == "all" else stacked.where(F.col(SPLIT) == TRAIN)
    is_train = F.col(SPLIT) == TRAIN
    is_pos = F.col(spec.label_col) == spec.positive
    extra = {
        "__n_pos": F.count_if(is_train & is_pos),
        "__n_train": F.count_if(is_train),
    }
    stats, counts = feature_stats(fit_rows, layout.names, layout.exprs, extra=extra, clean=True)
    n_pos = int(counts["__n_pos"])
    n_neg = int(counts["__n_train"]) - n_pos
    choices = select_by_variance(stats, always_keep=layout.always_keep)
    kept = kept_features(choices)
    by_name = {s.feature: s for s in stats}
    values = [scaled(layout.exprs.get(f, F.col(f)), by_name[f], center) for f in kept]
    table = stacked.select(
        SPLIT,
        spec.id_col,
        spec.label_col,
        F.array(*values).alias(FEATURES) if values else F.array().cast("array<double>").alias(FEATURES),
    )
    if path is not None:
        n_rows = stats[0].n_values if stats and fit_on == "all" else 2 * int(counts["__n_train"])
        write_table(table, path, rows_hint=n_rows)
        table = stacked.sparkSession.read.parquet(path)
    return Prepared(table, layout, stats, choices, kept, n_pos, n_neg, path, fit_on)


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col(SPLIT) == TRAIN)


def test_rows(
    prepared: DataFrame, distinct_ids: bool = False, id_col: str = "id", features_col: str = FEATURES
) -> DataFrame:
    rows = prepared.where(F.col(SPLIT) == TEST)
    if distinct_ids:
        # repeated scoring ids are copies of one customer: score each id once
        # (min keeps the choice deterministic if a task is recomputed)
        rows = rows.groupBy(id_col).agg(F.min(features_col).alias(features_col))
    return rows


def long_features(prepared: Prepared, id_col: str = "id") -> DataFrame:
    """The prepared table as ``(split, id, position, feature, value)``."""
    names = F.array(*[F.lit(f) for f in prepared.kept]) if prepared.kept else F.array().cast("array<string>")
    return prepared.table.select(
        SPLIT, id_col, F.posexplode(FEATURES).alias("__pos", "value")
    ).select(
        SPLIT,
        id_col,
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("__pos") + 1).alias("feature"),
        "value",
    )
