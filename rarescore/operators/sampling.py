"""Class balance and reproducible under-sampling with replacement.

A sampled row appears ``k`` times, ``k`` drawn from a Poisson distribution by
inverse transform on a hash of ``(seed, round, row key)`` (see
:mod:`rarescore.functions.sampling`).  The sample is therefore the same for
any partitioning or row order, survives task retries unchanged, and costs one
narrow projection: no shuffle, no state.

The hash needs a key that tells rows apart.  When the key can repeat (an
export holding the same row twice), the identical rows are first collapsed
into one row with a copy count -- a grouped count with map-side combining, so
a row repeated many times costs one record per task in the shuffle -- and
every copy then gets its own draw keyed by its copy number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.sampling import keyed_uniform, poisson_count
from rarescore.spec import DEFAULT_SPEC, ExportSpec

ROUND = "round"
_COPIES = "__copies"
_COPY = "__copy"


def class_balance(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: positives, all other rows, and their ratio (null without negatives)."""
    pos = F.count_if(F.col(spec.label_col) == spec.positive)
    return df.agg(pos.alias("n_positive"), F.count(F.lit(1)).alias("__n")).select(
        "n_positive",
        (F.col("__n") - F.col("n_positive")).alias("n_negative"),
        F.try_divide(F.col("n_positive").cast("double"), (F.col("__n") - F.col("n_positive")).cast("double")).alias("ratio"),
    )


def class_counts(df: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> tuple[int, int]:
    """(positives, negatives) of a labelled table; one job."""
    row = class_balance(df, spec).first()
    return int(row["n_positive"]), int(row["n_negative"])


def require_both_classes(n_positive: int, n_negative: int) -> None:
    if n_positive == 0 or n_negative == 0:
        raise ValueError(
            f"training rows need both classes, found {n_positive} positive and {n_negative} negative"
        )


# Copies of one row expanded by a single task; larger groups are split into
# chunks of this size, spread over tasks.
COPY_CHUNK = 100_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """Identical rows merged into one row with a ``__copies`` count; values kept exactly.

    The kept row is the group's smallest, so a recomputed task (after a lost
    executor) produces the same row.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("__row"),
        F.count(F.lit(1)).alias(_COPIES),
    ).select(*[F.col(f"__row.{c}").alias(c) for c in cols], _COPIES)


def expand_copies(collapsed: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy again, numbered 1..copies in ``__copy``.

    Rows with at most ``chunk`` copies expand where they are.  A row repeated
    more often is first split into chunks, and only those few chunk rows are
    repartitioned, so a huge group of copies is expanded by many tasks rather
    than one.
    """
    c = F.col(_COPIES)
    small = collapsed.where(c <= chunk).withColumn(_COPY, F.explode(F.sequence(F.lit(1), c)))
    big = (
        collapsed.where(c > chunk)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("long"))))
        .repartition("__chunk", *collapsed.columns)
        .withColumn(
            _COPY,
            F.explode(F.sequence(F.col("__chunk") * chunk + 1, F.least((F.col("__chunk") + 1) * chunk, c))),
        )
        .drop("__chunk")
    )
    return small.unionByName(big).drop(_COPIES)


def poisson_sample(
    df: DataFrame,
    mean: float,
    seed: int,
    key_cols: list[str],
    round_col: str | None = None,
    unique_key: bool = True,
) -> DataFrame:
    """Each row repeated ``k ~ Poisson(mean)`` times, independently per row.

    ``mean`` may exceed 1.  ``key_cols`` identify a row (and ``round_col``
    its round, when several independent samples are drawn at once).  With
    ``unique_key=False`` identical rows are allowed: they are collapsed and
    each copy gets its own draw.  Different rows under one key draw
    independently too, as their content enters the hash.
    """
    keys: list = ([round_col] if round_col else []) + list(key_cols)
    if not unique_key:
        keys.append(F.xxhash64(*df.columns))
        df = expand_copies(collapse_copies(df))
        keys.append(_COPY)
    k = poisson_count(keyed_uniform(seed, *keys), mean)
    out = df.withColumn("__k", k).where(F.col("__k") > 0)
    out = out.withColumn("__rep", F.explode(F.array_repeat(F.lit(True), F.col("__k"))))
    drop = ["__k", "__rep"] + ([_COPY] if not unique_key else [])
    return out.drop(*drop)


def undersample(
    df: DataFrame,
    spec: ExportSpec = DEFAULT_SPEC,
    multiplier: float = 5.0,
    seed: int | None = None,
    rounds: int | None = None,
    unique_key: bool = False,
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """All positive rows once, plus each negative row drawn Poisson(multiplier * P / N) times.

    With ``rounds`` the output holds that many independent samples marked by
    a ``round`` column (0-based), all sharing the same positives.  The class
    counts ``(P, N)`` are computed unless given.
    """
    seed = spec.seed if seed is None else seed
    n_pos, n_neg = counts if counts is not None else class_counts(df, spec)
    require_both_classes(n_pos, n_neg)
    mean = multiplier * n_pos / n_neg
    is_pos = F.col(spec.label_col) == spec.positive
    pos = df.where(is_pos)
    neg = df.where(~is_pos | F.col(spec.label_col).isNull())
    if rounds is not None:
        ids = F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias(ROUND)
        pos = pos.select(ids, *pos.columns)
        if not unique_key:
            content = F.xxhash64(*neg.columns)
            neg = expand_copies(collapse_copies(neg))
            neg = neg.select(ids, *neg.columns)
            sampled = poisson_sample(neg, mean, seed, [spec.id_col, content, _COPY], round_col=ROUND).drop(_COPY)
        else:
            neg = neg.select(ids, *neg.columns)
            sampled = poisson_sample(neg, mean, seed, [spec.id_col], round_col=ROUND)
        return pos.unionByName(sampled)
    sampled = poisson_sample(neg, mean, seed, [spec.id_col], unique_key=unique_key)
    return pos.unionByName(sampled)


WEIGHT = "weight"
DRAWS = "draws"


def draw_weights(
    df: DataFrame, spec: ExportSpec = DEFAULT_SPEC, multiplier: float = 5.0, seed: int | None = None, counts: tuple[int, int] | None = None
) -> DataFrame:
    """``(id, positive, weight)`` of the rows that one under-sample of ``df`` holds.

    Only ids and labels are read and shuffled; the features of the drawn rows
    can be fetched afterwards.  Every positive row weighs 1 and every negative
    one its number of Poisson(multiplier * P / N) draws.  Rows sharing an id are
    copies: each copy draws for itself, and all of them weigh the mean, so
    together they count as often as they were drawn.
    """
    seed = spec.seed if seed is None else seed
    n_pos, n_neg = counts if counts is not None else class_counts(df, spec)
    require_both_classes(n_pos, n_neg)
    keys = df.select(spec.id_col, is_positive(spec).alias("positive"))
    positives = keys.where("positive").distinct().withColumn(WEIGHT, F.lit(1.0))
    copies = expand_copies(collapse_copies(keys.where(~F.col("positive"))))
    draws = poisson_count(keyed_uniform(seed, spec.id_col, _COPY), multiplier * n_pos / n_neg)
    negatives = copies.groupBy(spec.id_col, "positive").agg(F.avg(draws).alias(WEIGHT)).where(F.col(WEIGHT) > 0)
    return positives.unionByName(negatives)


def is_positive(spec: ExportSpec = DEFAULT_SPEC) -> Column:
    return F.coalesce(F.col(spec.label_col) == spec.positive, F.lit(False))


def weighted_undersample(df: DataFrame, drawn: DataFrame, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """The rows of ``df`` named by :func:`draw_weights`, with their ``weight``."""
    return df.withColumn("positive", is_positive(spec)).join(drawn, [spec.id_col, "positive"]).drop("positive")


def round_draws(
    df: DataFrame,
    rounds: list[int],
    spec: ExportSpec = DEFAULT_SPEC,
    multiplier: float = 5.0,
    seed: int | None = None,
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """The rows that at least one of ``rounds`` under-samples holds, each once, with its draws.

    ``draws`` is an array with one count for each of ``rounds``: 1 for every positive row, a
    Poisson(multiplier * P / N) number for a negative one.  Ids must be unique.
    A narrow projection: nothing is shuffled, and no row is repeated.
    """
    seed = spec.seed if seed is None else seed
    n_pos, n_neg = counts if counts is not None else class_counts(df, spec)
    require_both_classes(n_pos, n_neg)
    mean = multiplier * n_pos / n_neg
    drawn = F.array(*[poisson_count(keyed_uniform(seed, F.lit(r), spec.id_col), mean) for r in rounds])
    once = F.array_repeat(F.lit(1), len(rounds))
    return df.withColumn(DRAWS, F.when(is_positive(spec), once).otherwise(drawn)).where(F.array_max(DRAWS) > 0)
