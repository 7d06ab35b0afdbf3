"""Mixing sources to target weights without sorting rows.

Every source gets a budget of words.  A budget above the source's own size
takes all its documents one or more times; what is left of it takes those
whose hash lies below a threshold.  The threshold comes from a histogram of
words per source and hash bucket: all buckets under the budget are in, and only
the bucket on its boundary is counted again, in finer buckets.  Thresholds of
growing budgets are nested, so a larger mix contains every smaller one, and
which documents are taken depends on their hashes alone, not on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarescore.llm.tables import WORD, read_corpus, stored

# Each level splits a bucket in 2**DIGIT; the levels together read LEVELS * DIGIT bits of the hash.
DIGIT = 12
LEVELS = 4


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` with weights 1, 2, ... ``cycle``, repeating, by name in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def capped_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sources (source, source_size, weight)`` with the ``target`` words of each.

    The targets share the sum of all sizes by weight.  None exceeds
    ``most_repeats`` times its source; the excess goes to the others by weight.
    Taken in order of cap over weight, the capped sources come first, so
    running sums find them without repeating the sharing.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    ordered = Window.orderBy("fill", F.col("source").asc_nulls_last())
    earlier, everywhere = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    filled = sources.withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight")).withColumn("level", level)
    water = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(everywhere)["level"]
    return filled.withColumn("water", water).select(
        "source",
        "source_size",
        F.when(F.col("fill") < F.col("level"), F.col("cap")).otherwise(F.col("weight") * F.col("water")).alias("target"),
    )


def _digits(first: int, last: int, hashed: str = "hash") -> Column:
    """The bits of ``hashed`` from level ``first`` up to ``last``, as one number."""
    return F.shiftrightunsigned(hashed, 64 - DIGIT * last).bitwiseAND((1 << (DIGIT * (last - first))) - 1)


def mixing_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats``, the times every document is taken, and ``below``, the
    prefix of the hash under which a document is taken once more.

    ``sized`` has ``source``, ``size`` and ``hash``.  The last boundary bucket
    is taken if that brings the source closer to its target.  A budget is always
    smaller than its source, so each level of a source with words has a boundary.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("repeats", repeats.cast("int")).withColumn(
        "budget", F.col("target") - F.col("repeats") * F.col("source_size")
    )
    found = stored(found.withColumn("below", F.lit(0).cast("bigint")), "mix")
    running = Window.partitionBy("source").orderBy("bucket")
    for level in range(LEVELS):
        own = found.select(F.col("source").alias("__source"), "budget", "below")
        within = F.col("source").eqNullSafe(F.col("__source")) & (_digits(0, level) == F.col("below"))
        buckets = (
            sized.join(own, within)
            .groupBy("source", _digits(level, level + 1).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("total", F.sum("words").over(running))
        )
        boundary = (
            buckets.where(F.col("total") > F.col("budget"))
            .groupBy(F.col("source").alias("__source"))
            .agg(F.min(F.struct("bucket", "total", "words")).alias("at"))
        )
        left = F.col("budget") - (F.col("at.total") - F.col("at.words"))
        inside = F.shiftleft("below", DIGIT) + F.coalesce("at.bucket", F.lit(0))
        found = found.join(boundary, F.col("source").eqNullSafe(F.col("__source")), "left")
        if level == LEVELS - 1:
            # Nothing finer to count: take the whole boundary bucket or none of it.
            inside += F.when(F.col("at.words") < 2 * left, 1).otherwise(0)
        found = found.select("source", "source_size", "target", "repeats", left.alias("budget"), inside.alias("below"))
        found = stored(found, "mix")
    part = F.col("target") > F.col("repeats") * F.col("source_size")
    return found.drop("budget").withColumn("below", F.when(part, F.col("below")).otherwise(0))


def copies(hashed: str = "hash", repeats: str = "repeats", below: str = "below") -> Column:
    """How often the mix takes a row, from its hash and its source's thresholds."""
    return F.col(repeats) + (_digits(0, LEVELS, hashed) < F.col(below)).cast("int")


def source_mix(docs: DataFrame, most_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """The documents' ``(doc_id, source, size, hash)`` and the thresholds of their sources.

    Sizes are words, weights are those of :func:`cyclic_weights`.  Documents
    with equal ids and texts are taken together.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), row_hash().alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, mixing_thresholds(sized, capped_targets(cyclic_weights(sources), most_repeats))


def row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: a document taken twice is two rows, one not taken is gone.

    All columns pass through unchanged, whatever their names.  Texts that are
    null or empty have no words; they are taken as often as others of their hash.
    """
    _, thresholds = source_mix(docs)
    chosen = thresholds.select(F.col("source").alias("__source"), F.struct("repeats", "below").alias("__mix"))
    taken = docs.withColumn("__hash", row_hash()).join(chosen, docs.source.eqNullSafe(F.col("__source")))
    times = copies("__hash", "__mix.repeats", "__mix.below")
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words of every document that the mix takes."""
    sized, thresholds = source_mix(read_corpus(spark, data_dir))
    chosen = thresholds.withColumnRenamed("source", "__source")
    return sized.join(chosen, sized.source.eqNullSafe(F.col("__source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )
