"""From raw documents to training tokens: five stages, each stored before the next one reads it.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm import bpe, language, lines, mixing, simhash
from rarescore.llm.tables import read_corpus, stored


def readable_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; texts without any letter go.  A missing ``lang`` is filled in."""
    judged = language.identify_languages(docs).where(F.col("lang_pred") != language.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with others, and without those that lose all their words."""
    cleaned = lines.drop_repeated_lines(docs)
    had_words = (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(had_words).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source mix takes them."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's source and token ids."""
    return bpe.encode_texts(docs, bpe.rank_file()).select("doc_id", "source", "token_ids")


STAGES = [
    ("language", readable_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("mixing", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
