"""Streaming jobs over a folder of exports.

The arriving files are those of one export: the file of that name in the
folder, or all files in the folder of that name (``bank_test.parquet`` or
``bank_train.parquet``), where new export files may keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescore.sources.exports import RAW_FEATURES, export_schema, read_table
from rarescore.session import is_folder, new_work_dir
from rarescore.streaming.merging import compact_merged_table, read_merged_table, start_merge_stream
from rarescore.streaming.scoring import saved_scoring_model, start_scoring_streams


# Bytes of export files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 512 * 2**20


def arriving_rows(spark: SparkSession, folder: str, name: str, labelled: bool) -> DataFrame:
    """A file stream of export rows with the declared schema, from the file or folder ``name`` in ``folder``."""
    reader = (
        spark.readStream.schema(export_schema(RAW_FEATURES, labelled=labelled))
        .option("maxBytesPerTrigger", BATCH_BYTES)
    )
    if is_folder(spark, f"{folder}/{name}"):
        return reader.parquet(f"{folder}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder)


def streamed_customer_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, probability)`` of scoring rows read as a stream, with a model prepared once from ``bank_train``.

    Quarantined rows go to their own folder; scores are appended to a Parquet
    table.  The model, the tables and both queries' checkpoints live in
    ``work_dir`` (a fresh folder by default): called again with the same one,
    the job goes on where it stopped, without training again.
    """
    work = work_dir or new_work_dir(spark, "stream-scores")
    scoring = saved_scoring_model(read_table(spark, data_dir, "bank_train"), work)
    source = arriving_rows(spark, data_dir, "bank_test.parquet", labelled=False)
    queries = start_scoring_streams(spark, source, scoring, f"{work}/scores", f"{work}/quarantine", f"{work}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{work}/scores")


def streamed_merged_training(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, target, n_rows, n_positive)`` of the merged training table kept up to date from a stream.

    Called again with the same ``work_dir``, it merges only rows that arrived since.
    """
    work = work_dir or new_work_dir(spark, "stream-merge")
    source = arriving_rows(spark, data_dir, "bank_train.parquet", labelled=True)
    start_merge_stream(source, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    compact_merged_table(spark, f"{work}/table")
    return read_merged_table(spark, f"{work}/table").select("id", "target", "n_rows", "n_positive")
