"""Keeping a merged training table up to date while training rows arrive.

Every micro-batch is merged on its own: one row per feature profile, with its
smallest-id row, its row count and its positive count.  These changes are written to a
staging folder and moved into ``changes/batch=<n>`` only when complete, so a
batch replayed after a failure finds its folder and counts no row twice.
Merging the changes again gives the table of all rows so far, whatever the
order and size of the batches, so the stream keeps no state that grows with the table.

Every ``compact_every`` batches the changes are folded into a snapshot with one
row per group.  Readers merge the latest snapshot with the few changes after it
(:func:`read_merged_table`), so reading does not grow with the history.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarescore.operators.dedupe import deduplicate, merge_again
from rarescore.session import list_dir, path_exists, rename_dir, set_aside
from rarescore.spec import DEFAULT_SPEC, ExportSpec


def start_merge_stream(
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    spec: ExportSpec = DEFAULT_SPEC,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the streaming merge of arriving training rows into ``table_dir``.

    Started again with the same folders, it goes on where it stopped.
    """
    changes = f"{table_dir}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{changes}/batch={batch_id}"
        if path_exists(spark, final):
            return
        staging = f"{table_dir}/_staging/{batch_id}-{uuid.uuid4().hex}"
        deduplicate(batch, spec).write.mode("errorifexists").parquet(staging)
        rename_dir(spark, staging, final)
        if batch_id % compact_every == compact_every - 1:
            compact_merged_table(spark, table_dir, spec)

    writer = source.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    names = [name.removeprefix(prefix) for name in list_dir(spark, folder) if name.startswith(prefix)]
    return sorted(int(name) for name in names if name.isdigit())


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int:
    """The last batch that the newest complete snapshot covers; -1 without one."""
    found = _numbered(spark, f"{table_dir}/snapshots", "upto=")
    return max((n for n in found if path_exists(spark, f"{table_dir}/snapshots/upto={n}/_SUCCESS")), default=-1)


def read_merged_table(spark: SparkSession, table_dir: str, spec: ExportSpec = DEFAULT_SPEC) -> DataFrame:
    """The current merged table: one row for every profile that has arrived."""
    covered = _latest_snapshot(spark, table_dir)
    later = [n for n in _numbered(spark, f"{table_dir}/changes", "batch=") if n > covered]
    folders = [f"{table_dir}/snapshots/upto={covered}"] if covered >= 0 else []
    folders += [f"{table_dir}/changes/batch={n}" for n in later]
    if not folders:
        raise FileNotFoundError(f"no merged table under {table_dir}")
    parts = reduce(DataFrame.unionByName, [spark.read.parquet(folder) for folder in folders])
    return parts if len(folders) == 1 else merge_again(parts, spec)


def compact_merged_table(spark: SparkSession, table_dir: str, spec: ExportSpec = DEFAULT_SPEC) -> int:
    """Fold all changes so far into a snapshot; returns the last batch it covers.

    A snapshot is complete once its success file exists; one left unfinished is
    set aside.  Nothing is written when there are no changes since the last one.
    """
    covered = _latest_snapshot(spark, table_dir)
    newest = max(_numbered(spark, f"{table_dir}/changes", "batch="), default=-1)
    if newest <= covered:
        return covered
    target = f"{table_dir}/snapshots/upto={newest}"
    if path_exists(spark, target):
        set_aside(spark, target, f"upto={newest}")
    read_merged_table(spark, table_dir, spec).write.mode("errorifexists").parquet(target)
    return newest
