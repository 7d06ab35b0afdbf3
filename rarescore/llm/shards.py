"""Token sequences written in training order, as fixed-stride binary shards.

Texts are encoded, joined with an end mark between them and cut into sequences
of equal length.  Every sequence has a number from 0 to n-1; a keyed
permutation of these numbers gives it its slot in the training order.  The
permutation is a Feistel cipher on the next power of four, applied again to
results of n and above until they fall below (cycle walking), so no list of
slots is shuffled or stored.  Slots are then range-partitioned into shards.

Record i of a shard starts at byte ``i * (width * length + 1)``: ``length``
little-endian token ids, then a newline.  A reader can start or resume at any
slot with one seek, and a lost task rewrites its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarescore.llm.bpe import encode_texts, parse_ranks, rank_file
from rarescore.llm.tables import read_corpus, stored
from rarescore.session import new_work_dir

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each number below ``n`` in the order that ``key`` stands for."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    secrets = [np.uint64(xxhash.xxh3_64_intdigest(f"{key} {i}")) for i in range(ROUNDS)]
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for secret in secrets:
            mixed = (right ^ secret) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def token_type(ranks: bytes) -> np.dtype:
    """Two bytes a token if the vocabulary and its end mark fit, else four."""
    return np.dtype("<u2" if max(parse_ranks(ranks).values()) + 1 < 2**16 else "<u4")


def packed_sequences(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """``(tokens, doc_ids)``: the texts of each task end to end, in records of ``length`` tokens.

    The id after the vocabulary's last ends every text and fills up the last
    record of a task.  Texts without tokens leave nothing.
    """
    kind, end = token_type(ranks), max(parse_ranks(ranks).values()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, owners = np.empty(0, kind), []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["token_ids"]):
                if not len(ids.values):
                    continue
                rest = np.concatenate([rest, ids.values.to_numpy().astype(kind), np.array([end], kind)])
                owners.append(doc_id)
                full = len(rest) // length
                if full:
                    records = [r.tobytes() for r in rest[: full * length].reshape(full, length)]
                    rest = rest[full * length :]
                    held = [owners] + [[doc_id]] * (full - 1)
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()), pa.array(held, pa.list_(pa.int64()))], names=["tokens", "doc_ids"])
                    owners = [doc_id] if len(rest) else []
        if len(rest):
            last = np.concatenate([rest, np.full(length - len(rest), end, kind)]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([owners], pa.list_(pa.int64()))], names=["tokens", "doc_ids"])

    tokens = encode_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), ranks).drop("text")
    return tokens.mapInArrow(pack, "tokens binary, doc_ids array<bigint>")


def write_training_shards(
    docs: DataFrame, folder: str, ranks: bytes, length: int = 1024, key: int = 42, per_shard: int = 16_384
) -> DataFrame:
    """Write ``docs (doc_id, text)`` as shards under ``folder`` and return where each sequence went.

    The result is ``(slot, shard, position, doc_ids, tokens_sha256)``; shard s
    is the file in ``shard=s``.  ``folder`` must not exist.  Null and empty
    texts have no tokens.  The sequences are stored once before they are
    numbered, so a repeated task finds the same numbers.
    """
    sequences = stored(packed_sequences(docs, ranks, length), "sequences", compression="zstd")
    placed = sequences.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = stored(placed.groupBy("file").agg(F.count(F.lit(1)).alias("n")), "files")
    total = files.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("file").alias("__file"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    starts = stored(starts, "starts")

    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), total, key))

    ordered = (
        placed.join(starts, F.col("file") == F.col("__file"))
        .withColumn("slot", slot(F.col("start") + F.col("row")))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    )
    (
        ordered.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
        .repartitionByRange(max(1, -(-total // per_shard)), "shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", "value")
        .write.partitionBy("shard")
        .text(folder)
    )
    return ordered.select(
        "slot", "shard", (F.col("slot") % per_shard).cast("int").alias("position"), "doc_ids", F.sha2("tokens", 256).alias("tokens_sha256")
    )


def read_records(content: bytes, length: int, kind: np.dtype, start: int = 0) -> np.ndarray:
    """The token ids of a shard's records from position ``start`` on, one row each."""
    record = np.dtype([("tokens", kind, (length,)), ("newline", "u1")])
    return np.frombuffer(content, record, offset=start * record.itemsize)["tokens"]


def corpus_training_shards(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Write all documents as training shards under the shared folder; see :func:`write_training_shards`."""
    folder = new_work_dir(spark, "training-shards")
    return write_training_shards(read_corpus(spark, data_dir), folder, rank_file(ranks_path))
