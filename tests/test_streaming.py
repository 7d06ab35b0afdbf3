"""Streaming jobs: arrivals split over several files, with a stop and a restart."""

from pathlib import Path

from pyspark.sql import functions as F

from rarescore.jobs.streams import streamed_customer_scores, streamed_merged_training
from rarescore.operators.dedupe import deduplicate
from rarescore.operators.quality import accepted_rows
from rarescore.sources.exports import RAW_FEATURES, export_schema, read_table
from rarescore.streaming.merging import compact_merged_table, read_merged_table, start_merge_stream
from rarescore.streaming.scoring import prepare_scoring_model, score_rows_stream, start_scoring_streams


def _arrivals(spark, df, folder, parts):
    paths = []
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        p = f"{folder}/landing/part{i}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stream(spark, folder, labelled):
    return (
        spark.readStream.schema(export_schema(RAW_FEATURES, labelled=labelled))
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{folder}/landing/*")
    )


def test_merge_stream_equals_batch_dedupe_across_restart(spark, sf0001, scratch):
    train = read_table(spark, sf0001, "bank_train")
    train = train.unionByName(train.limit(30))  # extra repeated rows
    _arrivals(spark, train, scratch, 4)
    src = _stream(spark, scratch, True)
    start_merge_stream(src, f"{scratch}/table", f"{scratch}/cp", compact_every=3).awaitTermination()
    start_merge_stream(_stream(spark, scratch, True), f"{scratch}/table", f"{scratch}/cp").awaitTermination()
    merged = lambda: sorted((r.id, r.target, r.n_rows) for r in read_merged_table(spark, f"{scratch}/table").collect())
    want = sorted((r.id, r.target, r.n_rows) for r in deduplicate(train).collect())
    assert merged() == want  # the first three batches from a snapshot, the last one from its changes
    assert compact_merged_table(spark, f"{scratch}/table") == 3
    assert merged() == want and len(spark.read.parquet(f"{scratch}/table/snapshots/upto=3").collect()) == len(want)


def test_scoring_stream_scores_each_accepted_id_once_across_restart(spark, sf0001, scratch):
    train = read_table(spark, sf0001, "bank_train")
    test = read_table(spark, sf0001, "bank_test")
    scoring = prepare_scoring_model(train, f"{scratch}/model")
    _arrivals(spark, test.unionByName(test.limit(20)), scratch, 3)
    for _ in range(2):
        for q in start_scoring_streams(spark, _stream(spark, scratch, False), scoring, f"{scratch}/scores", f"{scratch}/q", f"{scratch}/cp"):
            q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/scores")
    assert got.count() == got.select("id").distinct().count()
    batch = score_rows_stream(test, scoring)
    assert sorted(got.collect()) == sorted(batch.collect())
    assert got.agg(F.min("probability")).first()[0] >= 0.0


def test_a_restarted_job_neither_trains_nor_scores_again(spark, sf0001, scratch):
    first = sorted(streamed_customer_scores(spark, sf0001, scratch).collect())
    files = lambda: {p: p.stat().st_mtime_ns for kind in ("model", "scores") for p in Path(scratch, kind).rglob("part-*")}
    before = files()
    assert sorted(streamed_customer_scores(spark, sf0001, scratch).collect()) == first
    assert files() == before


def test_a_training_export_of_several_files_is_merged_whole(spark, sf0001, scratch):
    train = read_table(spark, sf0001, "bank_train")
    train.repartition(3).write.parquet(f"{scratch}/in/bank_train.parquet")
    merged = streamed_merged_training(spark, f"{scratch}/in", f"{scratch}/merge")
    assert sorted(merged.collect()) == sorted(deduplicate(train).select(*merged.columns).collect())


def test_a_scoring_export_of_several_files_is_scored_whole(spark, sf0001, scratch):
    for name in ("bank_train", "bank_test"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    scored = streamed_customer_scores(spark, f"{scratch}/in", f"{scratch}/score")
    accepted = accepted_rows(read_table(spark, sf0001, "bank_test")).select("id").distinct()
    assert sorted(r.id for r in scored.collect()) == sorted(r.id for r in accepted.collect())
