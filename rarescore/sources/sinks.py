"""Writing tables and per-round score files.

Round scores go to one folder per round, ``<out>/round=<r>``, holding one or
more headerless CSV files.  Files are sorted by id, and each covers its own
range of ids, so the files of a round read in order of their names are sorted
throughout.  One Spark job writes all rounds; then every round gets a manifest
that names its files.  Only a round with a manifest is finished, so a run can
stop anywhere: what it left half-written is set aside when the round is
written again, and finished rounds are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarescore.session import list_dir, path_exists, read_lines, set_aside, short_methods, write_lines

# Smallest file a row cap may produce, in rows.
MIN_ROWS_PER_FILE = 10_000


def rows_per_file(spark: SparkSession, rows: int) -> int:
    """A row cap per output file that gives later stages about two files per core.

    Only tasks holding a large share of a small table are split: on a
    cluster, where each task writes a slice of a large table, the cap is
    far above any task's row count and changes nothing.
    """
    cores = max(1, spark.sparkContext.defaultParallelism)
    return max(MIN_ROWS_PER_FILE, -(-rows // (2 * cores)))


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, rows_hint: int | None = None
) -> None:
    """Write a Parquet table, failing if the path already exists.

    ``rows_hint`` (the expected row count) caps the rows per file, so a table
    written by few tasks can still be read back by many; no shuffle is added.
    """
    writer = df.write.mode("errorifexists")
    if rows_hint:
        writer = writer.option("maxRecordsPerFile", rows_per_file(df.sparkSession, rows_hint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with short_methods(df.sparkSession):
        writer.parquet(path)


# Names a round's files, one per line, and ends with a line that says it is whole.
MANIFEST, WHOLE = "_files", "complete"


def finished_rounds(spark: SparkSession, out: str) -> dict[int, list[str]]:
    """The finished rounds under ``out`` and the names of their files, in order."""
    done = {}
    for name in list_dir(spark, out):
        number = name.removeprefix("round=")
        if number != name and number.isdigit() and path_exists(spark, f"{out}/{name}/{MANIFEST}"):
            *files, last = read_lines(spark, f"{out}/{name}/{MANIFEST}") or [""]
            if last == WHOLE:
                done[int(number)] = files
    return done


def _file_number(scores: DataFrame, round_col: str, id_col: str, files: int) -> Column:
    """Which of its round's ``files`` files a row belongs to: ranges of ids with about equally many rows."""
    if files == 1:
        return F.lit(0)
    shares = [i / files for i in range(1, files)]
    bounds = scores.groupBy(round_col).agg(F.percentile_approx(id_col, shares, 10_000).alias("b")).collect()
    if not bounds:
        return F.lit(0)
    by_round = F.create_map(*[x for row in bounds for x in (F.lit(row[0]), F.array(*map(F.lit, row["b"])))])
    return F.size(F.filter(by_round[F.col(round_col)], lambda bound: F.col(id_col) > bound))


def write_round_csvs(
    scores: DataFrame,
    out: str,
    round_col: str = "round",
    id_col: str = "id",
    value_col: str = "probability",
    if_exists: str = "error",
    rounds: list[int] | None = None,
    files_per_round: int = 1,
) -> list[int]:
    """Write each round's scores as headerless ``id,probability`` CSV files, sorted by id.

    A round has at most ``files_per_round`` files, each written by a task of its
    own.  ``if_exists="error"`` fails before writing anything when a round
    folder already exists; ``"skip"`` leaves finished rounds untouched and
    writes only the others.  ``rounds`` names the rounds present in ``scores``
    when the caller knows them (otherwise they are looked up, which evaluates
    ``scores`` once more).  Returns the rounds written.
    """
    spark = scores.sparkSession
    if rounds is None:
        rounds = [r[0] for r in scores.select(round_col).distinct().collect()]
    done = finished_rounds(spark, out)
    started = set(list_dir(spark, out)) & {f"round={r}" for r in rounds}
    if started and if_exists == "error":
        raise FileExistsError(f"round folders already exist under {out}: {sorted(started)}")
    todo = sorted(r for r in rounds if r not in done)
    if not todo:
        return []
    for name in sorted(started & {f"round={r}" for r in todo}):
        set_aside(spark, f"{out}/{name}", name)
    wanted = scores.where(F.col(round_col).isin(todo)).select(round_col, id_col, value_col)
    place = F.array_position(F.array(*map(F.lit, todo)), F.col(round_col)) - 1
    task = place * files_per_round + _file_number(wanted, round_col, id_col, files_per_round)
    (
        wanted.repartitionById(len(todo) * files_per_round, task.cast("int"))
        .sortWithinPartitions(round_col, id_col)
        .write.mode("append")
        .partitionBy(round_col)
        .csv(out, header=False)
    )
    for r in todo:
        folder = f"{out}/round={r}"
        files = sorted(name for name in list_dir(spark, folder) if name.startswith("part-"))
        write_lines(spark, f"{folder}/{MANIFEST}", [*files, WHOLE])
    return todo


def read_round_csvs(spark: SparkSession, out: str, with_line: bool = False) -> DataFrame:
    """Read the finished rounds back as ``(round, id, probability[, file, line])``.

    ``file`` numbers the files of a round from 0, by name, and ``line`` is the
    1-based line number of a row within its file.  It is rebuilt from the file
    itself: rows of one file split keep their order and consecutive generated
    ids, and the splits of a file are placed by their byte offset, so no round
    has to be sorted inside one task.
    """
    done = finished_rounds(spark, out)
    paths = [f"{out}/round={r}/{name}" for r in sorted(done) for name in done[r]]
    if not paths:
        cols = "round int, id bigint, probability double" + (", file int, line bigint" if with_line else "")
        return spark.createDataFrame([], cols)
    # Both fields are numbers, so a line is cut at its comma; a CSV parser takes nearly twice as long.
    df = spark.read.option("basePath", out).text(paths)
    fields = [
        F.col("round").cast("int").alias("round"),
        F.substring_index("value", ",", 1).try_cast("bigint").alias("id"),
        F.substring_index("value", ",", -1).try_cast("double").alias("probability"),
    ]
    if not with_line:
        return df.select(*fields)
    df = df.select(
        *fields,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    splits = df.groupBy("round", "__file", "__start").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "__file",
        "__start",
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"),
        (F.dense_rank().over(Window.partitionBy("round").orderBy("__file")) - 1).alias("file"),
    )
    return df.join(splits, ["__file", "__start"]).select(
        "round", "id", "probability", "file", (F.col("__pos") + F.col("__shift")).cast("bigint").alias("line")
    )


def write_sorted_csv(df: DataFrame, path: str, sort_col: str = "id", files: int = 1) -> None:
    """Write ``df`` as headerless CSV sorted by ``sort_col``; fail if ``path`` exists.

    With more than one file, each covers its own range of values, in order of
    the file names.  The sort runs after the last shuffle, so the order within
    a file is guaranteed (sorting first and then repartitioning would not keep it).
    """
    ranged = df.repartition(1) if files == 1 else df.repartitionByRange(files, sort_col)
    ranged.sortWithinPartitions(sort_col).write.mode("errorifexists").csv(path, header=False)
