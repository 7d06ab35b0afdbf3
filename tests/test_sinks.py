import pytest

from rarescore.session import write_lines
from rarescore.sources.sinks import finished_rounds, read_round_csvs, write_round_csvs, write_sorted_csv


def _scores(spark):
    rows = [(r, i, (i * 7 % 11) / 11.0) for r in range(3) for i in (5, 1, 9, 3, 2 ** 33)]
    return spark.createDataFrame(rows, "round int, id long, probability double")


def test_round_files_are_sorted_single_headerless_and_round_trip(spark, scratch):
    out = f"{scratch}/scores"
    assert write_round_csvs(_scores(spark).repartition(4), out) == [0, 1, 2]
    import glob
    import os

    for r in range(3):
        files = [f for f in glob.glob(f"{out}/round={r}/*") if os.path.basename(f).startswith("part-")]
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        ids = [int(line.split(",")[0]) for line in lines]
        assert ids == sorted(ids) and len(ids) == 5
    back = read_round_csvs(spark, out, with_line=True)
    assert sorted((r.round, r.id, r.probability) for r in back.collect()) == sorted(tuple(r) for r in _scores(spark).collect())
    for r in back.collect():
        assert r.line == sorted([1, 3, 5, 9, 2 ** 33]).index(r.id) + 1


def test_existing_round_folder_is_never_overwritten(spark, scratch):
    out = f"{scratch}/scores"
    write_round_csvs(_scores(spark).where("round = 1"), out)
    with pytest.raises(FileExistsError):
        write_round_csvs(_scores(spark), out)
    assert set(finished_rounds(spark, out)) == {1}
    assert write_round_csvs(_scores(spark), out, if_exists="skip") == [0, 2]
    assert set(finished_rounds(spark, out)) == {0, 1, 2}
    assert write_round_csvs(_scores(spark), out, if_exists="skip") == []


def test_a_round_can_span_files_with_their_own_id_ranges(spark, scratch):
    out = f"{scratch}/scores"
    rows = spark.range(1000).selectExpr("explode(array(0, 2)) as round", "id * id as id", "id / 1000 as probability")
    assert write_round_csvs(rows.repartition(7), out, files_per_round=8) == [0, 2]
    back = read_round_csvs(spark, out, with_line=True).orderBy("round", "file", "line").collect()
    assert len(back) == 2000 and {r.file for r in back} == set(range(8))
    for number in (0, 2):
        own = [r for r in back if r.round == number]
        assert [(r.id, r.probability) for r in own] == [(i * i, i / 1000) for i in range(1000)]
        sizes = [sum(r.file == f for r in own) for f in range(8)]
        assert max(sizes) <= 251 and [r.line for r in own if r.file == 3] == list(range(1, sizes[3] + 1))


def test_fewer_ids_than_files(spark, scratch):
    write_round_csvs(spark.createDataFrame([(0, 5, 0.5), (0, 7, 0.25)], "round int, id long, probability double"), scratch + "/s", files_per_round=8)
    back = read_round_csvs(spark, scratch + "/s", with_line=True).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(0, 5, 0.5, 0, 1), (0, 7, 0.25, 1, 1)]


@pytest.mark.parametrize("left", ["no manifest", "half a manifest", "no file"])
def test_a_round_left_unfinished_is_set_aside_and_written_again(spark, scratch, left):
    import glob
    import os

    out = f"{scratch}/scores"
    write_round_csvs(_scores(spark), out)
    untouched = {f: os.stat(f).st_mtime_ns for r in (0, 2) for f in glob.glob(f"{out}/round={r}/*")}
    manifest = f"{out}/round=1/_files"
    os.remove(manifest)
    if left == "half a manifest":
        write_lines(spark, manifest, ["part-00"])
    if left == "no file":
        os.rename(f"{out}/round=1", f"{scratch}/moved")
    assert set(finished_rounds(spark, out)) == {0, 2}
    assert write_round_csvs(_scores(spark), out, if_exists="skip") == [1]
    assert sorted(tuple(r) for r in read_round_csvs(spark, out).collect()) == sorted(tuple(r) for r in _scores(spark).collect())
    assert len(glob.glob(f"{out}/round=1/part-*")) == 1
    assert untouched == {f: os.stat(f).st_mtime_ns for r in (0, 2) for f in glob.glob(f"{out}/round={r}/*")}


def test_sorted_tables_in_one_or_several_files(spark, scratch):
    import glob

    rows = spark.range(500).selectExpr("(id * 7) % 500 as id", "0.5 as probability")
    for files in (1, 4):
        write_sorted_csv(rows, f"{scratch}/{files}", files=files)
        parts = sorted(glob.glob(f"{scratch}/{files}/part-*"))
        assert len(parts) == files
        assert [int(line.split(",")[0]) for part in parts for line in open(part)] == list(range(500))


def test_scores_of_any_kind_are_read_back_without_a_csv_parser(spark, scratch):
    values = [0.1, 1.0e-5, 1 / 3, float("inf"), None]
    rows = [(4, i - 2, v) for i, v in enumerate(values)]
    write_round_csvs(spark.createDataFrame(rows, "round int, id long, probability double"), f"{scratch}/s")
    back = read_round_csvs(spark, f"{scratch}/s")
    assert back.dtypes == [("round", "int"), ("id", "bigint"), ("probability", "double")]
    assert [tuple(r) for r in back.orderBy("id").collect()] == rows
    assert "FileScan csv" not in back._jdf.queryExecution().executedPlan().toString()
