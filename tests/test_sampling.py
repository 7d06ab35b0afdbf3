import math

from pyspark.sql import functions as F

from rarescore.operators.sampling import (
    class_balance,
    draw_weights,
    poisson_sample,
    round_draws,
    undersample,
    weighted_undersample,
)
from rarescore.spec import ExportSpec

SPEC = ExportSpec(id_col="id", label_col="label")


def _table(spark, n=20000, pos_every=25):
    return spark.range(n).select("id", (F.col("id") % pos_every == 0).cast("int").alias("label"), (F.col("id") * 3 % 7).alias("x"))


def test_class_balance(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,), (0,)], "label int")
    r = class_balance(df, SPEC).first()
    assert (r.n_positive, r.n_negative, r.ratio) == (1, 4, 0.25)
    r = class_balance(spark.createDataFrame([(1,), (1,)], "label int"), SPEC).first()
    assert r.ratio is None


def test_sample_size_and_never_drawn_share(spark):
    df = _table(spark)
    f, n = 1.7, 20000
    out = poisson_sample(df, f, 11, ["id"])
    count = out.count()
    assert abs(count - f * n) <= 5 * math.sqrt(f * n) + 1
    drawn = out.select("id").distinct().count()
    assert abs((n - drawn) / n - math.exp(-f)) <= 5 * math.sqrt(math.exp(-f) / n)


def test_sample_ignores_partitioning_and_order(spark):
    df = _table(spark, 3000)
    a = poisson_sample(df.repartition(9), 0.8, 5, ["id"]).collect()
    b = poisson_sample(df.orderBy(F.desc("id")).coalesce(1), 0.8, 5, ["id"]).collect()
    assert sorted(a) == sorted(b)


def test_repeated_rows_get_their_own_draws(spark):
    one = spark.range(4000).select("id", F.lit(0).alias("label"))
    twice = one.unionByName(one)
    out = poisson_sample(twice, 1.0, 3, ["id"], unique_key=False)
    per_id = out.groupBy("id").count()
    # with independent draws per copy the per-id total is Poisson(2): variance 2, not the 4 of a shared draw
    var = per_id.unionByName(one.join(per_id, "id", "left_anti").select("id", F.lit(0).cast("bigint").alias("count"))).agg(F.var_samp("count")).first()[0]
    assert abs(var - 2.0) < 0.3
    assert sorted(poisson_sample(twice.repartition(5), 1.0, 3, ["id"], unique_key=False).collect()) == sorted(out.collect())


def test_undersample_keeps_every_positive_once(spark):
    df = _table(spark)
    out = undersample(df, SPEC, multiplier=5, seed=42)
    pos = df.where("label = 1").count()
    assert sorted(out.where("label = 1").collect()) == sorted(df.where("label = 1").collect())
    neg = out.where("label = 0").count()
    assert abs(neg - 5 * pos) <= 5 * math.sqrt(5 * pos) + 1


def test_rounds_share_positives_and_differ(spark):
    df = _table(spark)
    out = undersample(df, SPEC, multiplier=5, seed=42, rounds=4)
    pos = {r[0]: r[1] for r in out.where("label = 1").groupBy("round").count().collect()}
    assert set(pos.values()) == {800}
    negs = [set(r.id for r in out.where(f"label = 0 and round = {k}").select("id").collect()) for k in range(4)]
    assert negs[0] != negs[1]
    again = undersample(df.repartition(3), SPEC, multiplier=5, seed=42, rounds=4)
    assert sorted(again.collect()) == sorted(out.collect())


def test_undersample_needs_both_classes(spark):
    import pytest

    with pytest.raises(ValueError):
        undersample(spark.createDataFrame([(1, 1)], "id long, label int"), SPEC)


def test_large_groups_of_copies_expand_exactly_in_chunks(spark):
    from rarescore.operators.sampling import collapse_copies, expand_copies

    df = spark.range(5).select((F.col("id") % 2).alias("k"))
    # ids 0..4 give 3 rows with k=0 and 2 with k=1; each is repeated 7 times
    many = df.select("k", F.explode(F.array_repeat(F.lit(1), 7)).alias("z")).drop("z")
    out = expand_copies(collapse_copies(many), chunk=4)
    got = sorted((r["k"], r["__copy"]) for r in out.collect())
    assert got == sorted([(0, i) for i in range(1, 22)] + [(1, i) for i in range(1, 15)])


def test_round_draws_equal_the_rows_of_each_round(spark):
    df = _table(spark, 4000)
    copied = undersample(df, SPEC, multiplier=5, seed=42, rounds=6, unique_key=True).groupBy("round", "id").count()
    drawn = round_draws(df.repartition(5), [1, 4], SPEC, multiplier=5, seed=42)
    assert drawn.count() == drawn.select("id").distinct().count()
    for place, number in enumerate((1, 4)):
        want = {r["id"]: r["count"] for r in copied.where(F.col("round") == number).collect()}
        got = {r["id"]: r["draws"][place] for r in drawn.collect() if r["draws"][place]}
        assert got == want


def test_drawn_weights_count_copies_and_ignore_partitioning(spark):
    df = _table(spark, 6000)
    df = df.unionByName(df.where("id % 3 = 0"))
    drawn = draw_weights(df, SPEC, multiplier=5, seed=7)
    rows = weighted_undersample(df, drawn, SPEC)
    pos = df.where("label = 1").count()
    assert rows.where("label = 1").agg(F.sum("weight")).first()[0] == pos
    n = rows.where("label = 0").agg(F.sum("weight")).first()[0]
    assert abs(n - 5 * pos) <= 5 * math.sqrt(5 * pos) + 1 and math.isclose(n, round(n))
    again = draw_weights(df.repartition(7).orderBy(F.desc("id")), SPEC, multiplier=5, seed=7)
    assert sorted(again.collect()) == sorted(drawn.collect())
