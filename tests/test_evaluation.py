import random

from pyspark.sql import functions as F

from rarescore.operators.evaluation import (
    auc_by_group,
    average_rounds,
    contact_thresholds,
    score_calibration,
    undo_undersampling,
)


def _brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rnd = random.Random(1)
    rows = [(g, float(rnd.randint(0, 30)), int(rnd.random() < 0.3)) for g in ("a", "b", "c") for _ in range(400)]
    rows += [("d", 1.0, 1), ("d", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = {r.g: r for r in auc_by_group(df, ["g"], "s", "y").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in "abc":
        pairs = [(s, y) for gg, s, y in rows if gg == g]
        assert abs(got[g].auc - _brute(pairs)) < 1e-12
        assert got[g].n_rows == len(pairs)
    assert got["d"].auc is None


def test_negating_the_score_mirrors_auc(spark):
    rnd = random.Random(2)
    rows = [(rnd.random(), int(rnd.random() < 0.2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "s double, y int").selectExpr("'x' as g", "s", "-s as t", "y")
    a = auc_by_group(df, ["g"], "s", "y").first().auc
    b = auc_by_group(df, ["g"], "t", "y").first().auc
    assert abs(a + b - 1) < 1e-12


def test_average_rounds(spark):
    df = spark.createDataFrame([(0, 1, 0.2), (1, 1, 0.4), (0, 2, 1.0), (1, 2, 0.0)], "round int, id long, probability double")
    got = {r.id: (round(r.probability, 9), r.n_rounds) for r in average_rounds(df).collect()}
    assert got == {1: (0.3, 2), 2: (0.5, 2)}


def test_roc_auc_of_a_whole_table(spark):
    from rarescore.operators.evaluation import roc_auc

    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 50)), int(rnd.random() < 0.25)) for _ in range(700)]
    df = spark.createDataFrame(rows, "s double, y int")
    assert abs(roc_auc(df, "s", "y") - _brute(rows)) < 1e-12
    assert roc_auc(df.where("y = 1"), "s", "y") is None


def _scored(spark, n=500):
    rnd = random.Random(4)
    rows = [(rnd.randint(0, 40) / 40 + rnd.choice([0, 1e-15]), int(rnd.random() < 0.2)) for _ in range(n)]
    return rows, spark.createDataFrame([*rows, (None, 1)], "s double, y int").repartition(4)


def test_calibration_deciles(spark):
    rows, df = _scored(spark)
    want = {}
    for s, y in rows:
        lower = sum(round(t, 12) < round(s, 12) for t, _ in rows)
        want.setdefault(1 + 10 * lower // len(rows), []).append((s, y))
    got = {r.decile: r for r in score_calibration(df, "s", "y").collect()}
    assert got.keys() == want.keys()
    for decile, own in want.items():
        r, scores, labels = got[decile], [s for s, _ in own], [y for _, y in own]
        assert (r.n_rows, r.n_positive) == (len(own), sum(labels))
        figures = (r.min_probability, r.max_probability, r.mean_probability, r.observed_rate)
        wanted = (min(scores), max(scores), sum(scores) / len(own), sum(labels) / len(own))
        assert all(abs(a - b) < 1e-9 for a, b in zip(figures, wanted))


def test_contact_thresholds_span_the_roc_curve(spark):
    rows, df = _scored(spark)
    table = contact_thresholds(df, "s", "y").orderBy("threshold").collect()
    assert table[0].n_contacted == len(rows) and len(table) == len({round(s, 12) for s, _ in rows})
    for r in table:
        reached = [y for s, y in rows if round(s, 12) >= r.threshold]
        assert (r.n_contacted, r.n_reached) == (len(reached), sum(reached)) and r.precision == sum(reached) / len(reached)
    curve = [(0.0, 0.0)] + [(r.false_alarm_rate, r.recall) for r in reversed(table)]
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:]))
    assert abs(area - _brute([(round(s, 12), y) for s, y in rows])) < 1e-9
    one_class = contact_thresholds(df.where("y = 0"), "s", "y").first()
    assert one_class.recall is None and one_class.false_alarm_rate is not None


def test_undoing_undersampling_restores_the_share_of_positives(spark):
    # 10 positives and 30 of 300 negatives fall into one leaf: a quarter there, 1 in 31 overall
    assert abs(spark.range(1).select(undo_undersampling(F.lit(0.25), 0.1)).first()[0] - 10 / 310) < 1e-12
