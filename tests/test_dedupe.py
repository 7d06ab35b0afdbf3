
from rarescore.operators.dedupe import conflicting_groups, deduplicate, duplicate_groups, resolve_labels
from rarescore.spec import ExportSpec

SPEC = ExportSpec(id_col="id", label_col="label")
# made-up customers for the test: (id, a, b, label), three profiles repeat with disagreeing labels
ROWS = [(1, 1, 0, 1), (2, 1, 0, 0), (3, 1, 0, 0), (4, 2, 5, 0), (5, 2, 5, 1), (6, 3, 0, 0), (7, 4, 1, 1)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, a int, b int, label int")


def test_groups_vote_and_ties(spark):
    got = {r.min_id: (r.n_rows, r.resolved) for r in resolve_labels(duplicate_groups(_df(spark, ROWS), SPEC)).collect()}
    assert got == {1: (3, 0), 4: (2, 1), 6: (1, 0), 7: (1, 1)}


def test_vote_does_not_depend_on_negative_coding(spark):
    minus = [(i, a, b, -1 if y == 0 else y) for i, a, b, y in ROWS]
    a = {r.min_id: r.resolved for r in resolve_labels(duplicate_groups(_df(spark, ROWS), SPEC)).collect()}
    b = {r.min_id: r.resolved for r in resolve_labels(duplicate_groups(_df(spark, minus), SPEC)).collect()}
    assert a == b


def test_deduplicate_keeps_smallest_id_with_voted_label_and_is_idempotent(spark):
    once = deduplicate(_df(spark, ROWS), SPEC)
    got = {r.id: (r.label, r.n_rows) for r in once.collect()}
    assert got == {1: (0, 3), 4: (1, 2), 6: (0, 1), 7: (1, 1)}
    twice = deduplicate(once.drop("n_rows", "n_positive"), SPEC)
    assert {r.id: (r.label, r.n_rows) for r in twice.collect()} == {k: (v[0], 1) for k, v in got.items()}


def test_nan_null_and_negative_zero_group_together_and_values_are_kept(spark):
    rows = [(1, -0.0, None, 1), (2, 0.0, None, 0), (3, float("nan"), 1.0, 0), (4, float("nan"), 1.0, 0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    out = {r.id: r for r in deduplicate(df, SPEC).collect()}
    assert set(out) == {1, 3}
    assert out[1].n_rows == 2 and str(out[1].a) == "-0.0" and out[1].label == 1
    assert out[3].n_rows == 2


def test_result_does_not_depend_on_row_order(spark):
    a = _df(spark, ROWS).repartition(5)
    b = _df(spark, list(reversed(ROWS))).coalesce(1)
    assert sorted(deduplicate(a, SPEC).collect()) == sorted(deduplicate(b, SPEC).collect())


def test_conflicting_groups(spark):
    got = sorted(r.min_id for r in conflicting_groups(duplicate_groups(_df(spark, ROWS), SPEC)).collect())
    assert got == [1, 4]
