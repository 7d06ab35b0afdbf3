"""Toxicity scoring; the labelled texts are made up for the tests."""

import itertools
import random

from rarescore.llm import toxicity

LABELLED = "doc_id bigint, text string, toxic int"


def labelled():
    rng = random.Random(1)
    words = ["river", "table", "green", "window", "paper", "seven", "cloud", "stone"]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(3, 40))
        if i % 4 == 0:
            text.insert(1, rng.choice(["grumblefart", "snotnose", "Snotnose!!"]))
        elif i % 4 == 1 and i % 9 == 0:
            text += ["snotnose", "monkey"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return [*rows, (None, None, None), (9000, "", 0), (9001, None, 1)]


def test_folding_undoes_disguises():
    assert toxicity.fold("Іd10t, ｓｔüｐ1d tr@sh!! 12") == " idiot stupid trash ie ".replace("ie", toxicity.fold("12").strip())
    assert toxicity.fold(None) == toxicity.fold("") == "  "


def test_learned_words_their_disguises_and_exceptions(spark):
    rows = spark.createDataFrame(labelled(), LABELLED)
    lexicon = toxicity.learn_lexicon(rows, rows)
    assert " snotnose monkey " in lexicon.exceptions
    texts = ["you snotnose", "you Sn0tnоse", "grumblefart, everywhere", "the snotnose monkey", "green river", "", None, "river " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert [scored[i].predicted for i in range(8)] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_a_lexicon_of_thousands_of_terms(spark):
    words = ["".join(w) for w in itertools.product("abcdefghi", repeat=4)]
    rows = [(i, " ".join(words), 1) for i in range(6)] + [(10 + i, "river table", 0) for i in range(20)]
    table = spark.createDataFrame(rows, LABELLED)
    assert len(toxicity.learn_lexicon(table, table).terms) == len(words) > 5000


def test_without_both_labels_nothing_is_learned(spark):
    for rows in ([], [(1, "a text", 0)], [(1, "a text", None)]):
        table = spark.createDataFrame(rows, LABELLED)
        lexicon = toxicity.learn_lexicon(table, table)
        scored = toxicity.score_toxicity(spark.createDataFrame([(1, "a text")], "doc_id bigint, text string"), lexicon)
        assert scored.first().predicted == 0


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity.corpus_toxicity(spark, folder).where("held_out").toPandas()
    truth = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    both = scores.merge(truth, on="doc_id")
    right = ((both.predicted == 1) & (both.toxic == 1)).sum()
    assert right / (both.predicted == 1).sum() > 0.9 and right / (both.toxic == 1).sum() > 0.85
