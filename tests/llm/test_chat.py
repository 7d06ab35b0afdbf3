"""Chat formatting: exact round trips of made-up conversations that quote marks and escapes."""

import random

from pyspark.sql import functions as F

from rarescore.llm import chat

TURNS = "conv_id bigint, turn bigint, role string, text string, formatted string, blocks int"


def conversations():
    rng = random.Random(3)
    bits = ["<", "|", "\\", "<|", "<\\|", "<|end|>", "<|end|>\n", "<|turn|>", "<|text|>", "assistant", "\n", " ", "é", "😀", "$1"]
    rows = []
    for conv in range(80):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choices(bits, k=rng.randint(0, 6)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "a<|b\\"]), text, "own", turn))
    rows += [(100, None, None, None, None, None), (100, 1, "assistant", None, None, None), (None, 0, "user", "hi", None, None)]
    rows += [(101, 0, "assistant", "same", None, None)] * 3 + [(102, t, "assistant", "long " * 20_000, None, t) for t in range(3)]
    return rows


def by_hand(rows):
    out = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        out.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    return out


def test_turns_and_loss_texts_can_be_read_back(spark):
    rows = conversations()
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS).repartition(4))
    assert formatted.columns == ["conv_id", "formatted", "loss_spans"]
    read = formatted.withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "learned": chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")),
    }).collect()
    want = by_hand(rows)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == want
    assert {r.conv_id: r.learned for r in read} == {c: [t for role, t in turns if role == "assistant"] for c, turns in want.items()}


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 0, "user", "Hello"), (1, 2, "assistant", "How can I help?"), (1, 1, "assistant", "Hi."), (1, 3, "user", "A <|end|>")]
    row = chat.format_conversations(spark.createDataFrame([(*r, None, None) for r in rows], TURNS)).first()
    assert row.formatted == (
        "<|turn|>user<|text|>Hello<|end|>\n<|turn|>assistant<|text|>Hi.<|text|>How can I help?<|end|>\n"
        "<|turn|>user<|text|>A <\\|end|><|end|>\n"
    )
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["Hi.", "How can I help?"]


def test_no_conversations(spark):
    assert chat.conversation_report(spark.createDataFrame([], TURNS)).count() == 0
