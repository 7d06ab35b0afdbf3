"""Training shards: the order is a permutation, and the files hold every token."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rarescore.llm import bpe, shards

DOCS = "doc_id bigint, text string, slot int"


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_every_number_has_its_own_slot(n):
    slots = shards.permuted(np.arange(n), n, 5)
    assert sorted(slots) == list(range(n))
    assert n < 17 or (slots != shards.permuted(np.arange(n), n, 6)).any()


def test_shards_hold_every_token_at_its_slot(spark, scratch):
    ranks, length = bpe.rank_file(), 16
    texts = [f"document {i} says " + "words\n and more " * (i % 9) for i in range(300)] + [None, "", "long " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS).repartition(6)
    rows = shards.write_training_shards(docs, f"{scratch}/out", ranks, length, per_shard=200).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    kind, end = shards.token_type(ranks), max(bpe.parse_ranks(ranks).values()) + 1
    where, content = {(r.shard, r.position): r for r in rows}, {}
    for folder in Path(scratch, "out").glob("shard=*"):
        (file,) = folder.glob("part-*")
        shard = int(folder.name.split("=")[1])
        records = shards.read_records(file.read_bytes(), length, kind)
        assert (shards.read_records(file.read_bytes(), length, kind, 3) == records[3:]).all()
        for position, tokens in enumerate(records):
            assert hashlib.sha256(tokens.tobytes()).hexdigest() == where[shard, position].tokens_sha256
            content[shard * 200 + position] = tokens
    assert len(content) == len(rows)
    want = bpe.TextEncoder(bpe.parse_ranks(ranks)).encode(pa.array(texts)).values.to_numpy()
    found = np.concatenate([content[i] for i in range(len(rows))])
    assert np.bincount(found[found != end], minlength=end).tolist() == np.bincount(want, minlength=end).tolist()
    assert {i for r in rows for i in r.doc_ids} == {i for i, t in enumerate(texts) if t}


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], DOCS)
    assert shards.write_training_shards(docs, f"{scratch}/none", bpe.rank_file()).count() == 0
