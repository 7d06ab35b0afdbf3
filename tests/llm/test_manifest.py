"""The manifest against a tree built by hand, on made-up documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rarescore.llm import manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, place int, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def leaf(doc_id, source, lang, n_chars, text):
    values = (doc_id, source, lang, n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def documents():
    sizes = {None: 1, "": 9, "de": 700, "en": 64, "é": 65, "字": 8}
    return [
        (i * 3 + group * 10_000, "web" if i % 3 else None, lang, i if i % 5 else None, f"Tëxt {i}" if i % 7 else None)
        for group, (lang, size) in enumerate(sizes.items())
        for i in range(size)
    ]


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_reach_the_root_and_altered_documents_do_not(spark, height):
    rows = documents()
    altered = {row[0] for row in rows[::11] if row[4]}
    docs = spark.createDataFrame([(*r, (r[4] or "") + "!" if r[0] in altered else r[4], 1, "own") for r in rows], DOCS)
    got = {r.doc_id: r for r in manifest.audit_documents(docs.repartition(5), {"text": "received"}, height=height).collect()}

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(leaf(*row))
    subroots = {lang: root_of(leaves) for lang, leaves in groups.items()}
    root = root_of([subroots[lang] for lang in sorted(groups, key=lambda n: (n is not None, (n or "").encode()))])
    assert len(got) == len(rows)
    for row in rows:
        out = got[row[0]]
        assert (out.leaf, out.subroot, out.root) == (leaf(*row), subroots[row[2]], root)
        assert out.verified == (row[0] not in altered) == (out.folded_root == root)


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x")] * 3 + [(1, "a", "en", 1, "y"), (None, None, None, None, None)]
    out = manifest.audit_documents(spark.createDataFrame([(*r, None, 0, "") for r in rows], DOCS))
    leaves = sorted(leaf(*r) for r in rows[:4])
    assert out.where("verified").count() == 5
    assert {r.subroot for r in out.where("doc_id = 1").collect()} == {sha("".join(leaves))}


def test_one_document_is_the_root_and_none_give_none(spark):
    docs = spark.createDataFrame([(7, None, "en", 1, "", "", 0, "")], DOCS)
    row = manifest.audit_documents(docs).first()
    assert row.leaf == row.root == row.subroot == row.folded_root and row.proof_sha256 == sha("")
    assert manifest.audit_documents(docs.where(F.lit(False))).count() == 0
