"""Text operators against brute-force versions, on small made-up corpora with odd rows."""

import base64
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rarescore.llm import bpe, components, language, lines, mixing, simhash
from rarescore.llm.tables import stored

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def corpus(seed=0, n=120):
    """Invented texts: shared lines, near copies, nulls, empty texts, a repeated row and a long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß字 1.'", k=rng.randint(1, 7))).strip() or "x" for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=9)) for _ in range(12)]
    rows = []
    for i in range(n):
        body = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 12)))
            body.append(rng.choice(["", " ", "\t"]) + (line.upper() if rng.random() < 0.2 else line) + rng.choice(["", "\r"]))
        text = "\n".join(body)
        rows.append((i * 3, text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), len(text)))
    for i in range(0, 60, 2):
        rows[i + 1] = (rows[i + 1][0], (rows[i][1] or "") + rng.choice(["", " tail", ""]), *rows[i + 1][2:])
    rows += [(1000, None, None, None, None), (1001, "", "en", "a", 0), (None, shared[0], "en", "b", 5), rows[5]]
    rows.append((1002, "long " * 40_000 + shared[1], "en", "a", 200_000))
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.rank_file()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_tokens_match_the_library(docs, rows, ranks, library):
    got = sorted(map(tuple, bpe.token_digests(docs, ranks).collect()), key=str)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text or "")))
    assert got == sorted(want, key=str)


def test_any_bytes_encode_like_the_library(ranks, library):
    rng = random.Random(4)
    machine = bpe.BpeTransducer(bpe.parse_ranks(ranks))
    tokens = list(machine.ranks)
    for _ in range(5000):
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 4))) if rng.random() < 0.5 else rng.randbytes(rng.randint(1, 20))
        assert machine.encode(piece) == library._encode_single_piece(piece)


def test_text_borders_and_white_space(ranks, library, monkeypatch):
    rng = random.Random(5)
    parts = ["  ", " ", " ", " ", "\n", "\t", "　", "\x1c", "\x85", "\xa0", "ab", "don't", "12", "²", "é", "한국", "я", "🙂", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(6000)), ""]
    want = [library.encode_ordinary(text or "") for text in texts]
    encoder = bpe.TextEncoder(bpe.parse_ranks(ranks))
    column = pa.array(texts)
    assert encoder.encode(column).to_pylist() == want
    assert encoder.encode(column.slice(70, 900)).to_pylist() == want[70:970]
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 50)
    monkeypatch.setattr(bpe, "STATES_KEPT", 30)
    monkeypatch.setattr(bpe, "PIECE_BYTES", 40)
    monkeypatch.setattr(bpe, "LONGEST_PIECE", 6)
    assert encoder.encode(column).to_pylist() == want


def test_new_words_leave_nothing_in_memory(ranks, library):
    rng = random.Random(7)
    # Words made up for the test.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20_000)]
    encoder = bpe.TextEncoder(bpe.parse_ranks(ranks))
    encoder.encode(pa.array(["warm up"]))
    tracemalloc.start()
    try:
        ids = encoder.encode(pa.array([" ".join(words)]))
        assert ids.to_pylist() == [library.encode_ordinary(" ".join(words))]
        del ids
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_streaming_decoder_keeps_characters_whole():
    tokens = {b: bytes([b]) for b in range(256)}
    rng = random.Random(6)
    for data in ["aé字🙂 z".encode() * 9, rng.randbytes(400), "🙂".encode()[:3]]:
        decoder, out, start = bpe.StreamingDecoder(tokens), "", 0
        while start < len(data):
            step = rng.randint(1, 5)
            out += decoder.feed(data[start : start + step])
            start += step
        assert out + decoder.close() == data.decode("utf-8", "replace")


def test_decoded_tokens_round_trip_and_replace_a_clashing_column(docs, ranks):
    clash = docs.withColumnRenamed("lang", "token_ids")
    out = bpe.decode_tokens(bpe.encode_texts(clash, ranks), ranks)
    assert out.where("decoded <> coalesce(text, '')").count() == 0


def lines_by_hand(rows, min_docs=3, min_chars=20):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    low = lambda i: -(2**63) if i is None else i
    holders = {}
    for doc_id, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(low(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        keep = []
        for line in all_lines:
            k = key(line)
            if len(k) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == low(doc_id):
                keep.append(line)
        out.append((doc_id, len(all_lines), len(all_lines) - len(keep), "\n".join(keep)))
    return sorted(out, key=str)


@pytest.mark.parametrize("heavy_share,per_shard", [(1000, 400_000), (10**9, 7), (3, 20)])
def test_repeated_lines_go(docs, rows, monkeypatch, heavy_share, per_shard):
    monkeypatch.setattr(lines, "HEAVY_SHARE", heavy_share)
    monkeypatch.setattr(lines, "LINES_PER_SHARD", per_shard)
    out = lines.drop_repeated_lines(docs.withColumnRenamed("lang", "n_lines"))
    got = sorted(map(tuple, out.select("doc_id", "n_lines", "n_dropped", "text").collect()), key=str)
    want = lines_by_hand(rows)
    assert got == want and sum(r[2] for r in want) > 20


def simhash_by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(items, linked):
    """Smallest id reachable from each id, by repeated relabelling."""
    label = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, x in items:
            for j, y in items:
                if label[j] < label[i] and linked(x, y):
                    label[i], changed = label[j], True
    return label


def test_near_duplicate_groups(docs, rows):
    got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    items = [(-1 if i is None else i, simhash_by_hand(t)) for i, t, *_ in rows]
    label = groups_by_hand(items, lambda x, y: (x ^ y).bit_count() <= 2)
    back = lambda i: None if i == -1 else i
    assert got == {(back(i), x, back(label[i])) for i, x in items}
    assert len(set(label.values())) < len(label)


def test_one_document_of_each_group_stays(docs, rows):
    kept = [simhash_by_hand(r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    prints = {simhash_by_hand(t) for _, t, *_ in rows}
    label = groups_by_hand([(x, x) for x in prints], lambda x, y: (x ^ y).bit_count() <= 2)
    assert sorted(label[x] for x in kept) == sorted(set(label.values()))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_close_pair_of_fingerprints_is_found(spark, distance):
    rng = random.Random(distance)
    prints = set()
    for _ in range(60):
        x = rng.getrandbits(64)
        prints |= {x} | {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(6)}
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in prints]
    found = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint bigint"), distance).collect()
    want = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(200, 300)]
    star = [(0, i) for i in range(1, 60)]
    loose = [(rng.randint(400, 500), rng.randint(400, 500)) for _ in range(60)]
    edges = chain + star + loose
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    assert got == label


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 9), None, rng.choice("aaaaaab") if i % 50 else None, 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    sized, thresholds = mixing.source_mix(docs)
    size, taken = {}, {}
    for _, text, _, source, _ in rows:
        size[source] = size.get(source, 0) + len(text.split())
    mixed = mixing.mixed_documents(docs).collect()
    for row in mixed:
        taken[row.source] = taken.get(row.source, 0) + len(row.text.split())
    weights, total, target, free = {"a": 1, "b": 2, None: 3}, sum(size.values()), {}, {"a", "b", None}
    while True:
        share = (total - sum(target.values())) / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * share > 3 * size[s]}
        if not above:
            target |= {s: weights[s] * share for s in free}
            break
        target |= {s: 3.0 * size[s] for s in above}
        free -= above
    for row in thresholds.collect():
        assert row.source_size == size[row.source] and row.target == pytest.approx(target[row.source])
        assert abs(taken[row.source] - row.target) <= 9
    ids = [r.doc_id for r in mixed]
    assert max(map(ids.count, set(ids))) <= 3
    assert sorted(ids) == sorted(r.doc_id for r in mixing.mixed_documents(docs.repartition(7)).collect())


def test_mix_keeps_columns_named_like_its_own(docs):
    clash = docs.selectExpr("*", "1 as hash", "2 as repeats", "3 as below", "4 as size")
    out = mixing.mixed_documents(clash)
    assert out.columns == clash.columns and {tuple(r)[5:] for r in out.collect()} == {(1, 2, 3, 4)}


def test_few_labelled_texts_are_enough(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = {r.doc_id: r for r in language.corpus_languages(spark, f"{data_root}/sf0.001").collect()}
    held = [r for r in docs.collect() if out[r.doc_id].held_out and r.lang]
    assert sum(out[r.doc_id].lang_pred == r.lang for r in held) / len(held) > 0.8


def test_languages_are_recognised_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = {r.doc_id: r for r in language.corpus_languages(spark, sf001).collect()}
    held = [r for r in docs.collect() if out[r.doc_id].held_out]
    assert len(held) > 100 and sum(out[r.doc_id].lang_pred == r.lang for r in held) / len(held) > 0.95


def test_texts_without_letters_have_no_language(spark):
    texts = ["the cat and the dog", "le chat et le chien", None, "", "12 34!", "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 == 0 else "fr", "s", 0) for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert [out[i].lang_pred == "und" for i in range(6)] == [False, False, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in out.values())
    unlabelled = language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}


def test_empty_tables(empty, ranks):
    assert bpe.token_digests(empty, ranks).count() == 0
    assert lines.drop_repeated_lines(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert language.identify_languages(empty).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.where("size(token_ids) = 0").count() == 0


@pytest.mark.parametrize("min_docs,dropped", [(255, 399), (300, 399), (401, 0)])
def test_lines_of_hundreds_of_documents(spark, monkeypatch, min_docs, dropped):
    monkeypatch.setattr(lines, "HEAVY_SHARE", 1)  # no line goes around the perfect hash
    rows = [(i, "a line that many documents share", None, None, None) for i in range(400)]
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS), min_docs=min_docs)
    assert out.agg(F.sum("n_dropped")).first()[0] == dropped
