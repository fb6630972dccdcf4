"""Ranked search, hard negatives and token files against brute force and the tokenizer itself, on small made-up rows.

Rows include nulls, empty texts, repeated rows, rows without an id, and columns
whose names clash with those the operators use.
"""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sprintlake.llm import files, hard_negatives, packing, ranking, token_files, tokens

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, file string, term long, rank int"


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    vocabulary = ["".join(chance.choices("abcdefg", k=chance.randint(1, 6))) for _ in range(200)] + ["été", "42"]
    out = [" ".join(chance.choices(vocabulary, k=chance.randint(1, 60))) for _ in range(150)]
    return dict(enumerate([*out, *out[:20], None, "", " ", "\n\n", "a", "A, b; c", out[3].upper(), "zz " * 4000]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, x, "f", 1, 2) for i, x in texts.items()]
    return spark.createDataFrame([*rows, *rows[:5], (None, "no id", "f", 1, 2)], DOCUMENTS)


# ---------------------------------------------------------------- ranked search

def ranked(texts, items, k):
    found = {i: Counter(words(x)) for i, x in texts.items()}
    n, total = sum(1 for x in found.values() if x), sum(x.total() for x in found.values())
    df = Counter(t for x in found.values() for t in x)
    for item, text in items.items():
        scores = []
        for i, own in found.items():
            m = 25 + 75 * own.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in words(text) if t in own)
            scores += [(-score, i)] if score else []
        yield from ((item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("small", [False, True])
def test_ranked_search_equals_brute_force(spark, documents, texts, monkeypatch, small):
    if small:
        # Many trees, files of queries and levels.
        for name, value in {"TREE_DOCUMENTS": 40, "FILE_TERMS": 30, "LEAF": 2, "FANOUT": 2}.items():
            monkeypatch.setattr(ranking, name, value)
    items = {1: texts[0], 2: texts[5] + " " + texts[5], 3: "a b c d", 4: "unheard-of", 5: None, 6: ""}
    rows = [*items.items(), (1, None), (None, "a")]
    found = ranking.rank(documents, spark.createDataFrame(rows, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(texts, items, 7))


def test_ranked_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert not ranking.rank(documents.limit(0), items).count()
    assert not ranking.rank(documents, items.limit(0)).count()


def test_a_query_opens_few_balls_among_groups_of_alike_texts():
    chance = np.random.default_rng(0)
    documents = np.repeat(np.arange(2000), 10)
    terms = documents // 100 * 10 + np.tile(np.arange(10), 2000)
    tree = ranking.BallTree(documents, terms, chance.integers(1, 9, len(terms)), 200)
    found, _ = tree.search(np.arange(30, 40), np.ones(10, np.int64), 10, 1)
    assert set(found // 100) == {3}
    assert tree.scored < 300


# ---------------------------------------------------------------- hard negatives

def mined(rows, anchors):
    for i in anchors:
        _, own, label = rows[i]
        scored = sorted((-int(own @ v), j, x) for j, v, x in rows.values() if j != i)
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            good = [(s, j) for s, j, x in scored if x != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            yield from ((i, p, place + 1, j, -positive, -s) for place, (s, j) in enumerate(good[:3]))


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(hard_negatives, "FILE_ANCHORS", 7)
        monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 50)
    chance = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in chance.normal(size=(200, 6)).round(1)]
    table = [(i, v, i % 3) for i, v in enumerate([*vectors, *vectors[:30], [0.0] * 6])]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [1.0], None), (904, [float("inf")], 2), (None, [1.0], 2)]
    frame = spark.createDataFrame([*table, *table[:4], *odd], "vec_id long, embedding array<double>, label int")
    rows = hard_negatives.labelled_vectors(frame)
    found = hard_negatives.hard_negatives(rows.where("id % 9 = 0"), rows)
    whole = {i: (i, np.floor(256 * np.array(v)).astype(int), x) for i, v, x in table}
    assert sorted(map(tuple, found.collect())) == sorted(mined(whole, [i for i in whole if i % 9 == 0]))


def test_hard_negatives_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1], 1)], "id long, v array<long>, label long")
    assert not hard_negatives.hard_negatives(rows, rows.limit(0)).count()
    assert not hard_negatives.hard_negatives(rows.limit(0), rows).count()


@pytest.mark.parametrize("large", [1, 2**20])
def test_a_walk_ends_early_where_vectors_form_clusters(monkeypatch, large):
    monkeypatch.setattr(hard_negatives, "_SCORES", 1000)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(20, 32)) * 100
    rows = (np.repeat(centres, 500, axis=0) + chance.normal(size=(10_000, 32))).astype(np.int64) * large
    anchors = hard_negatives.cluster(pa.table({"id": np.arange(0, 10_000, 100), "v": rows[::100].tolist(), "label": np.zeros(100, int)}))
    anchors = anchors.append_column("lows", pa.array([[-(2**62)]] * 100)).append_column("highs", pa.array([[2**62]] * 100))
    walk = hard_negatives.Walk(anchors, 32, 5)
    walk.over(np.arange(10_000), np.zeros(10_000, int), rows, True)
    assert walk.scored < 0.2 * 100 * 10_000
    scores = rows[::100] @ rows.T
    scores[np.arange(100), np.arange(0, 10_000, 100)] = -(2**62)
    best = {i: sorted(-x for x in walk.found[1, walk.found[3] == i]) for i in range(100)}
    assert best == {i: np.sort(scores[i])[-5:].tolist() for i in range(100)}


# ---------------------------------------------------------------- token files

@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(tokens.vocabulary_of().definition)


def test_token_files_give_back_every_document(spark, documents, texts, tokenizer, tmp_path):
    found = token_files.write_tokens(documents, str(tmp_path), tokens.vocabulary_of())
    rows = {r[0]: tuple(r)[1:] for r in token_files.read_tokens(found, str(tmp_path)).collect()}
    at = 0
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert rows.pop(i) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not rows
    system, folder = files.open_folder(str(tmp_path))
    one = token_files.TokenFile(system, f"{folder}/{found.first().file}")
    assert one.find(-1) is None
    for i in range(len(one)):
        assert one.find(one.doc_id(i)).tolist() == [*tokenizer.encode(texts[one.doc_id(i)] or "", add_special_tokens=False).ids, 0]


def test_token_files_of_no_documents(spark, documents, tmp_path):
    found = token_files.write_tokens(documents.limit(0), str(tmp_path), tokens.vocabulary_of())
    assert not token_files.read_tokens(found, str(tmp_path)).count()


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], list(range(1000)), [0, 10**12], sorted(random.Random(1).choices(range(10**9), k=3000))])
def test_rising_sequences(values):
    code = token_files.EliasFano.encode(np.array(values, np.int64))
    assert code.decode().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values
    if len(values) > 1000:
        assert code.low.nbytes + code.high.nbytes + code.samples.nbytes < len(values) * (math.log2(10**9 / len(values)) + 3) / 8


#: Made-up texts that are hard to cut into words.
ODD_TEXTS = ["", " ", "  a", "it's  'll 12 3\x1c!\x1f \x85\x85a\xa0 \u3000b  ", "x<|endoftext|>y  <|endoftext|>  ", "a\r\n\r\n b\tc", "é" * 5000]


@pytest.mark.parametrize("text", [*ODD_TEXTS, " " * 2_000_000 + "word", "\n" * 2_000_000 + "word", "ab " * 800_000], ids=range(10))
def test_ids_equal_those_of_the_whole_text(spark, tokenizer, text):
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "u4")
    assert tokens.Encoder(tokens.vocabulary_of()).encode(text).tolist() == ids.tolist()
    pieces = packing.pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokens.vocabulary_of(), 2**30).collect()
    assert [(x.length, x.ids_crc32) for x in pieces] == [(len(ids) + 1, zlib.crc32(np.append(ids, 2).astype("<u4").tobytes()))]


@pytest.mark.parametrize(("folder", "address"), [
    ("/data/x y", "/data/x y"), ("s3a://bucket/a", "s3://bucket/a"), ("hdfs://name:8020/a", "hdfs://name:8020/a"),
    ("file:/data/a", "file:///data/a"), ("file:///data/a", "file:///data/a")])
def test_addresses_of_shared_folders(folder, address):
    assert files.arrow_address(folder) == address


def test_an_unknown_address_is_an_error():
    with pytest.raises(ValueError, match="ftp"):
        files.arrow_address("ftp://host/a")
