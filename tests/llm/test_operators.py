"""Every operator against a brute-force version or an exact round trip, on small rows that the tests make up.

Rows include nulls, empty texts, repeated rows, rows without an id, and columns
whose names clash with those the operators use.
"""

import hashlib
import os
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sprintlake.llm import (archives, contamination, licences, lines, packing, quality, repeats, similarity, tokens, top_k,
                            toxicity)

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, key string, part long, n long"


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared passages and lines, exact and near copies, and odd ones."""
    chance = random.Random(5)
    vocabulary = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(300)] + ["été", "Größe"]

    def prose(n):
        return " ".join(chance.choices(vocabulary, k=n))

    shared, line, original = prose(60), prose(12), prose(140).split()
    out = [f"{prose(30)}\n{line.upper()}  \n{prose(40)}" for _ in range(20)]
    out += [f"{prose(chance.randint(1, 40))} {shared} {prose(25)}" for _ in range(20)]
    for _ in range(60):
        copy = list(original)
        for _ in range(chance.randint(0, 6)):
            copy[chance.randrange(len(copy))] = chance.choice(vocabulary[:20])
        out.append(" ".join(copy))
    out += [None, "", " ", "\n\n", "a", "A b", "a" * 400, "ab" * 150 + "\0", line, prose(9000), "the MIT License, the Apache license"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, x, "k", 1, 2) for i, x in texts.items()]
    return spark.createDataFrame([*rows, *rows[:5], (None, "no id", "k", 1, 2)], DOCUMENTS)


def result(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_long_repeated_passages(documents, texts, frequent):
    seen, wanted = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                keep[at : at + 100] = False
            seen.add(data[at : at + 100])
        wanted[i] = (np.frombuffer(data, np.uint8)[keep].tobytes(), int((~keep).sum()))
    got = repeats.with_repeats_removed(documents, lambda t, keep, n: (hashlib.sha256(repeats._kept(t, keep)).hexdigest(), int((~keep).sum())),
                                       {"kept": "string", "n_removed": "long"}, frequent=frequent)
    assert result(got) == {i: (hashlib.sha256(k).hexdigest(), n) for i, (k, n) in wanted.items()}


def test_a_frequent_line_does_not_make_one_large_group():
    """An invented line stands in every document, in different surroundings."""
    chance = random.Random(6)
    line = "this line of sixty bytes stands in every one of the documents"
    texts = ["".join(chance.choices("abcdefgh ", k=90)) + line + "".join(chance.choices("abcdefgh ", k=90)) for _ in range(1500)]
    documents = pa.table({"doc_id": range(1500), "text": texts})
    spread = pa.Table.from_batches(repeats._spread(iter(documents.to_batches()), 100, 24, 1))
    related = repeats._by_document(repeats._compare(spread, repeats.FREQUENT))
    places = pa.Table.from_batches(repeats._texts(iter(documents.join(related, "doc_id").combine_chunks().to_batches()), 100))
    assert len(places) > 1500 and max(Counter(places["key"].to_pylist()).values()) <= repeats.FREQUENT


def test_licences(documents, texts):
    wanted = {}
    for i, text in texts.items():
        own = words(text)
        at = [j for x in licences.PHRASES for j in range(len(own)) if own[j : j + len(x.split())] == x.split()]
        wanted[i] = (len(own), len(at), min(at, default=None), max(at, default=None))
    found = licences.scan(documents).dropDuplicates(["doc_id"])
    assert result(found.select("doc_id", "n_words", "n_base", "first_word", "last_word")) == wanted
    assert found.where("base_labels = 'apache,mit'").count() == 1


def test_notices_with_changed_words(spark):
    """Every notice is found while four fifths of its words and its key phrase are there. The other words are made up."""
    chance, rows = random.Random(8), []
    for label, (text, phrase) in licences.NOTICES.items():
        own, key = text.split(), phrase.split()
        at = next(i for i in range(len(own)) if own[i : i + len(key)] == key)
        free = [i for i in range(len(own)) if not at <= i < at + len(key)]
        for n in [len(own) // 5] * 20 + [len(own) // 5 + 1]:
            if n <= len(free):
                changed = chance.sample(free, n)
                rows.append((len(rows), " ".join(["before", *("other" if i in changed else x for i, x in enumerate(own)), "after"]), label, n <= len(own) // 5))
    found = result(licences.scan(spark.createDataFrame(rows, "doc_id long, text string, label string, good boolean")).select("doc_id", "labels"))
    assert all((label in found[i][0].split(",")) == good for i, _, label, good in rows)


def test_repeated_lines(documents, texts):
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").encode().lower().decode()

    first = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    wanted = {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in texts.items()}
    assert {i: x[0] for i, x in result(lines.without_repeated_lines(documents)).items()} == wanted


def test_similar_groups(documents, texts):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").encode().lower().split()) else set()
            for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert result(similarity.similar_groups(documents)) == {i: (len(x), group[i]) for i, x in sets.items()}


@pytest.mark.parametrize("table_bytes", [10**6, 2000])
def test_contamination(spark, documents, texts, table_bytes):
    long = words(texts[25])
    items = {1: " ".join(long[5:40]), 2: " ".join(long[30:50]).upper(), 3: "a", 4: None, 5: "", 6: " ".join(words(texts[0])[:12])}
    wanted = {}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for k, item in items.items():
            w = words(item)
            n = min(13, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == w[a : a + n]:
                        hit.update(range(b, b + n))
                        names.add(str(k))
        wanted[i] = (hit, names)
    tests = spark.createDataFrame([*items.items(), (None, "a")], "item_id long, text string")
    found = contamination.verbatim_matches(documents, tests, table_bytes=table_bytes).collect()
    assert {r.doc_id: ({j for s in r.spans for j in range(s.start, s.end)}, set(r["items"])) for r in found} == wanted


def test_table_of_test_items_stays_within_its_bound(spark, monkeypatch):
    """Invented items: one long text and many short ones, searched for in several passes of bounded size."""
    chance = random.Random(8)
    item = [str(chance.randrange(10**9)) for _ in range(30_000)]
    items = [(0, " ".join(item)), *((i, " ".join(item[i * 9 : i * 9 + 20])) for i in range(1, 3000))]
    documents = spark.createDataFrame([(1, " ".join(["new", *item[4090:4110], "words"])), (2, " ".join(item[-13:])), (3, "new words")], "doc_id long, text string")
    sizes, build = [], contamination.suffixes

    def measured(pieces, window):
        table = build(pieces, window)
        sizes.append(len(pickle.dumps(table)))
        return table

    monkeypatch.setattr(contamination, "suffixes", measured)
    found = contamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string"), table_bytes=10**6)
    assert result(found.select("doc_id", "n_hit")) == {1: (20,), 2: (13,), 3: (0,)}
    assert len(sizes) > 1 and max(sizes) < 1.5 * 10**6


@pytest.mark.parametrize("table_bytes", [10**6, 200])
def test_every_benchmark_text_is_searched(spark, table_bytes):
    """Invented items: two test sets number theirs from 1, one text is missing and one has no id."""
    items = [(1, None), (1, "one two three"), (1, "four five six"), (2, "seven eight"), (None, "nine ten")]
    texts = ["x one two three y four five six", "four five six", "seven eight", "z nine ten", "other words"]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = contamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert result(found.select("doc_id", "n_hit", "n_items")) == {0: (6, 1), 1: (3, 1), 2: (2, 1), 3: (2, 0), 4: (0, 0)}
    matches = contamination.verbatim_matches(documents, spark.createDataFrame(items, "item_id long, text string"), table_bytes=table_bytes)
    assert result(matches.select("doc_id", "items")) == {0: (["1"],), 1: (["1"],), 2: (["2"],), 3: ([],), 4: ([],)}


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_tell_held_out_documents_apart(spark, texts, label):
    """The marked words are invented for the test."""
    chance = random.Random(3)
    plain = words(texts[109])
    rows = []
    for i in range(600):
        own = chance.choices(plain, k=chance.randint(20, 60))
        if i % 3 == 0:
            own[3] = chance.choice(["zzgrumble", "zzgrumpf"])
        rows.append((i, " ".join(x + ("***" if i % 3 == 0 and label == "quality" else "") for x in own), int((i % 3 == 0) != (label == "quality"))))
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    if label == "quality":
        scores = quality.quality_scores(table, quality.train(table, table))
    else:
        scores = toxicity.toxic_spans(table, toxicity.train(table, table))
    scores = result(scores.select("doc_id", "score"))
    held_out = [(scores[i][0] >= 0.5) == (y == 1) for i, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(held_out) > 0.95


def test_toxic_words_of_a_small_topic(spark, texts):
    """One toxic document in 80 has a word of its own. The marked words are invented for the test."""
    chance = random.Random(4)
    plain, rows = words(texts[109]), []
    for i in range(4000):
        own = chance.choices(plain, k=20)
        if i % 5 == 0:
            own[3] = "qqsnarl" if i % 400 == 0 else "zzgrumble"
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = result(toxicity.toxic_spans(table, toxicity.train(table, table)).select("doc_id", "score"))
    assert all(scores[i][0] >= 0.5 for i in range(0, 4000, 400))
    assert sum(scores[i][0] >= 0.5 for i, _, y in rows if not y) < 32


def test_classifiers_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(documents, quality.train(documents, none)).where("score = 0.5").count() > 100
    assert toxicity.toxic_spans(documents, toxicity.train(documents, none)).where("score < 0.5").count() > 100


def test_packing_round_trip(documents, texts):
    vocabulary = tokens.vocabulary_of(os.environ.get("TOKENIZER_DIR"))
    rows = packing.pack(packing.pieces(documents, vocabulary, 64), 64, island_pieces=100).collect()
    encode, sequences = tokens.tokenizer(vocabulary.ranks).encode_ordinary, {}
    for i, text in texts.items():
        ids, at = np.array([*encode(text or ""), packing.END_OF_DOCUMENT], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes()) and (not r.piece or r.length == 64)
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.05 + 3


def test_top_k(spark):
    chance = np.random.default_rng(1)
    vectors = [chance.integers(-3, 4, 6).astype(float).tolist() for _ in range(400)]
    odd = [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (None, [1.0] * 6), (1003, [float("inf")] * 6)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    rows = top_k.whole_vectors(table)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(rows.where("id % 40 = 0"), rows, 5).collect()}
    whole = np.array(vectors).astype(int) * 1024
    for q in range(0, 400, 40):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, int(scores[i])) for i in best]


def test_archives_round_trip(spark, tmp_path):
    body = "<p>" + "x" * 200
    pages = {1: ("http://www.example.org/a?b=1#c", body), 2: ("http://example.org", "short"), 3: (None, "short"), 4: ("http://[bad", None),
             5: ("http://www.example.org/a?b=1", body), 6: ("né\r\nX: y", "<p>é\r\n\r\n"), 7: ("http://www.example.org/a", body + "y")}
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in pages.items()], "page_id long, url string, html string")
    files = archives.write_index(archives.write_archives(archives.with_references(table), str(tmp_path)), str(tmp_path), block=2)
    found = result(archives.read_back(table, str(tmp_path), files))
    for i, (_, html) in pages.items():
        data = (html or "").encode()
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 1) if i == 5 else ("response", None)))
    store = archives.Archives(str(tmp_path), files)
    assert store.find("org,example,www)/a?b=1", 1).payload == body.encode() and store.find("org,example)/none", 1) is None


def test_empty_tables(spark, documents):
    none, pages = documents.where("false"), spark.createDataFrame([], "page_id long, url string, html string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(documents, tests).where("n_hit > 0").isEmpty()
    for frame in (repeats.without_repeats(none), licences.scan(none), lines.without_repeated_lines(none), similarity.similar_groups(none),
                  packing.pack(packing.pieces(none, tokens.vocabulary_of())), archives.with_references(pages)):
        assert frame.isEmpty()
