"""The whole way from documents to training sequences, on small tables that the tests make up."""

import random

import pytest

import corpus_pipeline

LABELS, BENCHMARK = "doc_id long, toxic int, quality int", "item_id long, text string"


def write(spark, folder, documents, labels=(), benchmark=()):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    """Invented documents: clean, toxic (marked by an invented word), alike, with a test item, with a shared line, and odd ones."""
    chance = random.Random(11)
    vocabulary = ["".join(chance.choices("abcdefghij", k=chance.randint(3, 8))) for _ in range(2000)]

    def prose(n):
        return " ".join(chance.choices(vocabulary, k=n))

    item, original, line = prose(13), prose(120), "An invented line that two documents share"
    rows = [(i, prose(50)) for i in range(400)]
    rows += [(1000 + i, f"{prose(20)} zzgrumble {prose(20)}") for i in range(200)]
    labels = [(i, int(i >= 1000), 1) for i, _ in rows]
    rows += [(2000 + i, f"{original} last{i}") for i in range(5)]
    rows += [(3000, f"{prose(15)} {item} {prose(15)}"), (3001, f"{prose(200)} {item.upper()} {prose(200)}")]
    rows += [(3100, f"{prose(30)}\n{line}"), (3101, f"{line} \nalone")]
    rows += [(4000, None), (4001, ""), (4002, " " * 2_000_000 + "blanks"), (4003, "\n" * 2_000_000 + "breaks")]
    rows += [(4004, "this row stands here twice")] * 2 + [(4005, None), (4005, "a row without text has the same id"), (None, "no id")]
    folder = tmp_path_factory.mktemp("corpus")
    # Columns named like those that stages use themselves.
    documents = spark.createDataFrame([(i, x, len(x or ""), "k", 1) for i, x in rows], "doc_id long, text string, n_chars long, key string, score int")
    write(spark, folder, documents, [*labels, (None, 1, 1), (7, None, None)], [(1, item), (2, None), (None, "")])
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_only_unwanted_documents_are_left_out(packed):
    odd = [4000, 4001, 4002, 4003, 4004, 4005]
    assert {r.doc_id for r in packed} == {*range(400), 2000, 3001, 3100, 3101, *odd}


def test_every_piece_has_its_place(packed):
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_a_repeated_line_stays_in_its_first_document(packed):
    length = {r.doc_id: r.length for r in packed}
    assert length[3101] < 6 < length[3100]


def test_a_missing_text_does_not_hide_another_row(packed):
    assert sum(r.length for r in packed if r.doc_id == 4005) > 5


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a text"), (2, "")]])
def test_few_or_no_rows(spark, tmp_path, rows):
    write(spark, tmp_path, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {i for i, _ in rows}
