"""Licence scan by a positional index of rare words.

For each licence text, the word of its key phrase that is rarest in the corpus is
looked up in every file. The place of this word, less its place in the licence
text, says where the text would begin; there all its words are compared. A
licence is found if enough words agree and its key phrase is complete, so no
place can be missed. Short phrases must agree in every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, read

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence notices by label: the notice, and the phrase in it that must be complete.
NOTICES = {
    "apache-2.0-notice": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license", "apache license version 2 0"),
    "bsd-notice": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met", "source and binary forms"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "gpl-3.0": ("this work is licensed under the gnu general public license version 3", "general public license version 3"),
    "gpl-notice": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation", "gnu general public license"),
    "mit-notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction", "permission is hereby granted"),
    "mpl-2.0-notice": (
        "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
#: Share of a notice's words that must agree.
LEAST_SHARE = 0.8


class Template(NamedTuple):
    label: str
    words: np.ndarray
    key: np.ndarray
    base: bool


def _hashes(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    return hashing.word_hashes(data, np.array([0, len(data)]), hashing.ALPHANUMERIC)[0]


def templates(phrases: dict[str, str], notices: dict[str, tuple[str, str]]) -> list[Template]:
    """key: for each word of the template, whether it must agree."""
    found = [Template(label, _hashes(x), np.ones(len(x.split()), bool), True) for x, label in phrases.items()]
    for label, (text, phrase) in notices.items():
        words, key = text.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        inside = np.arange(len(words))
        found.append(Template(label, _hashes(text), (inside >= at) & (inside < at + len(key)), False))
    return found


def _of(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of known words. A small table of low bits leaves few words for the exact look-up."""
    some = np.zeros(1 << 16, bool)
    some[known & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(some[words & np.uint64(0xFFFF)])
    return near[np.isin(words[near], known)]


def document_frequencies(documents: DataFrame, words: np.ndarray) -> dict[int, int]:
    """In how many documents each of a few given words occurs."""
    known = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, data, offsets in hashing.slices(batch["text"]):
                own, first = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
                places = _of(own, known)
                text = np.searchsorted(first, places, "right") - 1
                once = np.unique(text * len(known) + np.searchsorted(known, own[places]))
                total += np.bincount(once % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    rows = documents_of(documents).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(known[r.word]): r.n for r in rows.collect()}


def _places(words: np.ndarray, first: np.ndarray, postings: dict[int, np.ndarray], one: Template,
            rare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a template begins, the text this lies in, and the share of its words that agree there."""
    begin = postings.get(int(one.words[rare]), np.zeros(0, np.int64)) - rare
    begin = begin[(begin >= 0) & (begin < len(words))]
    text = np.searchsorted(first, begin, "right") - 1
    at = begin[:, None] + np.arange(len(one.words))
    same = (words[np.minimum(at, len(words) - 1)] == one.words) & (at < first[text + 1][:, None])
    share = same.mean(1)
    fits = same[:, one.key].all(1) & (share >= LEAST_SHARE)
    return begin[fits], text[fits], share[fits]


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES,
         notices: dict[str, tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of phrases, first_word and last_word are the
    smallest and largest word they begin at (null without any). score is the
    best agreement with any phrase or notice, 0 without any. Null and empty
    texts have no words and no labels.
    """
    known = templates(phrases, notices)
    vocabulary = np.unique(np.concatenate([x.words for x in known]))
    frequency = document_frequencies(documents, vocabulary)
    # One word of a key phrase is enough, as all of them must agree.
    rarest = [min(np.flatnonzero(x.key).tolist(), key=lambda i, x=x: frequency.get(int(x.words[i]), 0)) for x in known]
    looked_up = np.unique([x.words[i] for x, i in zip(known, rarest, strict=True)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in hashing.slices(batch["text"]):
                words, first = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
                n = len(first) - 1
                places = _of(words, looked_up)
                postings = {int(w): places[words[places] == w] for w in np.unique(words[places])}
                score, begun = np.zeros(n), [[] for _ in range(n)]
                base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
                for one, rare in zip(known, rarest, strict=True):
                    begin, text, share = _places(words, first, postings, one, rare)
                    np.maximum.at(score, text, share)
                    for b, t in zip(begin.tolist(), text.tolist(), strict=True):
                        labels[t].add(one.label)
                        if one.base:
                            base[t].add(one.label)
                            begun[t].append(b - int(first[t]))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, n), pa.array(np.diff(first)), pa.array([len(x) for x in begun], pa.int64()),
                    pa.array([min(x, default=None) for x in begun], pa.int64()),
                    pa.array([max(x, default=None) for x in begun], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]),
                    pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents_of(documents).mapInArrow(
        find, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double")


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan(read(spark, source_dir, "documents"))
