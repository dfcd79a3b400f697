"""Learned word vectors: words that occur together are alike, and texts match without a common word."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.jobs import articles as jobs
from millrace.operators import word_vectors
from millrace.operators.table_store import TableStore
from millrace.sources.tables import read_source


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def test_words_used_together_are_alike(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "WORDS_AT_ONCE", 5)
    choose = random.Random(4)
    topics = ["sun rain wind snow".split(), "bank loan rate bond".split()]
    rows = [(k, " ".join(choose.choices(topics[k % 2], k=3)).title()) for k in range(300)]
    texts = spark.createDataFrame(rows + [(300, None), (301, "!")], "id bigint, text string")
    learned = word_vectors.learn_word_vectors(texts, "id", F.col("text"), 64).persist()
    found = {r.word: r for r in learned.collect()}
    assert {w: r.articles for w, r in found.items()} == {w: sum(w in t.lower().split() for _, t in rows) for t in topics for w in t}
    for word, other in (("sun", "rain"), ("bank", "bond")):
        near = cosine(found[word]["values"], found[other]["values"])
        assert all(near > cosine(found[word]["values"], found[w]["values"]) + 0.2 for w in topics[word == "sun"])
    asked = spark.createDataFrame([(1, "Sun, sun"), (2, "rain wind"), (3, "loan"), (4, "unknown"), (5, None)], "id int, text string")
    coded = {r.id: r["values"] for r in word_vectors.encode_texts(asked, "id", F.col("text"), learned, 64).collect()}
    assert set(coded) == {1, 2, 3} and cosine(coded[1], coded[2]) > cosine(coded[1], coded[3]) + 0.2


@pytest.mark.parametrize("held", [1, 3, 9])
def test_frequent_and_rare_words_add_up_alike(spark, monkeypatch, held):
    monkeypatch.setattr(word_vectors, "WORDS_HELD", held)
    monkeypatch.setattr(word_vectors, "LOOKED_UP_AT_ONCE", 2)
    known = {"sun": [1.0, 2.0], "rain": [0.0, 3.0], "wind": [4.0, -1.0], "snow": [-2.0, 0.5]}
    vectors = spark.createDataFrame([(w, k, v) for k, (w, v) in enumerate(known.items())],
                                    "word string, articles bigint, values array<double>")
    rows = [(1, "Sun sun rain, fog"), (2, "snow"), (3, "wind wind snow sun"), (4, "fog"), (5, None), (6, "rain"), (6, "wind"), (None, "sun")]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = {r.id: r["values"] for r in word_vectors.encode_texts(texts, "id", F.col("text"), vectors, 2).collect()}
    wanted = {}
    for key, text in rows:
        for word in re.findall(r"\w+", (text or "").lower()):
            if word in known:
                wanted[key] = wanted.get(key, 0) + np.array(known[word])
    assert set(found) == set(wanted)
    for key, total in wanted.items():
        assert np.allclose(found[key], total / np.linalg.norm(total))


def test_titles_match_their_own_subtitles(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    known = {r.word: np.array(r["values"]) for r in jobs.learn_word_vectors(spark, sf_small, store).collect()}
    assert all(len(v) == 384 and np.isfinite(v).all() and v.any() for v in known.values())
    assert store.read("query_meanings").count() > 0

    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    listed = read_source(spark, sf_small, "articles").orderBy("line_no").select("title", "subtitle").collect()
    listed = [(words(t), words(s)) for t, s in listed if words(t) and words(s)]
    hits = []
    for (title, own), (_, other) in zip(listed, listed[1:] + listed[:1]):
        own, other = ([w for w in part if w not in title] for part in (own, other))
        if own and other:
            total = sum(known[w] for w in title)
            hits.append(cosine(total, sum(known[w] for w in own)) > cosine(total, sum(known[w] for w in other)))
    assert len(hits) > 100 and np.mean(hits) >= 0.9
