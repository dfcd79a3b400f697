"""Repeated windows and shared passages against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from millrace.llm.repeated_windows import plan_groups, remove_repeats
from millrace.llm.repeats import row_key
from millrace.llm.shared_passages import shared_passages

WORDS = re.compile(r"[^ \t-\r]+").findall


def covered(texts, size):
    """Per text, whether each word lies in a run of ``size`` words that starts more than once."""
    words = [WORDS(t or "") for t in texts]
    starts = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    marks = [[False] * len(w) for w in words]
    for w, mark in zip(words, marks):
        for i in range(len(w) - size + 1):
            if starts[tuple(w[i:i + size])] > 1:
                mark[i:i + size] = [True] * size
    return words, marks


def corpus(odd_texts):
    pick = random.Random(3)
    prose = [" ".join(pick.choices("abcdefghijklmnop", k=120)) for _ in range(30)]
    shared = " ".join(pick.choices("qrstuvwxyz", k=60))
    return odd_texts + prose + [p + "\n" + shared + " " + p[:9] for p in prose[:5]] + [prose[7], shared[:70]]


def test_repeated_windows(table, odd_texts):
    texts = corpus(odd_texts)
    words, marks = covered(texts, 35)
    rows = {r["doc_id"]: r for r in remove_repeats(table(texts)).collect()}
    assert len(rows) == len(texts)
    for k, (w, mark) in enumerate(zip(words, marks)):
        assert (rows[k]["n_words"], rows[k]["n_removed"]) == (len(w), sum(mark))
        assert rows[k]["kept"] == " ".join(x for x, m in zip(w, mark) if not m)


def test_shared_passages(table, odd_texts):
    texts = corpus(odd_texts)
    words, marks = covered(texts, 50)
    found = [[False] * len(w) for w in words]
    for row in shared_passages(table(texts)).collect():
        assert row["n_words"] == row["last_word"] - row["first_word"] + 1 >= 50
        found[row["doc_id"]][row["first_word"]:row["last_word"] + 1] = [True] * row["n_words"]
    assert found == marks


def test_row_keys_tell_id_and_text_apart(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), ("x", "x"), ("", None), (None, None), ("x", None)],
                                 "id string, text string")
    assert rows.select(row_key("id", "text").alias("key")).distinct().count() == 5


def test_empty_tables(table):
    assert remove_repeats(table([])).count() == 0
    assert shared_passages(table([])).count() == 0


def test_groups_stay_within_memory():
    first, parts = plan_groups(np.array([3, 0, 25, 4, 9]), limit=10)
    assert parts.tolist() == [1, 1, 3, 1, 1]
    load = Counter()
    for k, count in enumerate([3, 0, 25, 4, 9]):
        for part in range(parts[k]):
            load[first[k] + part] += count / parts[k]
    assert max(load.values()) <= 10
