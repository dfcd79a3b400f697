"""The vector index against scoring all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from millrace.jobs import articles as jobs
from millrace.operators import vector_index
from millrace.operators.table_store import TableStore
from millrace.sources.tables import read_source

DIM = 16


def clustered(count, seed=0):
    """Rows around a few directions, with copies, a long group of equal vectors, and unusable ones."""
    draw = np.random.default_rng(seed)
    topics = draw.normal(size=(12, DIM))
    values = topics[draw.integers(0, 12, count)] + draw.normal(scale=0.4, size=(count, DIM))
    values = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)
    values[count // 2:count // 2 + count // 4] = values[0]
    return values


def recall(found, scores, k=5):
    """Share of found rows that score at least as well as the exact fifth; checks scores and counts too."""
    hits = []
    for key, rows in found.items():
        exact = scores(key)
        want = sorted(exact.values(), reverse=True)[:k]
        assert len({row[0] for row in rows}) == len(rows) == len(want)
        assert all(abs(exact[other] - score) < 1e-6 for other, score in rows)
        hits += [exact[other] >= want[-1] - 1e-9 for other, _ in rows]
    return np.mean(hits)


def by_key(df, key, other):
    found = {}
    for row in df.orderBy(key, "rank").collect():
        assert row["rank"] == len(found.setdefault(row[key], [])) + 1
        assert not found[row[key]] or found[row[key]][-1][1] >= row["score"] - 1e-9
        found[row[key]].append((row[other], row["score"]))
    return found


@pytest.mark.parametrize("count", [3, 1200])
def test_search_and_neighbours(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 64)
    values = clustered(count)
    rows = [(k, v.tolist(), f"title {k}") for k, v in enumerate(values)]
    odd = [(-1, None, "x"), (-2, [0.1] * (DIM - 1), "x"), (-3, [float("nan")] * DIM, None), (-4, [None] * DIM, "x")]
    index = vector_index.VectorIndex(TableStore(spark, str(tmp_path)), "vectors", DIM)
    index.build(spark.createDataFrame(rows + odd, "id bigint, values array<float>, title string"))
    assert index.rows().count() == count

    wide = values.astype(np.float64)
    queries = clustered(30, seed=1)
    found = by_key(index.search(spark.createDataFrame(
        [(k, q.tolist()) for k, q in enumerate(queries)] + [(99, None)], "query_id int, values array<float>")),
        "query_id", "id")
    assert len(found) == 30
    assert recall(found, lambda q: dict(enumerate(wide @ queries[q].astype(np.float64)))) >= 0.9

    related = vector_index.related_rows(index)
    titles = related.where("related_title <> concat('title ', related_id)")
    assert titles.isEmpty()
    found = by_key(related, "id", "related_id")
    assert len(found) == count
    scores = wide @ wide.T
    assert recall(found, lambda k: {o: s for o, s in enumerate(scores[k]) if o != k}) >= 0.9


def test_only_centres_pass_through_the_driver(spark, tmp_path, monkeypatch):
    sent = []
    frame = type(spark.range(0))
    whole = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: sent.append(found := whole(df)) or found)
    index = vector_index.VectorIndex(TableStore(spark, str(tmp_path)), "vectors", DIM)
    values = clustered(900)
    index.build(spark.createDataFrame([(k, v.tolist(), None) for k, v in enumerate(values)],
                                      "id bigint, values array<float>, title string"))
    assert sent and max(table.num_rows for table in sent) <= 30
    centres = index.centres()
    # Copies of one vector, a quarter of all rows, do not use up the centres.
    assert len(centres) > 20 and len(np.unique(centres.round(9), axis=0)) == len(centres)


def test_many_vectors_find_their_cells_in_bounded_steps():
    draw = np.random.default_rng(3)
    vectors, centres = draw.normal(size=(20_000, 4)), draw.normal(size=(1_000, 4))
    tracemalloc.start()
    near = vector_index.nearest_cells(vectors, centres, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6  # all distances at once are 160 MB
    distance = ((vectors[:50, None] - centres) ** 2).sum(axis=2)
    assert (near[:50] == np.argsort(distance, axis=1)[:, :3]).all()


def test_an_index_without_rows(spark, tmp_path):
    index = vector_index.VectorIndex(TableStore(spark, str(tmp_path)), "vectors", DIM)
    index.build(spark.createDataFrame([], "id bigint, values array<float>, title string"))
    queries = spark.createDataFrame([(1, [0.5] * DIM)], "query_id int, values array<float>")
    assert index.search(queries).isEmpty() and vector_index.related_rows(index).isEmpty()


def test_article_searches_share_one_index(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    found = by_key(jobs.approx_dense_search(spark, sf_small, store), "query_id", "id")
    built = store.versions("article_index")
    related = by_key(jobs.related_articles(spark, sf_small, store), "id", "related_id")
    assert store.versions("article_index") == built == [1]
    rows = {r.id: np.array(r["values"], np.float64) for r in read_source(spark, sf_small, "article_vectors").collect()
            if r["values"] is not None and len(r["values"]) == 384}
    queries = {r.query_id: np.array(r["values"]) for r in read_source(spark, sf_small, "query_vectors").collect()}
    ids, matrix = list(rows), np.stack(list(rows.values()))
    assert set(found) == set(queries) and set(related) == set(ids)
    assert recall(found, lambda q: dict(zip(ids, matrix @ queries[q]))) >= 0.9
    assert recall(related, lambda a: {i: s for i, s in zip(ids, matrix @ rows[a]) if i != a}) >= 0.9
