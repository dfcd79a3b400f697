"""Article preparation, embeddings and search, checked against an
independent NumPy computation over all articles."""

from __future__ import annotations

import json
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from millrace.functions import hashing
from millrace.jobs import articles as jobs
from millrace.operators import vectors
from millrace.plans import articles as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepare_matches_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(jobs.prepare_article_text(spark, source), jobs.PREPARE_ARTICLE_TEXT_SQL, source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(jobs.export_prepared_articles(spark, source), jobs.EXPORT_PREPARED_ARTICLES_SQL, source)


def test_metadata_round_trips(spark, sf_small):
    for r in jobs.prepare_article_text(spark, sf_small).collect():
        assert json.loads(r.metadata) == {"title": r.text}


def test_native_embedding_equals_batch_encoder(spark, sf_small):
    native = {r.id: np.array(r["values"]) for r in jobs.embed_article_text(spark, sf_small).collect()}
    model = {r.id: np.array(r["values"]) for r in jobs.encode_articles_with_model(spark, sf_small).collect()}
    assert native.keys() == model.keys()
    for key, vec in native.items():
        assert vec.shape == (384,)
        assert np.allclose(vec, model[key], atol=1e-12), key


def test_search_equals_full_scan(spark, sf_small):
    prepared = jobs._prepared(spark, sf_small).collect()
    encode = plans.hashing_encoder_factory()()
    docs = encode([r.text for r in prepared])
    pos = np.array([r.position for r in prepared])
    queries = jobs._queries(spark, sf_small).collect()
    got = {}
    for r in jobs.search_articles(spark, sf_small).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    for q in queries:
        qv = encode([q.query_text])[0]
        scores = docs @ qv
        order = sorted(range(len(prepared)), key=lambda i: (-round(scores[i], 12), pos[i]))[:5]
        want = [str(pos[i]) for i in order]
        mine = [i for _, i, _ in sorted(got[q.query_id])]
        assert mine == want, (q.query_text, mine, want)
        for _, i, s in got[q.query_id]:
            assert abs(s - scores[int(i)]) < 1e-9


def test_search_embeds_articles_as_it_scores_them(spark, sf_tiny):
    """No vectors on their way between two Python steps, and the same matches as from embedded articles."""
    found = jobs.approx_article_search(spark, sf_tiny)
    assert "bucket_counts" not in found._jdf.queryExecution().analyzed().toString()
    stored = plans.search(plans.embed(jobs._prepared(spark, sf_tiny)), plans.embed_queries(jobs._queries(spark, sf_tiny)))
    assert "bucket_counts" in stored._jdf.queryExecution().analyzed().toString()
    want = {(r.query_id, r["rank"]): (r.id, pytest.approx(r.score, abs=1e-12)) for r in stored.collect()}
    assert want and {(r.query_id, r["rank"]): (r.id, r.score) for r in found.collect()} == want


def test_upsert_later_vector_wins_and_length_checked(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException
    existing = spark.createDataFrame([("a", [1.0] * 384, "{}"), ("b", [2.0] * 384, "{}")],
                                     "id string, values array<double>, metadata string")
    new = spark.createDataFrame([("b", [3.0] * 384, "{}"), ("c", [4.0] * 384, "{}")], existing.schema)
    got = {r.id: r["values"][0] for r in jobs.upsert_article_vectors(spark, existing, new).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 4.0}
    bad = spark.createDataFrame([("d", [1.0] * 3, "{}")], existing.schema)
    with pytest.raises((PySparkException, CapturedException, Exception)):
        jobs.upsert_article_vectors(spark, existing, bad)


def test_dense_search_equals_sparse_search(spark, sf_small):
    dense = {(r.query_id, r["rank"]): (r.id, r.score)
             for r in jobs.search_articles_with_model(spark, sf_small).collect()}
    sparse = {(r.query_id, r["rank"]): (r.id, r.score) for r in jobs.search_articles(spark, sf_small).collect()}
    assert dense.keys() == sparse.keys()
    for key, (i, s) in sparse.items():
        assert dense[key][0] == i and abs(dense[key][1] - s) < 1e-9, key


def test_search_skips_unusable_vectors_and_reads_title_from_metadata(spark, monkeypatch):
    from millrace.operators import vectors
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", 2)
    table = spark.createDataFrame(
        [(str(i), [float(i % 4), 1.0], json.dumps({"title": f"t{i}"})) for i in range(12)]
        + [("12", None, None), ("13", [9.0], None), ("14", [9.0, float("nan")], None), ("15", [9.0, None], None)],
        "id string, values array<double>, metadata string").repartition(3)
    queries = spark.createDataFrame([(q, [1.0, 0.0]) for q in range(5)] + [(5, [-1.0, 0.0]), (6, None)],
                                    "query_id long, values array<double>")
    got = {}
    for r in plans.search(table, queries, k=2, dim=2).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score, r.title))
    best = [("3", 3.0, "t3"), ("7", 3.0, "t7")]
    assert got == {**{q: best for q in range(5)}, 5: [("0", 0.0, "t0"), ("4", 0.0, "t4")]}
    assert plans.search(table.limit(0), queries, dim=2).count() == 0
    assert plans.search(table, queries.limit(0), dim=2).count() == 0


def test_embedding_a_batch_takes_little_more_than_its_result():
    buckets = pa.array([[k % 384, 7, 7] for k in range(10_000)] + [[]], pa.list_(pa.int32()))
    count = hashing._bucket_counts_udf(384).func
    tracemalloc.start()
    found = count(buckets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * len(buckets) * 384 * 8
    assert found[1].as_py()[:8] == pytest.approx([0, 5 ** -0.5, 0, 0, 0, 0, 0, 2 * 5 ** -0.5])
    assert not any(found[10_000].as_py())


def test_search_takes_rows_in_slices_and_keeps_the_order_of_ties(spark):
    batch = pa.RecordBatch.from_pydict({"id": list(range(2_500))})
    assert [part.num_rows for part in vectors.row_slices([batch, batch.slice(0, 0)])] == [1024, 1024, 452]
    rows = spark.range(5_000, numPartitions=1).selectExpr(
        "string(4999 - id) AS id", "array(double((4999 - id) % 7), 1D) AS values", "'{}' AS metadata")
    asked = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [-1.0, 0.0])], "query_id int, values array<double>")
    found = vectors.top_k_by_dot(rows, asked, 3, 2).orderBy("query_id", "rank").collect()
    assert [int(r.id) for r in found] == [6, 13, 20, 0, 1, 2, 0, 7, 14]
