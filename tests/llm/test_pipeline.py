"""The corpus pipeline on a small folder of tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, sf_tiny):
    documents = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    docs = documents.unionAll(documents.limit(1).select(
        F.lit(10**9).alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")).persist()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny).persist()
        assert docs.columns == documents.columns, name
        sizes.append(docs.count())
    assert sizes[0] - 1 == sizes[1] > sizes[2] > sizes[3] == sizes[4]
    assert docs.where("text LIKE '%[secret]%'").count() > 0


def test_rows_are_dropped_one_by_one(spark, sf_tiny, tmp_path):
    """Ids that repeat or are missing neither save a row nor take another one along."""
    items = spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).where("length(text) > 40")
    item, other = (r["text"] for r in items.select("text").distinct().orderBy("text").limit(2).collect())
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("a", "b", "c", "d"))
    rows = [(1, one), (1, one), (2, two), (3, two), (3, three), (None, three), (None, four), (None, four),
            (9, "nine"), (8, "nine"), (5, f"x {item} y"), (5, "five"), (None, f"z {other}"), (None, "none")]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))

    def left(stage):
        return sorted(map(tuple, stage(spark, docs, sf_tiny).collect()), key=str)

    alone = rows[10:]
    assert left(corpus_pipeline.drop_near_duplicates) == sorted(
        [(1, one), (2, two), (3, three), (None, four), (8, "nine"), *alone], key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted(
        [row for row in rows if item not in row[1] and other not in row[1]], key=str)


def test_row_keys_are_written_once(spark):
    """Keys numbered anew on every read would change with the number of partitions; no column of theirs is lost."""
    docs = spark.range(100).select(F.col("id").alias("row"), F.rand().alias("row_"), F.rand().alias("_row"))
    rows, key = corpus_pipeline.keyed_rows(docs.repartition(7))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, rows.collect()))
    assert rows.select(key).distinct().count() == 100 and key not in docs.columns
    left = corpus_pipeline.without(rows, rows.where("row < 30").select(key), key)
    assert left.columns == docs.columns and {r.row for r in left.collect()} == set(range(30, 100))


def test_run_returns_token_ids(spark, sf_tiny):
    encoded = corpus_pipeline.run(spark, sf_tiny)
    assert encoded.where(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0
    assert encoded.agg(F.sum("n_tokens")).first()[0] > 0
