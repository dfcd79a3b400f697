"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept and applies one
operator of ``millrace.llm``.  Stages are written as Parquet in between, so a
failed run can be looked into and nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontamination, jaccard_join, language_id, secret_scan
from millrace.llm.jobs import tokenizer_json
from millrace.llm.tables import written
from millrace.sources.tables import read_source


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a key of their own, and the name of its column.

    Document ids may be missing or repeated, so stages that drop rows need one.
    The keys are written with the rows: numbered anew, rows could get others when
    executors join or leave.
    """
    key = "row" + "_" * max(len(c) for c in docs.columns)  # longer than any name in use
    return written(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among ``dropped``, without their keys.

    The dropped keys are written first; Spark then knows their size, and sends
    them to the rows if they are few.
    """
    return rows.join(written(dropped, "dropped-rows"), key, "left_anti").drop(key)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; fill in missing language labels."""
    found = language_id.predict(docs, language_id.fit(docs), carry=True).where(
        F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[(F.coalesce(f"carried{k}", "lang_pred") if c == "lang" else F.col(f"carried{k}")).alias(c)
                          for k, c in enumerate(docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the least id, if any has an id."""
    rows, key = keyed_rows(docs)
    groups = jaccard_join.near_duplicate_groups(rows, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    members = written(groups.join(rows.select(key, "doc_id"), key), "group-members")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first"))
    return without(rows, members.select(key).join(kept.select(f"first.{key}"), key, "left_anti"), key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows, key = keyed_rows(docs)
    leaks = decontamination.find_leaks(rows, read_source(spark, sf_dir, "benchmark"), id_column=key)
    return without(rows, leaks.select(F.col("doc_id").alias(key)).distinct(), key)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers."""
    ids = bpe.encode_texts(docs, tokenizer_json("word_bpe_49k.json"))
    return ids.select("doc_id", F.expr("CAST(octet_length(token_ids) DIV 4 AS BIGINT)").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
