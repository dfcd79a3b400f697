"""Corpus queries: each applies one operator to the tables of a corpus folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding, label) as Parquet.  Tokenizer files come from the folder in
``TOKENIZER_DIR`` unless one is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    bpe, decontamination, jaccard_join, language_id, license_scan, main_text, quality_rules, repeated_windows,
    secret_scan, shared_passages, token_counts, vector_codes)
from millrace.llm.tables import written
from millrace.sources.tables import read_source


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file; it goes to the executors with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with a word-end BPE vocabulary and decode it again; digests of both."""
    vocabulary = tokenizer_json("word_bpe_49k.json")
    encoded = bpe.encode_texts(read_source(spark, source_dir, "documents"), vocabulary)
    return bpe.decode_texts(encoded, vocabulary).select(
        "doc_id", F.expr("CAST(octet_length(token_ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, source_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of ``max_tokens``."""
    counts = token_counts.count_tokens(read_source(spark, source_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def held_out(doc_id: F.Column) -> F.Column:
    """A quarter of the documents, chosen by a hash of their id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = read_source(spark, source_dir, "documents")
    model = language_id.fit(documents.where(~held_out(F.col("doc_id"))))
    return language_id.predict(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, with tag costs learned from pages that mark their article."""
    pages = read_source(spark, source_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.learn_costs(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, a few edits allowed: one row per document and item."""
    return decontamination.find_leaks(read_source(spark, source_dir, "documents"),
                                      read_source(spark, source_dir, "benchmark"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.near_duplicate_groups(read_source(spark, source_dir, "documents"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 35-word windows that occur more than once; digest of what is kept."""
    kept = repeated_windows.remove_repeats(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def passages_in_common(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, as word spans."""
    return shared_passages.shared_passages(read_source(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it passes the thresholds of its language and source."""
    return quality_rules.apply_quality_rules(read_source(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    def written_out(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.find_secrets(read_source(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(written_out(base), 256).alias("base_sha256"),
                        written_out(F.col("spans")).alias("spans"))


def vector_code_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of every vector, its error, the error summed over its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_source(spark, source_dir, "embeddings"), carried=("label",))
    codes = written(codes, "vector-codes")
    # Written totals have a known size, so Spark broadcasts them only if they are small.
    totals = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.scan_licenses(read_source(spark, source_dir, "documents")).drop("passages")
