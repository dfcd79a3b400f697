"""Article search: prepare listed articles, embed them, keep a vector table
and answer stored queries with their best matches.

An article's id is its zero-based position in listing order, as text; its
title text is the title and subtitle joined by one space (a missing part is
''), and its metadata is the JSON record ``{"title": <title text>}``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hashed_embedding, token_buckets, unit_vectors
from millrace.functions.records import make_metadata
from millrace.functions.text import join_text, preview
from millrace.operators import vectors
from millrace.operators.row_ids import assign_positions
from millrace.operators.table_store import TableStore
from millrace.sources import files

DIM = 384
TOP_K = 5
PREVIEW_CHARS = 50
PREPARED_SCHEMA = "id string, line_no bigint, text string, metadata string"


def prepare_articles(articles: DataFrame, order_col: str = "line_no") -> DataFrame:
    """``(id, line_no, text, metadata, position)`` per listed article, repeats included."""
    placed = assign_positions(articles, [F.col(order_col)])
    text = join_text("title", "subtitle")
    return placed.select(F.col("position").cast("string").alias("id"), F.col(order_col).alias("line_no"),
                         text.alias("text"), make_metadata(title=text).alias("metadata"), "position")


def embed(prepared: DataFrame, dim: int = DIM) -> DataFrame:
    """Add ``values``: the hashed bag-of-words embedding of ``text``."""
    return prepared.withColumn("values", hashed_embedding("text", dim))


def embed_queries(queries: DataFrame, dim: int = DIM) -> DataFrame:
    return queries.select("query_id", hashed_embedding("query_text", dim).alias("values"))


def search(vector_table: DataFrame, query_vectors: DataFrame, k: int = TOP_K, dim: int = DIM) -> DataFrame:
    """``(query_id, rank, id, score, title)``: each query's k best articles.

    Everything comes from the vector table: the id is the article's position
    and the metadata holds its title text.
    """
    return with_title(vectors.top_k_by_dot(vector_table, query_vectors, k, dim))


def search_prepared(prepared: DataFrame, query_vectors: DataFrame, k: int = TOP_K, dim: int = DIM) -> DataFrame:
    """As ``search`` over the embedded articles, which are embedded slice by slice as they are scored."""
    hashed = prepared.select("id", token_buckets("text", dim).alias("values"), "metadata")
    return with_title(vectors.top_k_by_dot(hashed, query_vectors, k, dim, lambda buckets: unit_vectors(buckets, dim)))


def with_title(hits: DataFrame) -> DataFrame:
    title = F.from_json("metadata", "title string")["title"]
    return hits.select("query_id", "rank", "id", "score", title.alias("title"))


def with_preview(hits: DataFrame) -> DataFrame:
    return hits.select("query_id", "rank", "id", "score", preview("title", PREVIEW_CHARS).alias("preview"))


def build_article_search(spark: SparkSession, listing_path: str, queries: DataFrame, store: TableStore,
                         table: str = "article_vectors", dim: int = DIM, k: int = TOP_K) -> DataFrame:
    """Rebuild the vector table from a landed CSV listing and answer ``queries``.

    Audits the listing's physical lines, reads it (a record may span
    lines), prepares and writes the articles as CSV, resets the vector table,
    upserts every vector and searches.  Returns ``(query_id, rank, id,
    score, title)``.
    """
    audit = files.count_lines(spark, listing_path)
    store.replace("listing_audit", audit)
    listing = read_article_listing(spark, listing_path)
    prepared = prepare_articles(listing)
    files.write_csv(prepared.drop("position"), f"{store.root}/prepared_articles")
    vectors.reset_vector_table(store, table)
    vectors.upsert_into(store, table, embed(prepared, dim).select("id", "values", "metadata"), dim)
    return search(store.read(table), embed_queries(queries, dim), k, dim)


# Column types of the article listing after inference.
LISTING_TYPES = {"url": "string", "title": "string", "subtitle": "string", "claps": "bigint",
                 "responses": "bigint", "reading_time": "bigint", "publication": "string", "published_on": "date"}


def read_article_listing(spark: SparkSession, path: str) -> DataFrame:
    """The landed listing with inferred types, conformed to the listing
    layout, and ``line_no`` = zero-based record position in file order."""
    raw = files.read_csv_listing(spark, path)
    if any(raw.schema[c].dataType.simpleString() != "string" for c in LISTING_TYPES if LISTING_TYPES[c] == "string"):
        schema = ", ".join(f"`{f.name}` {LISTING_TYPES.get(f.name, f.dataType.simpleString())}" for f in raw.schema)
        raw = files.read_csv_listing(spark, path, schema)
    ordered = raw.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.monotonically_increasing_id())
    placed = assign_positions(ordered, [F.col("_file"), F.col("_row")], "line_no")
    return placed.select("line_no", *[F.col(c).cast(t).alias(c) for c, t in LISTING_TYPES.items()])


# ---- a batch encoder for the model path -------------------------------------------

_TOKEN = re.compile(r"[^\W_]+")


def hashing_encoder_factory(dim: int = DIM) -> Callable[[], Callable[[list[str]], np.ndarray]]:
    """A batch encoder with the same bag-of-words hashing as the native
    embedding, for running the model path without model files."""
    def factory():
        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim))
            for i, text in enumerate(texts):
                for tok in _TOKEN.findall(text.lower()):
                    out[i, int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)
        return encode
    return factory


def encode_with_model(prepared: DataFrame, encoder_factory, dim: int = DIM, batch_size: int = 100) -> DataFrame:
    """``(id, values, metadata)`` from a supplied batch encoder, ``batch_size`` texts a call."""
    return vectors.encode_batches(prepared.select("id", "text", "metadata"), "text", encoder_factory, dim,
                                  batch_size).select("id", "values", "metadata")
