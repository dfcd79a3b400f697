"""A stored word index over texts, and search by BM25.

The index has one row per word and text (``postings``), sorted by word, so a search
reads the rows of its own words only; titles are read for the results alone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.table_store import TableStore

# How soon further occurrences of a word stop counting, and how much a long text is marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters or digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"))


def build_word_index(store: TableStore, name: str, texts: DataFrame) -> None:
    """Index ``(position, title)`` rows, replacing an earlier index."""
    words = texts.select("position", words_of(F.col("title")).alias("words"))
    size = F.size("words").cast("long")
    count, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    postings = (words.select("position", size.alias("size"), F.explode("words").alias("word"))
                .groupBy("word", "position", "size").agg(F.count(F.lit(1)).alias("times")))
    store.replace(f"{name}_titles", texts.select("position", "title").repartitionByRange("position")
                  .sortWithinPartitions("position"))
    # Written last; its note has what scores need to know of all texts.
    store.replace(name, postings.repartitionByRange("word", "position").sortWithinPartitions("word", "position"),
                  note=json.dumps({"texts": count, "mean_size": total / count if count else 0.0}))


def search_words(store: TableStore, name: str, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score, title)``: the ``k`` texts that match each query's words best.

    Rare words weigh more.  Equal scores go to the smaller position.  Texts
    without a word of the query never appear.
    """
    known = json.loads(store.note(name))
    asked = queries.select("query_id", F.explode(F.array_distinct(words_of(F.col("query_text")))).alias("word"))
    found = store.read(name).join(asked.select("word").distinct(), "word", "left_semi")
    texts_with = found.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    rarity = F.log(1 + (known["texts"] - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.lit(known["mean_size"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scores = (found.join(texts_with, "word").select("word", "position", weight.alias("weight")).join(asked, "word")
              .groupBy("query_id", "position").agg(F.round(F.sum("weight"), 6).alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "position")
    hits = scores.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return hits.join(store.read(f"{name}_titles"), "position").select(
        "query_id", "rank", F.col("position").cast("string").alias("id"), "score", "title")
