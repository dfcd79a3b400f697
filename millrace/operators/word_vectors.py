"""Word vectors learned from texts, so that texts can match without sharing a word.

Every text gets a random signature of ones and minus ones, drawn from its key, and a
word's vector is the sum of the signatures of its texts.  This is the table of words
and texts multiplied by a random matrix: words that occur together get similar
vectors, as in the far larger table itself.  Sums of whole numbers do not depend on
their order, so the vectors are the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.vectors import list_column, row_slices, summed_vectors
from millrace.operators.word_index import words_of

# Words whose sums a task holds before it passes them on (75 MB at 384 values).
WORDS_AT_ONCE = 50_000
# The most frequent words, whose vectors every task holds to encode texts (50 MB at 384 values).
WORDS_HELD = 32_768
# Words of texts that a task looks up at a time.
LOOKED_UP_AT_ONCE = 4_096


def learn_word_vectors(texts: DataFrame, key: str, text: Column, dim: int = 384) -> DataFrame:
    """``(word, articles, values)`` of every word: the texts that hold it, and its vector.

    ``key`` tells texts apart; rows with equal keys and words count as often as they
    occur.  Vectors of rare words are longer, so they weigh more in sums.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        totals, counts = np.zeros((0, dim), np.int32), np.zeros(0, np.int64)

        def passed_on() -> Iterator[pa.RecordBatch]:
            names = list(places)
            for start in range(0, len(names), 4096):
                part = slice(start, min(start + 4096, len(names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[part]), pa.array(counts[part]), list_column(totals[part])], ["word", "rows", "values"])
            places.clear()

        for batch in batches:
            for seed, words in zip(batch.column("seed").to_pylist(), batch.column("words").to_pylist()):
                signature = np.random.Generator(np.random.PCG64(seed % 2**64)).integers(0, 2, dim) * 2 - 1
                rows = [places.setdefault(word, len(places)) for word in words]
                if len(places) > len(counts):
                    grown = max(len(places), 2 * len(counts))
                    totals = np.concatenate((totals, np.zeros((grown - len(counts), dim), np.int32)))
                    counts = np.concatenate((counts, np.zeros(grown - len(counts), np.int64)))
                totals[rows] += signature
                counts[rows] += 1
                if len(places) >= WORDS_AT_ONCE:
                    yield from passed_on()
                    totals, counts = np.zeros((0, dim), np.int32), np.zeros(0, np.int64)
        yield from passed_on()

    held = texts.select(F.xxhash64(key).alias("seed"), F.array_distinct(words_of(F.coalesce(text, F.lit("")))).alias("words"))
    sums = summed_vectors(held.mapInArrow(sign, "word string, rows bigint, values array<int>"), "word", dim)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            values = batch.column("values").flatten().to_numpy().reshape(-1, dim)
            length = np.maximum(np.sqrt((values ** 2).sum(axis=1)), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("articles"),
                 list_column(values * (batch.column("weight").to_numpy() / length)[:, None])], ["word", "articles", "values"])

    weight = F.log(F.lit(texts.count()) / F.col("rows")) + 0.1
    return (sums.select("word", F.col("rows").alias("articles"), weight.alias("weight"), "values")
            .mapInArrow(scale, "word string, articles bigint, values array<double>"))


def encode_texts(texts: DataFrame, key: str, text: Column, vectors: DataFrame, dim: int = 384) -> DataFrame:
    """``(key, values)``: the sum of the word vectors of each text, in unit length.

    ``key`` must be unique.  Texts without a known word have no row.  Most words of a
    text are frequent ones, which its task adds up by itself; only the vectors of rare
    words are sent to the texts.
    """
    vectors = vectors.select("word", "articles", F.col("values").cast("array<float>").alias("values"))
    frequent = vectors.select("word", "articles").orderBy(F.desc("articles"), "word").limit(WORDS_HELD).select("word")
    held = vectors.join(F.broadcast(frequent), "word").select("word", "values").toArrow().combine_chunks()
    known = held.column("word").combine_chunks(), held.column("values").combine_chunks().flatten().to_numpy().reshape(-1, dim)
    shared = texts.sparkSession.sparkContext.broadcast(known)

    listed = texts.select(key, words_of(F.coalesce(text, F.lit(""))).alias("words"))
    rare = (listed.select(key, F.explode("words").alias("word")).join(F.broadcast(frequent), "word", "left_anti")
            .join(vectors, "word").select(key, F.lit(1).cast("long").alias("rows"), "values"))
    rare = summed_vectors(rare, key, dim).select(F.col(key).alias("of"), "values")
    key_type = texts.schema[key].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, matrix = shared.value
        for batch in row_slices(batches):
            listed, rest = batch.column("words"), batch.column("values")
            place = pc.fill_null(pc.index_in(listed.flatten(), value_set=words), -1).to_numpy()
            owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())[place >= 0]
            place, totals = place[place >= 0], np.zeros((len(listed), dim))
            totals[rest.is_valid().to_numpy(zero_copy_only=False)] = rest.flatten().to_numpy().reshape(-1, dim)
            for start in range(0, len(place), LOOKED_UP_AT_ONCE):
                of, first = np.unique(owner[start:start + LOOKED_UP_AT_ONCE], return_index=True)
                totals[of] += np.add.reduceat(matrix[place[start:start + LOOKED_UP_AT_ONCE]], first, dtype=np.float64)
            found = np.union1d(owner, np.flatnonzero(rest.is_valid()))
            length = np.sqrt((totals[found] ** 2).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(found)), list_column(totals[found] / np.maximum(length, 1e-9))], [key, "values"])

    # One row a key, also where texts share one.
    listed = listed.groupBy(key).agg(F.flatten(F.collect_list("words")).alias("words"))
    return (listed.join(rare, F.col(key).eqNullSafe(F.col("of")), "left").select(key, "words", "values")
            .mapInArrow(add_up, f"{key} {key_type}, values array<double>"))
