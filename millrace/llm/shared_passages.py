"""Long passages that documents share, found with a sparse suffix array.

Of all suffixes only those at minimiser positions are kept: where the hash of
the next ``ANCHOR_WORDS`` words is the least of all in some passage-long window.
Equal passages select equal positions, so every repeated passage holds at least
one kept suffix that repeats too.  The kept suffixes are sorted and compared
with their neighbours by their first words.  Where one repeats, it is extended
to the left and right: all passage-long windows around it are compared in the
same way, and those that repeat are merged into spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts
from millrace.llm.repeats import GROUP_ENTRIES, Sequences, repeated_places, row_key
from millrace.llm.words import Words, split_words, window_hashes

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10


def minimisers(words: Words, passage: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passage-long windows, and the anchor position that each one selects.

    The leftmost of equal least hashes counts.
    """
    starts, _ = words.windows(passage)
    if not len(starts):
        return starts, starts
    hashes = window_hashes(words.hashes, anchor)
    best, width, reach = np.arange(len(hashes)), 1, passage - anchor + 1
    while width < reach:  # least of a stretch from the least of two shorter, overlapping ones
        step = min(width, reach - width)
        left, right = best[:-step], best[step:]
        best, width = np.where(hashes[right] < hashes[left], right, left), width + step
    return starts, best[starts]


def shared_passages(documents: DataFrame, passage: int = PASSAGE_WORDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per repeated passage: ``doc_id``, ``first_word``, ``last_word``, ``n_words``.

    A passage is a longest span in which every run of ``passage`` words also
    occurs elsewhere, in the same document or another.  Word positions start
    at 0 and ``last_word`` is included.  Documents without such a span have no
    row, nor have null and short texts.  Rows that are repeated whole are
    copies of each other and each report their spans; other columns are
    ignored.
    """
    keyed = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"),
                             row_key(id_column, text_column).alias("row_key"))
    size = documents.select(F.sum(F.length(f"`{text_column}`"))).first()[0] or 0
    groups = max(1, size // (4 * GROUP_ENTRIES))

    def anchors(batch: pa.RecordBatch) -> Sequences:
        words = split_words(batch.column("text"))
        _, chosen = minimisers(words, passage, ANCHOR_WORDS)
        chosen = np.unique(chosen)
        hashes = window_hashes(words.hashes, ANCHOR_WORDS)[chosen] if len(chosen) else words.hashes[:0]
        return Sequences(words.first, chosen, hashes, (hashes >> np.uint64(20)).astype(np.int64) % groups)

    def windows(batch: pa.RecordBatch) -> Sequences:
        words = split_words(batch.column("text"))
        starts, chosen = minimisers(words, passage, ANCHOR_WORDS)
        known = np.concatenate([np.frombuffer(p, "<u4") + first for p, first in zip(
            batch.column("places").to_pylist(), words.first.tolist())])
        starts = starts[np.isin(chosen, known)]
        hashes = window_hashes(words.hashes, passage)[starts] if len(starts) else words.hashes[:0]
        return Sequences(words.first, starts, hashes, (hashes >> np.uint64(20)).astype(np.int64) % groups)

    anchored = keyed.drop("doc_id").join(repeated_places(keyed.drop("doc_id"), anchors), "row_key")
    places = repeated_places(anchored, windows)

    def spans(batch):
        made = {"doc_id": [], "first_word": [], "last_word": []}
        for doc, found in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            at = np.frombuffer(found, "<u4").astype(np.int64)
            cuts = np.flatnonzero(np.diff(at) > 1)
            made["first_word"] += [int(at[0]), *at[cuts + 1].tolist()]
            made["last_word"] += [int(x) + passage - 1 for x in (*at[cuts], at[-1])]
            made["doc_id"] += [doc] * (len(cuts) + 1)
        return made

    id_type = documents.schema[id_column].dataType.simpleString()
    return (map_texts(keyed.drop("text").join(places, "row_key"), {"doc_id": "doc_id", "text": "places"},
                      f"doc_id {id_type}, first_word bigint, last_word bigint", spans)
            .withColumn("n_words", F.col("last_word") - F.col("first_word") + 1))
