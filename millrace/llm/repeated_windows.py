"""Removing word windows that repeat, with prefix-partitioned suffix trees.

A suffix tree over all texts would have a node for every repeated word
sequence, but it would not fit one machine.  Its suffixes are therefore split
by prefixes of variable length: a first pass counts two-word prefixes; rare
ones share a group, frequent ones are split by the words that follow until
every group fits a task's memory.  All suffixes with a common beginning still
meet in one group, so each group builds its own subtree.

Only nodes at least one window deep matter.  A suffix is cut off at that depth
and stands as the fingerprint of its first words; sorting them puts the leaves
below each deep internal node side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, texts_of
from millrace.llm.repeats import GROUP_ENTRIES, Sequences, repeated_places, row_key
from millrace.llm.tables import histogram
from millrace.llm.words import split_words, window_hashes

WINDOW_WORDS = 35
PREFIX_BINS = 1 << 16
# Words after the first two that split a frequent prefix.
LONGER_PREFIX = 8


def prefix_bins(hashes: np.ndarray) -> np.ndarray:
    """Bin of the two-word prefix at every word but the last."""
    return (window_hashes(hashes, 2) >> np.uint64(48)).astype(np.int64)


def plan_groups(counts: np.ndarray, limit: int = GROUP_ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each prefix bin, none above ``limit`` on average."""
    parts = np.maximum(-(-counts.astype(np.int64) // limit), 1)
    first, group, room = np.zeros(len(counts), np.int64), -1, 0
    for k in np.argsort(parts, kind="stable"):
        if parts[k] > 1:
            first[k], group, room = group + 1, group + parts[k], 0
        else:
            if counts[k] > room:
                group, room = group + 1, limit
            first[k] = max(group, 0)
            room -= int(counts[k])
    return first, parts


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text.

    A word goes when a window of ``window`` words covers it whose words also
    start anywhere else, in the same document or another, all copies included.
    Kept words are joined by one space.  A null text or one without words gives
    an empty text.  Rows that are repeated whole count as copies of each other
    and each give a row; other columns are ignored.
    """
    def bins(texts):
        hashes = split_words(texts).hashes
        return prefix_bins(hashes) if len(hashes) > 1 else np.zeros(0, np.int64)

    text = F.col(f"`{text_column}`")
    first, parts = plan_groups(histogram(documents.select(text.alias("text")), PREFIX_BINS, bins))
    plan = documents.sparkSession.sparkContext.broadcast((first, parts))

    def suffixes(batch: pa.RecordBatch) -> Sequences:
        words = split_words(batch.column("text"))
        starts, hashes = words.windows(window)
        if not len(starts):
            return Sequences(words.first, starts, hashes, starts)
        first, parts = plan.value
        prefix = prefix_bins(words.hashes)[starts]
        longer = window_hashes(words.hashes, min(2 + LONGER_PREFIX, window))[starts] >> np.uint64(20)
        return Sequences(words.first, starts, hashes, first[prefix] + (longer.astype(np.int64) % parts[prefix]))

    keyed = documents.select(F.col(f"`{id_column}`").alias("doc_id"), text.alias("text"),
                             row_key(id_column, text_column).alias("row_key"))
    places = repeated_places(keyed.select("row_key", "text"), suffixes)

    def step(batch):
        made = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept": []}
        for text, found in zip(texts_of(batch), batch.column("places").to_pylist()):
            words = text.encode().split()
            kept = words
            if found:
                covered = np.zeros(len(words) + 1, np.int64)
                at = np.frombuffer(found, "<u4").astype(np.int64)
                covered[at] += 1
                covered[at + window] -= 1
                kept = [words[k] for k in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
            made["n_words"].append(len(words))
            made["n_removed"].append(len(words) - len(kept))
            made["kept"].append(b" ".join(kept).decode())
        return made

    id_type = documents.schema[id_column].dataType.simpleString()
    return map_texts(keyed.join(places, "row_key", "left"), {"doc_id": "doc_id", "text": "text", "places": "places"},
                     f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string", step)
