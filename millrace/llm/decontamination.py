"""Finding benchmark items that leaked into documents, with a few edits allowed.

A text that holds an item with at most ``k`` edits holds at least one of the
item's ``k + 1`` pieces unchanged (the pigeonhole principle).  One automaton
finds all pieces of all items in a single pass over a document; each hit is
then verified with Myers' bit-parallel edit distance around it.  Case and
white space never count as edits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, remembered, texts_of

# One edit is allowed per this many characters of an item.
CHARS_PER_EDIT = 16
# Items are searched in blocks of about this many characters, which bounds the
# automaton that every task holds; a larger benchmark takes more passes.
BLOCK_CHARS = 1_000_000


def normalize(text: str) -> str:
    """Lower-case a text and put one space around its words."""
    return f" {' '.join(text.lower().split())} "


def edit_distance_within(pattern: str, text: str, limit: int) -> int | None:
    """Least edit distance of ``pattern`` to any part of ``text``, or None beyond ``limit``."""
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for k, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << k
    plus, minus, score = full, 0, len(pattern)
    best = score
    for char in text:
        match = places.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        best = min(best, score)
    return best if best <= limit else None


class LeakFinder:
    """Searches texts for a block of items, given as (item, text) pairs."""

    def __init__(self, items: list[tuple[int, str]]):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for item, text in items:
            pattern = normalize(text)
            edits = len(pattern) // CHARS_PER_EDIT
            self.items.append((item, pattern, edits))
            cuts = [len(pattern) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(pattern[start:end], []).append((len(self.items) - 1, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Items found in a text, each once, with their edit distance where first found."""
        text = normalize(text)
        found: set[int] = set()
        tried: dict[int, int] = {}
        for end, (size, owners) in self.automaton.iter(text):
            for k, offset in owners:
                item, pattern, edits = self.items[k]
                start = end + 1 - size - offset
                if item in found or tried.get(k) == start:
                    continue
                tried[k] = start
                if text.startswith(pattern, max(start, 0)):
                    distance = 0
                else:
                    around = text[max(start - edits, 0):start + len(pattern) + edits]
                    distance = edit_distance_within(pattern, around, edits)
                if distance is not None:
                    found.add(item)
                    yield item, distance


def item_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    """Distinct items that hold a word, in blocks of bounded size."""
    text = F.col(f"`{text_column}`")
    rows = (benchmark.select(F.col(f"`{item_column}`").alias("item"), text.alias("text"))
            .where(F.col("item").isNotNull() & (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")).distinct())
    block, size = [], 0
    for row in rows.toLocalIterator():
        if normalize(row["text"]).isspace():
            continue
        block.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``distance``.

    An item counts as found when some part of the document differs from it by
    at most one edit per ``CHARS_PER_EDIT`` characters; shorter items must
    appear unchanged, as whole words.  Documents without a find have no row.
    Null and empty texts hold nothing, and items without a text are skipped.
    A repeated document row repeats its finds; other columns are ignored.
    """
    types = [t.schema[c].dataType.simpleString() for t, c in ((documents, id_column), (benchmark, item_column))]
    schema = f"doc_id {types[0]}, item_id {types[1]}, distance int"
    spark = documents.sparkSession
    blocks = []
    for block in item_blocks(benchmark, item_column, item_text_column):
        key, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(block)

        def step(batch, key=key, shared=shared):
            finder = remembered(key, lambda: LeakFinder(shared.value))
            found = [(doc, *leak) for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                     for leak in finder.find(text)]
            return dict(zip(("doc_id", "item_id", "distance"), map(list, zip(*found)))) if found else None

        blocks.append(map_texts(documents, {"doc_id": id_column, "text": text_column}, schema, step))
    return reduce(DataFrame.unionAll, blocks) if blocks else spark.createDataFrame([], schema)
