"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, up to three bytes deep, is counted
over labelled texts and then frozen.  A text's code length in a language is
the number of bits an arithmetic coder with that tree would need: the byte is
coded in its longest known context, and an escape probability is paid for
every step to a shorter one.  The language with the shortest code wins.

Since the statistics are frozen, the cost of a byte depends only on its
context.  The model therefore lists the bits in all languages of every byte
that was seen after a context, and scoring looks one row up per byte.  Only
bytes that are new in their context are put together from a shorter one.
Every language has its own share of the texts to learn from and keeps all their
contexts, so a rare language loses nothing beside frequent ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import SMALL_SLICE_BYTES, map_texts, remembered
from millrace.llm.tables import written

UNDETERMINED = "und"
# Labelled texts that a language is learned from, at most.
TEXTS_PER_LANGUAGE = 20_000
# The alphabet of the trees: the first code stands for a text's start and for
# bytes that are not letters; bytes of ASCII letters fold to lower case.
ALPHABET = 128


def byte_codes() -> np.ndarray:
    """Code of each byte: 1-26 letters, 27 apostrophe, 28-91 and 92-127 bytes of UTF-8 sequences."""
    codes = np.zeros(256, np.int32)
    for k in range(26):
        codes[65 + k] = codes[97 + k] = 1 + k
    codes[ord("'")] = 27
    codes[128:192] = 28 + np.arange(64)
    codes[192:256] = 92 + np.minimum(np.arange(64), 35)
    return codes


CODES = byte_codes()


def context_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte of a column of texts: the code of its three bytes of context, and its own; and text offsets.

    Runs of bytes that are not letters count once, so digits, punctuation and
    layout have little weight.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    code = CODES[data]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 0) | (code[:-1] != 0)
    starts = offsets[:-1][offsets[:-1] < len(code)]
    keep[starts] = True
    offsets = np.append(0, np.cumsum(keep, dtype=np.int64))[offsets]
    code = code[keep]
    context = np.zeros(len(code), np.int32)
    if len(code):
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        for back in (1, 2, 3):
            before = np.append(np.zeros(back, np.int32), code[:-back])[:len(code)]
            for k in range(back):  # nothing is known before a text's start
                before[np.minimum(first + k, len(code) - 1)[first + k < len(code)]] = 0
            context += before << (7 * (back - 1))
    return context, code, offsets


def count_contexts(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """How often each byte follows each three-byte context, per language.

    Rows without a text or a language teach nothing.
    """
    def step(batch):
        langs = batch.column("lang").dictionary_encode()
        context, code, offsets = context_codes(batch.column("text"))
        owner = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
        found = {"lang": [], "gram": [], "n": []}
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            of = owner == k
            grams, n = np.unique((context[of] << 7) + code[of], return_counts=True)
            found["lang"] += [lang] * len(grams)
            found["gram"].append(grams)
            found["n"].append(n)
        return {"lang": pa.array(found["lang"], pa.string()), "gram": np.concatenate(found["gram"]).astype(np.int32),
                "n": np.concatenate(found["n"]).astype(np.int64)}

    known = labelled.where(F.col(f"`{text_column}`").isNotNull() & F.col(f"`{lang_column}`").isNotNull())
    counts = map_texts(known, {"text": text_column, "lang": lang_column}, "lang string, gram int, n bigint", step)
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class CostTables:
    """Bits of the next byte in every language, with all escapes resolved."""

    states: np.ndarray          # number of each three-byte context; 0 if it was never seen
    places: np.ndarray          # [state, byte]: row in ``seen``; 0 if the byte never followed
    seen: np.ndarray            # [row, language]
    escapes: np.ndarray         # [state, language]: bits of the step to the two-byte context
    shorter_states: np.ndarray  # state of each two-byte context
    shorter: np.ndarray         # [shorter state and byte, language]


@dataclass(frozen=True)
class LanguageModel:
    """How often each byte followed each three-byte context in every language."""

    languages: tuple[str, ...]
    grams: np.ndarray   # context and next byte, ALPHABET ** 4 values, in order
    counts: np.ndarray  # per gram and language

    def tables(self) -> CostTables:
        width, languages = ALPHABET, len(self.languages)
        bits = np.full((1, width, languages), np.log2(width), np.float32)
        states = np.zeros(1, np.int32)
        for depth in range(3):
            keys = self.grams % width ** (depth + 1)
            contexts, at = np.unique(keys // width, return_inverse=True)
            seen = np.zeros((len(contexts), width, languages), np.float32)
            np.add.at(seen, (at, keys % width), self.counts)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            parent = bits[states[contexts % width ** max(depth - 1, 0)]]
            cost = _costs(seen, total, kinds, _escapes(total, kinds) + parent)
            shorter = states
            states = np.tile(shorter, width ** depth // len(shorter))
            states[contexts] = len(bits) + np.arange(len(contexts))
            bits = np.concatenate((bits, cost.astype(np.float32)))
        bits = bits.reshape(-1, languages)

        # Few bytes follow a three-byte context, so only those have a row.
        contexts, begins, at = np.unique(self.grams // width, return_index=True, return_inverse=True)
        code = self.grams % width
        total = np.add.reduceat(self.counts, begins, axis=0)
        kinds = np.add.reduceat((self.counts > 0).astype(np.float32), begins, axis=0)
        escapes = _escapes(total, kinds)
        parent = bits[states[contexts[at] % width ** 2] * np.int64(width) + code]
        cost = _costs(self.counts, total[at], kinds[at], escapes[at] + parent)
        numbers = np.zeros(width ** 3, np.int32)
        numbers[contexts] = 1 + np.arange(len(contexts))
        places = np.zeros((len(contexts) + 1, width), np.int32)
        places[at + 1, code] = 1 + np.arange(len(code))
        none = np.zeros((1, languages), np.float32)
        return CostTables(numbers, places, np.concatenate((none, cost.astype(np.float32))),
                          np.concatenate((none, escapes.astype(np.float32))), states, bits)


def _escapes(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Bits of an escape from contexts seen ``total`` times with ``kinds`` next bytes; none from unseen ones."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)


def _costs(seen: np.ndarray, total: np.ndarray, kinds: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(seen > 0, -np.log2(seen / (total + kinds)), escaped)


def sample_texts(labelled: DataFrame, texts_per_language: int, text_column: str, lang_column: str) -> DataFrame:
    """About ``texts_per_language`` distinct texts of every language; all of them where there are fewer.

    The texts are chosen by their hash, so every run and every retried task choose the same.
    """
    text, lang = F.col(f"`{text_column}`"), F.col(f"`{lang_column}`")
    known = labelled.where(text.isNotNull() & lang.isNotNull()).select(text.alias("text"), lang.alias("lang"))
    # Once written, the table of languages has a known size, so Spark sends it to the texts only if it is small.
    sizes = written(known.groupBy(F.col("lang").alias("of")).agg((texts_per_language / F.count("*")).alias("share")),
                    "language-sizes")
    place = F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5
    return known.join(sizes, F.col("lang") == F.col("of")).where(place <= F.col("share")).select("text", "lang")


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the frozen trees from whole labelled texts, about ``texts_per_language`` of each language.

    Their contexts reach the driver and every executor.  The bound keeps that
    model as small for a large corpus as for a medium one.
    """
    rows = count_contexts(sample_texts(labelled, texts_per_language, text_column, lang_column)).toArrow()
    found = rows.column("lang").combine_chunks().dictionary_encode()
    names = found.dictionary.to_pylist()
    languages = tuple(sorted(names))
    grams, at = np.unique(rows.column("gram").to_numpy().astype(np.int64), return_inverse=True)
    table = np.zeros((len(grams), max(len(languages), 1)), np.float32)
    column = np.array([languages.index(name) for name in names], np.int64)
    table[at, column[found.indices.to_numpy()]] = rows.column("n").to_numpy()
    return LanguageModel(languages, grams, table)


def code_lengths(column: pa.Array, tables: CostTables) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text in each language, and its number of coded bytes."""
    context, code, offsets = context_codes(column)
    lengths = np.diff(offsets)
    total = np.zeros((len(column), tables.seen.shape[1]))
    filled = np.flatnonzero(lengths)
    if len(filled):
        state = tables.states.take(context)
        place = tables.places.ravel().take(state * np.int64(ALPHABET) + code)
        cost = tables.seen.take(place, axis=0)
        new = np.flatnonzero(place == 0)
        shorter = tables.shorter_states.take(context[new] % ALPHABET ** 2) * np.int64(ALPHABET) + code[new]
        cost[new] = tables.escapes.take(state[new], axis=0) + tables.shorter.take(shorter, axis=0)
        total[filled] = np.add.reduceat(cost, offsets[filled], axis=0, dtype=np.float64)
    return total, lengths


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
            text_column: str = "text", carry: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the winner's share of probability, between 0 and 1.  A null
    text, one without a letter, and every text when nothing was learned, get
    ``und`` and score 0.  Ties go to the first language in order of name.
    Repeated rows each give a row; other columns are ignored, or with ``carry``
    returned as ``carried0`` and so on, in their order.
    """
    languages = model.languages
    key, shared = uuid.uuid4().hex, documents.sparkSession.sparkContext.broadcast(model)

    def step(batch):
        known = batch.column("known").to_numpy(zero_copy_only=False)
        if not languages:
            known = np.zeros(len(known), bool)
            best, score = known.astype(int), known.astype(float)
        else:
            bits, _ = code_lengths(batch.column("text"), remembered(key, lambda: shared.value.tables()))
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return {"doc_id": batch.column("doc_id"),
                "lang_pred": [languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                "score": np.where(known, score, 0.0)}

    id_type = documents.schema[id_column].dataType.simpleString()
    text = F.col(f"`{text_column}`")
    return map_texts(documents, {"doc_id": id_column, "text": text_column, "known": has_letter(text)},
                     f"doc_id {id_type}, lang_pred string, score double", step, carry, SMALL_SLICE_BYTES)
