"""Token counts of whole texts, without building their token ids.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each one
by itself, so a pre-token always gives the same number of tokens.  The counter
therefore encodes each distinct pre-token once, joins these counts to every
document's pre-token frequencies, and sums.  Both sides of that join live in
the task that reads the documents, so no text is shuffled.
"""

from __future__ import annotations

import json
import operator
from collections import Counter

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millrace.llm.batches import map_texts, remembered, texts_of

# The split rule of byte-level BPE vocabularies with ``use_regex``.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Distinct pre-tokens remembered by a worker; beyond that it starts afresh.
REMEMBERED = 500_000


class PieceCounter:
    """Counts tokens of texts with one vocabulary file, and remembers those of each pre-token."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("token counts need a byte-level BPE vocabulary without a normalizer")
        self.special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.cut = regex.compile("|".join(map(regex.escape, self.special))).split if self.special else None
        self.split = regex.compile(PRE_TOKEN).findall
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies of a text, and how many special strings it holds."""
        parts = self.cut(text) if any(s in text for s in self.special) else [text]
        found: Counter = Counter()
        for part in parts:
            found.update(self.split(part))
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        documents = [self.frequencies(t) for t in texts]
        pieces = self.pieces
        if len(pieces) > REMEMBERED:
            pieces.clear()
        new = list({p for found, _ in documents for p in found if p not in pieces})
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            pieces.update(zip(part, (len(e) for e in encoded)))
        return [special + sum(map(operator.mul, map(pieces.__getitem__, found), found.values()))
                for found, special in documents]


def piece_counter(tokenizer_json: str) -> PieceCounter:
    return remembered(("piece counter", tokenizer_json), lambda: PieceCounter(tokenizer_json))


def count_tokens(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``.
    Special strings inside a text count as one token each, as the tokenizer
    library treats them by default.  A null or empty text has no bytes and no
    tokens.  Repeated rows each give a row; a null id stays null; other columns
    are ignored.
    """
    def step(batch):
        texts = texts_of(batch)
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": piece_counter(tokenizer_json).count(texts)}

    id_type = documents.schema[id_column].dataType.simpleString()
    return map_texts(documents, {"doc_id": id_column, "text": text_column},
                     f"doc_id {id_type}, n_bytes bigint, n_tokens bigint", step)
