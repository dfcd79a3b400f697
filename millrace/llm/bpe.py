"""BPE encoding and decoding with a pair occurrence index.

A task collects the distinct words of its texts and lays their symbols out in
one array.  An index maps every adjacent pair that has a merge rule to all its
positions there.  The encoder takes the lowest active rank, merges that pair at
all its positions at once, and enters the pairs this creates into the lists of
their own ranks, until no active rank is left.  The cost follows the number of
distinct words and merges, not the length of the corpus.

The encoder serves vocabularies that lower-case their texts, drop white space
and mark word ends with a suffix.  Ids equal those of the tokenizer library.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict

import numpy as np
import regex
from pyspark.sql import DataFrame

from millrace.llm.batches import SMALL_SLICE_BYTES, map_texts, remembered, texts_of

# Encoded words remembered by a worker; beyond that it starts afresh.
REMEMBERED = 400_000
# White space for str.split, but not for the vocabulary's split rule.
SEPARATORS = "\x1c\x1d\x1e\x1f"
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with one ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        splits = [p["pattern"]["Regex"] for p in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
                  if p["type"] == "Split"]
        if not suffix or len(splits) != 1:
            raise ValueError("this encoder needs a word-end BPE vocabulary with one split rule")
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.symbols = {i: s for s, i in {**ids, **special}.items()}
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split
        self.split = regex.compile(splits[0].replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.inner = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.final = np.array([ids[c + suffix] for c in byte_symbols()], np.int64)
        self.width = max(self.symbols) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.made = (np.array([ids[f(m)] for m in merges], np.int64) for f in (
            lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        keys = self.left * self.width + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # A merge whose product takes part in an earlier rule must not run everywhere at once.
        first_use = np.full(self.width, len(merges), np.int64)
        np.minimum.at(first_use, self.left, np.arange(len(merges)))
        np.minimum.at(first_use, self.right, np.arange(len(merges)))
        self.early = first_use[self.made] < np.arange(len(merges))
        self.words: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``NO_RANK`` where there is no rule."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def encode_pre_tokens(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of non-empty pre-tokens, given as UTF-8."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(words), np.uint8)
        n = len(raw)
        symbol = np.append(self.inner[raw], -1)  # the last cell stands for "no neighbour"
        symbol[ends - 1] = self.final[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        following[ends - 1] = n
        previous[ends - sizes] = n
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = self.ranks(symbol[at], symbol[following[at]])
            known = np.flatnonzero((rank != NO_RANK) & (following[at] != n))
            if not len(known):
                return
            known = known[np.argsort(rank[known], kind="stable")]
            rank, at = rank[known], at[known]
            edges = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(rank)]):
                r = int(rank[start])
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(at[start:end])

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[following[at]] == right)]
            if not len(at):
                continue
            if left == right:  # in a run of equal symbols every second pair overlaps the one before
                place = np.arange(len(at))
                begins = np.append(True, following[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if self.early[rank]:  # one merge a word, then look again at all ranks
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                if not first.all():
                    heapq.heappush(active, rank)
                    index[rank].append(at[~first])
                at = at[first]
            gone = following[at]
            symbol[at], symbol[gone] = self.made[rank], -1
            following[at] = following[gone]
            previous[following[at]] = at
            before = previous[at]
            enter(np.unique(np.concatenate((at, before[before != n]))))
        kept = symbol[:n] >= 0
        counts = np.add.reduceat(kept, ends - sizes) if n else []
        return np.split(symbol[:n][kept].astype("<u4"), np.cumsum(counts)[:-1])

    def pre_tokens(self, word: str) -> list[bytes]:
        """Normalize a text without white space and split it."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return [p.encode() for p in self.split(word.lower())]

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered yet."""
        new = [w for w in words if w not in self.words]
        parts = [self.pre_tokens(w) for w in new]
        distinct = list({p for part in parts for p in part})
        made = dict(zip(distinct, (ids.tobytes() for ids in self.encode_pre_tokens(distinct)))) if distinct else {}
        self.words.update((w, b"".join([made[p] for p in part])) for w, part in zip(new, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as packed little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        split = []
        for text in texts:
            parts = self.cut(text) if any(s in text for s in self.special) else [text]
            split.append([words_of(p) if k % 2 == 0 else p for k, p in enumerate(parts)])
        self.learn({w for parts in split for part in parts[::2] for w in part})
        look = self.words.__getitem__
        return [b"".join([b"".join(map(look, p)) if k % 2 == 0 else self.special[p] for k, p in enumerate(parts)])
                for parts in split]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of packed ids, joined by spaces."""
        return " ".join(map(self.symbols.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def words_of(text: str) -> list[str]:
    if any(c in text for c in SEPARATORS):
        return regex.findall(r"\P{White_Space}+", text)
    return text.split()


def word_encoder(tokenizer_json: str) -> WordEncoder:
    return remembered(("word encoder", tokenizer_json), lambda: WordEncoder(tokenizer_json))


def encode_texts(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``token_ids``, packed little-endian 32-bit ids.

    ``tokenizer_json`` is the content of the vocabulary's ``tokenizer.json``.
    Special strings inside a text become their special ids, as in the
    tokenizer library.  A null or empty text has no ids.  Repeated rows each
    give a row; a null id stays null; other columns are ignored.
    """
    def step(batch):
        return {"doc_id": batch.column("doc_id"), "token_ids": word_encoder(tokenizer_json).encode(texts_of(batch))}

    id_type = documents.schema[id_column].dataType.simpleString()
    return map_texts(documents, {"doc_id": id_column, "text": text_column},
                     f"doc_id {id_type}, token_ids binary", step, slice_bytes=SMALL_SLICE_BYTES)


def decode_texts(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                 ids_column: str = "token_ids") -> DataFrame:
    """Per row of packed ids: ``doc_id``, ``token_ids`` and the decoded ``text``.

    The vocabulary has no decoder of its own, so the text is its symbols
    joined by spaces, special ones included.  Null ids decode to an empty text.
    """
    def step(batch):
        ids = batch.column("text")
        coder = word_encoder(tokenizer_json)
        return {"doc_id": batch.column("doc_id"), "token_ids": ids,
                "text": [coder.decode(i or b"") for i in ids.to_pylist()]}

    id_type = encoded.schema[id_column].dataType.simpleString()
    return map_texts(encoded, {"doc_id": id_column, "text": ids_column},
                     f"doc_id {id_type}, token_ids binary, text string", step)
