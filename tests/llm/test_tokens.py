"""Token ids and counts equal those of the tokenizer library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import bpe, token_counts
from millrace.llm.jobs import tokenizer_json


def scrambled(count):
    pick = random.Random(7)
    letters = [chr(c) for c in (*range(32, 400), *range(0x370, 0x400), *range(0x3040, 0x3060))] + list("aeth 's") * 40
    return ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(count)]


def test_encoding_round_trip(table, odd_texts):
    content = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    texts = odd_texts + scrambled(500)
    encoded = bpe.encode_texts(table(texts), content)
    rows = {r["doc_id"]: r for r in bpe.decode_texts(encoded, content).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[k]["token_ids"], "<u4").tolist() == ids
        assert rows[k]["text"] == library.decode(ids, skip_special_tokens=False)


def test_counts(table, odd_texts):
    content = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    texts = odd_texts + scrambled(500)
    for row in token_counts.count_tokens(table(texts), content).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())


def test_each_pre_token_is_encoded_once():
    counter = token_counts.PieceCounter(tokenizer_json("byte_bpe_50k.json"))
    counter.count(["one,two,one;two", "one two"])
    assert set(counter.pieces) == {"one", ",", "two", ";", " two"}


def test_empty_table(table):
    empty = table([])
    assert bpe.encode_texts(empty, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.PieceCounter(tokenizer_json("word_bpe_49k.json"))
    with pytest.raises(ValueError):
        bpe.WordEncoder(tokenizer_json("byte_bpe_50k.json"))
