"""License wording: templates against made-up notices, phrases against a plain search."""

import random
import re

import pytest

from millrace.llm import license_scan
from millrace.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def places(text):
    words = WORD.findall(folded(text or ""))
    return len(words), sorted((k, label) for label, phrase in LICENSE_PHRASES.items() for k in range(len(words))
                              if words[k:k + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_plain_search(spark, table, odd_texts):
    choose = random.Random(5)
    pieces = ["MIT", "mit", "License", "license", "Apache", "general", "Public", "İ", "K", "mıt", "x", "9"]
    texts = odd_texts + ["".join(choose.choice(pieces) + choose.choice([" ", "-", "\n", "", "\x00", "_"])
                                 for _ in range(60)) for _ in range(200)]
    for row in license_scan.scan_licenses(table(texts)).collect():
        n_words, found = places(texts[row.doc_id])
        assert (row.n_words, row.n_base) == (n_words, len(found))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.labels.split(",")) >= set(row.base_labels.split(",")) - {""} and 0 <= row.score <= 1


@pytest.mark.parametrize("label,template", LICENSE_TEMPLATES)
def test_templates_accept_their_wording_only(label, template):
    automaton = license_scan.compile_template(label, template)
    fixed = re.sub(r"[\[\]]", " ", re.sub(r"\{\d+\}", " Someone 2020 ", template)).encode().lower()
    words = license_scan.WORD.findall(fixed)
    assert automaton.longest_match([b"so", *words, b"end"], 1) >= len(words)
    assert automaton.longest_match([words[0], b"other", *words[1:]], 0) == 0


def test_optional_and_replaced_regions():
    automaton = license_scan.compile_template("x", "a [b c] d {2} e")
    for text, end in [("a d e", 3), ("a b c d e", 5), ("a b d e", 0), ("a d x e", 4), ("a d x y e", 5),
                      ("a d x y z e", 0), ("a d e e", 4), ("a", 0)]:
        assert automaton.longest_match(text.encode().split(), 0) == end, text
    for broken in ("[a] b", "{2} a", "a [b", ""):
        with pytest.raises(ValueError):
            license_scan.compile_template("x", broken)


def test_repeated_rows_and_an_empty_table(spark, table):
    rows = table(["Released under the MIT License."] * 3)
    assert {tuple(row)[1:7] for row in license_scan.scan_licenses(rows).collect()} == {(5, 1, 3, 3, "mit", "mit")}
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0
