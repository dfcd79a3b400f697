"""Find license wording in texts with templates that allow for optional and replaced parts.

A template is the wording of a license with two kinds of mark-up:

* ``[words]`` may be left out as a whole,
* ``{n}`` stands for any words, ``n`` at most, such as a name or a year.

Each template becomes an automaton over words.  It starts at every place where
its first word stands, and accepts a passage only if all other wording follows
exactly; upper case, punctuation and line breaks do not matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import map_texts
from millrace.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES

# Runs of ASCII letters, digits and all other characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(rb"\[|\]|\{(\d+)\}|" + WORD.pattern)


@dataclass
class WordAutomaton:
    """States are numbered places of a template; ``words[s]`` leads into state ``s`` (None: any word)."""

    label: str
    words: list[bytes | None] = field(default_factory=lambda: [None])
    following: list[list[int]] = field(default_factory=lambda: [[]])
    accepting: frozenset[int] = frozenset()

    def add(self, ends: set[int], word: bytes | None) -> int:
        state = len(self.words)
        self.words.append(word)
        self.following.append([])
        for end in ends:
            self.following[end].append(state)
        return state

    def longest_match(self, text: list[bytes], start: int) -> int:
        """End of the longest accepted passage that begins at word ``start``, or 0."""
        states, end = {0}, 0
        for k in range(start, len(text)):
            word = text[k]
            states = {s for state in states for s in self.following[state] if self.words[s] in (None, word)}
            if not states:
                break
            if not states.isdisjoint(self.accepting):
                end = k + 1
        return end


def compile_template(label: str, template: str) -> WordAutomaton:
    """Turn marked-up wording into an automaton; it must begin with a fixed word."""
    automaton = WordAutomaton(label)
    ends, skipped = {0}, []
    for token in _MARKUP.finditer(template.encode().lower()):
        if token[0] == b"[":
            skipped.append(ends)
        elif token[0] == b"]":
            ends = ends | skipped.pop()
        elif token[1]:
            for _ in range(int(token[1])):
                ends = ends | {automaton.add(ends, None)}
        else:
            ends = {automaton.add(ends, token[0])}
    if skipped or 0 in ends or len(automaton.following[0]) != 1 or automaton.words[1] is None:
        raise ValueError(f"template of {label}: brackets must match and the first word must be fixed")
    automaton.accepting = frozenset(ends)
    return automaton


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", phrases: dict[str, str] = LICENSE_PHRASES,
                  templates: list[tuple[str, str]] = LICENSE_TEMPLATES) -> DataFrame:
    """License wording of every text.

    Returns, per row, ``doc_id``, ``n_words``, ``n_base`` (places of the
    ``phrases``), ``first_word`` and ``last_word`` (their least and greatest start,
    counted in words from 0, or null), ``base_labels`` and ``labels`` (licenses
    named by phrases, and by phrases or templates; distinct, sorted, joined by
    commas), ``passages`` (label, first word and end of each passage) and
    ``score``, the share of the words that belongs to license wording.  A missing
    text counts as empty.  Rows are judged one by one, so repeated rows and ids do
    no harm, and other columns are ignored.
    """
    starts: dict[bytes, list[tuple[bool, WordAutomaton]]] = {}
    for base, (label, template) in [*((True, p) for p in phrases.items()), *((False, t) for t in templates)]:
        automaton = compile_template(label, template)
        starts.setdefault(automaton.words[1], []).append((base, automaton))

    def scan(text: bytes) -> dict[str, object]:
        words = WORD.findall(text.lower())
        base, passages = [], []
        for start in [k for k, word in enumerate(words) if word in starts]:
            for is_phrase, automaton in starts[words[start]]:
                end = automaton.longest_match(words, start)
                if end:
                    passages.append({"label": automaton.label, "start": start, "end": end})
                    if is_phrase:
                        base.append(passages[-1])
        covered, reached = 0, 0
        for passage in passages:
            covered += max(0, passage["end"] - max(reached, passage["start"]))
            reached = max(reached, passage["end"])
        return {"n_words": len(words), "n_base": len(base),
                "first_word": base[0]["start"] if base else None, "last_word": base[-1]["start"] if base else None,
                "base_labels": ",".join(sorted({p["label"] for p in base})),
                "labels": ",".join(sorted({p["label"] for p in passages})),
                "passages": passages, "score": covered / len(words) if words else 0.0}

    def step(part: pa.RecordBatch) -> dict[str, object]:
        texts = part.column("text").cast(pa.binary())
        found = [scan(text.as_py() or b"") for text in texts]
        return {"doc_id": part.column("doc_id"), **{name: [row[name] for row in found] for name in found[0]}}

    return map_texts(documents, {"doc_id": id_column, "text": "text"},
                     f"doc_id {documents.schema[id_column].dataType.simpleString()}, n_words long, n_base long, "
                     "first_word long, last_word long, base_labels string, labels string, "
                     "passages array<struct<label string, start long, end long>>, score double", step)
