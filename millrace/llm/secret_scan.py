r"""Finding secrets in texts with a trigram index over the texts.

Running every rule over every text is slow.  Most rules need certain letters,
so each rule's pattern is turned into a Boolean query over trigrams:
``api_?key`` needs ``api`` and ``key``.  An inverted index maps each of these
trigrams to the keys of the texts that hold it.  Intersecting and uniting its
posting lists gives the candidates of a rule, and the rule then runs on those
texts alone.  Rules without any necessary trigram, such as long hexadecimal
runs, run on all texts.

The index is cut into blocks, one for the texts that a task reads, so no
posting list outgrows a task.  Which texts share a block does not change the
candidates.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long the given group must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

# A trigram query: a trigram, True for "no condition", or ("and" | "or", queries).
Query = str | bool | tuple


def _combined(word: str, parts: list[Query]) -> Query:
    if word == "or" and True in parts:
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (word, tuple(parts))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of a pattern must hold."""
    def query(items) -> Query:
        found: list[Query] = []
        run = ""

        def close() -> None:
            nonlocal run
            found.extend(run[k:k + 3] for k in range(len(run) - 2))
            run = ""

        for kind, value in items:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            close()
            if kind is kinds.SUBPATTERN:
                found.append(query(value[3]))
            elif kind is kinds.BRANCH:
                found.append(_combined("or", [query(option) for option in value[1]]))
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
                found.append(query(value[2]))
        close()
        return _combined("and", found)

    return query(_spelled(patterns.parse(pattern)))


def _spelled(parsed) -> list:
    """Undo the parser's factoring: put a common start back before each alternative."""
    items = []
    for kind, value in parsed:
        if kind is kinds.SUBPATTERN:
            value = (*value[:3], _spelled(value[3]))
        elif kind is kinds.BRANCH:
            start = []
            while items and items[-1][0] is kinds.LITERAL:
                start.insert(0, items.pop())
            value = (None, [start + _spelled(option) for option in value[1]])
        items.append((kind, value))
    return items


def trigrams_in(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(trigrams_in, query[1]))


def text_key(id_column: str, text_column: str) -> Column:
    """Short key of a text in the posting lists; where two share one, both are looked at."""
    return F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))


def inverted_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists of the trigrams: per block of texts, the ``row_key`` of those that hold each.

    Letters count in either case.  The list of ``trigrams[k]`` is column ``postings{k}``.
    """
    lowered = texts.select(F.spark_partition_id().alias("block"), "row_key", F.lower("text").alias("lowered"))
    return lowered.groupBy("block").agg(*[
        F.collect_set(F.when(F.contains("lowered", F.lit(t)), F.col("row_key"))).alias(f"postings{k}")
        for k, t in enumerate(trigrams)])


def lookup(query: Query, postings: dict[str, Column]) -> Column:
    """Keys of the texts that satisfy a trigram query: its posting lists intersected and united."""
    if isinstance(query, str):
        return postings[query]
    combine = F.array_intersect if query[0] == "and" else F.array_union
    return reduce(combine, [lookup(part, postings) for part in query[1]])


def _quick(rule: Rule) -> str:
    """A pattern that every text with a long enough match satisfies, cheap to test."""
    if rule.pattern.endswith("]+") and rule.group == 0 and rule.pattern.startswith("["):
        return rule.pattern[:-1] + "{%d}" % rule.least
    return rule.pattern


def matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule as structs of the text before each, the match, and whether it counts.

    The last struct holds the rest of the text and no match.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = whole if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    return F.transform(F.arrays_zip(between.alias("gap"), whole.alias("match"), judged.alias("judged")),
                       lambda m: F.struct(m["gap"].alias("gap"), F.coalesce(m["match"], F.lit("")).alias("match"),
                                          F.coalesce(F.length(m["judged"]) >= rule.least, F.lit(False)).alias("counts")))


def _spans(found: Column, order: int) -> Column:
    """Start and end of the matches that count, in code points."""
    span = "struct<start:bigint,rule:int,end:bigint>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        new = F.array(F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["counts"], F.concat(so_far["spans"], new))
                        .otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(found, begin, add, lambda x: x["spans"])


def with_candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, list[Column]]:
    """Add what the index knows of each text, and tell per rule which texts it must run on.

    ``texts`` has ``row_key`` and ``text``.  The candidates are written first;
    Spark then knows their size, and sends them to the texts if they are few.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings = {t: F.col(f"postings{k}") for k, t in enumerate(trigrams)}

    def hits_of(k: int) -> Column:
        return F.transform(lookup(queries[k], postings), lambda key: F.struct(key.alias("row_key"), F.lit(k).alias("rule")))

    found = [hits_of(k) for k, query in enumerate(queries) if query is not True]
    if not found:
        return texts, [F.lit(True)] * len(rules)
    hits = inverted_index(texts, trigrams).select(F.explode(F.concat(*found)).alias("hit")).select("hit.*")
    candidates = written(hits.groupBy("row_key").agg(F.collect_set("rule").alias("candidate_of")), "secret-candidates")
    run_on = [F.lit(True) if query is True else F.coalesce(F.array_contains("candidate_of", k), F.lit(False))
              for k, query in enumerate(queries)]
    return (texts.join(candidates, "row_key", "left"),
            [run & F.col("text").rlike(_quick(rule)) for run, rule in zip(run_on, rules)])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Each rule's matches are the leftmost ones that do not overlap; those too
    short are dropped afterwards.  Positions count code points and ``end`` is
    exclusive.  Spans are ordered by start, then by rule.  A null or empty
    text has no spans.  Repeated rows each give a row; other columns are
    ignored.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("doc_id"), text_key(id_column, text_column).alias("row_key"),
                             F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    indexed, run_on = with_candidates(texts, rules)
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")
    found = F.concat(*[F.when(run, _spans(matches(F.col("text"), rule), k)).otherwise(none)
                       for k, (run, rule) in enumerate(zip(run_on, rules))])
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    return indexed.select("doc_id", F.sort_array(found).alias("found")).select("doc_id", F.transform(
        "found", lambda s: F.struct(F.get(names, s["rule"]).alias("kind"), s["start"].alias("start"),
                                    s["end"].alias("end"))).alias("spans"))


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text",
                   mark: str = "[secret]", id_column: str = "doc_id") -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``.

    Rules apply one after the other, each to what the one before has left.  A
    null text stays null; all other columns stay as they are, whatever their
    names.  Ids may be missing or repeated.
    """
    carried = [F.col(f"`{c}`").alias(f"carried{k}") for k, c in enumerate(documents.columns)]
    texts = documents.select(*carried, text_key(id_column, text_column).alias("row_key"),
                             F.col(f"`{text_column}`").alias("text"))
    indexed, run_on = with_candidates(texts, rules)
    indexed = indexed.withColumns({f"run{k}": run for k, run in enumerate(run_on)})
    for k, rule in enumerate(rules):
        cleaned = F.array_join(F.transform(matches(F.col("text"), rule), lambda m: F.concat(
            m["gap"], F.when(m["counts"], F.lit(mark)).otherwise(m["match"]))), "")
        indexed = indexed.withColumn("text", F.when(F.col(f"run{k}"), cleaned).otherwise(F.col("text")))
    return indexed.select(*[F.col("text" if c == text_column else f"carried{k}").alias(c)
                            for k, c in enumerate(documents.columns)])
