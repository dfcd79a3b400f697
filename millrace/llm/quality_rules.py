"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs that suit one language or site reject good text of another.
Here every measure of a text is summarised per language and source in a
quantile sketch, and a text fails when it lies far outside the usual range of
its own group.  Sketches merge, so one pass serves a group of any size.  The fewer
texts a group has, the more its thresholds lean on those of its language.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Measures that must not be unusually high, with the least range that counts
# as usual where a group hardly varies.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.05, "dup_line_share": 0.2, "word_length": 2.0}
# A text fails beyond this many interquartile ranges above the third quartile.
FENCE = 3.0
# A group's own thresholds weigh as its number of texts, those of its language as this many.
LANGUAGE_WEIGHT = 100


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of a text match a one-character pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Counts that the quality rules use, one row per document."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{lang_column}`").alias("lang"),
                            F.col(f"`{source_column}`").alias("source"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(SPACE))
    rows = rows.withColumn("words", F.when(trimmed != "", F.split(trimmed, f"[{SPACE}]+")).otherwise(
        F.array().cast("array<string>")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    rows = rows.withColumn("lines", lines).withColumn("windows", F.slice(
        F.transform("words", lambda _, i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WINDOW)])),
        F.lit(1), F.greatest(F.size("words") - (REPEAT_WINDOW - 1), F.lit(0))))
    # Only texts with a repeated window need to know where: sort windows with
    # their positions, keep equal neighbours, and add up the words they cover.
    rows = rows.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("again", F.sort_array(F.transform(
        F.filter("ranked", lambda x, i: (x["h"] == F.get("ranked", i + 1)["h"]) | ((i > 0) & (
            x["h"] == F.get("ranked", F.greatest(i - 1, F.lit(0)))["h"]))), lambda x: x["i"])))
    gaps = F.transform("again", lambda at, i: F.when(i == 0, REPEAT_WINDOW).otherwise(
        F.least(at - F.get("again", F.greatest(i - 1, F.lit(0))), F.lit(REPEAT_WINDOW))))
    return rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
        .alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), _removed(F.col("text"), r"\p{Lu}").alias("n_capitals"))


def _shares(counts: DataFrame) -> DataFrame:
    def per(count: str, whole: str) -> Column:
        return F.coalesce(F.col(count) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return counts.withColumns({
        "symbol_share": per("n_symbols", "word_chars"), "capital_share": per("n_capitals", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"), "word_length": per("word_chars", "n_words")})


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper fence of every measure per language and source, from merged quantile sketches."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES])
    joined = sketches.join(by_lang.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))

    def fence(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + FENCE * F.greatest(high - low, F.lit(least))

    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    return joined.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *[
        (own * fence(m, least) + (1 - own) * fence(f"lang_{m}", least)).alias(f"most_{m}")
        for m, least in MEASURES.items()])


def apply_quality_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with more
    than a fifth of their words in repeated five-word windows.  Other texts
    are kept unless a measure exceeds the threshold of their language and
    source.  A null text counts as empty; null languages and sources form
    groups of their own.  Repeated rows each give a row, and other columns are
    ignored.
    """
    counts = written(measure(documents, id_column, text_column, lang_column, source_column), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = _shares(counts).withColumn("base_failed", failed)
    limits = thresholds(measured.where("NOT base_failed"))
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.col(name) <= F.col(f"most_{name}")
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("for_lang"))
                          & F.col("source").eqNullSafe(F.col("for_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *MEASURES))
