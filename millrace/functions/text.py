"""Text Column expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of cased letters (upper, lower or title case) or a run of anything else.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Title-case like Python's ``str.title``.

    A cased letter becomes upper case when the character before it is not a
    cased letter, otherwise lower case: ``don't`` gives ``Don'T`` and ``1st``
    gives ``1St``.  Spark's ``initcap`` splits on spaces only, so the text is
    cut into letter and non-letter runs and each letter run is capitalised.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)

    def capitalise(run):
        # Lower-case the whole run (so a final sigma sees its context), then
        # put the upper-cased first character in front of the rest.
        first = F.substring(run, 1, 1)
        rest = F.lower(run).substr(F.length(F.lower(first)) + 1, F.lit(1 << 30))
        return F.concat(F.upper(first), rest)

    fixed = F.transform(runs, lambda r: F.when(r.rlike(f"^[{_CASED}]"), capitalise(r)).otherwise(r))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def preview(c: Column | str, n: int = 50) -> Column:
    """The first ``n`` characters followed by ``...``, always."""
    return F.concat(F.substring(_col(c), 1, n), F.lit("..."))


def join_text(*parts: Column | str, sep: str = " ") -> Column:
    """Concatenate parts with ``sep``; a NULL part counts as ''."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("")) for p in parts])
