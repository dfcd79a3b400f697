"""Main text of web pages, as the maximum-scoring run of a page.

A page is read as a sequence of words and tags.  Words score positive, tags
negative, and the contiguous run with the highest sum, found in one linear
scan, holds the article.  What a tag costs is learned from labelled pages:
those whose authors marked the article with ``<article>`` or ``<main>``.  Tags
that mostly stand outside articles cost much, those inside next to nothing.  How
many words stand at a tag counts too, since it tells the short entries of a menu
from the sentences of a list.  Inside a marked article no tag costs anything.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, texts_of

# Labelled pages that the tag costs are learned from, at most about this many.
LABELLED_PAGES = 5000
# Cost in words of a tag that only stands outside articles, and of one that no labelled page has.
OUTSIDE_COST, UNSEEN_COST = 12.0, 1.0

PART = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that never belong to an article's text.
APART = frozenset("nav footer aside form button select menu dialog head".split())
# Words in class, id or role that mark menus, adverts, notices and comments.
APART_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pagination
    popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget""".split())
ARTICLE = frozenset(("article", "main"))
# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def set_apart(attributes: str) -> bool:
    """Whether a class, id or role says that an element is a menu, an advert or the like.

    Names such as ``has-sidebar`` describe what an element contains.
    """
    names = {name for m in MARKED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()}
    return any(word in APART_WORDS for name in names if not name.startswith(("has-", "with-", "no-"))
               for word in re.split(r"[_-]", name))


def parts(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """A page as (tag, text, apart, in_article) items; a text item has no tag.

    ``apart`` tells that the item lies in an element that is no article text.
    Such an element ends at its own end tag, or where an article begins; a
    paragraph, whose end tag may be left out, ends at the next block.
    """
    outer, depth, articles = "", 0, 0
    for match in PART.finditer(page):
        closing, name, attributes = match[2], match[3], match[4]
        if name is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                yield "", text, bool(outer), articles > 0
            continue
        name = name.lower()
        if name in ARTICLE and not closing:
            outer, depth = "", 0
        if closing and name in ARTICLE:
            articles = max(articles - 1, 0)
        if outer == "p" and name not in INLINE and not (closing and name == "p"):
            outer, depth = "", 0
        if outer:
            if name == outer:
                depth += -1 if closing else 1
            if depth == 0:
                outer = ""
            yield ("/" if closing else "") + name, "", True, articles > 0
            continue
        if not closing and name not in VOID and name not in ("html", "body") and name not in ARTICLE:
            if name in APART or (name == "header" and not articles) or (name not in INLINE and set_apart(attributes)):
                outer, depth = name, 1
        yield ("/" if closing else "") + name, "", bool(outer), articles > 0
        if name in ARTICLE and not closing:
            articles += 1


def tag_kinds(items: list[tuple[str, str, bool, bool]]) -> list[str]:
    """Every tag with the magnitude of the number of words at it: behind a start tag, before an end tag."""
    sizes = [0 if tag else len(text.split()) for tag, text, _, _ in items] + [0]
    return [f"{tag} {min(sizes[k - 1 if tag[0] == '/' else k + 1].bit_length(), 4)}" if tag else ""
            for k, (tag, _, _, _) in enumerate(items)]


def tag_places(page: str) -> Counter:
    """How often each kind of tag stands inside and outside the marked article; empty for a page that marks none."""
    items = list(parts(page))
    found = Counter((kind, inside and not apart) for kind, (_, _, apart, inside) in zip(tag_kinds(items), items) if kind)
    return found if any(inside for _, inside in found) else Counter()


def learn_costs(pages: DataFrame, html_column: str = "html", sample: int = LABELLED_PAGES) -> dict[str, float]:
    """Tag costs from about ``sample`` labelled pages, or from all if there are fewer.

    The sample is chosen by a hash of the page, so it is the same on every run.
    """
    page = F.col(f"`{html_column}`")
    labelled = pages.where(page.rlike("(?i)<(article|main)[\\s>]"))
    share = min(1.0, sample / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(page), F.lit(10**15)) < int(share * 10**15))

    def step(batch):
        found = sum(map(tag_places, texts_of(batch)), Counter())
        return {"tag": [t for t, _ in found], "inside": [i for _, i in found], "n": list(found.values())}

    counts = (map_texts(chosen, {"text": html_column}, "tag string, inside boolean, n bigint", step)
              .groupBy("tag")
              .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")))
    return {r["tag"]: tag_cost(r["tag"], r["inside"] / r["n"]) for r in counts.collect()}


def tag_cost(kind: str, share_inside: float) -> float:
    """Cost of a kind of tag by the share of it that stands inside articles.

    Tags within a line of text, such as links, never cost much: menus are told by
    the blocks around their links.
    """
    inline = kind.split()[0].lstrip("/") in INLINE
    return (UNSEEN_COST if inline else OUTSIDE_COST) * (1 - share_inside) ** 2


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest positive sum; the first such run on a tie."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, bounds = total, (start, k + 1)
    return bounds


def extract(page: str, costs: dict[str, float]) -> str:
    """The article text of one page: its blocks, one a line.

    Tags inside a marked article cost nothing, so it goes on behind lists, tables
    and elements set apart.
    """
    items = list(parts(page))
    scores = [0.0 if (inside if tag else apart) else float(len(text.split())) if not tag
              else -max(costs.get(kind, UNSEEN_COST), 0.001) for kind, (tag, text, apart, inside) in zip(tag_kinds(items), items)]
    start, end = best_run(scores)
    pieces = []  # text, or None where a block ends
    for tag, text, apart, _ in items[start:end]:
        if tag:
            name = tag.lstrip("/")
            pieces.append(" " if name == "br" else "" if name in INLINE and not apart else None)
        elif not apart:
            pieces.append(text)
    blocks = (" ".join(html.unescape("".join(run)).split())
              for is_text, run in groupby(pieces, lambda p: p is not None) if is_text)
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, costs: dict[str, float], id_column: str = "page_id",
                      url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url`` and the article's ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break.  A null or empty page, and
    one without article text, give an empty text.  Repeated rows each give a
    row; other columns are ignored.
    """
    def step(batch):
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": [extract(page, costs) for page in texts_of(batch, "text")]}

    id_type = pages.schema[id_column].dataType.simpleString()
    made = map_texts(pages, {"page_id": id_column, "url": url_column, "text": html_column},
                     f"page_id {id_type}, url string, text string", step)
    return made
