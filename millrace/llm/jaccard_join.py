"""Groups of near-duplicate documents by n-gram Jaccard similarity.

A document is the set of its five-word shingles.  Two documents whose sets have
a Jaccard similarity of at least the threshold are linked, and linked documents
form a group.

Sets are ordered from rare to frequent shingles.  Two similar sets must share a
shingle among the first few, their prefix, and ``l`` shingles once both
prefixes are ``l - 1`` longer.  That is used twice:

* Over the whole corpus, prefixes are lengthened in proportion to the set.  Only
  documents with enough repeated prefix shingles can be similar to any other;
  sharing a common passage is not enough.  Few texts pass, and of equal sets
  only one does, so exact copies cost one comparison in all.
* The sets left meet around pivots: of the sets that share a prefix shingle, the
  one with the fewest rare shingles, most likely the original of edited copies.
  There each set's prefix grows for as long as that saves more comparisons than
  it costs.  Sets already in one group are not compared again, so a group of
  many thousand edited copies needs few comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts
from millrace.llm.components import connected_components
from millrace.llm.repeats import GROUP_ENTRIES, KEY_TYPE, Sequences, repeated_places, row_key
from millrace.llm.tables import histogram, written
from millrace.llm.words import shingle_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Bins of the sketch that tells frequent shingles from rare ones.
SKETCH_BINS = 1 << 20
# Sets compared in one task; more around one pivot are dealt out by pairs of blocks.
BLOCK_SETS = 2048
# Over the whole corpus, a set of n shingles has its prefix lengthened by n / LONGER_BY.
LONGER_BY = 8
SET_KEY = ["set_a", "set_b", "n_shingles"]
# A set that more than one in this many rows has is frequent, so there are fewer frequent sets than this.
FREQUENT_SETS = 1000


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any similar set."""
    return -(-size * percent // 100)


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def prefixes(texts: pa.Array, levels: np.ndarray, percent: int, share: int | None = None) -> list[np.ndarray]:
    """The first shingles of each text's set, rare ones first.

    ``share`` lengthens each prefix by that part of the set's size.
    """
    made = []
    for found in shingle_sets(texts, SHINGLE_WORDS):
        size = len(found) - least_overlap(len(found), percent) + 1 + (len(found) // share if share else 0)
        made.append(found[np.argsort(levels[_bins(found)], kind="stable")[:size]])
    return made


def document_sets(documents: DataFrame, levels: Broadcast) -> DataFrame:
    """Per document row the size and a fingerprint of its shingle set, and how rare its shingles are."""
    def step(batch):
        made = {name: [] for name in ("n_shingles", "set_a", "set_b", "rarity")}
        for found in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            signed = found.view(np.int64)
            made["n_shingles"].append(len(found))
            made["set_a"].append(int(signed.sum()))
            made["set_b"].append(int((signed ^ (signed >> 31)).sum()))
            made["rarity"].append(-float(levels.value[_bins(found)].mean()) if len(found) else 0.0)
        return {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), **made}

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents, {c: c for c in ("doc_id", "row_key", "text")},
                     f"doc_id {id_type}, row_key {KEY_TYPE}, n_shingles bigint, set_a bigint, set_b bigint, "
                     "rarity double", step)


def candidates(documents: DataFrame, sets: DataFrame, levels: Broadcast, groups: int, percent: int) -> DataFrame:
    """One text of every distinct set that may be similar to another: ``rep``, ``rarity``, ``text``."""
    def sequences(batch: pa.RecordBatch) -> Sequences:
        found = prefixes(batch.column("text"), levels.value, percent, LONGER_BY)
        shingles = np.concatenate(found)
        return Sequences(np.append(0, np.cumsum([len(f) for f in found])), np.arange(len(shingles)), shingles,
                         (shingles >> np.uint64(8)).astype(np.int64) % groups)

    repeated = repeated_places(documents.select("row_key", "text"), sequences)
    # The least number of common shingles that any similar set leaves, the smallest one included.
    needed = 1 + F.expr(f"CAST(ceil(n_shingles * {percent} / 100) AS BIGINT) DIV {LONGER_BY}")
    passed = (sets.join(repeated.select("row_key", (F.octet_length("places") / 4).alias("common")), "row_key")
              .where((F.col("common") >= needed) & F.col("doc_id").isNotNull()))
    reps = passed.groupBy(*SET_KEY).agg(F.min("doc_id").cast("bigint").alias("rep"), F.min("rarity").alias("rarity"),
                                        F.min_by("row_key", "doc_id").alias("row_key"))
    return documents.select("row_key", "text").join(reps.select("row_key", "rep", "rarity"), "row_key")


def group_similar(sets: list[np.ndarray], percent: int, first: int = 0) -> np.ndarray:
    """Group number of each set, given that ``first`` is a likely centre."""
    groups = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    slack = sizes - np.array([least_overlap(n, percent) for n in sizes])
    owner = np.repeat(groups, sizes)
    _, token, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Rank every shingle in its own set, rare ones first; then list the sets of each shingle.
    order = np.lexsort((token, spread[token], owner))
    owner, token = owner[order], token[order]
    begins = np.cumsum(sizes) - sizes
    depth = np.arange(len(token)) - np.repeat(begins + slack, sizes)
    posting = np.argsort(token, kind="stable")
    posting_owner, posting_depth = owner[posting], depth[posting]
    posting_start = np.cumsum(spread) - spread

    def common(tokens: np.ndarray, extra: int | None) -> np.ndarray:
        """Shingles that every set shares with these, within prefixes lengthened by ``extra``."""
        lengths = spread[tokens]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(posting_start[tokens] - ends + lengths, lengths)
        if extra is not None:
            at = at[posting_depth[at] <= extra]
        return np.bincount(posting_owner[at], minlength=len(sets))

    for k in [first, *range(len(sets))]:
        open_ = (groups != groups[k]) & (sizes * percent <= 100 * sizes[k]) & (sizes[k] * percent <= 100 * sizes)
        if not open_.any() or (k != first and groups[k] == groups[first]):
            continue
        tokens = token[begins[k]:begins[k] + sizes[k]]
        extra = 0
        while True:
            probe = tokens[:slack[k] + 1 + extra]
            open_ &= common(probe, extra) > extra
            # Stop where comparing the candidates costs less than a longer prefix.
            if len(probe) == len(tokens) or open_.sum() * len(tokens) <= 2 * spread[probe].sum():
                break
            # Similar sets are only sure to share the least overlap, so never ask for more.
            extra = min(2 * extra + 1, least_overlap(len(tokens), percent) - 1)
        near = np.flatnonzero(open_)
        if len(near):
            shared = common(tokens, None)[near]
            near = near[100 * shared >= percent * (sizes[k] + sizes[near] - shared)]
            groups[np.isin(groups, groups[near])] = groups[k]
    return groups


def similar_links(texts: DataFrame, levels: Broadcast, percent: int) -> DataFrame:
    """Links that connect all similar sets of ``candidates``, found around pivots."""
    def step(batch):
        return {"rep": batch.column("rep"), "rarity": batch.column("rarity"),
                "prefix": [p.view(np.int64) for p in prefixes(batch.column("text"), levels.value, percent)]}

    tokens = map_texts(texts, {c: c for c in ("rep", "rarity", "text")},
                       "rep bigint, rarity double, prefix array<bigint>", step)
    tokens = tokens.select("rep", "rarity", F.explode("prefix").alias("token"))
    pivots = (tokens.groupBy("token").agg(F.count("*").alias("n"), F.min_by("rep", "rarity").alias("pivot"))
              .where("n > 1").select("token", "pivot"))
    members = written(tokens.join(pivots, "token").select("pivot", "rep").distinct(), "pivots")
    blocks = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks.where("blocks > 0"), "pivot").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", "rep", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def link(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("rep").to_pylist(), np.int64)
        sets = shingle_sets(table.column("text").combine_chunks(), SHINGLE_WORDS)
        filled = [k for k, s in enumerate(sets) if len(s)]
        ids, sets = ids[filled], [sets[k] for k in filled]
        if len(sets) < 2:
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        centre = np.flatnonzero(ids == table.column("pivot")[0].as_py())
        groups = group_similar(sets, percent, int(centre[0]) if len(centre) else 0)
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, groups, ids)
        linked = ids != least[groups]
        return pa.table({"src": ids[linked], "dst": least[groups][linked]})

    return (dealt.join(texts.select("rep", "text"), "rep").groupBy("pivot", "low", "high")
            .applyInArrow(link, "src bigint, dst bigint"))


def with_groups(sets: DataFrame, named: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's set; rows without shingles have none.

    The few frequent sets are sent to the rows.  Rows that need no other lookup
    are then dealt out evenly, so copies of one text never meet in one task.
    """
    frequent = F.col("n") > sets.count() / FREQUENT_SETS
    sent = F.broadcast(named.where(frequent).select(*SET_KEY, F.col("group").alias("sent")))
    rows = sets.join(sent, SET_KEY, "left")
    open_ = F.col("sent").isNull() & (F.col("n_shingles") > 0)
    rows = rows.withColumns({"a": F.when(open_, F.col("set_a")),
                             "b": F.when(open_, F.col("set_b")).otherwise(F.xxhash64("doc_id", "row_key"))})
    others = named.where(~frequent).select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "n_shingles", "group")
    return (rows.join(others, ["a", "b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("sent", "group").alias("group")))


def near_duplicate_groups(documents: DataFrame, percent: int = MIN_PERCENT, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least id among all documents reachable over links
    of at least ``percent`` similarity, the document itself included.  Letters
    A-Z count as a-z.  A text of fewer than five words is one shingle; a null
    text or one without words is linked with nothing.  Ids are integers; rows
    that repeat an id count as one document and each give a row, and rows
    without an id are linked with nothing.  Other columns are ignored.
    """
    def bins(texts):
        return _bins(np.concatenate(shingle_sets(texts, SHINGLE_WORDS)))

    keyed = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"),
                             row_key(id_column, text_column).alias("row_key"))
    counts = histogram(keyed.select("text"), SKETCH_BINS, bins)
    levels = documents.sparkSession.sparkContext.broadcast(
        np.log2(1 + counts / (4 * max(counts.mean(), 1))).astype(np.uint8))
    sets = written(document_sets(keyed, levels), "shingle-sets")
    texts = written(candidates(keyed, sets, levels, 1 + int(counts.sum()) // (2 * GROUP_ENTRIES), percent),
                    "similar-texts")
    groups = connected_components(similar_links(texts, levels, percent))
    classes = (sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*SET_KEY)
               .agg(F.min("doc_id").cast("bigint").alias("rep"), F.count("*").alias("n")))
    named = written(classes.join(groups.withColumnsRenamed({"src": "rep", "dst": "low"}), "rep", "left")
                    .select(*SET_KEY, F.coalesce("low", "rep").alias("group"), "n"), "set-groups")
    found = with_groups(sets, named)
    id_type = documents.schema[id_column].dataType
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
                        .cast(id_type).alias("component_id"))
