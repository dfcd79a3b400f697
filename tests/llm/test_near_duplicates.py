"""Groups of near-duplicates against a comparison of all pairs."""

import random

from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import near_duplicate_groups, with_groups


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x1c", "_").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def least_reachable(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return sets, group


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = "".join(pick.choices("uvwxyz", k=6))
    return " ".join(words)


def test_groups(table, odd_texts):
    pick = random.Random(5)
    texts = [t for t in odd_texts if " " not in (t or "")]
    for size in (6, 40, 150, 400):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(size)]
        texts += [" ".join(words), " ".join(words).upper()]
        texts += [edited(pick, words, pick.randint(0, size // 30 + 1)) for _ in range(30)]
    pick.shuffle(texts)
    sets, group = least_reachable(texts)
    rows = {r["doc_id"]: r for r in near_duplicate_groups(table(texts)).collect()}
    assert [rows[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k]["component_id"] for k in range(len(texts))] == group


def test_longer_text_joins_a_family_of_shorter_copies(table):
    """It shares 245 of its 300 shingles with each copy: just enough, and fewer than a power of two."""
    words = [f"w{k}" for k in range(304)]
    texts = [" ".join(words), " ".join(words[:239] + [f"p{k}" for k in range(5)])]
    texts += [" ".join(words[:249] + [f"v{copy}x{k}" for k in range(6)]) for copy in range(30)]
    sets, group = least_reachable(texts)
    assert len(sets[0]) == 300 and group == [0] * len(texts)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(texts)).collect()}
    assert [found[k] for k in range(len(texts))] == group


def test_empty_table(table):
    assert near_duplicate_groups(table([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "src bigint, dst bigint")
    found = {r["src"]: r["dst"] for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, 101: 100}


def test_frequent_and_rare_sets_get_their_groups(spark):
    sets = spark.createDataFrame([(k, k, 1, 1, 3) for k in range(3000)] + [(3000, 0, 2, 2, 3), (3001, 0, 0, 0, 0), (None, 0, 0, 0, 0)],
                                 "doc_id bigint, row_key bigint, set_a bigint, set_b bigint, n_shingles bigint")
    named = spark.createDataFrame([(1, 1, 3, 0, 3000), (2, 2, 3, 7, 1)],
                                  "set_a bigint, set_b bigint, n_shingles bigint, group bigint, n bigint")
    found = [(r["doc_id"], r["group"]) for r in with_groups(sets, named).collect()]
    assert len(found) == 3003
    assert dict(found) == {k: 0 for k in range(3000)} | {3000: 7, 3001: None, None: None}
