"""Repair of turn structures: against all edits of short conversations, and on odd rows.

All conversations are made up for these tests.
"""

import hashlib
import itertools
import random
import re

from millrace.llm import conversation_repair as repair

STRUCTURE = re.compile(r"(s?(ua)+)?")


def all_edits(turns, first=0, inserted=0):
    """Every cost, edits and roles that can come of the turns from ``first`` on, two inserts in a row at most."""
    if first == len(turns):
        yield 0, "", ""
    if inserted < 2:
        for cost, edits, roles in all_edits(turns, first, inserted + 1):
            for role in "ua":
                yield cost + 3, "I" + edits, role + roles
    if first < len(turns):
        role, fault = divmod(turns[first], 4)
        for cost, edits, roles in all_edits(turns, first + 1):
            yield cost + 4, "D" + edits, roles
            if fault <= repair.TRUNCATED:
                extra = 3 * (fault == repair.TRUNCATED)
                yield cost + extra, "K" + edits, "?sua"[role] + roles
                for new in "ua":
                    yield cost + extra + 3, "R" + edits, new + roles


def test_edits_equal_the_least_of_all():
    for turns in itertools.chain.from_iterable(itertools.product(range(16), repeat=n) for n in range(3)):
        want = min((cost, edits) for cost, edits, roles in all_edits(turns) if STRUCTURE.fullmatch(roles))
        assert repair.cheapest_edits(bytes(turns)) == want, turns
    choose = random.Random(7)
    for _ in range(12):
        turns = bytes(choose.choice(range(16)) for _ in range(3))
        want = min((cost, edits) for cost, edits, roles in all_edits(turns) if STRUCTURE.fullmatch(roles))
        assert repair.cheapest_edits(turns) == want, turns


def test_checkpoints_do_not_change_the_edits(monkeypatch):
    choose = random.Random(8)
    turns = bytes(choose.choice(range(16)) for _ in range(5_000))
    with_checkpoints = repair.cheapest_edits(turns)
    monkeypatch.setattr(repair, "isqrt", lambda n: n)
    assert repair.cheapest_edits(turns) == with_checkpoints


def rows_of(spark, rows):
    # Extra columns carry names that the results use too.
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "conv_id bigint, turn bigint, role string, text string, edits string, kind int")


def test_repairs_of_small_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 4, "user", "Bye"),
            (2, 0, "user", "Again."), (2, 0, "user", "Again."), (2, 1, "assistant", "Yes."), (2, None, "assistant", " \t"),
            (None, 3, None, None), (3, 5, "assistant", "Lone answer.")]
    conversations = rows_of(spark, rows)
    plans = repair.plan_repairs(conversations)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {1: (1, 0, 0, 1, 0, 4, "KKKD"), 2: (0, 1, 1, 0, 1, 8, "DKDK"), None: (0, 1, 0, 0, 0, 4, "D"),
                     3: (0, 0, 0, 0, 0, 3, "IK")}
    turns = repair.repaired_turns(conversations, plans)
    assert sorted(map(tuple, turns.where("conv_id = 3").collect())) == [
        (3, 0, "I", "user", ""), (3, 1, "K", "assistant", "Lone answer.")]
    digests = dict(map(tuple, repair.repaired_digests(turns).collect()))
    assert digests[2] == hashlib.sha256(b"user:Again.\nassistant:Yes.").hexdigest()
    assert set(digests) == {1, 2, 3}


def test_a_conversation_longer_than_many_batches(spark):
    text = "word " * 200 + "."
    rows = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          f"concat(id, '{text}') AS text")
    plans = repair.plan_repairs(rows)
    assert plans.selectExpr("cost", "edits = repeat('K', 30000)").first() == (0, True)
    assert repair.repaired_turns(rows, plans).count() == 30_000


def test_an_empty_table(spark):
    empty = rows_of(spark, [])
    plans = repair.plan_repairs(empty)
    assert repair.repaired_digests(repair.repaired_turns(empty, plans)).count() == 0
