"""Repair the turn structure of damaged conversations with the cheapest edits.

A whole conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant: ``(s?(ua)+)?`` in role initials.
Walking through a conversation's turns, each edit has a price:

=========  =====  ==========================================================
K(eep)     0      the role must fit; 3 more for a text that breaks off
R(erole)   3      to user or assistant, whichever fits; 3 more as above
D(elete)   4      the only way for blank turns and for repeated ones
I(nsert)   3      an empty user or assistant turn
=========  =====  ==========================================================

The cheapest edits follow from costs computed backwards from the last turn.
Only the costs at every square-root-th turn are stored.  A forward walk computes
those of one block at a time again and takes, of the edits that lose nothing, the
first by letter, so equal prices always give the same result.

Only ids, turn numbers, hashes and one byte a turn are needed to plan.  Texts move
once, when the plans are applied, and pass as a stream: no conversation is held whole,
however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
# What came last: nothing yet, or a role by its initial.  Inserted and reroled turns can only have the role that fits.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FITTING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
MAY_FOLLOW = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)}
# Costs behind the last turn: the missing turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
# A turn in one byte: its role (START for any other) times four, plus its fault.
WHOLE, TRUNCATED, DUPLICATE, BLANK = range(4)

ROWS_AT_ONCE, BYTES_AT_ONCE = 10_000, 2 << 20


@lru_cache(maxsize=1 << 16)
def _relative(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    role, fault = divmod(turn, 4)
    costs = [DELETE + cost for cost in after]
    if fault <= TRUNCATED:
        extra = BROKEN_OFF * (fault == TRUNCATED)
        for last in range(4):
            costs[last] = min(costs[last], extra + REROLE + after[FITTING[last]])
            if (last, role) in MAY_FOLLOW:
                costs[last] = min(costs[last], extra + after[role])
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FITTING[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


def costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from a turn to the end, for each role that may have come last, given those behind it.

    Costs differ little between roles, so few relative cases exist and are remembered.
    """
    least = min(after)
    return tuple(least + cost for cost in _relative(turn, tuple(cost - least for cost in after)))


def tight_edit(turn: int, last: int, here: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The first edit by letter that keeps the least cost, and the role that then came last."""
    role, fault = divmod(turn, 4)
    if here[last] == DELETE + after[last]:
        return "D", last
    if here[last] == INSERT + here[FITTING[last]]:
        return "I", FITTING[last]
    if (last, role) in MAY_FOLLOW and here[last] == BROKEN_OFF * (fault == TRUNCATED) + after[role]:
        return "K", role
    return "R", FITTING[last]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost and the edits that reach it, for a conversation of one byte a turn."""
    size = isqrt(len(turns)) + 1
    blocks = [turns[start:start + size] for start in range(0, len(turns), size)]
    costs, checkpoints = AT_END, []
    for block in reversed(blocks):
        checkpoints.append(costs)
        for turn in reversed(block):
            costs = costs_before(turn, costs)
    last, edits = START, []
    for block in blocks:
        behind = [checkpoints.pop()]
        for turn in reversed(block):
            behind.append(costs_before(turn, behind[-1]))
        for turn in block:
            here, after, edit = behind.pop(), behind[-1], "I"
            while edit == "I":
                edit, last = tight_edit(turn, last, here, after)
                edits.append(edit)
    while AT_END[last]:
        edits.append("I")
        last = FITTING[last]
    return costs[START], "".join(edits)


# ---- over tables ---------------------------------------------------------------

def _turn_order(turn: Column, role: Column, text: Column) -> dict[str, Column]:
    return {"turn": turn, "role": role, "opening": F.substring(text, 1, 32), "digest": F.unhex(F.md5(text))}


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation as a stream; they arrive one conversation after the other."""
    rows = (row for batch in batches for start in range(0, batch.num_rows, 512)
            for row in zip(*(column.to_pylist() for column in batch.slice(start, 512).columns)))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == ROWS_AT_ONCE or size > BYTES_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(conversations: DataFrame, columns: str) -> StructType:
    return StructType([StructField("conv_id", conversations.schema["conv_id"].dataType),
                       *StructType.fromDDL(columns).fields])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``(conv_id, turn, role, text)``.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits)``.
    Turns go by number, missing numbers first; turns of one number go by role,
    then by text (its first 32 characters, then a hash).  A missing role or text
    counts as one space.  A turn has at most one fault, the first of: blank (white
    space only), duplicate (same role and text as an earlier turn), truncated
    (no ``.``, ``!`` or ``?`` at its end).  ``gaps`` counts the missing numbers
    between the first and the last, ``illegal`` the neighbours whose roles may
    not follow each other.  A missing ``conv_id`` is a conversation of its own.
    Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    order = _turn_order(F.col("turn").cast("long"), role, text)
    rows = conversations.select(
        "conv_id", *[column.alias(name) for name, column in order.items()],
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), BLANK).when(earlier, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(WHOLE)
    rows = (rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *order)
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    schema = _schema(conversations, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, edits string")

    def plan(key, rows):
        turns, faults, illegal, numbers, first, before = bytearray(), [0] * 4, 0, 0, None, None
        for _, number, initial, fault in rows:
            role = INITIALS.get(initial, START)
            illegal += bool(turns) and (turns[-1] // 4 or None, role) not in MAY_FOLLOW
            turns.append(4 * role + fault)
            faults[fault] += 1
            if number is not None and number != before:
                first, before, numbers = number if first is None else first, number, numbers + 1
        cost, edits = cheapest_edits(bytes(turns))
        gaps = before - first + 1 - numbers if numbers else 0
        return key, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, edits

    def run(batches):
        yield from _batches((plan(key, rows) for key, rows in _conversations(batches)), to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edits of :func:`plan_repairs`: ``(conv_id, position, edit, role, text)``.

    ``position`` counts the turns of the repaired conversation from 0.  Deleted
    turns are left out.  The rows of a conversation follow each other in order.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    order = _turn_order(F.col("turn").cast("long"), role, text)
    turns = conversations.select("conv_id", F.lit(1).alias("kind"), *[c.alias(name) for name, c in order.items()],
                                 text.alias("text"))
    # The edits come as a first row of their conversation.
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.col("edits").alias("text"))
    rows = (turns.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", *order).select("conv_id", "role", "text"))
    schema = _schema(conversations, "position long, edit string, role string, text string")

    def repair(key, rows):
        last, position = START, 0
        for edit in next(rows)[2]:
            _, role, text = (key, None, "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            last = INITIALS[role[0]] if edit == "K" else FITTING[last]
            yield key, position, edit, role if edit == "K" else NAMES[last], text
            position += 1

    def run(batches):
        yield from _batches((turn for key, rows in _conversations(batches) for turn in repair(key, rows)),
                            to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)


def repaired_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation written as ``role:text`` lines, in hexadecimal.

    Takes the rows straight from :func:`repaired_turns`, whose order it relies on.
    A conversation without turns has no row.
    """
    schema = _schema(turns, "sha256 string")

    def digest(key, rows):
        found = hashlib.sha256()
        for k, (_, role, text) in enumerate(rows):
            found.update(f"{'' if k == 0 else chr(10)}{role}:{text}".encode())
        return key, found.hexdigest()

    def run(batches):
        yield from _batches((digest(key, rows) for key, rows in _conversations(batches)), to_arrow_schema(schema))

    return turns.select("conv_id", "role", "text").mapInArrow(run, schema)
