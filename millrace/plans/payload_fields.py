"""An inventory of the fields in landed JSON responses, kept from run to run.

Sources add, drop and retype fields without notice.  The inventory lists every
field with its types and when it was seen; comparing it with that of the last
run tells what changed.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.table_store import TableStore

# Names of JSON types in alphabetical order; bit k of a type mask stands for the k-th.
JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")
_PYTHON_TYPES = {list: 0, bool: 1, type(None): 2, float: 3, dict: 4, str: 5}
_DATE_KEY = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
_COUNTS = ("endpoint string, parent string, path string, types int, n bigint, first_seen timestamp_ntz, "
           "last_seen timestamp_ntz, unreadable_seq bigint")


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_object(body: str | None) -> dict | None:
    """The JSON object in a response body, or None if it holds anything else."""
    try:
        value = json.loads(body or "", parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def object_fields(value: dict) -> Iterator[tuple[str | None, str | None, int]]:
    """Place, path and type mask of every field, and ``(place, None, 0)`` once for every object.

    The place of the outermost object is None.
    """
    left: list = [(None, value)]
    while left:
        place, value = left.pop()
        if isinstance(value, list):
            left += [(f"{place}[]", item) for item in value]
        elif isinstance(value, dict):
            yield place, None, 0
            found: dict[str, int] = defaultdict(int)
            for key, item in value.items():
                name = "*" if _DATE_KEY.fullmatch(key) else key.encode("utf-8", "replace").decode()
                path = name if place is None else f"{place}.{name}"
                found[path] |= 1 << _PYTHON_TYPES[type(item)]
                left.append((path, item))
            for path, types in found.items():
                yield place, path, types


def count_fields(payloads: DataFrame) -> DataFrame:
    """Partial counts of fields and objects, and one row per body that is no JSON object.

    ``payloads`` has ``endpoint``, ``seq``, ``fetched_at`` and ``body``.
    """
    def run(batches):
        for batch in batches:
            rows, unreadable = {}, []
            for row in batch.to_pylist():
                value, seen = parse_object(row["body"]), row["fetched_at"]
                if value is None:
                    unreadable.append((row["endpoint"], None, None, 0, 1, seen, seen, row["seq"]))
                    continue
                for place, path, types in object_fields(value):
                    key = row["endpoint"], place, path
                    known, n, first, last = rows.get(key, (0, 0, seen, seen))
                    times = [t for t in (first, last, seen) if t is not None]
                    rows[key] = known | types, n + 1, min(times, default=None), max(times, default=None)
            made = [(*key, *found, None) for key, found in rows.items()] + unreadable
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*made), kinds)], names)

    names = [column.split()[0] for column in _COUNTS.split(", ")]
    kinds = [pa.string()] * 3 + [pa.int32(), pa.int64()] + [pa.timestamp("us")] * 2 + [pa.int64()]
    return payloads.select("endpoint", "seq", "fetched_at", "body").mapInArrow(run, _COUNTS)


def inventory(counts: DataFrame) -> DataFrame:
    """One row per endpoint and path, from the partial counts."""
    merged = counts.where("unreadable_seq IS NULL").groupBy("endpoint", "parent", "path").agg(
        F.bit_or("types").alias("types"), F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    objects = F.sum(F.when(F.col("path").isNull(), F.col("n"))).over(Window.partitionBy("endpoint", "parent"))
    # A key may itself hold a dot, so one path can stand at two places.
    fields = (merged.withColumn("objects", objects).where("path IS NOT NULL").groupBy("endpoint", "path").agg(
        F.bit_or("types").alias("types"), F.sum("n").alias("present"), F.sum(F.col("objects") - F.col("n")).alias("absent"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    names = F.concat_ws(",", *[F.when(F.col("types").bitwiseAND(1 << k) > 0, F.lit(t)) for k, t in enumerate(JSON_TYPES)])
    return fields.select("endpoint", "path", names.alias("json_types"), "present", "absent", "first_seen", "last_seen")


def changed_fields(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(endpoint, path, change, types_before, types_after)`` for fields that appeared, vanished or were retyped."""
    old, new = (df.select("endpoint", "path", F.col("json_types").alias(name))
                for df, name in ((before, "types_before"), (after, "types_after")))
    change = (F.when(F.col("types_before").isNull(), "appeared").when(F.col("types_after").isNull(), "vanished")
              .when(F.col("types_before") != F.col("types_after"), "retyped"))
    return (old.join(new, ["endpoint", "path"], "full").withColumn("change", change).where("change IS NOT NULL")
            .select("endpoint", "path", "change", "types_before", "types_after"))


def update_inventory(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Take stock of all landed payloads and compare with the last run; returns the inventory.

    Writes ``payload_field_counts``, ``unreadable_payloads``,
    ``payload_field_changes`` and, last, ``payload_fields``: a run that stops
    midway is compared with the same inventory again.  The first run has
    nothing to compare with and reports no changes.
    """
    store.replace("payload_field_counts", count_fields(payloads))
    counts = store.read("payload_field_counts")
    found = inventory(counts)
    before = store.read("payload_fields") if store.exists("payload_fields") else found
    store.replace_all({
        "unreadable_payloads": counts.where("unreadable_seq IS NOT NULL").select(
            "endpoint", F.col("unreadable_seq").alias("seq"), F.col("first_seen").alias("fetched_at")),
        "payload_field_changes": changed_fields(before, found)})
    store.replace("payload_fields", found)
    return store.read("payload_fields")
