"""The field inventory on built responses with stated results."""

from __future__ import annotations

import datetime as dt

from millrace.jobs.catalog import payload_field_inventory
from millrace.operators.table_store import TableStore
from millrace.plans.payload_fields import update_inventory

DAY = [dt.datetime(2024, 5, d) for d in range(1, 6)]


def _payloads(spark, bodies):
    rows = [("albums", k, DAY[k % 5], body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "endpoint string, seq bigint, fetched_at timestamp_ntz, body string")


def test_fields_types_and_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = ['{"albums": [{"id": "a", "n": 1}, {"id": null}, 3], "Id": true}',
             '{"albums": null, "days": {"2024-05-01": {"x": 1.5}, "2024-05-02": {"y": []}}}',
             "[1]", None, "", "{broken", '{"n": NaN}']
    found = {r["path"]: tuple(r)[2:] for r in update_inventory(store, _payloads(spark, first)).collect()}
    assert found == {
        "albums": ("array,null", 2, 0, DAY[0], DAY[1]), "Id": ("boolean", 1, 1, DAY[0], DAY[0]),
        "albums[].id": ("null,string", 2, 0, DAY[0], DAY[0]), "albums[].n": ("number", 1, 1, DAY[0], DAY[0]),
        "days": ("object", 1, 1, DAY[1], DAY[1]), "days.*": ("object", 1, 0, DAY[1], DAY[1]),
        "days.*.x": ("number", 1, 1, DAY[1], DAY[1]), "days.*.y": ("array", 1, 1, DAY[1], DAY[1])}
    assert sorted(r["seq"] for r in store.read("unreadable_payloads").collect()) == [2, 3, 4, 5, 6]
    assert store.read("payload_field_changes").count() == 0

    update_inventory(store, _payloads(spark, ['{"albums": [{"id": 7, "n": 1}], "Id": true, "new": {}}']))
    changes = {r["path"]: tuple(r)[2:] for r in store.read("payload_field_changes").collect()}
    assert changes == {
        "albums": ("retyped", "array,null", "array"), "albums[].id": ("retyped", "null,string", "number"),
        "new": ("appeared", None, "object"), "days": ("vanished", "object", None), "days.*": ("vanished", "object", None),
        "days.*.x": ("vanished", "number", None), "days.*.y": ("vanished", "array", None)}


def test_no_payloads(spark, tmp_path):
    assert update_inventory(TableStore(spark, str(tmp_path)), _payloads(spark, [])).count() == 0


def test_given_responses(spark, sf_tiny):
    rows = {(r["endpoint"], r["path"]): r for r in payload_field_inventory(spark, sf_tiny).collect()}
    assert rows["albums", "albums[].tracks.items[].id"]["json_types"] == "string"
    assert any(endpoint == "daily_series" and ".*." in path for endpoint, path in rows)
