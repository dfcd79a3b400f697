"""Warehouses that live from run to run: the daily session build and the music refresh."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.jobs import catalog, music_warehouse, sessions
from millrace.operators.table_store import TableStore
from millrace.plans import session_warehouse
from millrace.sources.tables import read_source
from tests.conftest import data_root

FIRST, LAST = dt.date(2024, 3, 1), dt.date(2024, 6, 12)


def landed(spark, source, table):
    rows = defaultdict(list)
    for row in read_source(spark, source, table).collect():
        day = re.search(r"\d{8}", row["src_file"])
        if day:
            rows[dt.datetime.strptime(day[0], "%Y%m%d").date()].append(row)
    return rows


def history_by_hand(channels, times):
    """The daily runs one after the other over plain dictionaries: ``{(session, valid_from, valid_to, ts)}``."""
    def rank(pair):
        return [(value is not None, value) for value in pair]

    known, opened, closed, last_close = defaultdict(list), {}, [], {}
    for day in sorted(day for day in times if day < FIRST):
        for row in times[day]:
            known[row.session_id].append(row.ts)
    for k in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=k)
        run = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        for row in times.get(day, []):
            known[row.session_id].append(row.ts)
        pairs = defaultdict(list)
        for back in range(3):
            for row in channels.get(day - dt.timedelta(days=back), []):
                pairs[row.session_id] += [(ts, row.channel, row.user_id) for ts in known[row.session_id] if ts]
        pairs = {s: p for s, p in pairs.items() if p}
        if day.day in (7, 14, 21, 28) and any(len(p) > 1 for p in pairs.values()):
            continue
        summary = {s: max(p, key=rank) for s, p in pairs.items()}

        def close(session, at):
            ts, start = opened.pop(session)
            last_close[session] = max(at, start)
            closed.append((session, start, last_close[session], ts))

        for session in [s for s in opened if s not in summary]:
            close(session, run)
        for session, (ts, *_) in summary.items():
            if session in opened and ts > opened[session][0]:
                close(session, ts)
            if session not in opened:
                opened[session] = ts, max(ts, last_close.get(session, ts))
    return sorted(closed + [(s, start, None, ts) for s, (ts, start) in opened.items()], key=str)


def versions(history):
    return sorted(((r.session_id, r.valid_from, r.valid_to, r.updated_at) for r in history.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_warehouse_equals_runs_by_hand(spark, folder, tmp_path):
    source = os.path.join(data_root(), folder)
    store = TableStore(spark, str(tmp_path))
    # Three separate catch-ups, the second of them repeated.
    for last in (dt.date(2024, 3, 14), dt.date(2024, 4, 2), dt.date(2024, 4, 2), LAST):
        history = sessions.run_session_warehouse(spark, source, store, last=last)
    want = history_by_hand(landed(spark, source, "session_channels"), landed(spark, source, "session_times"))
    assert versions(history) == want and len(want) > 100
    runs = session_warehouse.finished_runs(store)
    assert runs.count() == runs.select("day").distinct().count() == (LAST - FIRST).days + 1
    assert not runs.where("NOT passed").isEmpty()


def test_a_run_that_stops_midway_is_repeated(spark, sf_small, tmp_path, monkeypatch):
    days = {"first": FIRST, "last": dt.date(2024, 3, 6)}
    whole = versions(sessions.run_session_warehouse(spark, sf_small, TableStore(spark, str(tmp_path / "a")), **days))
    store = TableStore(spark, str(tmp_path / "b"))
    before = versions(sessions.run_session_warehouse(spark, sf_small, store, last=dt.date(2024, 3, 3)))
    append = TableStore.append

    def stop(self, name, *rows):
        if name == session_warehouse.RUNS:
            raise RuntimeError("stopped")
        return append(self, name, *rows)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "append", stop)
        with pytest.raises(RuntimeError):
            sessions.run_session_warehouse(spark, sf_small, store, **days)
    assert versions(session_warehouse.session_history(store)) == before
    assert versions(sessions.run_session_warehouse(spark, sf_small, store, **days)) == whole
    written = {name: store.versions(name) for name in os.listdir(store.root)}
    assert versions(sessions.run_session_warehouse(spark, sf_small, store, **days)) == whole
    assert {name: store.versions(name) for name in os.listdir(store.root)} == written


def test_music_warehouse_rebuilds_what_changed(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    responses = read_source(spark, sf_small, "catalog_responses")
    manifest = {(r.layer, r.table_name): r.n_rows for r in music_warehouse.refresh_warehouse(store, responses).collect()}
    assert len(manifest) == 24 and manifest["raw", "album_tracks"] == catalog.clean_album_rows(spark, sf_small).count()
    assert manifest["raw", "track_stats"] == catalog.conform_track_rows(spark, sf_small).count()
    assert manifest["staging", "stage_albums"] == store.read("album_tracks").where("release_date IS NOT NULL").count()
    assert manifest["mart", "artist_summary"] == store.read("artist").where("followers > 10000").count()
    names = [name for name in os.listdir(store.root) if store.exists(name)]
    before = {name: store.current_version(name) for name in names}

    music_warehouse.refresh_warehouse(store, responses)
    assert {name: store.current_version(name) for name in names} == before

    # Other popularity numbers change what reads the tracks, and nothing else.
    louder = responses.withColumn("body", F.when(F.col("endpoint") == "tracks", F.regexp_replace(
        "body", r'"popularity": ?\d+', '"popularity": 99')).otherwise(F.col("body")))
    music_warehouse.refresh_warehouse(store, louder)
    changed = {name for name in music_warehouse.MARTS if store.current_version(name) != before[name]}
    assert changed == {name for name, sources in music_warehouse.MARTS.items() if "track_stats" in sources}


def test_an_append_appears_in_one_step(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    broken = spark.range(6).select(F.when(F.col("id") < 5, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped")).cast("long")).alias("id")).repartition(6)
    with pytest.raises(Exception, match="stopped"):
        store.append("t", broken)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.append("t", spark.range(3, 6))
    store.append("t", spark.range(6, 7), onto=1)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 6]
    assert store.read("t", 2).count() == 6 and store.read("t", 1).count() == 3
    store.drop_replaced("t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 6]
