"""Catalogue parsing against the same results in SQL, title case against Python's
str.title, and flattening rules on built responses."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from millrace.functions.dates import parse_partial_date
from millrace.functions.text import title_case
from millrace.jobs import catalog as jobs
from millrace.plans import catalog as plans
from millrace.sources import catalog
from tests.conftest import data_root
from tests.oracle import assert_same_rows

WITH_SQL = ["album_search_ids", "flatten_album_payloads", "first_artist_per_track", "parse_track_details",
            "parse_artist_details", "parse_track_search", "track_search_counts_by_year", "released_recently",
            "recent_release_counts", "album_artist_ids", "lookup_details_by_ids", "conform_track_rows",
            "conform_artist_rows", "catalog_fetch_gaps"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_catalog_result_matches_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, source), getattr(jobs, f"{name.upper()}_SQL"), source)


def test_title_case_matches_python_on_all_names(spark, sf_small):
    names = (jobs.flatten_album_payloads(spark, sf_small)
             .select(F.explode(F.array("track_name", "album_name")).alias("s")).distinct())
    extra = spark.createDataFrame([("don't stop",), ("anti-hero (live)",), ("1st of MAY",), ("ÉCOLE d'été",),
                                   ("",), (None,), ("x2y",)], "s string")
    rows = names.unionByName(extra).select("s", title_case("s").alias("t")).collect()
    for r in rows:
        assert r.t == (None if r.s is None else r.s.title()), r.s


def test_partial_dates(spark):
    df = spark.createDataFrame([("2020",), ("2020-05",), ("2020-05-17",), ("0000",), ("",), ("junk",),
                                ("2020-13",), (None,), ("1500-02-30",), ("1500",)], "s string")
    got = [r[0] for r in df.select(parse_partial_date("s").cast("string")).collect()]
    assert got == ["2020-01-01 00:00:00", "2020-05-01 00:00:00", "2020-05-17 00:00:00", None, None, None, None,
                   None, None, "1500-01-01 00:00:00"]


def _responses(spark, docs):
    # Made-up API responses for the test.
    rows = [(i, "albums", "ids=x", 200, json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "seq long, endpoint string, request string, status long, body string")


def test_flatten_then_first_artist(spark):
    album = {"id": "al1", "name": "a", "album_type": "album", "artists": [{"id": "(x1)"}, {"id": "x2"}],
             "tracks": {"items": [{"id": f"t{i}", "name": "don't", "artists": [{"name": "n"}]} for i in range(3)]}}
    empty = {"id": "al2", "name": "b", "artists": [], "tracks": {"items": [{"id": "t9"}]}}
    resp = _responses(spark, [{"albums": [album, None, empty]}])
    flat = catalog.flatten_albums(resp)
    assert flat.count() == 6
    first = catalog.first_album_row_per_track(flat)
    assert sorted((r.track_id, r.artist_id) for r in first.collect()) == [("t0", "(x1)"), ("t1", "(x1)"),
                                                                          ("t2", "(x1)")]
    clean = plans.clean_album_rows(first).collect()
    assert {r.artist_id for r in clean} == {"x1"} and {r.track_name for r in clean} == {"Don'T"}
    assert {r.label for r in clean} == {""} and {r.total_tracks for r in clean} == {0}


def test_artist_details_defaults(spark):
    body = {"artists": [None, {"id": "a", "genres": [str(i) for i in range(7)]}, {"id": "b", "name": "B"}]}
    resp = spark.createDataFrame([(1, "artists", "", 200, json.dumps(body))],
                                 "seq long, endpoint string, request string, status long, body string")
    got = {r.artist_id: r for r in catalog.artist_details(resp).collect()}
    assert got["a"].followers == 0 and got["a"].name == "" and got["a"].genre_4 == "4"
    assert got["b"].genre_0 is None and got["a"].position == 1


def test_discography_and_ingest(spark, sf_small):
    disc = jobs.artist_discography(spark, sf_small).collect()
    assert disc and all(r.popularity is not None for r in disc)
    counts = {r.table_name: r.row_count for r in jobs.ingest_music_catalog(spark, sf_small).collect()}
    assert set(counts) == {"album_tracks", "track_stats", "artist_profiles"} and counts["album_tracks"] > 0


def test_unknown_artist_fails(spark, sf_small):
    from millrace.sources.tables import read_source
    with pytest.raises(plans.UnknownArtistError):
        plans.artist_discography(read_source(spark, sf_small, "catalog_responses"), "Nobody At All")


def test_discography_values(spark):
    """Made-up responses: two albums of one name, a compilation, another artist, and tracks without details."""
    import datetime as dt
    import json

    def album(id_, name, kind, released, tracks, artists=(("m", "Mara"),)):
        return {"id": id_, "name": name, "album_type": kind, "release_date": released,
                "artists": [{"id": i, "name": n} for i, n in artists], "tracks": {"items": [{"id": t} for t in tracks]}}

    def track(id_, **known):
        return {"id": id_, "name": id_.upper(), "artists": [{"name": "Mara"}, {"name": "Guest"}]} | known

    bodies = [("albums", [album("a1", "First", "album", "2001", ["t1", "t2"]), None]),
              ("albums", [album("a2", "First", "album", "2002-05", ["t2", "t3", "t9"]),
                          album("a3", "Hit", "single", "2003-04-05", ["t2"], (("o", "Other"), ("m", "Mara"))),
                          album("a4", "Best of", "compilation", "2004", ["t4"]),
                          album("a5", "Alone", "album", "2005", ["t5"], (("o", "Other"),))]),
              ("tracks", [track("t2", popularity=7, duration_ms=1000), None, track("t3"), track("t4"), track("t5")]),
              ("tracks", [track("t2", popularity=8, duration_ms=2000), track("t1")])]
    rows = [(k, dt.datetime(2024, 6, 1), name, "", 200, json.dumps({name: items})) for k, (name, items) in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "seq long, fetched_at timestamp_ntz, endpoint string, request string, "
                                            "status long, body string")
    found = sorted(map(tuple, plans.artist_discography(responses, "Mara").collect()))
    assert found == [("T2", "Mara", 7, dt.date(2002, 5, 1), 1000), ("T2", "Mara", 7, dt.date(2003, 4, 5), 1000),
                     ("T3", "Mara", 0, dt.date(2002, 5, 1), 0)]
