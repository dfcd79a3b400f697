"""Catalogue ingest results as ``(spark, source_dir)`` jobs over the landed
``catalog_responses`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.table_store import TableStore
from millrace.plans import catalog as plans
from millrace.plans import payload_fields
from millrace.session import work_dir
from millrace.sources import catalog
from millrace.sources.tables import read_source

DISCOGRAPHY_ARTIST = "Lumen Varo"


def _responses(spark, source_dir):
    return read_source(spark, source_dir, "catalog_responses")


def _first_rows(spark, source_dir):
    return catalog.first_album_row_per_track(catalog.flatten_albums(_responses(spark, source_dir)))


def _ok(endpoint: str) -> str:
    return f"FROM catalog_responses WHERE status = 200 AND endpoint = '{endpoint}'"


def album_search_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.album_search_ids(_responses(spark, source_dir))


ALBUM_SEARCH_IDS_SQL = f"""
WITH r AS (SELECT seq, from_json(body, '{{"albums": {{"items": [{{"id": "VARCHAR"}}]}}}}').albums.items AS arr
           {_ok('search/albums')}),
e AS (SELECT seq, arr, generate_subscripts(arr, 1) AS i FROM r)
SELECT seq, CAST(i - 1 AS BIGINT) AS position, arr[i].id AS album_id FROM e
"""

_ALBUM_JSON = ('{"albums": [{"id": "VARCHAR", "name": "VARCHAR", "album_type": "VARCHAR", "total_tracks": "BIGINT", '
               '"release_date": "VARCHAR", "label": "VARCHAR", "popularity": "BIGINT", "artists": [{"id": "VARCHAR"}], '
               '"tracks": {"items": [{"id": "VARCHAR", "name": "VARCHAR", "track_number": "BIGINT", '
               '"duration_ms": "BIGINT", "artists": [{"name": "VARCHAR"}]}]}}]}')


def flatten_album_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.flatten_albums(_responses(spark, source_dir))


_FLAT_SQL = f"""
WITH r AS (SELECT seq, from_json(body, '{_ALBUM_JSON}').albums AS arr {_ok('albums')}),
a AS (SELECT seq, i - 1 AS album_pos, arr[i] AS al FROM (SELECT seq, arr, generate_subscripts(arr, 1) AS i FROM r)),
ar AS (SELECT seq, album_pos, al, j - 1 AS artist_pos, al.artists[j] AS artist
       FROM (SELECT *, generate_subscripts(al.artists, 1) AS j FROM a WHERE al IS NOT NULL)),
tr AS (SELECT seq, album_pos, artist_pos, al, artist, k - 1 AS track_pos, al.tracks.items[k] AS t
       FROM (SELECT *, generate_subscripts(al.tracks.items, 1) AS k FROM ar))
SELECT seq, CAST(album_pos AS BIGINT) AS album_pos, CAST(artist_pos AS BIGINT) AS artist_pos,
       CAST(track_pos AS BIGINT) AS track_pos,
       coalesce(al.id, '') AS album_id, coalesce(al.name, '') AS album_name, coalesce(al.album_type, '') AS album_type,
       coalesce(al.total_tracks, 0) AS total_tracks, coalesce(al.release_date, '') AS release_date,
       coalesce(al.label, '') AS label, coalesce(al.popularity, 0) AS album_popularity,
       coalesce(artist.id, '') AS artist_id, coalesce(t.id, '') AS track_id, coalesce(t.name, '') AS track_name,
       coalesce(t.track_number, 0) AS track_number, coalesce(t.duration_ms, 0) AS duration_ms,
       list_transform(coalesce(t.artists, []), lambda x: x.name) AS track_artists
FROM tr
"""
FLATTEN_ALBUM_PAYLOADS_SQL = _FLAT_SQL


def first_artist_per_track(spark: SparkSession, source_dir: str) -> DataFrame:
    return _first_rows(spark, source_dir).select("track_id", "album_id", "artist_id", "track_pos")


_FIRST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY seq, album_pos, artist_pos, track_pos) AS rn
  FROM ({_FLAT_SQL}) f) WHERE rn = 1
"""
FIRST_ARTIST_PER_TRACK_SQL = f"SELECT track_id, album_id, artist_id, track_pos FROM ({_FIRST_SQL}) x"


def clean_album_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw album-tracks table rebuilt from the responses, replaced in one step."""
    store = TableStore(spark, work_dir(spark, "catalog-albums"))
    store.replace("album_tracks", plans.clean_album_rows(_first_rows(spark, source_dir)))
    return store.read("album_tracks")


def parse_track_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.track_details(_responses(spark, source_dir))


_TRACKS_SQL = f"""
WITH r AS (SELECT seq, from_json(body, '{{"tracks": [{{"id": "VARCHAR", "popularity": "BIGINT",
                                          "explicit": "BOOLEAN"}}]}}').tracks AS arr {_ok('tracks')}),
e AS (SELECT seq, i - 1 AS position, arr[i] AS t FROM (SELECT seq, arr, generate_subscripts(arr, 1) AS i FROM r))
SELECT seq, CAST(position AS BIGINT) AS position, coalesce(t.id, '') AS track_id,
       coalesce(t.popularity, 0) AS track_popularity, coalesce(t.explicit, false) AS explicit
FROM e WHERE t IS NOT NULL
"""
PARSE_TRACK_DETAILS_SQL = _TRACKS_SQL


def parse_artist_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.artist_details(_responses(spark, source_dir))


_ARTISTS_SQL = f"""
WITH r AS (SELECT seq, from_json(body, '{{"artists": [{{"id": "VARCHAR", "name": "VARCHAR", "popularity": "BIGINT",
             "genres": ["VARCHAR"], "followers": {{"total": "BIGINT"}}}}]}}').artists AS arr {_ok('artists')}),
e AS (SELECT seq, i - 1 AS position, arr[i] AS a FROM (SELECT seq, arr, generate_subscripts(arr, 1) AS i FROM r))
SELECT seq, CAST(position AS BIGINT) AS position, a.id AS artist_id, coalesce(a.name, '') AS name,
       coalesce(a.popularity, 0) AS artist_popularity, coalesce(a.followers.total, 0) AS followers,
       a.genres[1] AS genre_0, a.genres[2] AS genre_1, a.genres[3] AS genre_2, a.genres[4] AS genre_3,
       a.genres[5] AS genre_4
FROM e WHERE a IS NOT NULL
"""
PARSE_ARTIST_DETAILS_SQL = _ARTISTS_SQL


def parse_track_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.track_search_rows(_responses(spark, source_dir)).drop("request")


_SEARCH_SQL = f"""
WITH r AS (SELECT seq, request, from_json(body, '{{"tracks": {{"items": [{{"name": "VARCHAR",
             "album": {{"release_date": "VARCHAR"}}}}]}}}}').tracks.items AS arr {_ok('search/tracks')}),
e AS (SELECT seq, request, i - 1 AS position, arr[i] AS t
      FROM (SELECT seq, request, arr, generate_subscripts(arr, 1) AS i FROM r))
SELECT seq, CAST(position AS BIGINT) AS position, t.name AS track_name, t.album.release_date AS release_date,
       request FROM e
"""
PARSE_TRACK_SEARCH_SQL = f"SELECT seq, position, track_name, release_date FROM ({_SEARCH_SQL}) s"


def track_search_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.track_search_counts_by_year(catalog.track_search_rows(_responses(spark, source_dir)))


TRACK_SEARCH_COUNTS_BY_YEAR_SQL = f"""
SELECT CAST(nullif(regexp_extract(request, 'year:(\\d{{4}})', 1), '') AS BIGINT) AS search_year,
       count(*) AS track_count
FROM ({_SEARCH_SQL}) s GROUP BY 1
"""


def released_recently(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.released_recently(catalog.track_search_rows(_responses(spark, source_dir)))


_RECENT_SQL = f"""
SELECT seq, position, track_name, CAST(release_date AS DATE) AS release_day FROM ({_SEARCH_SQL}) s
WHERE release_date IN (SELECT strftime(DATE '{plans.LOAD_DATE}' - CAST(i AS INTEGER), '%Y-%m-%d')
                       FROM range(0, 6) t(i))
"""
RELEASED_RECENTLY_SQL = _RECENT_SQL


def recent_release_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.recent_release_counts(spark, catalog.track_search_rows(_responses(spark, source_dir)))


RECENT_RELEASE_COUNTS_SQL = f"""
SELECT CAST(DATE '{plans.LOAD_DATE}' - CAST(i AS INTEGER) AS DATE) AS release_day,
       (SELECT count(*) FROM ({_RECENT_SQL}) r
        WHERE r.release_day = CAST(DATE '{plans.LOAD_DATE}' - CAST(i AS INTEGER) AS DATE)) AS track_count
FROM range(0, 6) t(i)
"""


def album_artist_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.album_artist_ids(_first_rows(spark, source_dir))


_IDS_SQL = f"SELECT DISTINCT translate(artist_id, '()''', '') AS artist_id FROM ({_FIRST_SQL}) f"
ALBUM_ARTIST_IDS_SQL = _IDS_SQL


def lookup_details_by_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.lookup_artist_details(catalog.artist_details(_responses(spark, source_dir)),
                                       _first_rows(spark, source_dir))


_LOOKUP_SQL = f"SELECT * FROM ({_ARTISTS_SQL}) a WHERE artist_id IN ({_IDS_SQL})"
LOOKUP_DETAILS_BY_IDS_SQL = _LOOKUP_SQL


def conform_track_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw track-stats rows of an ingest, replacing the raw track table."""
    store = TableStore(spark, work_dir(spark, "catalog-tracks"))
    store.replace("track_stats", plans.conform_track_rows(catalog.track_details(_responses(spark, source_dir)),
                                                          _first_rows(spark, source_dir)))
    return store.read("track_stats")


CONFORM_TRACK_ROWS_SQL = f"""
SELECT track_id, track_popularity, explicit, DATE '{plans.LOAD_DATE}' AS ingestion_date FROM ({_TRACKS_SQL}) t
WHERE track_id IN (SELECT track_id FROM ({_FIRST_SQL}) f)
"""


def conform_artist_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw artist-profile rows of an ingest, replacing the raw artist table."""
    store = TableStore(spark, work_dir(spark, "catalog-artists"))
    rows = plans.lookup_artist_details(catalog.artist_details(_responses(spark, source_dir)),
                                       _first_rows(spark, source_dir))
    store.replace("artist_profiles", plans.conform_artist_rows(rows))
    return store.read("artist_profiles")


CONFORM_ARTIST_ROWS_SQL = f"""
SELECT artist_id, name, artist_popularity, followers, genre_0, genre_1, genre_2, genre_3, genre_4,
       DATE '{plans.LOAD_DATE}' AS ingestion_date FROM ({_LOOKUP_SQL}) a
"""


def catalog_fetch_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums, tracks and artists that responses name but never deliver, for the next fetch."""
    return plans.fetch_gaps(_responses(spark, source_dir))


CATALOG_FETCH_GAPS_SQL = f"""
WITH al AS (SELECT unnest(from_json(body, '{_ALBUM_JSON}').albums) AS al {_ok('albums')}),
named AS (
  SELECT 'album' AS kind, unnest(from_json(body, '{{"albums": {{"items": [{{"id": "VARCHAR"}}]}}}}').albums.items).id AS id
  {_ok('search/albums')}
  UNION SELECT 'artist', unnest(al.artists).id FROM al UNION SELECT 'track', unnest(al.tracks.items).id FROM al),
delivered AS (
  SELECT 'album' AS kind, al.id AS id FROM al
  UNION SELECT 'track', unnest(from_json(body, '{{"tracks": [{{"id": "VARCHAR"}}]}}').tracks).id {_ok('tracks')}
  UNION SELECT 'artist', unnest(from_json(body, '{{"artists": [{{"id": "VARCHAR"}}]}}').artists).id {_ok('artists')}),
asked AS (SELECT DISTINCT seq, rtrim(endpoint, 's') AS kind, unnest(string_split(replace(request, 'ids=', ''), ',')) AS id
          FROM catalog_responses WHERE endpoint IN ('albums', 'tracks', 'artists'))
SELECT n.kind, n.id, count(a.seq) AS times_asked
FROM named n LEFT JOIN asked a ON a.kind = n.kind AND a.id = n.id
WHERE n.id <> '' AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.kind = n.kind AND d.id = n.id)
GROUP BY n.kind, n.id
"""


def ingest_music_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the three raw music tables; returns their row counts."""
    store = TableStore(spark, work_dir(spark, "catalog-ingest"))
    return plans.ingest(store, _responses(spark, source_dir))


def artist_discography(spark: SparkSession, source_dir: str) -> DataFrame:
    """The discography of one artist, written as its own table in one step."""
    store = TableStore(spark, work_dir(spark, "catalog-discography"))
    store.replace("artist_discography", plans.artist_discography(_responses(spark, source_dir), DISCOGRAPHY_ARTIST))
    return store.read("artist_discography")


def payload_field_inventory(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every field of the landed responses with its types and when it was seen.

    With a caller's store the inventory is kept, and each run reports the fields
    that appeared, vanished or changed type since the one before.
    """
    store = store or TableStore(spark, work_dir(spark, "payload-fields"))
    columns = "endpoint", "seq", "fetched_at", "body"
    series = read_source(spark, source_dir, "price_payloads").withColumn("endpoint", F.lit("daily_series"))
    answers = _responses(spark, source_dir).where("status = 200")
    return payload_fields.update_inventory(store, answers.select(*columns).union(series.select(*columns)))
