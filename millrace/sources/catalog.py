"""Landed catalogue API responses, parsed on executors.

Responses are stored one per row as ``(seq, fetched_at, endpoint, request,
status, body)``; ``seq`` is the arrival order.  Only status-200 responses
count (rate-limit notices carry an error body and are retried later).  Every
explode keeps its zero-based position, because Spark has no row order and
later steps pick "the first" album, artist or track by these positions.

JSON defaults apply to absent keys and explicit nulls alike (``from_json``
cannot tell them apart): absent text becomes '', absent numbers 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import pluck, widen_array

ALBUM_SEARCH_SCHEMA = "struct<albums: struct<items: array<struct<id: string, name: string, album_type: string>>>>"
ALBUM_SCHEMA = ("struct<id: string, name: string, album_type: string, total_tracks: bigint, release_date: string, "
                "label: string, popularity: bigint, artists: array<struct<id: string, name: string>>, "
                "tracks: struct<items: array<struct<id: string, name: string, track_number: bigint, "
                "duration_ms: bigint, artists: array<struct<name: string>>>>>>")
ALBUMS_SCHEMA = f"struct<albums: array<{ALBUM_SCHEMA}>>"
TRACK_SCHEMA = ("struct<id: string, name: string, popularity: bigint, explicit: boolean, duration_ms: bigint, "
                "artists: array<struct<name: string>>>")
TRACKS_SCHEMA = f"struct<tracks: array<{TRACK_SCHEMA}>>"
ARTISTS_SCHEMA = ("struct<artists: array<struct<id: string, name: string, popularity: bigint, "
                  "genres: array<string>, followers: struct<total: bigint>>>>")
TRACK_SEARCH_SCHEMA = "struct<tracks: struct<items: array<struct<name: string, album: struct<release_date: string>>>>>"

GENRE_COLUMNS = 5


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful responses of one endpoint (both filters reach the scan)."""
    return responses.where((F.col("status") == 200) & (F.col("endpoint") == endpoint))


def _text(c):
    return F.coalesce(c, F.lit(""))


def _number(c):
    return F.coalesce(c, F.lit(0)).cast("long")


def album_search_ids(responses: DataFrame) -> DataFrame:
    """``(seq, position, album_id)`` for every item of every album-search page,
    duplicates kept; pages without items give nothing."""
    pages = ok_responses(responses, "search/albums").select(
        "seq", F.from_json("body", ALBUM_SEARCH_SCHEMA).alias("j"))
    items = pages.select("seq", F.posexplode(F.col("j.albums.items")).alias("position", "item"))
    return items.select("seq", F.col("position").cast("long"), F.col("item.id").alias("album_id"))


def album_entries(responses: DataFrame) -> DataFrame:
    """``(seq, album_pos, album)`` for every non-null album of the album-detail responses."""
    docs = ok_responses(responses, "albums").select("seq", F.from_json("body", ALBUMS_SCHEMA).alias("j"))
    albums = docs.select("seq", F.posexplode(F.col("j.albums")).alias("album_pos", "album"))
    return albums.where(F.col("album").isNotNull()).withColumn("album_pos", F.col("album_pos").cast("long"))


def flatten_albums(responses: DataFrame) -> DataFrame:
    """One row per (album, album artist, track item), keeping all positions.

    Albums without artists or without track items give no rows (the explodes
    are inner).  Columns: ``seq, album_pos, artist_pos, track_pos, album_id,
    album_name, album_type, total_tracks, release_date, label,
    album_popularity, artist_id, track_id, track_name, track_number,
    duration_ms, track_artists``.
    """
    albums = album_entries(responses)
    by_artist = albums.select("seq", "album_pos", "album",
                              F.posexplode(F.col("album.artists")).alias("artist_pos", "artist"))
    rows = by_artist.select("seq", "album_pos", "artist_pos", "album", "artist",
                            F.posexplode(F.col("album.tracks.items")).alias("track_pos", "track"))
    a, t = F.col("album"), F.col("track")
    return rows.select(
        "seq", "album_pos", F.col("artist_pos").cast("long"), F.col("track_pos").cast("long"),
        _text(a.id).alias("album_id"), _text(a["name"]).alias("album_name"),
        _text(a.album_type).alias("album_type"), _number(a.total_tracks).alias("total_tracks"),
        _text(a.release_date).alias("release_date"), _text(a.label).alias("label"),
        _number(a.popularity).alias("album_popularity"), _text(F.col("artist.id")).alias("artist_id"),
        _text(t.id).alias("track_id"), _text(t["name"]).alias("track_name"),
        _number(t.track_number).alias("track_number"), _number(t.duration_ms).alias("duration_ms"),
        F.transform(pluck(t.artists, "name"), _text).alias("track_artists"))


def first_row_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row of each key that comes first by ``order``.

    A partial ``min`` over ``struct(order..., rest...)``: rows of a key merge
    map-side, so a track listed on thousands of albums does not gather its
    rows in one task, and the winner never depends on row order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in order + rest]).select(*df.columns)


def first_album_row_per_track(flattened: DataFrame) -> DataFrame:
    """One flattened row per track id: the first album artist of the first album it appears on."""
    return first_row_per_key(flattened, "track_id", ["seq", "album_pos", "artist_pos", "track_pos"])


def track_details(responses: DataFrame) -> DataFrame:
    """``(seq, position, track_id, track_popularity, explicit)`` per non-null
    track of the track-detail responses; a track fetched twice gives two rows."""
    docs = ok_responses(responses, "tracks").select("seq", F.from_json("body", TRACKS_SCHEMA).alias("j"))
    items = docs.select("seq", F.posexplode(F.col("j.tracks")).alias("position", "t")).where(F.col("t").isNotNull())
    return items.select("seq", F.col("position").cast("long"), _text(F.col("t.id")).alias("track_id"),
                        _number(F.col("t.popularity")).alias("track_popularity"),
                        F.coalesce(F.col("t.explicit"), F.lit(False)).alias("explicit"))


def track_detail_records(responses: DataFrame) -> DataFrame:
    """Full track-detail records ``(seq, position, track)`` of non-null tracks."""
    docs = ok_responses(responses, "tracks").select("seq", F.from_json("body", TRACKS_SCHEMA).alias("j"))
    return (docs.select("seq", F.posexplode(F.col("j.tracks")).alias("position", "track"))
            .where(F.col("track").isNotNull()))


def artist_details(responses: DataFrame) -> DataFrame:
    """``(seq, position, artist_id, name, artist_popularity, followers,
    genre_0 .. genre_4)`` per non-null artist; later genres are dropped."""
    docs = ok_responses(responses, "artists").select("seq", F.from_json("body", ARTISTS_SCHEMA).alias("j"))
    items = (docs.select("seq", F.posexplode(F.col("j.artists")).alias("position", "a"))
             .where(F.col("a").isNotNull()))
    return items.select("seq", F.col("position").cast("long"), F.col("a.id").alias("artist_id"),
                        _text(F.col("a.name")).alias("name"),
                        _number(F.col("a.popularity")).alias("artist_popularity"),
                        _number(F.col("a.followers.total")).alias("followers"),
                        *widen_array(F.col("a.genres"), "genre_", GENRE_COLUMNS))


def track_search_rows(responses: DataFrame) -> DataFrame:
    """``(seq, position, track_name, release_date, request)`` per found track,
    all pages concatenated, repeats kept; release date text as given."""
    docs = ok_responses(responses, "search/tracks").select(
        "seq", "request", F.from_json("body", TRACK_SEARCH_SCHEMA).alias("j"))
    items = docs.select("seq", "request", F.posexplode(F.col("j.tracks.items")).alias("position", "t"))
    return items.select("seq", F.col("position").cast("long"), F.col("t.name").alias("track_name"),
                        F.col("t.album.release_date").alias("release_date"), "request")
