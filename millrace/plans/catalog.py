"""Catalogue ingest: landed API responses to the three raw music tables,
plus the search-result reports and an artist's discography.

The ingest is three lazy plans over the same parsed responses, each ending
in its own table replace.  Only de-duplication per track and the id
semi-joins shuffle; the id sets are distinct keys, which AQE broadcasts when
their measured size allows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import day_strings, parse_partial_date
from millrace.functions.text import strip_chars, title_case
from millrace.operators.table_store import TableStore
from millrace.sources import catalog

# Characters removed from artist ids.
ID_JUNK = "()'"
LOAD_DATE = dt.date(2024, 6, 1)
ALBUM_TYPES = ["album", "single"]


def clean_album_rows(first_rows: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Raw album-track rows from de-duplicated flattened rows: cleaned artist
    ids, seconds, title-cased names, parsed release dates, the load date."""
    return first_rows.select(
        "track_id", title_case("track_name").alias("track_name"), "track_number", "duration_ms",
        (F.col("duration_ms") / 1000).alias("duration_sec"), "album_id",
        title_case("album_name").alias("album_name"), "album_type", "total_tracks",
        parse_partial_date("release_date").alias("release_date"), "label", "album_popularity",
        strip_chars("artist_id", ID_JUNK).alias("artist_id"),
        F.get(F.col("track_artists"), 0).alias("artist_0"),
        F.lit(load_date).alias("ingestion_date"))


def album_artist_ids(first_rows: DataFrame) -> DataFrame:
    """Distinct cleaned album-artist ids (the ids whose details are fetched)."""
    return first_rows.select(strip_chars("artist_id", ID_JUNK).alias("artist_id")).distinct()


def lookup_artist_details(details: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Artist details whose id the album rows reference, repeats kept."""
    return details.join(album_artist_ids(first_rows), "artist_id", "left_semi").select(*details.columns)


def conform_track_rows(track_details: DataFrame, first_rows: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Raw track-stats rows: details of the tracks the album rows name."""
    ids = first_rows.select("track_id").distinct()
    return (track_details.join(ids, "track_id", "left_semi")
            .select("track_id", "track_popularity", "explicit", F.lit(load_date).alias("ingestion_date")))


def conform_artist_rows(artist_rows: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Raw artist-profile rows, NULL-padded genres, stamped with the load date."""
    return artist_rows.select("artist_id", "name", "artist_popularity", "followers",
                              *[f"genre_{i}" for i in range(catalog.GENRE_COLUMNS)],
                              F.lit(load_date).alias("ingestion_date"))


def ingest(store: TableStore, responses: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Replace the raw ``album_tracks``, ``track_stats`` and ``artist_profiles``
    tables from landed responses; returns ``(table_name, row_count)``."""
    first = catalog.first_album_row_per_track(catalog.flatten_albums(responses))
    store.replace("_first_album_rows", first)
    first = store.read("_first_album_rows")
    store.replace("album_tracks", clean_album_rows(first, load_date))
    store.replace("track_stats", conform_track_rows(catalog.track_details(responses), first, load_date))
    store.replace("artist_profiles", conform_artist_rows(
        lookup_artist_details(catalog.artist_details(responses), first), load_date))
    counts = [store.read(t).select(F.lit(t).alias("table_name")).groupBy("table_name").count()
              for t in ("album_tracks", "track_stats", "artist_profiles")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).withColumnRenamed("count", "row_count")


def fetch_gaps(responses: DataFrame) -> DataFrame:
    """``(kind, id, times_asked)``: ids that responses name but never deliver.

    Album searches name albums, and albums name their artists and tracks.
    ``times_asked`` counts the responses, failed ones too, whose request listed the id.
    """
    def entry(kind: str, id_: Column, what: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), id_.alias("id"), F.lit(what).alias("what"))

    album = F.col("album")
    in_albums = F.array(F.array(entry("album", album["id"], "delivered")),
                        F.transform(album["artists"], lambda a: entry("artist", a["id"], "named")),
                        F.transform(album["tracks"]["items"], lambda t: entry("track", t["id"], "named")))
    kind = F.regexp_extract("endpoint", "^(album|track|artist)s$", 1)
    asked = F.array_distinct(F.split(F.regexp_extract("request", "ids=([^&]*)", 1), ","))
    entries = [
        catalog.album_search_ids(responses).select(entry("album", F.col("album_id"), "named").alias("e")),
        catalog.album_entries(responses).select(F.explode(F.flatten(F.array_compact(in_albums))).alias("e")),
        catalog.track_detail_records(responses).select(entry("track", F.col("track.id"), "delivered").alias("e")),
        catalog.artist_details(responses).select(entry("artist", F.col("artist_id"), "delivered").alias("e")),
        responses.where(kind != "").select(kind.alias("kind"), F.explode(asked).alias("id"), F.lit("asked").alias("what"))
        .select(F.struct("kind", "id", "what").alias("e"))]
    counts = (reduce(DataFrame.unionAll, entries).select("e.*").where(F.col("id") != "").groupBy("kind", "id")
              .agg(*[F.count_if(F.col("what") == what).alias(what) for what in ("named", "delivered", "asked")]))
    return (counts.where((F.col("named") > 0) & (F.col("delivered") == 0))
            .select("kind", "id", F.col("asked").alias("times_asked")))


def track_search_counts_by_year(search_rows: DataFrame) -> DataFrame:
    """Found tracks per searched year (the four digits after ``year:``)."""
    year = F.nullif(F.regexp_extract("request", r"year:(\d{4})", 1), F.lit("")).cast("long")
    return search_rows.groupBy(year.alias("search_year")).agg(F.count(F.lit(1)).alias("track_count"))


def released_recently(search_rows: DataFrame, as_of: dt.date = LOAD_DATE, days: int = 6) -> DataFrame:
    """Found tracks whose release-date text is exactly one of the last ``days``
    days (``YYYY-MM-DD``); year-only or month-only texts never match."""
    wanted = day_strings(as_of, days)
    return (search_rows.where(F.col("release_date").isin(wanted))
            .select("seq", "position", "track_name", F.to_date("release_date").alias("release_day")))


def recent_release_counts(spark: SparkSession, search_rows: DataFrame, as_of: dt.date = LOAD_DATE,
                          days: int = 6) -> DataFrame:
    """Tracks found per release day over the last ``days`` days, 0 when none
    (always ``days`` rows)."""
    calendar = spark.range(days).select(F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("release_day"))
    counts = released_recently(search_rows, as_of, days).groupBy("release_day").agg(
        F.count(F.lit(1)).alias("track_count"))
    return (calendar.join(counts, "release_day", "left")
            .select("release_day", F.coalesce("track_count", F.lit(0)).cast("long").alias("track_count")))


class UnknownArtistError(LookupError):
    """No album-artist entry carries the requested name."""


def artist_discography(responses: DataFrame, artist: str) -> DataFrame:
    """Tracks of the artist's albums and singles, one album per name.

    The artist id is that of the first album-artist entry (by seq, album and
    artist position) whose name equals ``artist``; none raises
    :class:`UnknownArtistError`.  Per album name the last entry (by seq and
    position) is kept; each of its track items joins the first detail record
    of the same id, and items without one are skipped.
    """
    albums = catalog.album_entries(responses)
    entries = albums.select("seq", "album_pos", F.posexplode(F.col("album.artists")).alias("artist_pos", "a"))
    hit = (entries.where(F.col("a.name") == F.lit(artist))
           .agg(F.min(F.struct("seq", "album_pos", "artist_pos", F.col("a.id").alias("id"))).alias("m"))
           .first())
    if hit is None or hit["m"] is None:
        raise UnknownArtistError(f"no artist named {artist!r} in the album responses")
    artist_id = hit["m"]["id"]
    mine = albums.where(F.exists(F.col("album.artists"), lambda x: x["id"] == F.lit(artist_id))
                        & F.col("album.album_type").isin(ALBUM_TYPES))
    last = (mine.groupBy(F.col("album.name").alias("album_name"))
            .agg(F.max(F.struct("seq", "album_pos", "album")).alias("m"))
            .select(F.col("m.album").alias("album")))
    items = last.select(F.col("album.release_date").alias("release_text"),
                        F.explode(F.col("album.tracks.items")).alias("item"))
    details = (catalog.track_detail_records(responses)
               .select(F.col("track.id").alias("track_id"), "seq", "position", "track")
               .join(items.select(F.col("item.id").alias("track_id")).distinct(), "track_id", "left_semi"))
    first_detail = (details.groupBy("track_id").agg(F.min(F.struct("seq", "position", "track")).alias("m"))
                    .select("track_id", F.col("m.track").alias("track")))
    rows = items.join(first_detail, items["item.id"] == first_detail["track_id"])
    t = F.col("track")
    return rows.select(
        t["name"].alias("track_name"), F.get(t.artists, 0)["name"].alias("artist_name"),
        F.coalesce(t.popularity, F.lit(0)).cast("long").alias("popularity"),
        parse_partial_date("release_text").cast("date").alias("release_date"),
        F.coalesce(t.duration_ms, F.lit(0)).cast("long").alias("duration_ms"))
