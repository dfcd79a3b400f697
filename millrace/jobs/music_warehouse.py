"""The whole music warehouse from landed catalogue responses, rebuilt only where something changed.

Each table keeps a note of what it was built from: raw tables of a fingerprint of
the responses, models and marts of the rows of their raw tables.  A table whose
note still holds keeps its version.  The manifest is written last, so a run that
died is completed by the next one, and a run over the same responses writes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import music as jobs
from millrace.operators import quality, snapshots
from millrace.operators.history_store import HistoryStore
from millrace.operators.table_store import TableStore
from millrace.plans import catalog as ingest
from millrace.plans import music
from millrace.session import work_dir
from millrace.sources import catalog
from millrace.sources.tables import read_source

# The raw tables behind each staging model (listed by its name in the manifest and in the store) and each mart.
ALBUMS, TRACKS, ARTISTS = "album_tracks", "track_stats", "artist_profiles"
PAIRS, ALL = (ALBUMS, TRACKS), (ALBUMS, TRACKS, ARTISTS)
STAGING = {"stage_albums": "albums", "stage_tracks": "tracks", "stage_artists": "artist"}
STAGED_FROM = {"albums": (ALBUMS,), "tracks": (TRACKS,), "artist": (ARTISTS,), "track_albums": PAIRS}
MARTS = {
    "album_overview": (ALBUMS,), "album_type_distribution": (ALBUMS,), "avg_album_popularity_by_year": (ALBUMS,),
    "label_performance": (ALBUMS,), "longest_tracks": (ALBUMS,), "one_hit_wonders": (ALBUMS,),
    "track_length_trend": (ALBUMS,),
    "artist_summary": (ARTISTS,), "genre_popularity": (ARTISTS,), "top_artist_by_followers": (ARTISTS,),
    "top_artist_by_popularity": (ARTISTS,),
    "avg_popularity": PAIRS, "explicit_vs_clean": PAIRS, "short_popular_tracks": PAIRS, "top_tracks": PAIRS,
    "top_tracks_by_day": PAIRS,
    "explicit_percent_by_genre": ALL, "top_artists_followers_and_popularity": ALL,
}


def fingerprint(rows: DataFrame) -> str:
    """A short text that changes when rows are added, removed or altered, but not with their order."""
    # A hash per row, summed up: partial sums merge in any order and repeated rows count.
    hashes = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return ":".join(str(value or 0) for value in rows.agg(F.count(F.lit(1)), *hashes).first())


def refresh_warehouse(store: TableStore, responses: DataFrame, load_date: dt.date = ingest.LOAD_DATE) -> DataFrame:
    """Bring all tables up to date with ``responses``; returns the manifest ``(layer, table_name, n_rows)``.

    Each table is replaced in one step.  The declared checks run on the built
    tables (``check_report``); only if all pass does the popularity history grow.
    """
    landed = f"{load_date} {fingerprint(responses)}"
    if store.note("manifest") == landed:
        return store.read("manifest")

    if any(store.note(name) != landed for name in ALL):
        store.replace("_first_album_rows", catalog.first_album_row_per_track(catalog.flatten_albums(responses)))
        first = store.read("_first_album_rows")
        artists = ingest.lookup_artist_details(catalog.artist_details(responses), first)
        for name, rows in {ALBUMS: ingest.clean_album_rows(first, load_date),
                           TRACKS: ingest.conform_track_rows(catalog.track_details(responses), first, load_date),
                           ARTISTS: ingest.conform_artist_rows(artists, load_date)}.items():
            store.replace(name, rows, note=landed)
    raw = {name: store.read(name) for name in ALL}
    prints = {name: fingerprint(rows) for name, rows in raw.items()}

    def outdated(tables: dict[str, tuple[str, ...]]) -> dict[str, str]:
        notes = {name: " ".join(prints[source] for source in sources) for name, sources in tables.items()}
        return {name: note for name, note in notes.items() if store.note(name) != note}

    staged = {"albums": music.stage_albums(raw[ALBUMS]), "tracks": music.stage_tracks(raw[TRACKS]),
              "artist": music.stage_artists(raw[ARTISTS])}
    staged["track_albums"] = music.track_album_rows(staged["tracks"], staged["albums"])
    store.replace_all(staged, outdated(STAGED_FROM))
    models = jobs.music_models(raw[ARTISTS], {name: store.read(name) for name in staged})
    store.replace_all(models, outdated(MARTS))

    built = {name: store.read(name) for name in models}
    store.replace("check_report", quality.run_checks(built, quality.MUSIC_CHECKS))
    if store.read("check_report").where(F.col("status") != "pass").isEmpty():
        HistoryStore(store, "top_tracks_snapshot", "track_id").apply(
            lambda current: snapshots.snapshot_by_check(current, built["tracks"], "track_id", ["track_popularity"],
                                                        dt.datetime.combine(load_date, dt.time())),
            snapshots.empty_history(built["tracks"]))
    tables = [*[("raw", name, rows) for name, rows in raw.items()],
              *[("staging", name, built[model]) for name, model in STAGING.items()],
              *[("mart", name, built[name]) for name in MARTS]]
    counts = [rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows") for layer, name, rows in tables]
    store.replace("manifest", reduce(DataFrame.unionAll, counts), note=landed)
    return store.read("manifest")


def refresh_music_warehouse(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Raw tables, staging models and marts from the landed ``catalog_responses``, with their row counts.

    Pass the same ``store`` on every run to keep the history and whatever did not change.
    """
    store = store or TableStore(spark, work_dir(spark, "music-warehouse"))
    return refresh_warehouse(store, read_source(spark, source_dir, "catalog_responses"))
