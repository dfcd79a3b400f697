"""Channel paths and the erasure of inactive users, on the given tables and on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millrace.jobs import sessions as jobs
from millrace.operators.table_store import TableStore
from millrace.plans import erasure
from millrace.plans.channel_paths import channel_paths
from tests.conftest import data_root
from tests.oracle import assert_same_rows

BEFORE = dt.datetime(2024, 4, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["channel_paths", "erase_inactive_users"])
def test_result_matches_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    assert assert_same_rows(getattr(jobs, name)(spark, source), getattr(jobs, f"{name.upper()}_SQL"), source)


def test_moves_between_channels(spark):
    day = dt.datetime(2024, 3, 1, 5)
    rows = [(1, "a", " Email", day), (1, "a", " Email", day), (1, "b", "web", day + dt.timedelta(minutes=30)),
            (1, "c", None, day + dt.timedelta(days=40, minutes=30)), (2, "d", "EMAIL", day), (2, "e", "web ", day),
            (2, "f", "email", day + dt.timedelta(hours=1)), (3, "g", "web", None), (None, "h", "web", day)]
    summary = spark.createDataFrame(rows, "user_id long, session_id string, channel string, ts timestamp_ntz")
    found = {(r.from_channel, r.to_channel): tuple(r)[2:] for r in channel_paths(summary).collect()}
    assert found == {("email", "web"): (2, 2, 1.0, 0.25), ("web", None): (1, 1, 0.5, 960.0), ("web", "email"): (1, 1, 0.5, 1.0)}


def warehouse(spark, folder):
    """User 1 left in March, 2 came back in May, 3 has no known time; session ``both`` has two users."""
    march, may = dt.datetime(2024, 3, 5), dt.datetime(2024, 5, 5)
    store = TableStore(spark, str(folder))
    store.replace("session_channels", spark.createDataFrame(
        [(1, "old", "web"), (1, "old", "web"), (1, "both", "web"), (2, "both", None), (2, "new", "web"),
         (3, "untimed", "web"), (None, "nobody", "web"), (1, None, "web")],
        "user_id long, session_id string, channel string"))
    store.replace("session_times", spark.createDataFrame(
        [("old", march), ("old", march), ("both", march), ("new", may), ("untimed", None), ("nobody", march),
         ("alone", march), (None, march)], "session_id string, ts timestamp_ntz"))
    store.replace("session_summary", store.read("session_channels").join(store.read("session_times"), "session_id")
                  .select("user_id", "session_id", "channel", "ts"))
    return store


EXPECTED = {("session_channels", 8, 4, 4), ("session_times", 8, 2, 6), ("session_summary", 9, 5, 4)}


def test_erasure_leaves_no_row_behind(spark, tmp_path):
    store = warehouse(spark, tmp_path)
    assert {tuple(r) for r in erasure.erase_inactive_users(store, BEFORE).collect()} == EXPECTED
    assert store.read("session_channels").where("user_id = 1").isEmpty()
    assert {r.session_id for r in store.read("session_times").collect()} == {"both", "new", "untimed", "nobody", "alone", None}
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/session_channels")
    assert files.where(F.col("user_id") == 1).isEmpty()
    assert all(r.rows_deleted == 0 for r in erasure.erase_inactive_users(store, BEFORE).collect())


@pytest.mark.parametrize("table", ["session_channels", "session_times", "session_summary", "_erased_users"])
def test_stopped_erasure_is_completed(spark, tmp_path, table):
    store = warehouse(spark, tmp_path)
    if table == "_erased_users":  # the list is there already, so the run stops while it clears it
        erasure.plan_erasure(store, BEFORE)
    write = store.replace

    def fail(name, *args, **kwargs):
        if name == table:
            raise OSError("stopped")
        return write(name, *args, **kwargs)

    store.replace = fail
    with pytest.raises(OSError):
        erasure.erase_inactive_users(store, BEFORE)
    again = TableStore(spark, str(tmp_path))
    assert {tuple(r) for r in erasure.erase_inactive_users(again, BEFORE).collect()} == EXPECTED
