"""File loads and the session stream on files built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.jobs import sessions as jobs
from millrace.streaming import session_join


def land(spark, folder, rows, schema, name):
    """Land one Parquet file, as a folder of its own."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_session_stream_pairs_late_rows_once(spark, tmp_path, monkeypatch):
    channels, times, out = (str(tmp_path / n) for n in ("channels", "times", "out"))
    c, t = [(k, f"s{k % 7}", "web") for k in range(12)], [(f"s{k % 7}", f"2024-01-{k + 1:02}") for k in range(9)]
    sent_c, sent_t = [], []
    for step in (2, 0, 1):  # files arrive out of the order of their days
        land(spark, channels, c[step::3], session_join.CHANNEL_SCHEMA, f"day={step}")
        day = spark.createDataFrame(t[step::3], "session_id string, day string")
        day.select("session_id", F.col("day").cast("timestamp_ntz").alias("ts")).coalesce(1).write.parquet(
            f"{times}/day={step}")
        sent_c += c[step::3]
        sent_t += t[step::3]
        if step == 0:  # stop after the rows are stored but before they are paired
            write = session_join.write_batch

            def stop(df, folder, batch_id):
                if folder.endswith("side=times"):
                    raise RuntimeError("stopped")
                write(df, folder, batch_id)

            with monkeypatch.context() as patched:
                patched.setattr(session_join, "write_batch", stop)
                try:
                    jobs.stream_session_summary(spark, channels, times, out)
                except Exception as error:
                    assert "stopped" in str(error)
                else:
                    raise AssertionError("the run was not stopped")
            continue
        got = sorted((r.user_id, r.session_id, str(r.ts)[:10])
                     for r in jobs.stream_session_summary(spark, channels, times, out).collect())
        assert got == sorted((u, s, d) for u, s, _ in sent_c for s2, d in sent_t if s == s2)


def test_loader_takes_one_header_and_rejects_unreadable_values(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "user_session_channel").mkdir(parents=True)
    (root / "session_timestamp").mkdir()
    # Made-up landed files for the test.
    (root / "user_session_channel" / "a.csv").write_text(
        "user_id,session_id,channel\n1,a,x\nuser_id,session_id,channel\n2,b,y\nnobody,c,z\n")
    (root / "session_timestamp" / "a.csv").write_text("session_id,ts\na,2024-01-01 10:00:00\nb,not a time\n")
    out = str(tmp_path / "out")
    assert sorted(map(tuple, jobs.load_session_files(spark, str(root), out).collect())) == [(1, "a", "x"), (2, "b", "y")]
    reasons = [r["reason"] for folder in ("user_session_channel", "session_timestamp")
               for r in spark.read.parquet(f"{out}/{folder}_quarantine").collect()]
    assert reasons == ["user_id unreadable", "ts unreadable"]


def test_copy_records_files_without_rows(spark, tmp_path):
    from millrace.jobs import sessions
    staged = tmp_path / "in" / sessions.CHANNEL_DIR
    staged.mkdir(parents=True)
    (staged / "20240301.csv").write_text("user_id,session_id,channel\n1,s1,x\n")
    (staged / "20240302.csv").write_text("user_id,session_id,channel\n")
    out = str(tmp_path / "out")
    assert sessions.copy_new_session_files(spark, str(tmp_path / "in"), out).count() == 1
    counts = {r.src_file.split("/")[-1]: r.line_count
              for r in spark.read.parquet(f"{out}/user_session_channel_files").collect()}
    assert counts == {"20240301.csv": 2, "20240302.csv": 1}


def test_load_creates_tables_before_files_land(spark, tmp_path):
    for folder in (jobs.CHANNEL_DIR, jobs.TIME_DIR):
        (tmp_path / "in" / folder).mkdir(parents=True)
    out = str(tmp_path / "out")
    assert jobs.load_session_files(spark, str(tmp_path / "in"), out).count() == 0
    assert spark.read.parquet(f"{out}/session_timestamp").count() == 0
    (tmp_path / "in" / jobs.CHANNEL_DIR / "20240301.csv").write_text("user_id,session_id,channel\n1,s1,x\n")
    assert jobs.load_session_files(spark, str(tmp_path / "in"), out).count() == 1


def test_quoted_line_breaks_survive_a_load(spark, tmp_path):
    from millrace.jobs import sessions
    staged = tmp_path / "stage" / "user_session_channel"
    staged.mkdir(parents=True)
    (tmp_path / "stage" / "session_timestamp").mkdir()
    # Made-up landed files for the test.
    (staged / "20240101.csv").write_text('user_id,session_id,channel\n1,a,"x\ny"\n\n2,b,"say ""hi"""\nz,c,q\n')
    (staged / "20240102.csv").write_text("user_id,session_id\n3,d\n")
    (staged / "20240103.csv").write_text('user_id,session_id\n4,"e\n"\n')
    loaded = sessions.load_session_files(spark, str(tmp_path / "stage"), str(tmp_path / "out"))
    assert sorted(map(tuple, loaded.collect())) == [
        (1, "a", "x\ny"), (2, "b", 'say "hi"'), (3, "d", "direct"), (4, "e\n", "direct")]
    rejected = spark.read.parquet(str(tmp_path / "out" / "user_session_channel_quarantine"))
    assert [(r.session_id, r.src_file, r.reason) for r in rejected.collect()] == [
        ("c", "user_session_channel/20240101.csv", "user_id unreadable")]
