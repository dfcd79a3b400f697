"""Keep the session summary current as channel and timestamp files land.

A session's two rows may land any number of days apart, in either order, and
no pair may be lost or counted twice.  Landed rows are therefore stored, and
every micro-batch joins its new rows to the stored rows of the other side: the
history is scanned, but no join state grows with it.

A pair belongs to one batch only.  Every stored batch of timestamps carries the
number of the last channel batch that it saw.  It pairs with channel batches up
to that number, and later channel batches pair with it.  The number is stored
in the same write as the rows, so a batch that is replayed after a failure
makes the same pairs again and overwrites its earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.streaming.file_loads import read_loaded, run_available, write_batch

CHANNEL_SCHEMA = "user_id bigint, session_id string, channel string"
TIME_SCHEMA = "session_id string, ts timestamp_ntz"
SUMMARY_SCHEMA = "user_id bigint, session_id string, channel string, ts timestamp_ntz"


def _written_batches(spark: SparkSession, table_dir: str) -> set[int]:
    """Numbers of the batches whose write was completed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return {int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in found}


def run_summary_stream(spark: SparkSession, channels_path: str, times_path: str, sink_dir: str,
                       checkpoint_dir: str, max_files: int = 100) -> None:
    """Pair everything landed so far and stop; one run at a time.

    ``max_files`` bounds the files of a micro-batch, not the result.
    """
    channels_dir, times_dir = f"{sink_dir}/channels", f"{sink_dir}/times"

    def pair(channels: DataFrame, times: DataFrame, side: str, batch_id: int) -> None:
        summary = channels.join(times, "session_id").select("user_id", "session_id", "channel", "ts")
        write_batch(summary, f"{sink_dir}/summary/side={side}", batch_id)

    def add_channels(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, channels_dir, batch_id)
        times = read_loaded(spark, times_dir, f"{TIME_SCHEMA}, seen bigint").where(F.col("seen") < batch_id)
        pair(batch, times, "channels", batch_id)

    def add_times(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in _written_batches(spark, times_dir):
            seen = max(_written_batches(spark, channels_dir), default=-1)
            write_batch(batch.withColumn("seen", F.lit(seen).cast("long")), times_dir, batch_id)
        stored = spark.read.schema(f"{TIME_SCHEMA}, seen bigint").parquet(f"{times_dir}/batch_id={batch_id}")
        channels = read_loaded(spark, channels_dir, f"{CHANNEL_SCHEMA}, batch_id bigint")
        seen = stored.agg(F.max("seen")).first()[0]
        pair(channels.where(F.col("batch_id") <= F.lit(seen)), stored.select("session_id", "ts"), "times", batch_id)

    for path, schema, name, handle in ((channels_path, CHANNEL_SCHEMA, "channels", add_channels),
                                       (times_path, TIME_SCHEMA, "times", add_times)):
        landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)
        run_available(landed, f"{checkpoint_dir}/{name}", handle)


def read_summary(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The summary rows of all batches so far."""
    return read_loaded(spark, f"{sink_dir}/summary", SUMMARY_SCHEMA)
