"""Type-2 history stored so that a run rewrites only the current state.

Closed versions never change again, so they are appended, one folder per run
(``<name>_closed/run=<n>``); the open versions, one per key, form a table
replaced by each run.  A run merges the source into the open versions, writes
the versions it closed under its own run folder (with overwrite, so a rerun
after a crash replaces them) and then publishes the new open versions as
version ``n`` of the open table, which marks the run as done.  Of the closed
versions a run reads only keys and closing times.  Readers take closed folders
up to the published run only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.snapshots import open_after_last_close
from millrace.operators.table_store import TableStore


class HistoryStore:
    """A type-2 history kept as append-only closed versions plus open versions."""

    def __init__(self, store: TableStore, name: str, key: str):
        self.store = store
        self.name = name
        self.key = key
        self.open_name = f"{name}_open"
        self.closed_dir = f"{store.table_dir(name)}_closed"

    def last_run(self) -> int:
        return self.store.current_version(self.open_name) or 0

    def open_versions(self, empty: DataFrame) -> DataFrame:
        return self.store.read(self.open_name) if self.last_run() else empty

    def closed_versions(self, columns: list[str]) -> DataFrame | None:
        run = self.last_run()
        if run == 0 or not self._exists(self.closed_dir):
            return None
        closed = self.store.spark.read.parquet(self.closed_dir)
        return closed.where(F.col("run") <= run).select(*columns)

    def read(self, empty: DataFrame) -> DataFrame:
        """All versions: closed ones of published runs, then the open ones."""
        current = self.open_versions(empty)
        closed = self.closed_versions(current.columns)
        return current if closed is None else closed.unionByName(current)

    def apply(self, merge: Callable[[DataFrame], DataFrame], empty: DataFrame) -> int:
        """Run ``merge`` (open versions -> open and newly closed versions) once."""
        run = self.last_run() + 1
        merged = merge(self.open_versions(empty))
        closed = self.closed_versions([self.key, "valid_to"])
        if closed is not None:
            merged = open_after_last_close(merged, closed, self.key)
        merged = merged.persist()
        try:
            (merged.where(F.col("valid_to").isNotNull())
             .write.mode("overwrite").parquet(f"{self.closed_dir}/run={run}"))
            self.store.replace(self.open_name, merged.where(F.col("valid_to").isNull()))
        finally:
            merged.unpersist()
        return run

    def _exists(self, path: str) -> bool:
        jvm = self.store.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.store.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
