"""Versioned Parquet tables: create, replace in one step, append, publish after checks.

A table is a folder of numbered versions, ``<root>/<name>/v000001-<random>``.
A version is written in place, and a marker file added last makes it visible.
Readers take the highest marked version, so a failed write or a failed check
leaves the live version untouched, and no folder is ever renamed, which object
stores do slowly and not in one step.  One writer per table is assumed.

The marker names earlier folders whose rows belong to the version as well.  An
append writes only its new rows that way, and still appears in one step.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d+)-\w+$")
# The file that makes a version visible; Spark skips names with an underscore.
PUBLISHED = "_PUBLISHED"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: dict[str, list[str]] = {}

    # ---- paths and versions -------------------------------------------------

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_paths(self, name: str) -> dict[int, str]:
        """Folder of every published version, oldest first."""
        folder = self._Path(self.table_dir(name))
        if not self._fs.exists(folder):
            return {}
        found = {}
        for status in self._fs.listStatus(folder):
            path = status.getPath()
            m = _VERSION.match(path.getName())
            if m and self._fs.exists(self._Path(path, PUBLISHED)):
                found[int(m.group(1))] = f"{self.table_dir(name)}/{path.getName()}"
        return dict(sorted(found.items()))

    def versions(self, name: str) -> list[int]:
        return list(self.version_paths(name))

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    # ---- reading --------------------------------------------------------------

    def read(self, name: str, version: int | None = None) -> DataFrame:
        paths = self.version_paths(name)
        if not paths or version not in (None, *paths):
            raise FileNotFoundError(f"table {name}, version {version or 'current'}, does not exist under {self.root}")
        path = paths[version or max(paths)]
        return self.spark.read.parquet(*self._parts(name, path), path)

    def note(self, name: str) -> str | None:
        """The note that the current version was published with, if any."""
        paths = self.version_paths(name)
        return self._details(paths[max(paths)]).get("note") if paths else None

    def _details(self, path: str) -> dict:
        stream = self._fs.open(self._Path(path, PUBLISHED))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8") or "{}")
        finally:
            stream.close()

    def _parts(self, name: str, path: str) -> list[str]:
        return [f"{self.table_dir(name)}/{part}" for part in self._details(path).get("parts", [])]

    # ---- writing --------------------------------------------------------------

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create an empty table with ``schema`` if it does not exist; True if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True

    def replace(self, name: str, df: DataFrame,
                check: Callable[[DataFrame], None] | None = None, note: str | None = None) -> int:
        """Write ``df`` as the next version and publish it with a marker file.

        ``check`` runs on the written rows (not on the lazy input, so the
        checked rows are the published rows).  If the write or the check
        fails, the folder this call made is removed and the live version
        stays as it was.  ``note`` is a short text to keep with the version.
        """
        return self._write(name, df, check, {"note": note} if note else {})

    def replace_all(self, tables: Mapping[str, DataFrame], notes: Mapping[str, str] | None = None,
                    parallel: int = 4) -> dict[str, int]:
        """Replace independent tables concurrently and return their versions.

        Each write is its own Spark job, and small jobs leave executors idle when
        run one after another.  With ``notes``, only the tables they name are
        written, each with its note.
        """
        wanted = tables if notes is None else notes
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            writes = {name: pool.submit(self.replace, name, tables[name], note=(notes or {}).get(name)) for name in wanted}
            return {name: write.result() for name, write in writes.items()}

    def _write(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None, details: dict) -> int:
        version = (self.current_version(name) or 0) + 1
        path = f"{self.table_dir(name)}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        try:
            df.write.mode("errorifexists").parquet(path)
            if check is not None:
                check(self.spark.read.parquet(path))
            marker = self._fs.create(self._Path(path, PUBLISHED), False)
            marker.writeBytes(json.dumps(details))
            marker.close()
        except BaseException:
            if self._fs.exists(self._Path(path)):
                self._fs.delete(self._Path(path), True)
            raise
        self._written.setdefault(name, []).append(path)
        return version

    def drop_replaced(self, name: str) -> None:
        """Remove the versions that this object wrote and has since replaced.

        DataFrames that still read them fail afterwards.
        """
        *earlier, current = self._written.get(name, [None])
        if earlier:
            in_use = self._parts(name, current)
            for path in earlier:
                if path not in in_use:
                    self._fs.delete(self._Path(path), True)
            self._written[name] = [path for path in earlier if path in in_use] + [current]

    def append(self, name: str, df: DataFrame, onto: int | None = None) -> int:
        """Publish a version with the rows of ``df`` besides those of version ``onto``, which are not written again.

        By default the rows join the current version.
        """
        paths = self.version_paths(name)
        if not paths:
            return self.replace(name, df)
        base = paths[onto or max(paths)]
        parts = [path.rsplit("/", 1)[-1] for path in (*self._parts(name, base), base)]
        return self._write(name, df, None, {"parts": parts})


def materialize(df: DataFrame, name: str, kind: str = "table", store: TableStore | None = None) -> DataFrame:
    """Materialize a model the way its configuration says.

    ``table`` writes a new version of table ``name`` in ``store`` and returns
    it read back; ``view`` registers a temporary view (the plan stays lazy
    and is inlined where it is used); ``ephemeral`` stores nothing and hands
    the lazy DataFrame on, so callers inline it like a CTE.
    """
    if kind == "table":
        if store is None:
            raise ValueError("a table needs a store")
        store.replace(name, df)
        return store.read(name)
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "ephemeral":
        return df
    raise ValueError(f"unknown materialization {kind!r}")
