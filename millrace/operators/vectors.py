"""A vector table and exact top-k search by dot product.

Vectors are stored as ``(id, values array<double>, metadata string)``.  The
table is a versioned table: a reset writes an empty version, an upsert
writes the merged rows as the next version, and a length check on
``values`` rejects the whole write before it is published.

A search holds the query vectors in every task and reads the table once.  Each
task keeps only its own k best rows per query, so neither vectors nor
(query, row) pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from millrace.operators.table_store import TableStore

VECTOR_SCHEMA = StructType([StructField("id", StringType()), StructField("values", ArrayType(DoubleType())),
                            StructField("metadata", StringType())])
# Query vectors a task holds at once (200 MB at 384 values); each further block
# of queries reads the table again.
QUERY_BLOCK = 65_536
# Queries scored against one batch of rows at a time.
QUERIES_AT_ONCE = 256
# Rows that a task computes with at a time (3 MB at 384 values), whatever the size of the batches it is sent.
ROWS_AT_ONCE = 1_024
# Equal scores can differ in their last bits by the order of their terms, so
# they are compared on this many decimals.
TIE_DECIMALS = 12


def checked_values(values: Column | str, dim: int) -> Column:
    """``values`` unchanged, or a task failure naming the bad length.  The
    check is part of the plan, so a wrong vector fails the write itself."""
    v = F.col(values) if isinstance(values, str) else values
    return F.when(F.size(v) == dim, v).otherwise(
        F.raise_error(F.concat(F.lit(f"vector must have {dim} values, got "), F.size(v).cast("string"))))


def reset_vector_table(store: TableStore, name: str) -> None:
    """Drop the collection's rows: publish an empty version."""
    store.replace(name, store.spark.createDataFrame([], VECTOR_SCHEMA))


def upsert_vectors(existing: DataFrame, new: DataFrame, dim: int) -> DataFrame:
    """Insert or replace by id: the new row where its id is new or repeated,
    else the existing row.  Of new rows with one id the one with the greatest
    metadata, then vector, counts.  Lengths are checked on the new rows."""
    checked = new.select("id", F.struct("metadata", checked_values("values", dim).alias("values")).alias("row"))
    incoming = checked.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.values", "row.metadata")
    kept = existing.join(incoming.select("id"), "id", "left_anti")
    return incoming.unionByName(kept.select(*VECTOR_SCHEMA.fieldNames()))


def upsert_into(store: TableStore, name: str, new: DataFrame, dim: int) -> int:
    """Upsert ``new`` into table ``name`` and publish the result in one step."""
    return store.replace(name, upsert_vectors(store.read(name), new, dim))


def usable_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Rows whose ``values`` are ``dim`` numbers, none of them NULL or NaN."""
    broken = F.exists("values", lambda v: v.isNull() | F.isnan(v))
    return vectors.where((F.size("values") == dim) & ~broken)


def row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``ROWS_AT_ONCE`` at a time; nothing is copied and no slice is empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def list_column(rows: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow column with one list a row."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def query_blocks(queries: DataFrame, size: int = QUERY_BLOCK) -> Iterator[tuple[list, np.ndarray]]:
    """Query ids and the matrix of their vectors, at most ``size`` at a time."""
    ids, rows = [], []
    for row in queries.select("query_id", "values").toLocalIterator():
        ids.append(row["query_id"])
        rows.append(np.array(row["values"], np.float64))
        if len(ids) == size:
            yield ids, np.stack(rows)
            ids, rows = [], []
    if ids:
        yield ids, np.stack(rows)


def summed_vectors(rows: DataFrame, key: str, dim: int) -> DataFrame:
    """``(key, rows, values)``: the sum of ``values``, and of ``rows``, over the rows of each key.

    The rows of a key pass through a task as a stream, and only one sum is held.
    """
    key_type = rows.schema[key].dataType.simpleString()
    schema, kind = f"{key} {key_type}, rows bigint, values array<double>", to_arrow_type(rows.schema[key].dataType)

    nothing = object()  # no key yet; None is a key like any other

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counted, total = nothing, 0, np.zeros(dim)

        def made(keys: list, counts: list, totals: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(counts, pa.int64()), list_column(totals.reshape(-1, dim))], [key, "rows", "values"])

        for batch in row_slices(batches):
            names = batch.column(key).to_pylist()
            first = [0, *(k for k in range(1, len(names)) if names[k] != names[k - 1])]
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
            totals, counts = np.add.reduceat(values, first), np.add.reduceat(batch.column("rows").to_numpy(), first)
            found = [names[k] for k in first]
            if found[0] == last:
                totals[0] += total
                counts[0] += counted
            elif last is not nothing:
                yield made([last], [counted], total)
            last, counted, total = found[-1], int(counts[-1]), totals[-1]
            if len(found) > 1:
                yield made(found[:-1], counts[:-1].tolist(), totals[:-1])
        if last is not nothing:
            yield made([last], [counted], total)

    return (rows.select(key, "rows", "values").repartition(key).sortWithinPartitions(key).mapInArrow(add_up, schema))


def _best(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The ``k`` first candidates of every query by score, then position."""
    order = np.lexsort((found["position"], -found["rounded"], found["query"]))
    query = found["query"][order]
    kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return {name: values[kept] for name, values in found.items()}


def top_k_by_dot(vectors: DataFrame, queries: DataFrame, k: int = 5, dim: int = 384,
                 vectors_of: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """``(query_id, rank, id, score, metadata)``: the ``k`` best rows per query by dot product.

    ``vectors`` is a vector table whose ids are positions written as text;
    equal scores go to the smaller position.  Unusable vectors, of rows or
    queries, take no part.  A task's memory grows with ``k`` times the
    queries of a block, not with the table.

    With ``vectors_of``, ``values`` holds what that function makes vectors of.
    It gets a slice of rows at a time, right before they are scored, so vectors
    that are not stored anywhere are neither moved nor held in large batches.
    """
    spark = vectors.sparkSession
    id_type = queries.schema["query_id"].dataType.simpleString()
    schema = f"query_id {id_type}, id string, position bigint, score double, rounded double, metadata string"
    usable = vectors if vectors_of else usable_vectors(vectors, dim)
    rows = usable.select(
        "id", F.coalesce(F.col("id").try_cast("bigint"), F.lit(0)).alias("position"),
        F.col("values") if vectors_of else F.col("values").cast("array<double>").alias("values"), "metadata")
    results = spark.createDataFrame([], schema)
    for block in query_blocks(usable_vectors(queries, dim)):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, matrix = shared.value
            best: dict[int, dict[str, np.ndarray]] = {}
            # The score that a row must reach to be among the k best of a query so far.
            needed = np.full(len(query_ids), -np.inf)
            for batch in row_slices(batches):
                values = batch.column("values")
                values = vectors_of(values) if vectors_of else values.flatten().to_numpy().reshape(batch.num_rows, dim)
                carried = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "position", "metadata")}
                for start in range(0, len(query_ids), QUERIES_AT_ONCE):
                    rounded = np.round(scores := values @ matrix[start:start + QUERIES_AT_ONCE].T, TIE_DECIMALS)
                    least = needed[start:start + QUERIES_AT_ONCE]
                    if len(rounded) > k:
                        least = np.maximum(least, np.partition(rounded, -k, axis=0)[-k])
                    row, query = np.nonzero(rounded >= least)
                    if not len(row):
                        continue
                    found = {"query": start + query, "score": scores[row, query], "rounded": rounded[row, query],
                             **{c: v[row] for c, v in carried.items()}}
                    if start in best:
                        found = {c: np.concatenate((best[start][c], v)) for c, v in found.items()}
                    best[start] = found = _best(found, k)
                    # Rows are in order of query, then score, so the k-th row of a query has its least score.
                    of = found["query"]
                    last = np.flatnonzero(of[k - 1:] == of[:max(0, len(of) - k + 1)]) + k - 1
                    needed[of[last]] = found["rounded"][last]
            for found in best.values():
                found["query_id"] = [query_ids[q] for q in found.pop("query")]
                yield pa.RecordBatch.from_pydict({c: found[c] for c in (
                    "query_id", "id", "position", "score", "rounded", "metadata")}, output)

        output = pa.schema([("query_id", to_arrow_type(queries.schema["query_id"].dataType)), ("id", pa.string()),
                            ("position", pa.int64()), ("score", pa.float64()), ("rounded", pa.float64()),
                            ("metadata", pa.string())])
        results = results.unionByName(rows.mapInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("rounded"), "position")
    return (results.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score", "metadata"))


def encode_batches(texts: DataFrame, text_col: str, encoder_factory: Callable[[], Callable], dim: int,
                   batch_size: int = 100) -> DataFrame:
    """Encode ``text_col`` with a batch encoder, ``batch_size`` texts per call.

    ``encoder_factory`` runs once per partition on the executor (load a model
    there, not on the driver) and returns ``encode(list[str]) -> array of
    shape (n, dim)``.  Arrow moves the rows in batches; other columns pass
    through unchanged.
    """
    out_schema = StructType(list(texts.schema.fields) + [StructField("values", ArrayType(DoubleType()))])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder_factory()
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start:start + batch_size].copy()
                vecs = np.asarray(encode(part[text_col].fillna("").tolist()), dtype=np.float64)
                if vecs.shape != (len(part), dim):
                    raise ValueError(f"encoder returned shape {vecs.shape}, expected ({len(part)}, {dim})")
                part["values"] = list(vecs)
                yield part

    return texts.mapInPandas(run, out_schema)
