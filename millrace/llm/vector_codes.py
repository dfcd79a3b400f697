"""Compress vectors to a few code bytes by product quantization in whole numbers.

A vector is scaled to integers and cut into equal parts.  Each part position has a
codebook of a few entries; a part is stored as the index of its nearest entry.
All arithmetic is on integers, so every run, on any cluster, gives the same codes.

The nearest entry is found on Walsh-Hadamard transforms of parts and entries,
filled up with zeros to a power of two.  The transform scales squared distances
by its size and moves most of them into the first coefficients by sequency
(number of sign changes).  Summing coefficient by coefficient, an entry is given
up as soon as its sum exceeds the whole distance of a better one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from millrace.llm.tables import written

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Numbers a task holds as one matrix.
NUMBERS_AT_ONCE = 1 << 20


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform integer rows, filled up with zeros to a power of two, into coefficients by sequency."""
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    signs = _butterflies(np.eye(size, dtype=np.int64))
    by_sequency = np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))
    return _butterflies(np.pad(rows, ((0, 0), (0, size - rows.shape[1]))))[:, by_sequency]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, size)
        half *= 2
    return rows


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the first among equals) and its squared distance."""
    parts, entries = walsh_hadamard(parts), walsh_hadamard(entries)
    size = parts.shape[1]
    # Pairs of a part and an entry still in the running, by part.
    part, entry = np.divmod(np.arange(len(parts) * len(entries)), len(entries))
    total = np.zeros(len(part), np.int64)
    for k in range(size):
        total += (parts[part, k] - entries[entry, k]) ** 2
        if k + 1 < size and (k + 1) & k == 0:
            leader = _first_least(part, total)
            whole = ((parts - entries[entry[leader]]) ** 2).sum(axis=1)
            running = total <= whole[part]
            part, entry, total = part[running], entry[running], total[running]
    best = _first_least(part, total)
    return entry[best], total[best] // size


def _first_least(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    """For each part the place of its first pair with the least total."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    least = np.flatnonzero(total == np.minimum.reduceat(total, first)[part]) if len(part) else first
    return least[np.diff(part[least], prepend=-1) != 0]


# ---- over tables ---------------------------------------------------------------

def whole_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS) -> DataFrame:
    """Add ``whole``: the components times 4096, rounded down, in a length that ``parts`` divides.

    Rows without a vector, or with a missing, infinite or undefined component, are
    left out.  Vectors shorter than the longest one are filled up with zeros.
    Components too large for exact distances are held to the largest safe value
    (beyond 30,000 for parts of 8).
    """
    infinite = float("inf")
    usable = vectors.where(F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 1
    length = -(-longest // parts) * parts
    size = 1 << (length // parts - 1).bit_length()
    limit = isqrt((1 << 60) // (size * length))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * SCALE))).cast("int"))
    zeros = F.array_repeat(F.lit(0), F.lit(length) - F.size(vector))
    return usable.withColumn("whole", F.concat(whole, zeros))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            length = len(batch.column("whole")[0])
            step = max(1, NUMBERS_AT_ONCE // length)
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                yield rows, rows.column("whole").flatten().to_numpy().astype(np.int64).reshape(rows.num_rows, length)


def fit_codebooks(whole: DataFrame, id_column: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of a table with ``whole`` vectors, as an array ``(part, entry, component)``.

    They start from the vectors with the least ids (equal ids by vector, missing
    ids last).  Each round assigns all parts and moves an entry to the mean of its
    parts, rounded down; an entry without parts stays.  Tasks add up their parts,
    so only sums leave them, and the driver receives one number a component.
    """
    start = whole.orderBy(F.col(id_column).asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([row[0] for row in start], np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)
    schema = "place int, total long, members long"

    for _ in range(rounds):
        def add_up(batches, books=books):
            totals, members = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, rows in _matrices(batches):
                for p, (part, book) in enumerate(zip(np.split(rows, parts, axis=1), books)):
                    entry, _ = nearest_entries(part, book)
                    members[p] += np.bincount(entry, minlength=len(book))
                    np.add.at(totals[p], entry, part)
            used = np.flatnonzero(np.repeat(members.ravel(), books.shape[2]))
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(used, pa.int32()), "total": pa.array(totals.ravel()[used]),
                "members": pa.array(np.repeat(members.ravel(), books.shape[2])[used])})

        sums = whole.select("whole").mapInArrow(add_up, schema).groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("members").alias("members"))
        moved = books.ravel().copy()
        for place, total, members in sums.collect():
            moved[place] = total // members
        books = moved.reshape(books.shape)
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray, carried: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """``carried`` columns with ``code`` (one byte a part) and ``error``, the squared distance to the entries."""
    schema = StructType([*[StructField(f"carried{k}", whole.schema[c].dataType) for k, c in enumerate(carried)],
                         *StructType.fromDDL("code binary, error long").fields])

    def encode(batches):
        for batch, rows in _matrices(batches):
            found = [nearest_entries(part, book) for part, book in zip(np.split(rows, len(books), axis=1), books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], schema=to_arrow_schema(schema))

    picked = whole.select(*[F.col(f"`{c}`").alias(f"carried{k}") for k, c in enumerate(carried)], "whole")
    return picked.mapInArrow(encode, schema).withColumnsRenamed({f"carried{k}": c for k, c in enumerate(carried)})


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                     carried: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks they refer to.

    The integer vectors are written once and read in every round.
    """
    columns = (id_column, *carried)
    whole = written(whole_vectors(vectors, vector).select(*columns, "whole"), "whole-vectors")
    books = fit_codebooks(whole, id_column)
    return encode_vectors(whole, books, columns), books
