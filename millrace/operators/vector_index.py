"""A stored inverted-file index for dense vectors, and nearest neighbours from it.

Similar vectors share a cell.  The cell centres come from a bounded sample, which stays
on the executors: only centres pass through the driver.  Every vector is then placed in
the cell of its nearest centre.  The index is one versioned table, sorted by cell, so a
search reads only the cells near its queries.  Beside each vector stands a short code,
one byte a value: a search ranks by the codes, which are a quarter of the size, and
computes exact scores for the best of them only.

:func:`related_rows` finds the neighbours of all indexed vectors at once: each vector
visits the cells around it and meets their rows there, never the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.operators.table_store import TableStore
from millrace.operators.vectors import (ROWS_AT_ONCE, list_column, query_blocks, row_slices, summed_vectors,
                                        usable_vectors)

# Most cells, whose centres the driver and every task hold (50 MB at 384 values), and about the most sampled vectors.
MAX_CELLS, MAX_SAMPLE = 16_384, 131_072
# Cells that a query or a vector visits at least.
PROBES = 8
# By codes, a query keeps this many times the rows asked for; exact scores decide among them.
SHORTLIST = 8
# Pairs of a query and a row that a task gathers before it drops all but the best.
PAIRS_AT_ONCE = 1 << 20
# Rows of a cell that one task compares at a time.
BLOCK_ROWS = 4_096


def fit_centres(sample: DataFrame, cells: int, dim: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``cells`` groups of the sampled ``values`` (k-means); empty groups are left out.

    Tasks add up the vectors of each group, so the driver holds the centres and never the sample.
    """
    first = sample.distinct().orderBy(F.xxhash64("values")).limit(cells).toArrow()
    centres = _matrix(first.column("values").combine_chunks(), dim)
    for _ in range(rounds if len(centres) else 0):
        shared = sample.sparkSession.sparkContext.broadcast(centres)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(shared.value.shape), np.zeros(len(shared.value), np.int64)
            for batch in row_slices(batches):
                rows = _matrix(batch.column("values"), dim)
                own = nearest_cells(rows, shared.value, 1)[:, 0]
                order = np.argsort(own, kind="stable")
                used, first = np.unique(own[order], return_index=True)
                totals[used] += np.add.reduceat(rows[order], first)
                counts[used] += np.diff(np.append(first, len(own)))
            used = np.flatnonzero(counts)
            for start in range(0, len(used), ROWS_AT_ONCE):
                part = used[start:start + ROWS_AT_ONCE]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part]), list_column(totals[part])],
                                                 ["cell", "rows", "values"])

        sums = summed_vectors(sample.mapInArrow(add_up, "cell bigint, rows bigint, values array<double>"), "cell", dim)
        found = sums.toArrow().sort_by("cell")
        centres = _matrix(found.column("values").combine_chunks(), dim) / found.column("rows").to_numpy()[:, None]
        shared.destroy()
    return centres


def nearest_cells(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of every vector, nearest first."""
    count = min(count, len(centres))
    near, lengths = np.empty((len(vectors), count), np.int64), 0.5 * (centres ** 2).sum(axis=1)
    # About a million distances at a time.
    step = max(1, (1 << 20) // len(centres))
    for start in range(0, len(vectors), step):
        distance = lengths - vectors[start:start + step] @ centres.T
        if count == 1:
            near[start:start + step, 0] = distance.argmin(axis=1)
            continue
        few = np.argpartition(distance, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distance, few, axis=1), axis=1)
        near[start:start + step] = np.take_along_axis(few, order, axis=1)
    return near


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, sizes: np.ndarray, probes: int,
                   rows: int) -> list[np.ndarray]:
    """For every vector the nearest ``probes`` cells, or more where these hold fewer than ``rows`` rows."""
    near = nearest_cells(vectors, centres, probes)
    visits = list(near)
    for k in np.flatnonzero(sizes[near].sum(axis=1) < rows):
        order = nearest_cells(vectors[k:k + 1], centres, len(centres))[0]
        visits[k] = order[:max(probes, 1 + int(np.searchsorted(np.cumsum(sizes[order]), rows)))]
    return visits


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _first_of_each(group: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of every group."""
    order = np.lexsort((-score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


class VectorIndex:
    """An index over ``(id, values, title)`` rows, kept in a table store under ``name``."""

    def __init__(self, store: TableStore, name: str, dim: int):
        self.store, self.name, self.dim = store, name, dim

    def build(self, vectors: DataFrame) -> int:
        """Index all usable vectors (``dim`` numbers, none missing) and publish the result; returns its version.

        The number of cells is the square root of the number of vectors, within bounds.
        """
        usable = usable_vectors(vectors, self.dim).select("id", F.col("values").cast("array<float>").alias("values"),
                                                          "title")
        count = usable.count()
        share = max(1, count // MAX_SAMPLE)
        # Written once, as every round of fitting reads it.
        self.store.replace(f"{self.name}_sample", usable.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("values"))
        centres = fit_centres(self.store.read(f"{self.name}_sample"), min(MAX_CELLS, max(1, round(count ** 0.5))), self.dim)
        spark, dim, shared = self.store.spark, self.dim, usable.sparkSession.sparkContext.broadcast(centres)
        built = self.store.replace(f"{self.name}_centres", spark.createDataFrame(
            pa.table({"cell": np.arange(len(centres), dtype=np.int32), "centre": list_column(centres)})))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_slices(batches):
                rows = _matrix(batch.column("values"), dim)
                step = np.maximum(np.abs(rows).max(axis=1), 1e-30) / 127
                codes = np.round(rows / step[:, None]).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest_cells(rows, shared.value, 1)[:, 0].astype(np.int32)), *batch.columns,
                     pa.array(step), pa.array([code.tobytes() for code in codes], pa.binary())],
                    ["cell", *batch.schema.names, "step", "code"])

        id_type = usable.schema["id"].dataType.simpleString()
        placed = usable.mapInArrow(
            place, f"cell int, id {id_type}, values array<float>, title string, step double, code binary")
        # The centres that rows were placed by are named in the rows, so both always belong together.
        return self.store.replace(self.name, placed.withColumn("centres", F.lit(built))
                                  .repartitionByRange("cell", "id").sortWithinPartitions("cell"))

    def rows(self) -> DataFrame:
        return self.store.read(self.name)

    def centres(self) -> np.ndarray:
        """Centres of the current index, by cell."""
        built = self.rows().select("centres").first()
        if built is None:
            return np.zeros((0, self.dim))
        found = self.store.read(f"{self.name}_centres", built[0]).orderBy("cell").select("centre").toArrow()
        return _matrix(found.column("centre").combine_chunks(), self.dim)

    def cell_sizes(self, rows: DataFrame, cells: int) -> np.ndarray:
        sizes = np.zeros(cells, np.int64)
        for cell, count in rows.groupBy("cell").count().collect():
            sizes[cell] = count
        return sizes

    def search(self, queries: DataFrame, k: int = 5, probes: int = PROBES) -> DataFrame:
        """``(query_id, rank, id, score, title)``: about the ``k`` best rows of every query by dot product.

        Unusable queries take no part.  Every query gets ``k`` rows, or all if there are fewer.
        """
        rows, centres, dim = self.rows(), self.centres(), self.dim
        queries = usable_vectors(queries, dim)
        query_type, id_type = queries.schema["query_id"].dataType, to_arrow_type(rows.schema["id"].dataType)
        schema = f"query_id {query_type.simpleString()}, id {rows.schema['id'].dataType.simpleString()}, about double"
        found = rows.sparkSession.createDataFrame([], schema)
        sizes = self.cell_sizes(rows, len(centres))
        for ids, matrix in query_blocks(queries) if len(centres) else ():
            visits = cells_to_visit(matrix, centres, sizes, probes, SHORTLIST * k)
            cell, query = np.concatenate(visits), np.repeat(np.arange(len(ids)), [len(v) for v in visits])
            order = np.argsort(cell, kind="stable")
            shared = rows.sparkSession.sparkContext.broadcast((ids, matrix, cell[order], query[order]))

            def shortlist(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                ids, matrix, cells, visitors = shared.value
                found, gathered = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))], 0

                def best() -> tuple[np.ndarray, ...]:
                    pairs = tuple(np.concatenate(parts) for parts in zip(*found))
                    kept = _first_of_each(pairs[0], pairs[1], SHORTLIST * k)
                    return tuple(values[kept] for values in pairs)

                for batch in row_slices(batches):
                    own = batch.column("cell").to_numpy()
                    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.int8).reshape(-1, dim)
                    step, names = batch.column("step").to_numpy(), batch.column("id").to_numpy(zero_copy_only=False)
                    for c in np.unique(own):
                        here = visitors[np.searchsorted(cells, c):np.searchsorted(cells, c, "right")]
                        there = np.flatnonzero(own == c)
                        scaled, count = codes[there].T * step[there], min(SHORTLIST * k, len(there))
                        for start in range(0, len(here), ROWS_AT_ONCE):
                            few = here[start:start + ROWS_AT_ONCE]
                            about = matrix[few] @ scaled
                            top = np.argpartition(-about, count - 1, axis=1)[:, :count]
                            found.append((np.repeat(few, count), np.take_along_axis(about, top, axis=1).ravel(),
                                          names[there[top]].ravel()))
                            gathered += top.size
                            if gathered > max(PAIRS_AT_ONCE, len(found[0][0])):
                                found, gathered = [best()], 0
                queries, about, names = best()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[q] for q in queries], to_arrow_type(query_type)), pa.array(names, id_type), pa.array(about)],
                    ["query_id", "id", "about"])

            near = rows.where(F.col("cell").isin(np.unique(cell).tolist())) if len(np.unique(cell)) < 1000 else rows
            found = found.unionByName(near.select("cell", "id", "step", "code").mapInArrow(shortlist, schema))
        by_code = Window.partitionBy("query_id").orderBy(F.desc("about"), "id")
        few = found.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= SHORTLIST * k)
        exact = F.aggregate(F.zip_with("values", "query", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                            lambda total, product: total + product)
        scored = (rows.select("id", "values", "title").join(few.select("query_id", "id"), "id")
                  .join(queries.select("query_id", F.col("values").alias("query")), "query_id")
                  .select("query_id", "id", exact.alias("score"), "title"))
        return _ranked(scored, "query_id", k).select("query_id", "rank", "id", "score", "title")


def _ranked(scored: DataFrame, key: str, k: int) -> DataFrame:
    best = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)


def related_rows(index: VectorIndex, k: int = 5, probes: int = PROBES) -> DataFrame:
    """``(id, rank, related_id, score, related_title)``: about the ``k`` nearest other rows of every indexed row.

    Equal vectors have equal neighbours, so a vector is looked up once however
    often it is stored, and only ``k + 1`` of its rows can ever be among them; a
    large group of copies costs no more than a small one.  Cells are cut into
    blocks of rows, which a task holds while the vectors that visit the cell pass by.
    """
    dim, centres, store = index.dim, index.centres(), index.store
    vector = F.struct(F.xxhash64("values").alias("a"), F.xxhash64(F.lit(1), "values").alias("b"))
    rows = index.rows().select("cell", "id", "values", "title", vector.alias("vector"))
    copies = Window.partitionBy("vector").orderBy("id")
    store.replace("_distinct_vectors", rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    distinct = store.read("_distinct_vectors")
    sizes = index.cell_sizes(distinct, len(centres))
    shared = store.spark.sparkContext.broadcast((centres, sizes))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, sizes = shared.value
        for batch in row_slices(batches):
            visits = cells_to_visit(_matrix(batch.column("values"), dim), centres, sizes, probes, k + 1)
            # One row for every block of every visited cell.
            cells = np.concatenate(visits)
            blocks = -(-sizes[cells] // BLOCK_ROWS)
            places = np.repeat(np.repeat(np.arange(len(visits)), [len(v) for v in visits]), blocks)
            block = np.arange(len(places)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            for start in range(0, len(places), batch.num_rows):
                part = slice(start, start + batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(cells, blocks)[part].astype(np.int32)), pa.array(block[part].astype(np.int32)),
                     *batch.take(pa.array(places[part])).columns], ["cell", "block", *batch.schema.names])

    id_type = rows.schema["id"].dataType.simpleString()
    visitors = distinct.where(F.col("copy") == 1).select("vector", "values").mapInArrow(
        visit, "cell int, block int, vector struct<a: bigint, b: bigint>, values array<float>")
    blocks = store.spark.createDataFrame([(k, -(-int(n) // BLOCK_ROWS)) for k, n in enumerate(sizes) if n],
                                         "cell int, blocks int")
    residents = distinct.join(F.broadcast(blocks), "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "title", "values")
    # Residents have no ``vector`` and come first.
    meetings = (residents.unionByName(visitors, allowMissingColumns=True).repartition("cell", "block")
                .sortWithinPartitions("cell", "block", F.col("vector").isNotNull())
                .select("cell", "block", "id", "title", "values", "vector"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, matrix = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack((batch.column("cell").to_numpy(), batch.column("block").to_numpy(),
                            batch.column("vector").is_valid().to_numpy(zero_copy_only=False)), axis=1)
            cuts = np.flatnonzero((np.diff(key, axis=0) != 0).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(key)]):
                part, (*here, visiting) = batch.slice(start, end - start), key[start].tolist()
                if here != place:
                    place, held = here, []
                if not visiting:
                    held.append(part)
                    matrix = None
                    continue
                if not held:
                    continue
                if matrix is None:
                    matrix = np.concatenate([_matrix(p.column("values"), dim) for p in held])
                    names = pa.chunked_array([p.column("id") for p in held]).combine_chunks()
                    titles = pa.chunked_array([p.column("title") for p in held]).combine_chunks()
                for first in range(0, part.num_rows, 512):
                    few = part.slice(first, 512)
                    scores = _matrix(few.column("values"), dim) @ matrix.T
                    count = min(k + 1, len(matrix))
                    best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                    found = pa.array(best.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [few.column("vector").take(pa.array(np.repeat(np.arange(few.num_rows), count))), names.take(found),
                         pa.array(np.take_along_axis(scores, best, axis=1).ravel()), titles.take(found)],
                        ["vector", "id", "score", "title"])

    found = meetings.mapInArrow(meet, f"vector struct<a: bigint, b: bigint>, id {id_type}, score double, title string")
    nearest = _ranked(found, "vector", k + 1).groupBy("vector").agg(F.sort_array(F.collect_list(
        F.struct("rank", F.col("id").alias("related_id"), "score", F.col("title").alias("related_title")))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["related_id"] != F.col("id")), 1, k)
    return (rows.select("id", "vector").join(nearest, "vector").select("id", F.posexplode(others).alias("place", "n"))
            .select("id", (F.col("place") + 1).cast("long").alias("rank"), "n.related_id", "n.score", "n.related_title"))
