"""Intermediate tables and fixed-size histograms shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from millrace.llm.batches import slices
from millrace.session import work_dir

SEGMENT = 1 << 16
# Tasks send their counts to this many first adders, and these to the last one of each segment.
ADDERS = 256


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def histogram(texts: DataFrame, size: int, bins_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Count in ``size`` bins what ``bins_of`` finds in a one-column table of texts.

    Every task adds up its own counts and sends them once, in segments that
    are summed apart, and in two steps, so that no task receives the counts of
    all others.  The result has a fixed size, whatever the corpus.
    """
    column = texts.columns[0]

    def count(batches):
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for part in slices(batch, column):
                total += np.bincount(bins_of(part.column(column)), minlength=size).astype(np.uint32)
        if total.any():
            adder = TaskContext.get().partitionId() % ADDERS
            yield packed({k: total[c:c + SEGMENT] for k, c in enumerate(range(0, size, SEGMENT))}, adder)

    def packed(segments: dict[int, np.ndarray], adder: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "adder": pa.array([adder] * len(segments), pa.int32()), "segment": pa.array(list(segments), pa.int32()),
            "counts": pa.array([c.astype("<u8").tobytes() for c in segments.values()], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts").to_pylist()):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(counts, "<u8")
        yield packed(sums, 0)

    schema = "adder int, segment int, counts binary"
    parts = (texts.mapInArrow(count, schema).repartition("adder", "segment").mapInArrow(add, schema)
             .repartition("segment").mapInArrow(add, schema))
    total = np.zeros(size, np.uint64)
    for row in parts.collect():
        total[row["segment"] * SEGMENT:(row["segment"] + 1) * SEGMENT] = np.frombuffer(row["counts"], "<u8")
    return total
