"""Running a function over the texts of a table, one bounded slice at a time.

Python steps of this package receive Arrow batches.  A batch may hold
thousands of long texts, so it is cut into slices of about ``SLICE_BYTES``;
working arrays then stay small whatever the batch size.  A text longer than a
slice gets a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
# For steps whose working arrays are many times as large as their texts.
SMALL_SLICE_BYTES = 1 << 18

_REMEMBERED: dict[object, object] = {}


def remembered(key: object, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept by this worker until it is asked for another key.

    A worker outlives its task and goes on to other operators.  The tables of
    an earlier one are let go before those of the next are built.
    """
    if key not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[key] = build()
    return _REMEMBERED[key]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice has about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, columns: dict[str, Column | str], schema: str,
              step: Callable[[pa.RecordBatch], dict[str, object] | None], carry: bool = False,
             slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``step`` to slices of ``columns`` and return its columns, typed by ``schema``.

    ``columns`` names the inputs that ``step`` sees and must hold one called
    ``text``.  Other columns of ``df`` are not read, so their names cannot
    clash with the results.  With ``carry`` every row gives one result, and all
    columns of ``df`` come back beside it, as ``carried0`` and so on.  A column
    that ``step`` sees by its name and that is carried as well is sent once.
    """
    carried = [f"carried{k}" for k in range(len(df.columns))] if carry else []
    made = StructType.fromDDL(schema)
    schema = StructType(made.fields + [StructField(c, f.dataType) for c, f in zip(carried, df.schema)])
    wanted = to_arrow_schema(schema)
    inputs = columns | dict(zip(carried, df.columns))
    sources = [c if isinstance(c, str) else (name,) for name, c in inputs.items()]
    sent = list(dict.fromkeys(sources))
    names, places = list(inputs), [sent.index(source) for source in sources]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays([batch.column(k) for k in places], names)
            for part in slices(named, limit=slice_bytes):
                made = step(part)
                if made is not None:
                    made |= {c: part.column(c) for c in carried}
                    yield pa.RecordBatch.from_arrays(
                        [made[f.name].cast(f.type) if isinstance(made[f.name], pa.Array)
                         else pa.array(made[f.name], f.type) for f in wanted], schema=wanted)

    picked = [(F.col(f"`{c}`") if isinstance(c, str) else inputs[c[0]]).alias(f"sent{k}") for k, c in enumerate(sent)]
    return df.select(*picked).mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice, a null text as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]
