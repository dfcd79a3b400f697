"""Finding which word sequences of a corpus occur more than once.

A caller turns every slice of texts into sequence fingerprints and assigns each
to a group small enough for one task's memory.  A slice sends every distinct
fingerprint once, so a passage that a third of all documents share costs each
group one entry a slice, not one a document.  Groups sort their fingerprints
and compare neighbours; what repeats goes back to the slices that hold it and
from there to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import slices

# Fingerprints that one task sorts at a time.
GROUP_ENTRIES = 4_000_000
_ENTRIES, _TEXTS, _KNOWN = 0, 1, 2
_ROWS = "part int, slice bigint, kind int, keys binary, places binary"


@dataclass(frozen=True)
class Sequences:
    """Fingerprints of word sequences: where they start in the slice, and their groups."""

    first: np.ndarray   # word offset of each text of the slice
    starts: np.ndarray
    hashes: np.ndarray
    groups: np.ndarray


# 128 bits, so that no two of even a trillion documents are likely to share a key.
KEY_TYPE = "struct<a:bigint,b:bigint>"


def row_key(id_column: str, text_column: str) -> Column:
    """Key of a document row; equal rows share it, and a null id or text has one too."""
    doc, text, between = F.col(f"`{id_column}`"), F.col(f"`{text_column}`"), F.lit(0)
    return F.struct(F.xxhash64(doc, between, text).alias("a"), F.xxhash64(text, between, doc).alias("b"))


def _send(sequences: Callable[[pa.RecordBatch], Sequences]):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = sequences(part)
                if not len(found.starts):
                    continue
                keys = np.stack([half.to_numpy() for half in part.column("row_key").flatten()], 1).astype("<i8")
                name = int(np.bitwise_xor.reduce(keys.ravel() * np.arange(1, 2 * keys.size, 2)))
                order = np.argsort(found.hashes, kind="stable")
                same = found.hashes[order[1:]] == found.hashes[order[:-1]]
                once = np.ones(len(order), bool)
                once[order[1:][same]] = False
                known = np.zeros(len(order), bool)
                known[order[1:][same]] = known[order[:-1][same]] = True
                kept = np.flatnonzero(once)
                kept = kept[np.argsort(found.groups[kept], kind="stable")]
                groups = found.groups[kept]
                cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
                hashes, starts = found.hashes[kept], found.starts[kept].astype("<u4")
                rows = [(int(groups[a]), name, _ENTRIES, hashes[a:b].tobytes(), _steps(starts[a:b]))
                        for a, b in zip(cuts, np.append(cuts[1:], len(kept)))]
                home = int(groups[abs(name) % len(groups)])
                rows.append((home, name, _TEXTS, keys.tobytes(), found.first.astype("<u4").tobytes()))
                rows.append((home, name, _KNOWN, b"", _steps(found.starts[known].astype("<u4"))))
                yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["part", "slice", "kind", "keys", "places"])


def _steps(places: np.ndarray) -> bytes:
    """Ascending places as differences, all low bytes first, which compresses well."""
    return np.diff(places, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def _compare(table: pa.Table) -> pa.Table:
    """Sort a group's fingerprints, compare neighbours, and report repeats by slice."""
    rest = table.filter(pc.not_equal(table.column("kind"), _ENTRIES))
    entries = table.filter(pc.equal(table.column("kind"), _ENTRIES))
    hashes = [np.frombuffer(k, np.uint64) for k in entries.column("keys").to_pylist()]
    if not hashes:
        return rest
    sizes, hashes = [len(h) for h in hashes], np.concatenate(hashes)
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    rows, end = [], 0
    for size, name, places in zip(sizes, entries.column("slice").to_pylist(), entries.column("places").to_pylist()):
        start, end = end, end + size
        if again[start:end].any():
            rows.append((0, name, _KNOWN, b"", _steps(_places(places)[again[start:end]])))
    return pa.concat_tables([rest, pa.Table.from_batches([_batch(rows)]).cast(rest.schema)]) if rows else rest


def _collect(table: pa.Table) -> pa.Table:
    """Deal a slice's repeats out to its texts."""
    rows = table.to_pylist()
    found = np.unique(np.concatenate([_places(r["places"]) for r in rows if r["kind"] == _KNOWN]))
    texts = next(r for r in rows if r["kind"] == _TEXTS)
    keys, first = np.frombuffer(texts["keys"], "<i8").reshape(-1, 2), np.frombuffer(texts["places"], "<u4")
    cuts = np.searchsorted(found, first)
    hit = np.flatnonzero(cuts[1:] > cuts[:-1])
    found_keys = pa.StructArray.from_arrays([pa.array(half) for half in keys[hit].T], ["a", "b"])
    return pa.table({"row_key": found_keys, "places": pa.array(
        [(found[cuts[k]:cuts[k + 1]] - first[k]).tobytes() for k in hit], pa.binary())})


def repeated_places(texts: DataFrame, sequences: Callable[[pa.RecordBatch], Sequences]) -> DataFrame:
    """Word positions where a sequence starts that occurs again anywhere in the corpus.

    ``texts`` has ``row_key``, ``text`` and what else ``sequences`` reads.
    Returns ``row_key`` and ``places``, packed 32-bit word positions in
    ascending order, for documents that have any.  Sequences are told apart by
    64-bit fingerprints within their group.
    """
    sent = texts.mapInArrow(_send(sequences), _ROWS)
    compared = sent.groupBy("part").applyInArrow(_compare, _ROWS)
    return (compared.groupBy("slice").applyInArrow(_collect, f"row_key {KEY_TYPE}, places binary")
            .dropDuplicates(["row_key"]))
