"""Hash-based Column expressions: version ids and text embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_text(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` without passing
    through the session time zone (``date_format`` would, and shifts
    wall-clock times that fall in a daylight-saving gap)."""
    s = _col(ts).cast("timestamp_ntz").cast("string")
    fraction = F.regexp_extract(s, r"\.(\d+)$", 1)
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def scd_id(key: Column | str, ts: Column | str) -> Column:
    """Lower-case hex MD5 of ``key|ts`` with ts as ``yyyy-MM-dd HH:mm:ss.SSSSSS``;
    a NULL part is ''.  Equal (key, ts) always give the same id."""
    k = F.coalesce(_col(key).cast("string"), F.lit(""))
    t = F.coalesce(ntz_text(ts), F.lit(""))
    return F.md5(F.concat(k, F.lit("|"), t))


def token_buckets(text: Column | str, dim: int) -> Column:
    """Array of hash buckets, one per token of the lower-cased text.

    A token's bucket is the first eight hex digits of its UTF-8 MD5, read as
    an unsigned integer, modulo ``dim`` (feature hashing, Weinberger et al.
    2009).
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.transform(
        tokens, lambda t: (F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long") % F.lit(dim)).cast("int"))


def hashed_embedding(text: Column | str, dim: int = 384) -> Column:
    """Unit-length bag-of-words vector of ``dim`` doubles (all zeros when the
    text has no token).  It matches words, not meaning: case, punctuation and
    spacing do not matter, synonyms do not match.

    Tokenizing and hashing run in the JVM (once per token); the dense count
    vector is built for a whole Arrow batch with one ``bincount``, since a
    per-bucket scan in SQL lambdas would cost ``dim`` passes per row.
    """
    return _bucket_counts_udf(dim)(token_buckets(text, dim))


def unit_vectors(buckets: pa.Array, dim: int) -> np.ndarray:
    """One row of ``dim`` values for every list of hash buckets: their counts, scaled to unit length."""
    rows = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy(zero_copy_only=False))
    counts = np.bincount(rows * dim + buckets.flatten().to_numpy(), minlength=len(buckets) * dim)
    units = counts.reshape(-1, dim).astype(np.float64)
    norms = np.sqrt((units * units).sum(axis=1, keepdims=True))
    return np.divide(units, norms, out=units, where=norms > 0)


_UDFS: dict[int, object] = {}
# Rows counted at a time, so that only the result itself is as long as an Arrow batch.
ROWS_AT_ONCE = 1_024


def _bucket_counts_udf(dim: int):
    if dim not in _UDFS:
        def bucket_counts(buckets):
            units = np.zeros((len(buckets), dim))
            for start in range(0, len(buckets), ROWS_AT_ONCE):
                units[start:start + ROWS_AT_ONCE] = unit_vectors(buckets.slice(start, ROWS_AT_ONCE), dim)
            return pa.ListArray.from_arrays(np.arange(len(buckets) + 1, dtype=np.int32) * dim, units.ravel())

        bucket_counts.__annotations__ = {"buckets": pa.Array, "return": pa.Array}
        _UDFS[dim] = F.arrow_udf(bucket_counts, "array<double>")
    return _UDFS[dim]
