"""Column expressions over nested records: JSON fields, arrays, metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c: Column | str, path: str, default=None) -> Column:
    """Nested struct field by dotted path, with a default for NULL or absent."""
    x = _col(c)
    for part in path.split("."):
        x = x.getField(part)
    return x if default is None else F.coalesce(x, F.lit(default))


def widen_array(c: Column | str, prefix: str, n: int) -> list[Column]:
    """Array to columns ``prefix0 .. prefix{n-1}``, NULL-padded, rest dropped."""
    return [F.get(_col(c), i).alias(f"{prefix}{i}") for i in range(n)]


def pluck(c: Column | str, field: str) -> Column:
    """The ``field`` of every struct in an array; an absent array is empty."""
    return F.transform(F.coalesce(_col(c), F.array()), lambda x: x.getField(field))


def make_metadata(**fields: Column | str) -> Column:
    """JSON text of a record with the given fields (read back with from_json)."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]))
