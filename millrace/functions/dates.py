"""Date Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar years a parsed release date may carry; year 0 (``0000``) is junk.
MIN_YEAR, MAX_YEAR = 1, 9999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_partial_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, ``YYYY-MM`` or ``YYYY`` to a ``timestamp_ntz``.

    Year-only and month-only texts take the first day; any other text, an
    impossible day, or year 0 gives NULL.
    """
    s = _col(c)
    full = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    month = F.when(s.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(s, "yyyy-MM"))
    year = F.when(s.rlike(r"^\d{4}$"), F.try_to_date(s, "yyyy"))
    # date to timestamp_ntz is midnight of that day, whatever the session time zone
    ts = F.coalesce(full, month, year).cast("timestamp_ntz")
    return F.when(F.year(ts).between(MIN_YEAR, MAX_YEAR), ts)


def day_strings(as_of: dt.date, days: int) -> list[str]:
    """ISO texts of the ``days`` calendar days ending at ``as_of``, oldest first."""
    return [(as_of - dt.timedelta(days=i)).isoformat() for i in range(days - 1, -1, -1)]
