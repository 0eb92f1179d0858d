"""Rounded shares and load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """``100 * part / total`` rounded to ``scale`` decimals, halves away from zero.

    Every step is in double precision and the rounding is done as
    ``round(d * 10**scale) / 10**scale``, which is what makes 23 of 4,000 give
    0.57. A zero or NULL total gives NULL instead of an error.
    """
    factor = float(10 ** scale)
    share = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(total).cast("double"))
    return F.round(share * F.lit(factor)) / F.lit(factor)


def load_timestamp(as_of: dt.datetime | str | None = None) -> Column:
    """The load stamp of a run: ``as_of`` when given, else the query's start time.

    ``current_timestamp()`` is folded to one value per query, so every row of a
    run carries the same stamp. A naive ``datetime`` or text is read as UTC.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")
