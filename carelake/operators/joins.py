"""Lookup joins of the large provider table against small reference tables.

Lookups (specialty codes, crosswalk, counties) do not grow with the provider
release, so broadcasting them avoids shuffling provider rows. The size is
checked, not assumed: a lookup is broadcast only when its measured rows and
bytes are within bounds; beyond that the join is left to a shuffle join (and
adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup broadcast to every executor: at most this many rows and this
# many bytes of column data (text by its UTF-8 length, arrays by their elements,
# other values by a fixed width). Both are measured, in one small job, on exactly the columns joined.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
_FIXED_WIDTH = 16


def _value_bytes(field: T.StructField):
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, T.ArrayType):
        elements = F.coalesce(F.array_size(column), F.lit(0)).cast("bigint") * _FIXED_WIDTH
        if isinstance(kind.elementType, T.StringType):
            elements += F.coalesce(F.octet_length(F.array_join(column, "")), F.lit(0))
        return elements + _FIXED_WIDTH
    return F.lit(_FIXED_WIDTH)


def _row_bytes(lookup: DataFrame):
    sizes = [_value_bytes(field) for field in lookup.schema.fields]
    total = F.lit(_FIXED_WIDTH)
    for size in sizes:
        total = total + size
    return total


def bounded_broadcasts(*lookups: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> list[DataFrame]:
    """Measure several lookups in one small Spark job and mark for broadcast
    each that has at most ``max_rows`` rows and ``max_bytes`` bytes; the others
    are returned unmarked, so the planner joins them with a shuffle join.

    ``max_rows <= 0`` skips the check and returns the lookups as they are
    (for lookups an earlier call already measured and marked).
    """
    if max_rows <= 0 or not lookups:
        return list(lookups)
    measures = [lk.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(lk)).alias("bytes"))
                .select(F.lit(i).alias("i"), "n", "bytes") for i, lk in enumerate(lookups)]
    union = measures[0]
    for m in measures[1:]:
        union = union.unionByName(m)
    sizes = {r["i"]: (r["n"], r["bytes"] or 0) for r in union.collect()}
    return [F.broadcast(lk) if sizes[i][0] <= max_rows and sizes[i][1] <= max_bytes else lk
            for i, lk in enumerate(lookups)]


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """:func:`bounded_broadcasts` for a single lookup."""
    return bounded_broadcasts(lookup, max_rows=max_rows, max_bytes=max_bytes)[0]


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str | Sequence[str],
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left outer equi-join: every fact row stays, with NULL lookup columns when
    nothing matches or its key is NULL; a key found k times yields k rows."""
    return fact.join(bounded_broadcast(lookup, max_rows), key, "left")


def matched_lookup(fact: DataFrame, lookup: DataFrame, key: str | Sequence[str],
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner equi-join: fact rows without a matching lookup row are dropped."""
    return fact.join(bounded_broadcast(lookup, max_rows), key, "inner")


def chained_lookup(providers: DataFrame, zip_county: DataFrame, census: DataFrame,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """From ZIP to primary county code, then from that code to county names.

    Both steps are left joins, so providers without a county or without a
    census match stay, with NULLs. The second key comes from the first lookup.
    """
    counties, names = bounded_broadcasts(
        zip_county.select("zip_code", "county_fips"),
        census.select("county_fips", "county_name", "state_name"), max_rows=max_rows)
    with_county = providers.join(counties, "zip_code", "left")
    return with_county.join(names, "county_fips", "left")
