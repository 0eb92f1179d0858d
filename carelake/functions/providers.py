"""Expressions that decode provider attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity type codes of the provider release and the labels they decode to.
INDIVIDUAL_CODE = "1"
ORGANIZATION_CODE = "2"
INDIVIDUAL = "Individual"
ORGANIZATION = "Organization"
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def provider_type(entity: Column | str) -> Column:
    """``'1'`` is Individual, ``'2'`` Organization, anything else (NULL too) Unknown.

    The comparison is exact: ``' 1'``, ``'1.0'`` and ``'I'`` are Unknown.
    """
    e = _col(entity)
    return (F.when(e == INDIVIDUAL_CODE, F.lit(INDIVIDUAL))
            .when(e == ORGANIZATION_CODE, F.lit(ORGANIZATION))
            .otherwise(F.lit(UNKNOWN)))


def provider_name(entity: Column | str, first: Column | str, last: Column | str,
                  organization: Column | str) -> Column:
    """Display name: ``first + ' ' + last`` for individuals, else the organization name.

    ``concat`` keeps a missing part NULL (``concat_ws`` would hide it), and the
    parts are joined exactly as they are, without trimming.
    """
    return (F.when(_col(entity) == INDIVIDUAL_CODE,
                   F.concat(_col(first), F.lit(" "), _col(last)))
            .otherwise(_col(organization)))
