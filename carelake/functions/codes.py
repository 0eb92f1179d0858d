"""Identifier and postal-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_to_string(c: Column | str) -> Column:
    """Text form of an identifier: plain decimal digits for integral numbers."""
    return _col(c).cast("string")


def zip5(c: Column | str) -> Column:
    """First five characters of a postal code, with no padding, trimming or digit check.

    ``'021391234'`` gives ``'02139'``; ``'2139'`` and ``'N/A'`` stay as they are.
    """
    return F.substring(_col(c).cast("string"), 1, 5)


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Bring a code to exactly ``width`` characters: left-fill with zeros, cut longer values.

    ``501`` gives ``'00501'`` and ``1234567`` gives ``'12345'``.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def zero_fill(c: Column | str, width: int = 5) -> Column:
    """Left-fill a code with zeros to ``width`` characters, keeping longer values whole.

    ``501`` gives ``'00501'`` and ``1234567`` stays ``'1234567'``.
    """
    text = _col(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
