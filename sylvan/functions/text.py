"""Text helpers for paths and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes as UTF-8, leaving '+' and malformed escapes as they are.

    ``try_url_decode`` follows form encoding, where '+' means a space; file URIs
    keep '+' literally, so it is protected first.  A value with a malformed
    escape is returned unchanged.
    """
    protected = F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), c)


def path_segment(c: Column, from_end: int) -> Column:
    """The ``from_end``-th path segment counted from the end (1 is the last)."""
    return F.element_at(F.split(c, "/"), -from_end)
