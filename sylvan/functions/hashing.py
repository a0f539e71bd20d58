"""Portable row hash used for reproducible splits and folds.

``h`` is the integer value of the first eight hex digits of the lower-case md5
of ``'<seed>:<id>'``.  It depends only on the id, so a split never changes with
partitioning or row order, and DuckDB can compute the same number with
``('0x' || substr(md5('42:' || id), 1, 8))::bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def row_hash(id_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return ``h`` for an id column as a bigint in ``[0, 2**32)``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(h: Column | str, bits: int = 12) -> Column:
    """High ``bits`` bits of a 32-bit hash, used to spread exact ranking."""
    c = F.col(h) if isinstance(h, str) else h
    return F.shiftright(c, 32 - bits).cast("int")
