"""Hold documents out of training by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(remainder: int, parts: int, doc_id: str = "doc_id") -> Column:
    """True where crc32 of the id's digits, modulo ``parts``, is ``remainder``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == remainder, F.lit(False))
