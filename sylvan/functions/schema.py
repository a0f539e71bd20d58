"""Schema helpers."""

from __future__ import annotations

from pyspark.sql import types as T


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A new schema with ``fields`` appended (the input schema is left untouched)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])
