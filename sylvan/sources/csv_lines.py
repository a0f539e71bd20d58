"""Parse raw CSV lines (one row per line) against a fixed schema.

Incoming files arrive as ``(file_name, line_no, line)`` rows.  Parsing stays
in JVM expressions: a line is checked against the CSV grammar with one regular
expression and split into fields with another, so no row ever passes through
Python.

Grammar: fields are separated by commas outside double quotes.  A field that is
quoted as a whole loses its outer quotes, and a doubled quote in it stands for
one quote.  Closed quotes inside a longer field are kept as they are.  Only a
quote that is never closed makes the line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Possessive repeats (``*+``) never give back what they matched, so long fields and lines need no stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:[^,"]++|{_QUOTED})*+'
# Each field is matched together with the comma before it; a comma is put in
# front of the line, so no match is ever empty (an empty match would make the
# scanner skip the next character).
_LINE_OK = rf"^(?:,{_FIELD})++$"
_FIELD_CAPTURE = rf",({_FIELD})"
_ALL_QUOTED = rf"^{_QUOTED}$"
_INTEGER = r"^-?[0-9]+$"
_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
BOM = "\ufeff"  # byte-order mark as decoded from UTF-8


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike(_ALL_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(text: Column) -> Column:
    """Fields of a well-formed line, outer quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_CAPTURE), 1)
    return F.transform(raw, _unquote)


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (cleaned), ``well_formed`` and ``fields``; blank lines dropped.

    Header lines (line 1 of each file) are kept with ``is_header`` true.
    """
    df = lines.withColumn("text", strip_cr(F.col("line"))).filter(F.col("text") != "")
    df = df.withColumn("text", strip_bom(F.col("text")))
    ok = F.concat(F.lit(","), F.col("text")).rlike(_LINE_OK)
    return (df.withColumn("well_formed", ok)
            .withColumn("fields", F.when(ok, split_fields(F.col("text"))))
            .withColumn("is_header", F.col("line_no") == 1))


def is_integer_text(v: Column) -> Column:
    return v.rlike(_INTEGER)


def is_number_text(v: Column) -> Column:
    return v.rlike(_NUMBER)
