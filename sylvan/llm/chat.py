"""Rebuild chats from their event log and format them for training.

A log holds what happened to each message, in sequence: text streamed in deltas,
edits that replace the text so far, and regenerations that start an answer
afresh.  Folding a message's events gives its final text.  Messages are then
rendered with turn marks, and a loss mask covers what the assistant said.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import ship_package

START, STOP = "<|im_start|>", "<|im_end|>"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(STOP) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up everything that could open a control string, by one more backslash after ``<``."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Format ``(role, text)`` turns; also return the spans of assistant texts in code points, end exclusive."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}\n", escape(text)
        at += len(head)
        if role == "assistant":
            loss.append((at, at + len(body)))
        at += len(body) + len(STOP) + 1
        parts += [head, body, STOP, "\n"]
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read the turns back from a formatted chat."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold_events(log: DataFrame) -> DataFrame:
    """Fold ``log(conv_id, seq, message, role, kind, text)`` to final messages: ``conv_id, place, role, text``.

    ``kind`` is ``delta`` (append), ``edit`` (replace the text so far) or ``regenerate`` (start again, with this
    text if there is one); any other kind, and null, changes nothing.  ``seq`` orders the events and ``place``,
    a message's first one, orders the messages.  The role is that of the first event that names one, else
    empty, with line breaks as blanks.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", (F.col("kind") != "delta").alias("resets"), text.alias("text"))
    messages = (log.groupBy("conv_id", "message")
                .agg(F.min("seq").alias("place"), F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
                     F.array_sort(F.collect_list(F.when(F.col("kind").isin("delta", "edit", "regenerate"), event))).alias("events"))
                .withColumn("last", F.greatest(F.lit(1), F.array_max(F.transform("events", lambda e, i: F.when(e["resets"], i + 1))))))
    left = F.slice("events", F.col("last"), F.greatest(F.lit(0), F.size("events") - F.col("last") + 1))
    return messages.select("conv_id", "place", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                           F.array_join(F.transform(left, lambda e: e["text"]), "").alias("text"))


def format_chats(log: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for every chat in an event log; see :func:`fold_events`.

    ``loss`` is an array of ``start, end`` in code points of ``formatted``.  An empty log gives no rows.
    """
    ship_package(log.sparkSession)
    chats = (fold_events(log).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([tuple(t.values()) for t in turns]) for turns in batch.column(1).to_pylist()]
            loss = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text for text, _ in done], pa.string()), loss], ["conv_id", "formatted", "loss"])

    id_type = log.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {id_type}, formatted string, loss array<struct<start: bigint, end: bigint>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Check sums of what :func:`format_chats` wrote, read back from the formatted text and its loss mask.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the text under the mask.
    """
    ship_package(chats.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse(text)
                masked = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(masked), _sha256(masked), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    id_type = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss").mapInArrow(
        run, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
