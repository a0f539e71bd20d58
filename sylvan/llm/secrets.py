"""Find secrets in texts, also below layers of encoding.

Every text starts a worklist.  A layer is scanned for secrets, then unwrapped:
URL escapes, Unicode escapes, base64 runs and compressed data each give a new
layer, until nothing new appears.  Each character of a layer knows the span of the
original text that it came from.  A layer that was seen before at the same place
isn't unwrapped again, so data that decodes to itself ends, while copies at other
places are all found.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import ship_package

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_CHARS = 6

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")  # wrapped lines are one run
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
SEPARATORS = re.compile(r"[/_-]+")
BASE64_CHARS = 16
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
UNREADABLE = re.compile("[\x00-\x08\x0e-\x1a\x1c-\x1f\x7f-\x9f\ufffd]")  # an escape character may start a colour code
OVERLAP = 1 << 16

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def scan(text: str) -> list[Span]:
    """Secrets that stand in ``text`` as it is, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def unescape(escape: str) -> str:
    """Decode one run of URL or Unicode escapes; what isn't valid text becomes U+FFFD."""
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode(errors="replace")
    units = re.findall(r"\\u(.{4})|\\x(.{2})", escape)
    return b"".join(int(u or x, 16).to_bytes(2, "big") for u, x in units).decode("utf-16-be", errors="replace")


def decode(run: str) -> bytes:
    """Decode base64 without padding; a last character that completes no byte is left out."""
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4), b"-_" if "-" in run or "_" in run else None)


def is_text(text: str) -> bool:
    """Whether control characters and decoding errors are rare enough for text, whatever else stands there."""
    return 4 * len(UNREADABLE.findall(text)) <= len(text)


def readable(data: bytes) -> str:
    """``data`` up to where it stops being UTF-8; empty if that isn't text."""
    try:
        text = data.decode()
    except UnicodeDecodeError as error:
        text = data[:error.start].decode()
    return text if is_text(text) else ""


def decompress(chunks: Iterable[bytes], piece_bytes: int, ends: list[int] | None = None) -> Iterator[bytes]:
    """Unpack all members of a compressed stream, ``piece_bytes`` at a time; damage ends it.

    ``ends`` gets the number of bytes that were left over after each member.
    """
    stream = None
    try:
        for chunk in chunks:
            while chunk:
                if stream is None:
                    if not chunk.startswith(COMPRESSED):
                        return
                    stream = zlib.decompressobj(47)
                if plain := stream.decompress(chunk, piece_bytes):
                    yield plain
                chunk = stream.unused_data if stream.eof else stream.unconsumed_tail
                if stream.eof:
                    stream = None
                    if ends is not None:
                        ends.append(len(chunk))
    except zlib.error:
        return


def compressed_bytes(data: bytes, piece_bytes: int) -> int:
    """How many bytes at the start of ``data`` are compressed data."""
    ends: list[int] = []
    unpacked = sum(map(len, decompress([data], piece_bytes, ends)))
    return len(data) - ends[-1] if ends else len(data) * (unpacked > 0)


def inflate(data: bytes, piece_bytes: int) -> Iterator[str]:
    """The text compressed at the start of ``data``, also if it was compressed several times.

    Long text comes in pieces that overlap, so that memory stays bounded and no secret is cut.
    """
    chunks, seen = iter([data]), set()  # data may unpack to itself
    while (first := next(chunks, b"")).startswith(COMPRESSED) and first not in seen:
        seen.add(first)
        chunks = decompress(chain([first], chunks), piece_bytes)
    decoder, before = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for chunk in chain([first], chunks):
        text = before + decoder.decode(chunk)
        if is_text(text):
            yield text
        before = text[-OVERLAP:]


def unpack(run: str, starts: list[int], piece_bytes: int) -> Iterator[tuple[str, int, int, bool]]:
    """Texts in a base64 run: each with its start and end in the run, and whether it was compressed.

    A path or a word may stand before the encoded data, so each of ``starts`` and each place after a separator
    is tried, from where the text before ended.
    """
    done = 0
    for at in sorted({*starts, *(m.end() for m in SEPARATORS.finditer(run))}):
        if at < done or len(run) - at < BASE64_CHARS:
            continue
        size = BASE64_CHARS
        data = decode(run[at:at + size])
        if packed := data.startswith(COMPRESSED):
            data = decode(run[at:])
            used = compressed_bytes(data, piece_bytes)
            texts = inflate(data[:used], piece_bytes)
        else:
            used = len((plain := readable(data)).encode())
            while at + size < len(run) and used > len(data) - 4:  # the last character may be cut
                size *= 8
                data = decode(run[at:at + size])
                used = len((plain := readable(data)).encode())
            texts = [plain]
        if used >= BASE64_CHARS * 3 // 4:
            end = min(at + -(-used * 4 // 3), len(run))
            for text in texts:
                done = end
                yield text, at, end, packed


def unpack_lines(text: str, lines: list[tuple[int, int]], start: np.ndarray, end: np.ndarray, piece_bytes: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Layers in the base64 that stands on ``lines`` of ``text``, each character placed at the lines that it comes from."""
    parts = [text[a:b].rstrip("=") for a, b in lines]
    offsets = [0, *accumulate(map(len, parts))]
    for plain, at, to, packed in unpack("".join(parts), offsets[:-1], piece_bytes):
        first, last = bisect_right(offsets, at) - 1, bisect_right(offsets, to - 1) - 1
        starts = np.array([start[a] for a, _ in lines[first:last + 1]])
        ends = np.array([end[b - 1] for _, b in lines[first:last + 1]])
        starts[0] = start[lines[first][0] + at - offsets[first]]
        if to < offsets[last + 1]:
            ends[-1] = end[lines[last][0] + to - 1 - offsets[last]]
        if packed or first == last:
            yield plain, np.full(len(plain), starts[0]), np.full(len(plain), ends[-1])
        else:
            stops = np.cumsum([len(c.encode()) for c in plain])  # a byte takes up to two characters of the run
            begins = np.append(0, stops[:-1])
            yield (plain, starts[np.searchsorted(offsets, at + begins * 4 // 3, "right") - 1 - first],
                   ends[np.searchsorted(offsets, at + (stops * 8 - 1) // 6, "right") - 1 - first])


def layers(text: str, start: np.ndarray, end: np.ndarray, piece_bytes: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """What ``text`` holds one layer down; ``start`` and ``end`` give each character's span in the original."""
    for escapes, mark in ((URL_ESCAPES, "%"), (UNICODE_ESCAPES, "\\")):
        parts, starts, ends, at = [], [], [], 0
        for m in escapes.finditer(text) if mark in text else ():
            plain = unescape(m[0])
            parts += [text[at:m.start()], plain]
            starts += [start[at:m.start()], np.full(len(plain), start[m.start()])]
            ends += [end[at:m.start()], np.full(len(plain), end[m.end() - 1])]
            at = m.end()
        if parts:
            yield "".join(parts) + text[at:], np.concatenate([*starts, start[at:]]), np.concatenate([*ends, end[at:]])
    for m in BASE64.finditer(text):
        lines = [x.span() for x in BASE64_LINE.finditer(text, m.start(), m.end())]
        yield from unpack_lines(text, lines, start, end, piece_bytes)
        for line in lines if len(lines) > 1 else ():  # they may also be separate runs
            yield from unpack_lines(text, [line], start, end, piece_bytes)


def encoded(text: str) -> bool:
    """Whether any layer may lie below ``text``."""
    return bool("%" in text and URL_ESCAPES.search(text) or "\\" in text and UNICODE_ESCAPES.search(text) or BASE64.search(text))


def find_secrets(text: str, piece_bytes: int = 1 << 21) -> tuple[list[Span], list[Span]]:
    """Secrets of the text itself, and those with all that its layers add.

    Compressed data is unpacked and scanned ``piece_bytes`` at a time, so that a crafted run can't fill the memory.
    """
    base = scan(text)
    if not encoded(text):
        return base, base
    places = np.arange(len(text) + 1)
    found, seen, work = set(base), set(), [layers(text, places[:-1], places[1:], piece_bytes)]
    while work:  # one layer of each depth is held at a time
        if (below := next(work[-1], None)) is None:
            work.pop()
            continue
        layer, start, end = below
        key = hashlib.sha256(layer.encode(errors="surrogatepass") + start.tobytes() + end.tobytes()).digest()
        if key not in seen:
            seen.add(key)
            found |= {(int(start[a]), kind, int(end[b - 1])) for a, kind, b in scan(layer)}
            work.append(layers(layer, start, end, piece_bytes))
    covered = {(a, b) for a, _, b in base}
    return base, sorted(set(base) | {s for s in found if (s[0], s[2]) not in covered})


def secret_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, base, spans`` for every row of ``docs(doc_id, text)``.

    Both are arrays of ``kind, start, end`` in code points (end exclusive), by start and then kind:
    ``base`` holds the secrets that stand in the text as it is, ``spans`` also those found in decoded
    layers, placed at what they were decoded from.  Null and empty texts give empty arrays.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column(1).to_pylist()]
            arrays = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f[i]] for f in found], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "base", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {spans}, spans {spans}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the secrets of every document by kind, and list where they stand."""
    found = secret_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(name: str) -> Column:
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
