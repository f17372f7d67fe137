"""Finding secrets in texts, also those wrapped in encodings.

A text is scanned as it stands. Then its encoded parts are unwrapped: URL escapes, Unicode
escapes, base64, and compressed data inside base64. Each result is a new layer that is scanned
and unwrapped in turn, until no new layer appears. Every layer knows which characters of the
original text each of its own characters comes from, so all findings point into the original.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.tables import read_table

#: Kinds in the order in which they are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: Characters of base64 that the shortest secret takes, ``token:`` and a value of eight characters.
#: A shorter line continues base64 but doesn't begin it.
MIN_BASE64 = 19
#: Base64 on one line or more, as mail and the ``base64`` command break it.
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_BASE64},}}(?:\r?\n[A-Za-z0-9+/_-]+)*={{0,2}}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Compressed data is unpacked and scanned in windows of so many bytes, which share some characters.
WINDOW, OVERLAP = 1 << 20, 4096
REDACTED = "[REDACTED]"


class Span(NamedTuple):
    """A secret's place in code points, end exclusive."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


class Layer(NamedTuple):
    """A text and, for each of its characters, where its source begins and ends in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def scan(text: str) -> list[Span]:
    """The secrets that stand openly in a text."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def unescaped(run: str) -> str:
    """The characters that a run of escapes of one kind stands for."""
    if run.startswith("\\u"):
        units = bytes.fromhex(run.replace("\\u", ""))
        return units.decode("utf-16-be", "replace")
    return bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode("utf-8", "replace")


def without_escapes(layer: Layer) -> Layer | None:
    """The whole layer with its escapes resolved; None if it has none."""
    texts, starts, ends, at = [], [], [], 0
    for match in ESCAPES.finditer(layer.text):
        plain, (first, last) = unescaped(match[0]), match.span()
        texts += [layer.text[at:first], plain]
        starts += [layer.starts[at:first], np.full(len(plain), layer.starts[first])]
        ends += [layer.ends[at:first], np.full(len(plain), layer.ends[last - 1])]
        at = last
    if not texts:
        return None
    return Layer(
        "".join([*texts, layer.text[at:]]),
        np.concatenate([*starts, layer.starts[at:]]),
        np.concatenate([*ends, layer.ends[at:]]),
    )


def is_packed(data: bytes) -> bool:
    """Whether data begins like zlib or gzip data."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0


def unpacked(data: bytes) -> Iterator[bytes]:
    """Zlib or gzip data unpacked window by window; other data as it is."""
    stream, given = zlib.decompressobj(wbits=47), False
    rest = data
    while is_packed(data) and not stream.eof:
        try:
            piece = stream.decompress(rest, WINDOW)
        except zlib.error:
            break
        if not piece:
            return
        given, rest = True, stream.unconsumed_tail
        yield piece
    if not given:
        yield data


def decoded(run: str) -> bytes:
    """The data inside base64 of either alphabet, with or without line breaks and padding."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/").replace("\r", "").replace("\n", "")
    return base64.b64decode(body + "=" * (-len(body) % 4))


def packed_lines(lines: list[str]) -> int:
    """How many lines, from the first on, hold one piece of compressed data; 0 if the first holds none."""
    if not is_packed(decoded(lines[0][:4])):
        return 0
    stream, left = zlib.decompressobj(wbits=47), ""
    for number, line in enumerate(lines):
        left += line
        whole = len(left) // 4 * 4
        data, left = decoded(left[:whole]), left[whole:]
        try:
            while data and not stream.eof:
                stream.decompress(data, WINDOW)
                data = stream.unconsumed_tail
        except zlib.error:
            return number
        if stream.eof:
            return number + 1
    return len(lines)


def text_lines(lines: list[str]) -> int:
    """The most lines, from the first on, that hold one text together; 0 if there are none."""
    stream, left, most = codecs.getincrementaldecoder("utf-8")(), "", 0
    for number, line in enumerate(lines, 1):
        left += line
        whole = len(left) // 4 * 4
        data, left = decoded(left[:whole]), left[whole:]
        try:
            stream.decode(data)
        except UnicodeDecodeError:
            break
        try:
            (stream.getstate()[0] + decoded(left)).decode("utf-8")
            most = number
        except (binascii.Error, UnicodeDecodeError):
            pass  # a character may go on in the next line
    return most


def base64_runs(text: str) -> Iterator[tuple[int, int]]:
    """Where each run of base64 begins and ends; lines that decode together are one run."""
    for match in BASE64.finditer(text):
        lines = [line.span() for line in BASE64_LINE.finditer(text, *match.span())]
        bodies = [text[first:last].rstrip("=") for first, last in lines]
        at = 0
        while at < len(lines):
            taken = 1
            if len(bodies[at]) >= MIN_BASE64:
                if at + 1 < len(lines):
                    taken = max(1, packed_lines(bodies[at:]) or text_lines(bodies[at:]))
                yield lines[at][0], lines[at + taken - 1][1]
            at += taken


def decoded_texts(run: str) -> Iterator[str]:
    """The text inside a run of base64, in windows if it is long; nothing if it holds none."""
    decoder, shared = codecs.getincrementaldecoder("utf-8")(), ""
    try:
        pieces = unpacked(decoded(run))
        piece = next(pieces, b"")
        while piece:
            after = next(pieces, b"")
            text = shared + decoder.decode(piece, final=not after)
            yield text
            piece, shared = after, text[-OVERLAP:]
    except (binascii.Error, UnicodeDecodeError):
        return


def layers_below(layer: Layer) -> Iterator[Layer]:
    """The layers wrapped directly in this one."""
    if ("%" in layer.text or "\\" in layer.text) and (plain := without_escapes(layer)):
        yield plain
    for start, end in base64_runs(layer.text):
        first, last = layer.starts[start], layer.ends[end - 1]
        for text in decoded_texts(layer.text[start:end]):
            yield Layer(text, np.full(len(text), first), np.full(len(text), last))


def scan_layers(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets that stand openly in a text, and those of all its layers together."""
    base = scan(text)
    found = set(base)
    places = np.arange(len(text) + 1)
    work, seen = [layers_below(Layer(text, places[:-1], places[1:]))], {(hash(text), 0, len(text))}
    while work:  # the innermost layer first, so that few are held at once
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        # A layer that unwraps to itself or to an earlier one ends here; copies elsewhere don't.
        key = (hash(layer.text), int(layer.starts[0]), int(layer.ends[-1])) if layer.text else None
        if key and key not in seen:
            seen.add(key)
            work.append(layers_below(layer))
            found.update(Span(int(layer.starts[s.start]), s.kind, int(layer.ends[s.end - 1])) for s in scan(layer.text))
    return base, sorted(found)


def redact(text: str) -> str:
    """The text with every secret, wrapped or open, replaced by a mark."""
    parts, at = [], 0
    for span in scan_layers(text)[1]:
        if span.end > at:
            parts += [text[at : span.start], REDACTED] if span.start >= at else []
            at = span.end
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of every whole text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, the number of open secrets of each kind
    (``n_assign``, ``n_access``, ``n_hex``), ``base`` and ``spans``: the open secrets and all
    secrets as ``kind:start:end``, by start and kind, joined with commas. A null or empty text
    has none. Repeated rows give one row each; other columns are ignored.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [scan_layers(text) for text in texts_of(batch)]
            columns = {"doc_id": batch.column("doc_id")}
            for number, name in enumerate(counts):
                columns[name] = pa.array([sum(s.kind == number for s in base) for base, _ in found], pa.int64())
            columns["base"] = pa.array([",".join(map(str, base)) for base, _ in found], pa.string())
            columns["spans"] = pa.array([",".join(map(str, spans)) for _, spans in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType(
        [documents.schema["doc_id"]]
        + [StructField(name, LongType()) for name in counts]
        + [StructField(name, StringType()) for name in ("base", "spans")]
    )
    return documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(scan_batches, schema)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with all secrets in ``text`` replaced; null texts stay null."""

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text and redact(text) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.transform(in_small_batches).mapInArrow(redact_batches, documents.schema)


def run_scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document, the open ones as a digest."""
    found = scan_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
