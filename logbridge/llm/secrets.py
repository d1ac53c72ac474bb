"""Secret scans that look through nested encodings.

Every text is scanned for credentials as it stands. Then a worklist unwraps what
it contains: percent-encoded text, \\uXXXX and \\xXX escapes, base64, and gzip,
zlib or zstandard data inside base64. Each layer is scanned like the text and
may hold further layers; the list ends when nothing new turns up, and a layer
that was seen before in the same place is not opened again. Every character of a layer remembers
which characters of the document it came from, so a finding always names a span
of the original text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import documents

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
#: Compressed data is read in steps of so many bytes, and its contents are scanned in pieces of about ``PIECE`` bytes.
READ_BYTES = 1 << 10
PIECE = 1 << 20
MAX_PIECE = 64 << 20
OVERLAP = 1 << 12
RUN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=\r\n"

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
#: A run that may go on over line breaks.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
#: Where gzip, zstandard or zlib data may start in such a run.
COMPRESSED = re.compile(r"(?<![A-Za-z0-9+])(?:H4sI|KLUv|e[AFJN])")
#: Well-formed UTF-8 beyond ASCII.
WIDE = (
    rb"[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}"
)
#: One character, or one byte that belongs to none.
CHARACTER = re.compile(WIDE + rb"|.", re.DOTALL)
READABLE = re.compile(rb"(?:[\t\r\n\x20-\x7e]++|" + WIDE + rb")++")
#: No credential or further encoding of one is shorter.
MIN_READABLE = 16

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """(kind, start, end) of credentials in the text itself, by start and then kind; non-overlapping within a kind."""
    found = []
    if ":" in text or "=" in text:
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


class Layer:
    """A text with the span of the document that each of its characters stands for.

    Without spans it is the document itself; a single span holds for all characters.
    """

    def __init__(self, text: str, starts: list[int] | int | None = None, ends: list[int] | int | None = None):
        self.text, self.starts, self.ends = text, starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        if isinstance(self.starts, int):
            return self.starts, self.ends
        return min(self.starts[start:end]), max(self.ends[start:end])

    def spans(self, start: int, end: int) -> tuple[Iterable[int], Iterable[int]]:
        """Starts and ends for each character of a stretch."""
        if self.starts is None:
            return range(start, end), range(start + 1, end + 1)
        if isinstance(self.starts, int):
            return [self.starts] * (end - start), [self.ends] * (end - start)
        return self.starts[start:end], self.ends[start:end]


def _readable(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Stretches of readable text, with their place in ``data``."""
    for m in READABLE.finditer(data):
        if len(m[0]) >= MIN_READABLE:
            yield m.start(), m[0]


def _unescape(layer: Layer, pattern: re.Pattern, value) -> Iterator[Layer]:
    """The whole layer with its escapes decoded, if it has any."""
    text, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        _copy(layer, at, m.start(), text, starts, ends)
        for char, a, b in value(m):
            low, high = layer.span(a, b)
            text.append(char)
            starts.append(low)
            ends.append(high)
        at = m.end()
    if at:
        _copy(layer, at, len(layer.text), text, starts, ends)
        yield Layer("".join(text), starts, ends)


def _copy(layer: Layer, start: int, end: int, text: list[str], starts: list[int], ends: list[int]) -> None:
    text.append(layer.text[start:end])
    low, high = layer.spans(start, end)
    starts += low
    ends += high


def _percent(m: re.Match) -> Iterator[tuple[str, int, int]]:
    for c in CHARACTER.finditer(bytes.fromhex(m[0].replace("%", ""))):
        yield c[0].decode("utf-8", "replace"), m.start() + 3 * c.start(), m.start() + 3 * c.end()


def _escape(m: re.Match) -> Iterator[tuple[str, int, int]]:
    yield chr(int(m[0][2:], 16)).encode("utf-8", "replace").decode(), m.start(), m.end()


def _member(data: bytes):
    """Decompressor for gzip, zlib or zstandard data; None if it is none of these."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        return zstandard.ZstdDecompressor().decompressobj()
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0:
        return zlib.decompressobj(wbits=47)
    return None


def _contents(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Contents of all members or frames in pieces, each with the number of bytes read up to there."""
    at = 0
    while stream := _member(data[at : at + 4]):
        try:
            while at < len(data) and not stream.eof:
                given = data[at : at + READ_BYTES]
                piece = stream.decompress(given)
                at += len(given) - len(stream.unused_data)
                yield piece, at
        except (zlib.error, zstandard.ZstdError):
            return


def _unpacked(layer: Layer, data: bytes, places: Sequence[int]) -> Iterator[Layer]:
    """Readable text in compressed data, in pieces that overlap and do not cut a base64 run shorter than ``MAX_PIECE``."""
    held, read = b"", 0
    for piece, read in _contents(data):
        held += piece
        if len(held) < PIECE:
            continue
        run = len(held.rstrip(RUN))
        if run == 0 and len(held) < MAX_PIECE:
            continue
        yield from _texts(layer, held, read, places)
        held = held[min(run or len(held), len(held) - OVERLAP) :]
    if held:
        yield from _texts(layer, held, read, places)


def _texts(layer: Layer, data: bytes, read: int, places: Sequence[int]) -> Iterator[Layer]:
    last = min(-(-read * 4 // 3), len(places))
    if last < len(places) and layer.text[places[last]] == "=":
        last = len(places)
    start, end = layer.span(places[0], places[last - 1] + 1)
    for _, found in _readable(data):
        yield Layer(found.decode(), start, end)


def _decoded(body: str) -> bytes:
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _base64(layer: Layer) -> Iterator[Layer]:
    """Readable text in base64 runs, wherever in a run it starts, and the contents of compressed data."""
    for m in BASE64.finditer(layer.text):
        body = "".join(m[0].split()).rstrip("=").translate({45: 43, 95: 47})
        places = range(m.start(), m.end())
        if len(body) + 2 < len(places):
            places = [i for i in places if not layer.text[i].isspace()]
        for head in COMPRESSED.finditer(m[0]):
            first = bisect_left(places, m.start() + head.start())
            yield from _unpacked(layer, _decoded(body[first:]), places[first:])
        # Four characters hold three bytes, so one of four starts fits any text in the run.
        for first in range(4):
            for at, found in _readable(_decoded(body[first:])):
                text = found.decode()
                starts, ends = [], []
                for c in CHARACTER.finditer(found) if len(text) < len(found) else range(len(found)):
                    a, b = (c, c + 1) if isinstance(c, int) else c.span()
                    low = first + (at + a) * 4 // 3
                    high = min(first + (at + b) * 4 // 3 + 1, len(places))
                    low, high = layer.span(places[low], places[high - 1] + 1)
                    starts.append(low)
                    ends.append(high)
                yield Layer(text, starts, ends)


def _layers(layer: Layer) -> Iterator[Layer]:
    """Everything that is encoded in a layer, one level down."""
    yield from _base64(layer)
    if "%" in layer.text:
        yield from _unescape(layer, PERCENT, _percent)
    if "\\" in layer.text:
        yield from _unescape(layer, ESCAPES, _escape)


def scan_layers(text: str) -> tuple[list[Span], list[Span]]:
    """Credentials in the text itself, and those together with the ones inside its encoded layers."""
    base = scan(text)
    findings: set[Span] = set(base)
    seen = set()
    work = [_layers(Layer(text))]
    while work:
        found = next(work[-1], None)
        if found is None:
            work.pop()
            continue
        # Equal layers in two places are two findings.
        key = hashlib.sha256(found.text.encode("utf-8", "surrogatepass")).digest(), found.span(0, len(found.text))
        if key not in seen:
            seen.add(key)
            findings.update((kind, *found.span(a, b)) for kind, a, b in scan(found.text))
            work.append(_layers(found))
    return base, sorted(findings, key=_place)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string"


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [scan_layers(text or "") for text in batch.column(1).to_pylist()]
        numbers = [pa.array([sum(s[0] == kind for s in base) for base, _ in rows], pa.int64()) for kind in KINDS]
        texts = [pa.array([written(r[k]) for r in rows], pa.string()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *numbers, *texts], ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"]
        )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in each whole text, one row per row of ``docs``.

    ``base`` lists those in the text itself and ``spans`` also those inside
    encoded layers, as kind:start:end in code points with the end exclusive;
    ``n_*`` count the former by kind. Null texts are empty. Only ``doc_id`` and
    ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan_batches, FOUND)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each finding, also one inside an encoded layer, replaced by ``mark``."""
    if not text:
        return text
    out, done = [], 0
    for _, start, end in sorted(scan_layers(text)[1], key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _redact_batches(at: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([redact(t) for t in batch.column(at).to_pylist()], pa.string())
        yield batch.set_column(at, batch.schema.field(at).name, texts)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced; all other columns and all rows stay."""
    return docs.mapInArrow(partial(_redact_batches, docs.columns.index("text")), docs.schema)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of those outside encoded layers."""
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"
    )
