"""Secret scan: find credentials in texts, also inside nested encodings.

A work list starts with the text itself. Every layer is scanned, then unwrapped: URL and Unicode
escapes are undone in place, base64 runs are decoded and, if they hold compressed data, inflated.
Each result is a new layer, until nothing new appears. Spans are always positions in the original
text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liftlens.llm.batches import id_and_text, map_texts, pieces, read, share_library

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: A run goes on across line breaks, as encoders wrap their output.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*(?:\r\n?|\n)[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
LINE = re.compile(r"\S+")
URL_SAFE = str.maketrans("-_", "+/")
#: No secret, encoded or not, is shorter than this many plain characters.
PLAIN = re.compile(rb"[\t\n\r\x20-\x7e]{14}")
#: Compressed content is read in pieces of this size, which share at least so many bytes.
PIECE_BYTES, OVERLAP = 32 << 20, 4096
#: Characters of encoded runs.
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n"
FAULTS = (zlib.error, OSError, EOFError, lzma.LZMAError)

SCHEMA = (
    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "n_layers long, n_unopened long"
)


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets of one layer as (start, kind, end), leftmost and non-overlapping per kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A text and, for each of its parts, the span of the enclosing layer that it came from.

    ``cuts`` are the starts of the parts, ``spans`` their (start, end) in the parent. A part that
    is as long as its span was copied, so positions inside it map one to one.
    """

    def __init__(self, text: str, parent: Layer | None = None, cuts=(), spans=()):
        self.text, self.parent, self.cuts, self.spans = text, parent, cuts, spans

    def original(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent is not None:
            start, end = layer._up(start)[0], layer._up(end - 1)[1]
            layer = layer.parent
        return start, end

    def _up(self, position: int) -> tuple[int, int]:
        part = bisect_right(self.cuts, position) - 1
        start, end = self.spans[part]
        after = self.cuts[part + 1] if part + 1 < len(self.cuts) else len(self.text)
        if end - start == after - self.cuts[part]:
            return start + position - self.cuts[part], start + position - self.cuts[part] + 1
        return start, end


def _unescaped(run: str) -> list[tuple[str, int]] | None:
    """The characters of a run of escapes, each with the length of its escapes."""
    if run[1] == "u":
        units = b"".join(int(x, 16).to_bytes(2, "big") for x in run.split("\\u")[1:])
        encoding, width = "utf-16-be", 3
    else:
        units = bytes.fromhex(run.replace("%", "").replace("\\x", ""))
        encoding, width = "utf-8", 3 if run[0] == "%" else 4
    try:
        return [(c, width * len(c.encode(encoding))) for c in units.decode(encoding)]
    except UnicodeDecodeError:
        return None


def unescape(layer: Layer) -> Layer | None:
    """The layer with its URL and Unicode escapes undone; None if it has none."""
    out, cuts, spans, size, done = [], [], [], 0, 0
    for match in ESCAPES.finditer(layer.text):
        chars = _unescaped(match[0])
        if chars is None:
            continue
        at = match.start()
        if at > done:
            cuts.append(size)
            spans.append((done, at))
            out.append(layer.text[done:at])
            size += at - done
        for char, width in chars:
            cuts.append(size)
            spans.append((at, at + width))
            out.append(char)
            size += 1
            at += width
        done = match.end()
    if not out:
        return None
    if done < len(layer.text):
        cuts.append(size)
        spans.append((done, len(layer.text)))
        out.append(layer.text[done:])
    return Layer("".join(out), layer, cuts, spans)


class Decoded(Layer):
    """The bytes of a base64 run, one character each, decoded from its character ``shift`` on."""

    def __init__(self, data: bytes, parent: Layer, lines: list[tuple[int, int]], shift: int):
        super().__init__(data.decode("latin-1"), parent)
        self.lines, self.shift = lines, shift

    def _up(self, position: int) -> tuple[int, int]:
        first = self.shift + position // 3 * 4  # three bytes come from four characters
        return in_text(self.lines, first), in_text(self.lines, min(first + 4, self.lines[-1][0]) - 1) + 1


def in_text(lines: list[tuple[int, int]], at: int) -> int:
    """Where a character of a joined run stands; ``lines`` has each line's start in the run and the text."""
    joined, start = lines[bisect_right(lines, at, key=lambda line: line[0]) - 1]
    return start + at - joined


def _inflater(head: bytes):
    """A decompressor for data that begins like this; None if it isn't compressed."""
    if head[:2] == b"\x1f\x8b" or (len(head) > 1 and head[0] & 143 == 8 and int.from_bytes(head[:2]) % 31 == 0):
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if head[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def inflate(data: bytes) -> Iterator[bytes | None]:
    """The content of compressed data, all members in turn, in pieces up to the first fault.

    A piece repeats the end of the one before it, with any encoded run that was cut there. None
    stands for such a run that is too long to be held.
    """
    kept = b""
    while stream := _inflater(data):
        while not stream.eof:
            try:
                part = stream.decompress(data, PIECE_BYTES)
            except FAULTS:
                return
            data = getattr(stream, "unconsumed_tail", b"")
            if not part:
                break
            part = kept + part
            yield part
            run = len(part) - len(part.rstrip(ENCODED))
            if run > PIECE_BYTES:
                yield None
                run = 0
            kept = part[-max(run + OVERLAP, OVERLAP) :]
        data = stream.unused_data.lstrip(b"\0")


def decode_runs(layer: Layer) -> Iterator[Layer | None]:
    """Layers for what the base64 runs hold; None for content that was too large to open.

    A run can begin with other text, such as the path of a URL. So it is decoded from each of its
    first four characters on, and compressed data may begin behind any separator or line break.
    """
    for match in BASE64.finditer(layer.text):
        lines, size, starts, parts = [], 0, [0], []
        for line in LINE.finditer(layer.text, *match.span()):
            lines.append((size, line.start()))
            starts += [size, *(size + k + 1 for k, char in enumerate(line[0]) if char in "/_-")]
            size += len(line[0])
            parts.append(line[0])
        lines.append((size, match.end()))
        run = "".join(parts).rstrip("=").translate(URL_SAFE)
        for shift in range(4):
            data = decoded(run[shift:])
            if PLAIN.search(data):
                yield Decoded(data, layer, lines, shift)
        for start in sorted(set(starts)):
            head = decoded(run[start : start + 4096])
            if not (stream := _inflater(head)):
                continue
            try:
                stream.decompress(head, 4096)
            except FAULTS:
                continue
            for content in inflate(decoded(run[start:])):
                if content is None:
                    yield None
                elif PLAIN.search(content):
                    yield Layer(content.decode("latin-1"), layer, [0], [(in_text(lines, start), match.end())])


def decoded(run: str) -> bytes:
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def find_all(text: str) -> tuple[set[tuple[int, int, int]], int, int]:
    """Secrets of a text and of all layers inside it; the numbers of layers read and not opened."""
    found, work, seen, unopened = set(), [iter([Layer(text)])], set(), 0
    while work:
        try:
            layer = next(work[-1])
        except StopIteration:
            work.pop()
            continue
        if layer is None:
            unopened += 1
            continue
        where = layer.original(0, len(layer.text)) if layer.text else (0, 0)
        key = (where, hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest())
        if key in seen:  # the same text at the same place: a cycle, or reached in another order
            continue
        seen.add(key)
        for start, kind, end in scan(layer.text):
            start, end = layer.original(start, end)
            found.add((start, kind, end))
        if plain := unescape(layer):
            work.append(iter([plain]))
        work.append(decode_runs(layer))
    return found, len(seen), unopened


def _listed(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the secrets in its whole text.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` describe the plain text alone;
    ``spans`` lists those secrets and the ones found in decoded layers, as ``kind:start:end`` in
    code points of the original text. Null and empty texts have no secrets and an empty list.
    Repeated rows give repeated results; other columns are ignored.
    """

    def scan_batch(ids: list, texts: list[str]) -> dict:
        out: dict = {name.split()[0]: [] for name in SCHEMA.split(", ")}
        for doc_id, text in zip(ids, texts, strict=True):
            base = scan(text)
            everything, layers, unopened = find_all(text)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            row = (doc_id, *counts, digest, _listed(everything), layers, unopened)
            for values, value in zip(out.values(), row, strict=True):
                values.append(value)
        return out

    return map_texts(id_and_text(docs, id_col, text_col), scan_batch, SCHEMA)


def masked(text: str, mask: str) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    kept, done = [], 0
    for start, _, end in sorted(find_all(text)[0]):
        if start >= done:
            kept += [text[done:start], mask]
        done = max(done, end)
    return "".join(kept) + text[done:]


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", mask: str = "[secret]") -> DataFrame:
    """All rows and columns as they are, but for masked secrets in the texts.

    ``length_col``, if there is such a column, follows the new length of a changed text.
    """
    share_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            names = batch.schema.names
            texts = batch.column(text_col).to_pylist()
            clean = [text and masked(text, mask) for text in texts]
            columns = {name: batch.column(name) for name in names}
            columns[text_col] = pa.array(clean, batch.schema.field(text_col).type)
            if length_col in names:
                lengths = zip(texts, clean, columns[length_col].to_pylist(), strict=True)
                new = [old if a == b else len(b) for a, b, old in lengths]
                columns[length_col] = pa.array(new, batch.schema.field(length_col).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read(spark, data_dir, "documents"))
