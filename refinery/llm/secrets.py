"""Finds passwords, keys and tokens in documents, and takes them out.

Plain patterns find assignments, access keys and long hex strings. Encoded keys and signed tokens
look like any other base64 or hex, so these candidates are decoded and reported only if their
structure holds: a private key's nested lengths must fill it exactly, and a token must open with
a header that names its signature's algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import slices

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
PLAIN = KINDS[:3]

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A JSON object in base64 starts so; header and content are followed by the signature.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z0-9_-][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: The starts of an encoded sequence and of an OpenSSH private key, in base64 and in hex. In quoted text, as in
#: JSON, line breaks are written as a backslash and a letter, and a slash may follow a backslash.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)(?:[A-Za-z0-9+/_-]|\\+/){30,}+")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d763100)[0-9A-Fa-f]{60,}")
#: What may part the letters of one encoded text: line breaks with any indentation, and a slash's backslash.
BETWEEN = r"(?:(?:[ \t]*+(?:[\r\n]|\\++[nr]))++[ \t]*+|\\++(?=/))"
BASE64_TEXT = re.compile(rf"[A-Za-z0-9+/_-]++(?:{BETWEEN}[A-Za-z0-9+/_-]++)*+")
BASE64_PART = re.compile(rf"{BETWEEN}?([A-Za-z0-9+/_-]++)")
PADDING = re.compile("={0,2}")
OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> bytes:
    return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)


class _Bytes:
    """The bytes that base64 ``letters`` stand for from ``begin`` on. Only those asked for are decoded, so
    a look at the lengths inside costs the same however long the text is."""

    def __init__(self, letters: str, begin: int):
        self.letters, self.begin = letters, begin

    def __len__(self) -> int:
        return (len(self.letters) - self.begin) * 3 // 4

    def __getitem__(self, part: int | slice) -> int | bytes:
        if isinstance(part, int):
            return self[part:part + 1][0]
        start, stop, _ = part.indices(len(self))
        first = start // 3
        letters = self.letters[self.begin + 4 * first:self.begin - (-stop // 3) * 4]
        return _decoded(letters[:len(letters) - (len(letters) % 4 == 1)])[start - 3 * first:max(stop - 3 * first, 0)]


def _is_object(text: str, name: str = "") -> bool:
    try:
        found = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and (not name or isinstance(found.get(name), str))


def _element(data: bytes | _Bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the encoded element at ``at``."""
    if at + 2 > len(data):
        return None
    size, begin = data[at + 1], at + 2
    if size > 127:
        begin, size = begin + size - 128, int.from_bytes(data[begin:begin + size - 128], "big")
    return data[at], begin, begin + size


def _sequence_end(data: bytes | _Bytes) -> int | None:
    """Where a private key's sequence at the start of ``data`` ends. Its elements fill it exactly: a version
    number, then either two or more of which one is a string of bytes, or numbers only: five in the
    traditional DSA form, eight or more in the RSA form."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] > len(data):
        return None
    at, tags = outer[1], []
    while at < outer[2]:
        inner = _element(data, at)
        if not inner or inner[2] > outer[2]:
            return None
        if not tags and (inner[0] != 0x02 or data[inner[1]:inner[2]] not in (b"\0", b"\1")):
            return None
        tags.append(inner[0])
        at = inner[2]
    if 0x04 in tags:
        return at if len(tags) > 2 else None
    return at if len(tags) > 8 or tags == [0x02] * 6 else None


def _openssh_end(data: bytes | _Bytes) -> int | None:
    """Where an OpenSSH private key ends: three strings, a count of keys, then as many public keys
    and the private part, each led by its length."""
    at = len(OPENSSH)
    strings = 3
    while strings:
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        strings -= 1
        if at + 4 > len(data):
            return None
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    for _ in range(keys + 1):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if keys and at <= len(data) else None


def _key_end(data: bytes | _Bytes) -> int | None:
    return _openssh_end(data) if data[:len(OPENSSH)] == OPENSSH else _sequence_end(data)


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Every candidate outside the keys found before it is tried, as values on lines of their own read
    like one text. Such a text is read once for all candidates in it."""
    read = done = 0
    for match in BASE64_KEY.finditer(text):
        start = match.start()
        if start < done:
            continue
        if start >= read:
            read = BASE64_TEXT.match(text, start).end()
            parts = [m.span(1) for m in BASE64_PART.finditer(text, start, read)]
            letters = "".join([text[a:b] for a, b in parts])
            places = list(accumulate((b - a for a, b in parts), initial=0))
        first = places[bisect_left(parts, (start,))]
        if size := _key_end(_Bytes(letters, first)):
            last = first - (-size * 4 // 3)
            part = bisect_left(places, last) - 1
            done = PADDING.match(text, parts[part][0] + last - places[part]).end()
            yield start, done


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then in the order of ``KINDS``; in code points,
    the end exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("token", *m.span()) for m in TOKEN.finditer(text) if _is_object(m[1], "alg") and _is_object(m[2])]
    found += [("key", *span) for span in _base64_keys(text)]
    for match in HEX_KEY.finditer(text):
        if end := _key_end(bytes.fromhex(match[0][:len(match[0]) // 2 * 2])):
            found.append(("key", match.start(), match.start() + 2 * end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in slices(batches):
        found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")]
                 for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans`` of ``kind``, ``start`` and ``end``) for every row of ``docs``; a NULL text
    has none. Spans of different kinds may overlap."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan_batches, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def _without(text: str | None, mark: str) -> str | None:
    if not text or not (spans := secret_spans(text)):
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _redact_batches(batches: Iterable[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        at = batch.schema.get_field_index("text")
        clean = pa.array([_without(text, mark) for text in batch.column(at).to_pylist()], batch.schema.field(at).type)
        yield batch.set_column(at, batch.schema.field(at), clean)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret, or of several that overlap. NULL and empty texts stay."""
    return docs.mapInArrow(partial(_redact_batches, mark=mark), docs.schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each plain kind every document holds, and where all secrets lie."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    plain = F.filter("spans", lambda x: x["kind"].isin(*PLAIN))
    counts = [_count(kind).alias(f"n_{kind}") for kind in PLAIN]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
