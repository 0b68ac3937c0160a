"""Find and mask credentials in whole texts.

Three plain patterns find assignments (``password = ...``), access key ids and
long hexadecimal strings.  Long encoded strings are reported beyond that only
if their structure confirms them: the text is decoded from base64 or hex, and
the bytes must parse as nested DER lengths that fill them exactly, as the
length-prefixed fields of an SSH key, or as the JSON header and claims of a
signed token.  Only private keys encrypted under PEM headers are known by those.

Spans are half-open and count code points.  Defined cases: null text counts as
empty and has no spans; repeated rows get the same spans; the time for a text grows
with its length, long encoded runs included; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "pem", "key", "jwt")
SPANS = "array<struct<kind string, start long, end long>>"

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
RUN = re.compile(rb"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
ANY_HEX = re.compile(rb"(?:[0-9A-Fa-f]{2})+")
ENCODED = re.compile(rb"[A-Za-z0-9+/_-]{32,}={0,2}")
SIGNED = re.compile(rb"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")
PEM = re.compile(rb"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----((?:[^-]|-(?!----BEGIN ))*?)-----END \1PRIVATE KEY-----")
# In JSON and source code, a key's line ends and some of its characters are escaped, and its lines may be joined strings.
ESCAPED_CHAR = re.compile(rb"\\+u00([0-9A-Fa-f]{2})")
LINE_END = re.compile(rb"""\\+[nrt]|["'`][\s+.,\\]*["'`]""")
HEADER = re.compile(rb"^[^A-Za-z\n]*+[A-Za-z][A-Za-z0-9-]*+:[^\n]*", re.MULTILINE)
SSH_MAGIC = b"openssh-key-v1\0"


def decoded(data: bytes) -> bytes | None:
    """Bytes behind a base64 text in either alphabet, padded or not."""
    data = data.rstrip(b"=").replace(b"-", b"+").replace(b"_", b"/")
    try:
        return base64.b64decode(data + b"=" * (-len(data) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item, or None unless the lengths fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 128:
            width = size - 128
            if width > 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        elif size == 128:
            return None
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_key(data: bytes | None) -> bool:
    """Whether bytes hold one key: a DER sequence that begins with a number or a nested sequence, or SSH fields."""
    if not data or len(data) < 24:
        return False
    if data.startswith(SSH_MAGIC):
        return True
    if data[0] == 0x30:
        outer = der_items(data)
        inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
        return bool(inner) and len(inner) >= 2 and inner[0][0] in (0x02, 0x30)
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4])
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def is_private_key(body: bytes) -> bool:
    """Whether the text between two PEM markers is a key; an encrypted one with headers is known by these."""
    lines = LINE_END.sub(b"\n", ESCAPED_CHAR.sub(lambda m: bytes.fromhex(m[1].decode()), body))
    headers = b"\n".join(HEADER.findall(lines))
    data = decoded(re.sub(rb"[^A-Za-z0-9+/=]", b"", HEADER.sub(b"", lines)))
    if b"ENCRYPTED" in headers and b"DEK-Info:" in headers:
        return data is not None and len(data) >= 24
    return is_key(data)


def is_object(part: bytes, member: str | None = None) -> bool:
    try:
        value = json.loads(decoded(part) or b"")
    except ValueError:
        return False
    return isinstance(value, dict) and (member is None or member in value)


def byte_spans(data: bytes) -> list[tuple[int, int, int]]:
    """(start, position in ``KINDS``, end) of every finding, in bytes, in order."""
    found = []
    lower = data.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(data) if m.end(2) - m.start(2) >= 6]
    if b"PRIVATE KEY-----" in data:
        found += [(m.start(), 3, m.end()) for m in PEM.finditer(data) if is_private_key(m[2])]
    for run in RUN.finditer(data):
        within = run.span()
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(data, *within) if m.end() - m.start() >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(data, *within) if m.end() - m.start() >= 24]
        found += [(m.start(), 5, m.end()) for m in SIGNED.finditer(data, *within) if is_object(m[1], "alg") and is_object(m[2])]
        for m in ENCODED.finditer(data, *within):
            if is_key(decoded(m[0])) or (ANY_HEX.fullmatch(m[0]) and is_key(bytes.fromhex(m[0].decode()))):
                found.append((m.start(), 4, m.end()))
    return sorted(found)


def text_spans(data: bytes) -> list[dict]:
    """Findings with code-point positions."""
    found = byte_spans(data)
    place, at, points = {}, 0, 0
    for edge in sorted({x for start, _, end in found for x in (start, end)}):
        points += len(data[at:edge].decode("utf-8", "replace"))
        place[edge], at = points, edge
    return [{"kind": KINDS[kind], "start": place[start], "end": place[end]} for start, kind, end in found]


def masked(data: bytes, mask: bytes) -> bytes:
    """``data`` with every finding replaced; findings that overlap get one mask."""
    out, at = [], 0
    for start, _, end in byte_spans(data):
        if start >= at:
            out += [data[at:start], mask]
        at = max(at, end)
    return b"".join([*out, data[at:]])


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for a text, by start and then kind."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([text_spans(t.as_py()) for t in texts.cast(pa.binary())], kind)

    return scan(F.coalesce(text, F.lit("")))


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """The text with its secrets replaced by ``mask``; null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        new = (None if (data := t.as_py()) is None else masked(data, mask.encode()) for t in texts.cast(pa.binary()))
        return pa.array(new, pa.binary()).cast(pa.string())

    return replace(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
