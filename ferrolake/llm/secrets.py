"""Secret scan: credential patterns, and keys and signed tokens confirmed by their structure.

Plain patterns report assignments of passwords and tokens, access key ids and long hex
strings.  Encoded material is reported only after it is decoded and parsed: private keys
must hold well-formed nested lengths (DER) or the OpenSSH layout, signed tokens a JSON
header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "key", "jwt")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_HEX_EITHER_CASE = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----([^-]+)-----END \1PRIVATE KEY-----")
#: Escapes of JSON and source strings inside armour, and the joints between the strings of one key.
_ESCAPE = re.compile(r"(?<!\\)\\+(?:u00([0-9A-Fa-f]{2})|[nrt]|(?=[\s/]))")
_JOINT = re.compile(r"""["'`]\s*(?:[+.,&]\s*)?["'`]""")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{40,}={0,2}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: No pattern for encoded material or long ids can match inside a shorter run of visible characters.
_SHORTEST_RUN = 20


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if a length doesn't fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: PKCS#1, PKCS#8 (plain or encrypted), SEC1 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after a four-byte length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:3] == [0x02, 0x30, 0x04] and len(inner[0][1]) == 1:  # version, algorithm, key
        return bool(der_items(inner[1][1])) and der_items(inner[1][1])[0][0] == 0x06
    if tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01":  # version 1, curve key
        return len(inner[1][1]) >= 16
    if tags == [0x30, 0x04]:  # encryption scheme, encrypted key
        scheme = der_items(inner[0][1])
        return bool(scheme) and scheme[0][0] == 0x06 and len(scheme) == 2 and len(inner[1][1]) % 8 == 0
    return len(tags) >= 9 and set(tags[:9]) == {0x02} and inner[0][1] in (b"\x00", b"\x01")  # RSA numbers


def _unbase64(text: str) -> bytes:
    text = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _unescape(text: str) -> str:
    """Armoured text as it was before it was written into strings, without escaped line breaks."""
    return _JOINT.sub("", _ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "", text))


def _is_signed_token(header: str, payload: str) -> bool:
    try:
        head = json.loads(_unbase64(header))
        return isinstance(head, dict) and isinstance(head.get("alg"), str) and bool(_unbase64(payload))
    except (ValueError, RecursionError):
        return False


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) spans of a text in code points, end exclusive, by start, then kind."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "-----BEGIN " in text:
        found += [("key", m.start(), m.end()) for m in _ARMOUR.finditer(text)
                  if is_private_key(_unbase64(_unescape(m[2])))]
    if max(map(len, text.split()), default=0) >= _SHORTEST_RUN:
        if "AKIA" in text:
            found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        runs = {m.span() for m in _HEX.finditer(text)}
        found += [("hex", a, b) for a, b in runs]
        runs.update(m.span() for m in _HEX_EITHER_CASE.finditer(text))
        found += [("key", a, b) for a, b in runs if (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
        armoured = [(a, b) for kind, a, b in found if kind == "key"]
        for m in _ENCODED.finditer(text):
            escaped = m[0][0] in "nrt" and text[m.start() - 1:m.start()] == "\\"  # the end of a line break
            start = m.start() + escaped
            if is_private_key(_unbase64(text[start:m.end()])) and not any(a <= start < b for a, b in armoured):
                found.append(("key", start, m.end()))
        if "eyJ" in text:
            found += [("jwt", m.start(), m.end()) for m in _SIGNED.finditer(text) if _is_signed_token(m[1], m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(text.as_py())]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, spans) per row of ``docs`` (doc_id, text, ...).

    Null and empty texts have no spans; repeated rows stay; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")
