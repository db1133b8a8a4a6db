"""Find credentials in texts, by pattern and by what long encoded strings decode to.

Patterns find assignments to names like ``password``, access key ids and hex
strings. Beyond those, every long base64 or hex string is decoded and reported
only if its structure confirms a key or token: ASN.1 whose nested lengths add up
and that holds a private key's integers, an OpenSSH key's length-prefixed
fields, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.spans import Span, found_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed_token")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{16,})")
OPENSSH = b"openssh-key-v1\0"
MOST_BYTES = 1 << 14  # well above the largest private keys in use
# Base64 whose first byte opens an ASN.1 sequence, or that spells OpenSSH's mark.
ENCODED = re.compile(rb"(?<![A-Za-z0-9+/_-])(?=M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/_-]{40}")
# An armoured key may break its base64 into lines.
LINE = re.compile(rb"(?:\r?\n)?([A-Za-z0-9+/_-]+)")
PADDING = re.compile(rb"={0,2}")
LONG_HEX = re.compile(rb"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")


def asn1_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the ASN.1 items that fill ``data`` exactly; None if their lengths don't."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an RSA, EC or PKCS#8 private key in DER, or an OpenSSH private key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    outer = asn1_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = asn1_items(outer[0][1])
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    other = tags[1] == 0x04 or (len(tags) > 2 and tags[1] == 0x30 and tags[2] == 0x04 and bool(asn1_items(inner[1][1])))
    return rsa or other


def decoded(text: bytes) -> bytes:
    """Base64 in either alphabet, padding and line breaks aside; empty if it isn't any."""
    text = text.translate(bytes.maketrans(b"-_", b"+/"), b"\r\n=")
    try:
        return base64.b64decode(text + b"=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def first_bytes(text: bytes, start: int, size: int) -> tuple[bytes, int]:
    """At most ``size`` bytes of the base64 that begins at ``start``, across line breaks, and where their text ends."""
    left, end, parts = (4 * size + 2) // 3, start, []
    while left and (line := LINE.match(text, end)):
        parts.append(line[1][:left])
        left, end = left - len(parts[-1]), line.start(1) + len(parts[-1])
    whole = b"".join(parts)
    # A text that stops early may leave a single character, which holds no byte.
    return decoded(whole[:-1] if len(whole) % 4 == 1 else whole), end


def claimed_size(text: bytes, start: int) -> int:
    """How many bytes the key whose base64 begins at ``start`` says it has; 0 if no private key begins so.

    Reads length fields only. No key is longer than MOST_BYTES, so a text full of such beginnings takes linear time.
    """
    if not text.startswith(b"b3Bl", start):
        head, _ = first_bytes(text, start, 9)
        width = head[1] & 0x7F if head[1] & 0x80 else 0
        size = int.from_bytes(head[2 : 2 + width], "big") if width else head[1]
        return 2 + width + size if width < 5 and size <= MOST_BYTES and head[2 + width : 4 + width] == b"\x02\x01" else 0
    at = len(OPENSSH)
    # Cipher, key derivation and its options; after the number of keys, the public and the private part.
    for before, most in ((0, 256), (0, 256), (0, 256), (4, MOST_BYTES), (0, MOST_BYTES)):
        at += before
        field = first_bytes(text, start, at + 4)[0][at:]
        if len(field) < 4 or int.from_bytes(field, "big") > most:
            return 0
        at += 4 + int.from_bytes(field, "big")
    return at


def encoded_keys(text: bytes) -> list[Span]:
    """Private keys in base64. Each ends where its own length says, whatever follows."""
    found, at = [], 0
    while start := ENCODED.search(text, at):
        at = start.end()
        if not (size := claimed_size(text, start.start())):
            continue
        data, end = first_bytes(text, start.start(), size)
        if is_private_key(data):
            at = end + len(PADDING.match(text, end)[0])
            found.append((start.start(), at, "key"))
    return found


def names_algorithm(header: bytes) -> bool:
    try:
        fields = json.loads(decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: bytes) -> tuple[list[Span], list[Span]]:
    """Pattern matches and confirmed keys and tokens, as spans of bytes."""
    base = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in text:
        base += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    base += [(*m.span(), "hex") for m in HEX.finditer(text)]
    more = [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if names_algorithm(m[1])] if b"ey" in text else []
    more += encoded_keys(text)
    more += [(*m.span(), "key") for m in LONG_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0].decode()))]
    return base, more


def with_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: counts and spans of what its ``text`` gives away.

    Offsets count code points. NULL and empty texts hold none; repeated rows are
    searched each; a column named ``secrets`` is replaced.
    """
    return documents.withColumn("secrets", found_spans(F.col("text"), lambda texts: [find_secrets(t) for t in texts], KINDS, BASE_KINDS))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the matches, and all spans."""
    found = with_secrets(spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *(f"secrets.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")))
