"""Find and redact personal data: mail and network addresses, card and phone numbers.

Exact patterns find the usual forms. A character model adds what they miss, such
as phone numbers without a country code. It is trained on labelled spans: values
of each kind, written in many ways, and look-alikes such as dates, prices and hex
strings, set into text of the corpus. It reads overlapping windows around all
digits and at signs, without which no value of these kinds exists; each character
takes its tag from the window in which it stands nearest to the middle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.char_tagger import CharTagger
from feedmerge.llm.spans import Found, Span, cut, found_spans
from feedmerge.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
CONTEXTS = 500
EXAMPLES = 6000
WINDOW = 64
STRIDE = WINDOW // 2

LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so no run of digits is tried from its middle.
ADDRESS = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
SIGN = re.compile(rb"[0-9@]")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: bytes) -> bool:
    doubled = [int(d) for x in digits[-2::-2] for d in str(2 * (x - 48))]
    return (sum(doubled) + sum(x - 48 for x in digits[::-2])) % 10 == 0


def _emails(text: bytes) -> list[Span]:
    found, free, at = [], 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        free = domain.end() if domain else free
        at = text.find(b"@", max(at + 1, free))
    return found


def pattern_matches(text: bytes) -> list[Span]:
    """Spans of bytes that an exact pattern and its check confirm."""
    found = _emails(text)
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip(b"0") for p in m.groups()]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    for m in DIGITS.finditer(text):
        digits = m[0].translate(None, b" -")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if b"+" in text else ():
        if 10 <= len(m[0].translate(None, b"+ ().-")) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _written(random: np.random.Generator) -> tuple[str, int]:
    """A made-up value and its tag; 0 for look-alikes."""
    pick = lambda *options: options[random.integers(len(options))]
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 9)))
    kind = int(random.integers(0, 7))
    if kind == 1:
        host = pick(f"{word()}.{word()}.com", f"mail{number(1)}.{word()}.org", f"{word()}.net")
        return pick(f"{word()}.{number(2)}", f"{word()}.{word()}", word()) + pick("@", "@", " @ ") + host, 1
    if kind == 2:
        parts = [str(p) for p in random.integers(0, 256, 4)]
        return pick(".", ".", " . ").join(parts), 2
    if kind == 3:
        return pick("", " ", "-", ".").join(number(4) for _ in range(4)), 3
    if kind == 4:
        area, first, last = number(3), number(3), number(4)
        return pick("+1 ", "1-", "", "") + pick(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"({area}){first} {last}"), 4
    hexes = "".join(f"{b:02x}" for b in random.integers(0, 256, random.integers(4, 21), np.uint8))
    date = f"{random.integers(1900, 2030)}-{random.integers(1, 13):02}-{random.integers(1, 29):02}"
    return pick(hexes, hexes, date, f"${number(3)}.{number(2)}", number(random.integers(1, 9)), f"{number(1)}.{number(2)}.{number(1)}", f"@{word()}", f"{number(2)}:{number(2)}"), 0


def labelled_windows(contexts: list[str], examples: int = EXAMPLES, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of bytes around made-up values in real text, and the tag of every byte."""
    random = np.random.default_rng(seed)
    contexts = [re.sub(r"[0-9@+]", "", c) for c in contexts] or [""]
    windows, tags = np.full((examples, WINDOW), 32, np.uint8), np.zeros((examples, WINDOW), np.int64)
    for row in range(examples):
        text, tag = bytearray(), []
        for _ in range(4):
            context = contexts[random.integers(len(contexts))]
            at = int(random.integers(0, max(1, len(context) - 30)))
            value, kind = _written(random)
            for part, own in ((context[at : at + int(random.integers(0, 30))] + " ", 0), (value, kind), (" \n,;\"*.|"[random.integers(8)], 0)):
                text += part.encode()
                tag += [own] * len(part.encode())
        start = int(random.integers(0, max(1, len(text) - WINDOW)))
        piece = text[start : start + WINDOW]
        windows[row, : len(piece)] = np.frombuffer(bytes(piece), np.uint8)
        tags[row, : len(piece)] = tag[start : start + WINDOW]
    return windows, tags


def train_tagger(documents: DataFrame, contexts: int = CONTEXTS) -> CharTagger:
    """A tagger for values in text like that of at most ``contexts`` documents, the same ones and the same places in them each time."""
    rows = documents.where("text is not null").withColumn("turn", F.xxhash64("doc_id", "text"))
    place = F.pmod("turn", F.greatest(F.length("text") - 400, F.lit(1))).cast("int") + 1
    rows = rows.select(F.col("text").substr(place, F.lit(400)).alias("context"), "turn").orderBy("turn", "context").limit(contexts)
    return CharTagger(len(KINDS) + 1).fit(*labelled_windows([r.context for r in rows.collect()]))


def tagged_spans(texts: list[bytes], tagger: CharTagger) -> list[list[Span]]:
    """What the tagger sees in each text, from all windows near a digit or an at sign."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    sign = ((data >= 48) & (data <= 57)) | (data == 64)
    out: list[list[Span]] = [[] for _ in texts]
    if not sign.any():
        return out
    # Windows start at every stride, half a stride before the first byte, and reach from one stride before a sign to one after.
    cells = np.unique(np.flatnonzero(sign) // STRIDE)
    cells = np.unique(np.concatenate([cells - 1, cells, cells + 1]))
    cells = cells[(cells >= 0) & (cells * STRIDE < len(data))]
    padded = np.concatenate([np.full(STRIDE // 2, 32, np.uint8), data, np.full(2 * WINDOW, 32, np.uint8)])
    middle = slice(STRIDE // 2, STRIDE // 2 + STRIDE)
    tags = np.zeros(len(data) + WINDOW, np.int8)
    for some in np.array_split(cells, len(cells) // 512 + 1):
        own = tagger.tag(padded[some[:, None] * STRIDE + np.arange(WINDOW)])[:, middle]
        tags[some[:, None] * STRIDE + np.arange(STRIDE)] = own
    tags = tags[: len(data)]
    edge = np.flatnonzero(np.diff(tags, prepend=0, append=0) | np.isin(np.arange(len(data) + 1), ends))
    signs = np.concatenate(([0], np.cumsum(sign)))
    for start, end in zip(edge[:-1], edge[1:], strict=True):
        # Shorter or sparser runs are no whole value of any kind.
        if tags[start] and end - start >= 7 and signs[end] - signs[start] >= (1 if tags[start] == 1 else 4):
            text = int(np.searchsorted(ends, start, "right"))
            shift = int(ends[text] - sizes[text])
            out[text].append((int(start) - shift, int(end) - shift, KINDS[tags[start] - 1]))
    return out


def _trimmed(text: bytes, span: Span) -> Span:
    """A span without white space and punctuation at its ends, and without half a character."""
    start, end, kind = span
    while start < end and not (text[start : start + 1].isalnum() or text[start] in b"+("):
        start += 1
    while end > start and not text[end - 1 : end].isalnum():
        end -= 1
    return start, end, kind


def _uncovered(text: bytes, span: Span, base: list[Span]) -> list[Span]:
    """The parts of a tagger's span outside all pattern matches, which are given in order, if they can be a value."""
    start, end, kind = span
    parts = []
    for first, last, _ in base:
        if first < end and start < last:
            parts.append((start, first, kind))
            start = last
    if len(parts) == 0:
        return [span]
    least = 1 if kind == "email" else 4
    return [p for p in [*parts, (start, end, kind)] if len(SIGN.findall(text, p[0], max(p[:2]))) >= least]


def find_personal_data(texts: list[bytes], tagger: CharTagger) -> list[Found]:
    """Pattern matches of each text, and what the tagger sees outside them."""
    found = []
    for text, seen in zip(texts, tagged_spans(texts, tagger), strict=True):
        base = pattern_matches(text)
        ordered = sorted(base)
        more = [_trimmed(text, part) for s in seen for part in _uncovered(text, _trimmed(text, s), ordered)]
        found.append((base, [s for s in more if s[1] - s[0] >= 7]))
    return found


def redacted(text: Column, tagger: CharTagger) -> Column:
    """A text with every finding replaced by its kind in angle brackets."""

    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(texts):
            parts = cut(data, offsets)
            for one, (base, more) in zip(parts, find_personal_data(parts, tagger), strict=True):
                done, kept = 0, []
                for start, end, kind in sorted([*base, *more]):
                    if start >= done:
                        kept += [one[done:start], f"<{kind}>".encode()]
                    done = max(done, end)
                out.append(b"".join([*kept, one[done:]]).decode())
        return pa.array(out, pa.string())

    return F.when(text.isNotNull(), F.arrow_udf(redact, "string")(F.coalesce(text, F.lit(""))))


def with_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal``: counts and spans of the personal data in its ``text``.

    Offsets count code points. NULL and empty texts hold none; repeated rows are
    searched each; a column named ``personal`` is replaced.
    """
    tagger = train_tagger(documents)
    return documents.withColumn("personal", found_spans(F.col("text"), lambda texts: find_personal_data(texts, tagger), KINDS, KINDS))


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's personal data: counts by pattern, a digest of the matches, and all spans."""
    found = with_personal_data(spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *(f"personal.{c}" for c in (*(f"n_{k}" for k in KINDS), "base_sha256", "spans")))
