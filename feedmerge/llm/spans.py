"""Spans of typed findings in texts, and how they are written down."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmerge.llm.words import text_slices

Span = tuple[int, int, str]  # start, end (exclusive), kind


def in_code_points(text: bytes, spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans of UTF-8 bytes as spans of code points, by start and then by kind in the given order."""
    spans = sorted(set(spans), key=lambda s: (s[0], kinds.index(s[2]), s[1]))
    if text.isascii():
        return spans
    edges = sorted({e for start, end, _ in spans for e in (start, end)})
    place, before, points = {}, 0, 0
    for edge in edges:
        points += len(text[before:edge].decode())
        before, place[edge] = edge, points
    return [(place[start], place[end], kind) for start, end, kind in spans]


def written(spans: Iterable[Span]) -> str:
    """kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


Found = tuple[list[Span], list[Span]]  # pattern matches, further spans


def found_spans(text: Column, find: Callable[[list[bytes]], list[Found]], kinds: tuple[str, ...], base_kinds: tuple[str, ...]) -> Column:
    """What ``find`` returns for the UTF-8 bytes of some texts at a time.

    A struct of ``n_<kind>`` for each base kind, ``base_sha256`` of the written
    matches, ``spans``, all of them written, and ``ranges``, the same as an array.
    """
    counts = [f"n_{k}" for k in base_kinds]
    schema = ", ".join([*(f"{c} long" for c in counts), "base_sha256 string", "spans string", "ranges array<struct<start: int, end: int, kind: string>>"])
    range_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, offsets in text_slices(texts):
            parts = cut(data, offsets)
            for one, (base, more) in zip(parts, find(parts), strict=True):
                spans = in_code_points(one, [*base, *more], kinds)
                digest = hashlib.sha256(written(in_code_points(one, base, kinds)).encode()).hexdigest()
                rows.append((*(sum(s[2] == k for s in base) for k in base_kinds), digest, written(spans), [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans]))
        columns = list(zip(*rows, strict=True)) or [()] * (len(counts) + 3)
        types = [*(pa.int64() for _ in counts), pa.string(), pa.string(), range_type]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*counts, "base_sha256", "spans", "ranges"])

    return F.arrow_udf(search, schema)(F.coalesce(text, F.lit("")))


def cut(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The texts of a slice, each by itself."""
    whole, edges = data.tobytes(), offsets.tolist()
    return [whole[start:end] for start, end in zip(edges[:-1], edges[1:], strict=True)]
