"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and U+0009 to U+000D. Texts come as
Arrow string columns and are cut into slices of about a megabyte, so working
memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"
# An odd base and its inverse modulo 2**64: dividing by a power is multiplying by the inverse's power.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte offsets of the rows) of each slice; NULL is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    is_space = np.zeros(256, bool)
    is_space[list(SPACES)] = True
    space = is_space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1]
    after = np.concatenate((space[1:], [True])) | edge[1:]
    starts = np.flatnonzero(~space & before[: len(data)])
    ends = np.flatnonzero(~space & after[: len(data)]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every range: a polynomial modulo 2**64 from running sums."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(BASE, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, n)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each start on."""
    return _range_hashes(hashes, starts, starts + length)


def run_starts(firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every word that begins a run of ``length`` words within its text, and that text's row."""
    words = np.arange(firsts[-1])
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    fits = words + length <= firsts[rows + 1]
    return words[fits], rows[fits]
