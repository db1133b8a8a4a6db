"""Remove word sequences that occur more than once in a corpus.

A window is ``length`` consecutive words of one document. Hashing every window
of a corpus would shuffle several times its size, so only windows at the
positions of a difference cover are hashed first: for any two positions there
is a shift below the cover's period that takes both onto the cover. Two equal
windows therefore share an aligned, shorter anchor, and only the windows that
reach over a repeated anchor are then compared whole.

Documents are dealt into blocks of bounded size. A block sends each of its
distinct hashes once to the bucket of that hash and hears back which of them
occur elsewhere, so a passage with a million copies weighs one hash per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.words import run_hashes, run_starts, text_slices, word_bounds, word_hashes

# Difference covers by period: every number below the period is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
BLOCK_BYTES = 16 << 20
BLOCKS_A_BUCKET = 4  # every block writes to every bucket, whose hashes take up about a third of the blocks' size

ASKED = "bucket long, block long, hashes binary, repeated binary"
HEARD = "block long, hashes binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of the window."""
    period = max((p for p in COVERS if length - p + 1 >= 0.4 * length), default=1)
    return period, COVERS.get(period, (0,))


def _numbers(column) -> np.ndarray:
    """All 64-bit values packed in a column of binaries."""
    return np.frombuffer(b"".join(x.as_py() for x in column), np.uint64)


def _ask(block: int, found: list[np.ndarray], buckets: int) -> pa.Table:
    """A block's distinct hashes by bucket, and those that it holds twice."""
    hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    hashes, twice, bucket = hashes[order], counts[order] > 1, bucket[order]
    own, cuts = np.unique(bucket, return_index=True)
    parts = list(zip(cuts, [*cuts[1:], len(hashes)], strict=True)) if len(own) else []
    return pa.table(
        {
            "bucket": pa.array(own, pa.int64()),
            "block": pa.array(np.full(len(own), block), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in parts], pa.binary()),
            "repeated": pa.array([hashes[a:b][twice[a:b]].tobytes() for a, b in parts], pa.binary()),
        }
    )


def _answer(asked: pa.Table) -> pa.Table:
    """For each block, which of its hashes occur elsewhere too or more than once in it."""
    every = np.sort(_numbers(asked["hashes"]))
    repeated = np.union1d(every[1:][every[1:] == every[:-1]], _numbers(asked["repeated"]))
    heard = []
    for own in asked["hashes"]:
        own = np.frombuffer(own.as_py(), np.uint64)
        heard.append(own[np.isin(own, repeated, assume_unique=True)].tobytes())
    return pa.table({"block": asked["block"], "hashes": pa.array(heard, pa.binary())})


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated_windows(documents: DataFrame, length: int = 35, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the words of its repeated windows.

    A window counts as repeated if its word sequence also starts anywhere else,
    in the same document or another, judged on the texts as given. Needs columns
    ``doc_id`` and ``text``; others are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``, the
    remaining words joined by one space. NULL texts have no words; repeated rows
    repeat each other's windows; an empty table gives no rows.
    """
    period, cover = _cover_for(length)
    anchor = length - period + 1
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    # By place, not content: equal rows spread over all blocks.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    buckets = 1 + blocks // BLOCKS_A_BUCKET

    def slices(table: pa.Table):
        """Word hashes, first words and anchor positions of each slice of a block."""
        for batch in table.select(["text"]).to_batches():
            for row, data, offsets in text_slices(batch["text"]):
                starts, ends, firsts = word_bounds(data, offsets)
                yield row, data, offsets, word_hashes(data, starts, ends), firsts

    def anchors(hashes: np.ndarray, firsts: np.ndarray):
        starts, rows = run_starts(firsts, anchor)
        on_cover = np.isin(np.arange(period), cover)
        kept = on_cover[(starts - firsts[rows]) % period]
        return starts[kept], rows[kept], run_hashes(hashes, starts[kept], anchor)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        found = [anchors(hashes, firsts)[2] for _, _, _, hashes, firsts in slices(table)]
        return _ask(key[0].as_py(), found, buckets)

    def ask_windows(key: tuple, table: pa.Table, heard: pa.Table) -> pa.Table:
        repeated, found = np.sort(_numbers(heard["hashes"])), []
        for _, _, _, hashes, firsts in slices(table) if len(repeated) else ():
            starts, rows, values = anchors(hashes, firsts)
            hit = _is_in(values, repeated)
            reach = np.zeros(len(hashes) + 1, np.int64)  # windows that hold a repeated anchor
            np.add.at(reach, np.maximum(starts[hit] - period + 1, firsts[rows[hit]]), 1)
            np.add.at(reach, starts[hit] + 1, -1)
            windows, _ = run_starts(firsts, length)
            found.append(run_hashes(hashes, windows[np.cumsum(reach)[windows] > 0], length))
        return _ask(key[0].as_py(), found, buckets)

    def remove(key: tuple, table: pa.Table, heard: pa.Table) -> pa.Table:
        repeated, out = np.sort(_numbers(heard["hashes"])), []
        for _, data, offsets, hashes, firsts in slices(table):
            windows, _ = run_starts(firsts, length)
            hit = windows[_is_in(run_hashes(hashes, windows, length), repeated)] if len(repeated) else windows[:0]
            change = np.zeros(len(hashes) + length + 1, np.int64)
            change[hit] += 1
            change[hit + length] -= 1
            gone = np.cumsum(change) > 0
            for i in range(len(offsets) - 1):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                mask = gone[firsts[i] : firsts[i + 1]]
                kept = b" ".join([w for w, g in zip(words, mask.tolist(), strict=True) if not g] if mask.any() else words)
                out.append((len(words), int(mask.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
        n_words, n_removed, digests, kept = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_sha256": pa.array(digests, pa.string()),
                "kept": pa.array(kept, pa.string()),
            }
        )

    # All three passes group the same rows by block, so the texts are shuffled once.
    by_block = dealt.groupBy("block")
    asked = by_block.applyInArrow(ask_anchors, ASKED)
    heard = asked.groupBy("bucket").applyInArrow(_answer, HEARD)
    asked = by_block.cogroup(heard.groupBy("block")).applyInArrow(ask_windows, ASKED)
    heard = asked.groupBy("bucket").applyInArrow(_answer, HEARD)
    return by_block.cogroup(heard.groupBy("block")).applyInArrow(remove, RESULT)


def deduplicated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's word counts and digest after removing 35-word repeats."""
    return repeated_windows(spark.read.parquet(f"{input_dir}/documents.parquet")).drop("kept")
