"""Align the tokens that two tokenizers give for the same texts.

Tokens of both sides that end at the same byte cut a text into groups, and every
token of a group is linked with every token of the other side in it. How many
documents link a pair of ids says how well the ids translate into each other.

All documents of a batch advance in lockstep: one vector holds the place of each
in both token lists, and every step moves them all past their next token end.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.stored import stored

# How texts are split before byte pairs are merged, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 2_000_000  # characters aligned at once
LANE = 512  # tokens after which a long document goes on in a further lane
WIDE = 4096  # links from which on a group is linked by its different ids
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


class Tokenizers:
    """Byte-level ids (side A) and piece ids (side B) of texts, and the bytes of every id."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            self.a_bytes[rank] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if len(self.a_bytes) * len(self.b_bytes) >= 1 << 32:
            raise ValueError("pairs of ids must fit in 32 bits")

    def ids(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both sides' ids of each text; none where a side doesn't spell the text, with a space before it, exactly."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            a, spelled = self.a.encode_ordinary(" " + text), (" " + text).encode()
            same = text and b"".join([self.a_bytes[i] for i in a]) == spelled == b"".join([self.b_bytes[i] for i in b])
            out.append((a, b) if same else ([], []))
        return out


def lanes(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The A tokens at which lanes start: each document's first one, and in long ones a shared end about every LANE tokens."""
    tries = np.arange(LANE, len(a_ends) - 1, LANE)[:, None] + np.arange(min(LANE, 32))
    tries = np.minimum(tries, len(a_ends) - 1)
    shared = b_ends[np.searchsorted(b_ends, a_ends[tries])] == a_ends[tries]
    found = tries[np.arange(len(tries)), shared.argmax(axis=1)][shared.any(axis=1)] + 1
    return np.union1d(firsts, found[found < len(a_ends)])


def _links(a_from, a_to, b_from, b_to) -> tuple[np.ndarray, np.ndarray]:
    """Every A token of each group with every B token of it."""
    width = b_to - b_from
    size = (a_to - a_from) * width
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(group)) - (np.cumsum(size) - size)[group]
    return a_from[group] + place // width[group], b_from[group] + place % width[group]


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray):
    """(A token, B token) of all links, the groups too wide to be listed so, and which tokens end a group.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes over all documents of the
    batch; ``starts`` are the A tokens at which lanes start, each right after a shared end.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    last = np.append(starts[1:], len(a_ends))
    a_from = a = starts
    b_from = b = np.where(starts > 0, np.searchsorted(b_ends, a_ends[starts - 1]) + 1, 0)
    links, wide = [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        met = a_end == b_end
        a_cut[a[met]] = b_cut[b[met]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        group = np.stack((a_from, a, b_from, b))[:, met]
        large = (group[1] - group[0]) * (group[3] - group[2]) > WIDE
        if large.any():
            wide.extend(group[:, large].T)
            group = group[:, ~large]
        links.append(_links(*group))
        a_from, b_from = np.where(met, a, a_from), np.where(met, b, b_from)
        going = a < last
        if not going.all():
            a, b, a_from, b_from, last = (x[going] for x in (a, b, a_from, b_from, last))
    empty = np.zeros(0, np.int64)
    return [np.concatenate(side) for side in zip(*links, strict=True)] or [empty, empty], wide, a_cut, b_cut


def _spelled(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and the place in it at which each group starts."""
    a_stop, b_stop = np.flatnonzero(a_cut) + 1, np.flatnonzero(b_cut) + 1
    a_place = np.arange(len(a)) + np.repeat(np.append(0, b_stop[:-1]), np.diff(a_stop, prepend=0))
    b_place = np.arange(len(b)) + np.repeat(a_stop, np.diff(b_stop, prepend=0))
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    ids[a_place], ids[b_place] = a, b
    marks[a_place], marks[b_place] = np.where(a_cut, ord("|"), ord(",")), np.where(b_cut, ord(";"), ord(","))
    powers = 10 ** np.arange(len(str(ids.max())) - 1, -1, -1)
    table = np.arange(ids.max() + 1)[:, None] // powers
    digits = np.where((table > 0) | (powers == 1), table % 10 + ord("0"), 0).astype(np.uint8)
    signs = np.column_stack((digits[ids], marks))
    ends = np.cumsum((signs > 0).sum(axis=1))
    return signs[signs > 0].tobytes(), np.append(0, ends[a_stop + b_stop - 1])


def aligned_batch(tokens: list[tuple[list[int], list[int]]], a_bytes: np.ndarray, b_bytes: np.ndarray) -> Iterator[tuple]:
    """(tokens of A, of B, groups, links, digest of the groups, linked pairs, how often each is linked) of each document.

    ``a_bytes`` and ``b_bytes`` hold the length of every id. A pair is the number A * (ids of B) + B.
    """
    a_first, b_first = (np.cumsum([0] + [len(t[side]) for t in tokens]) for side in (0, 1))
    if not a_first[-1]:
        yield from ((0, 0, 0, 0, "", b"", b"") for _ in tokens)
        return
    a, b = (np.concatenate([np.array(t[side], np.int64) for t in tokens]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b])
    (link_a, link_b), wide, a_cut, b_cut = lockstep(a_ends, b_ends, lanes(a_ends, b_ends, np.unique(a_first[:-1][np.diff(a_first) > 0])))
    document = np.repeat(np.arange(len(tokens)), np.diff(a_first)) << 32
    keys, times = np.unique(document[link_a] + a[link_a] * len(b_bytes) + b[link_b], return_counts=True)
    for a_from, a_to, b_from, b_to in wide:
        (a_ids, a_times), (b_ids, b_times) = (np.unique(x, return_counts=True) for x in (a[a_from:a_to], b[b_from:b_to]))
        keys = np.append(keys, document[a_from] + (a_ids[:, None] * len(b_bytes) + b_ids).ravel())
        times = np.append(times, np.outer(a_times, b_times).ravel())
    if wide:
        keys, place = np.unique(keys, return_inverse=True)
        times = np.bincount(place, times).astype(np.int64)
    text, group_starts = _spelled(a, b, a_cut, b_cut)
    groups = np.append(0, np.cumsum(a_cut))[a_first]
    pairs = np.searchsorted(keys, np.arange(len(tokens) + 1) << 32)
    for i in range(len(tokens)):
        own, often = keys[pairs[i] : pairs[i + 1]], times[pairs[i] : pairs[i + 1]]
        spelled = text[group_starts[groups[i]] : group_starts[groups[i + 1]]][:-1]
        digest = hashlib.sha256(spelled).hexdigest() if spelled else ""
        counts = (a_first[i + 1] - a_first[i], b_first[i + 1] - b_first[i], groups[i + 1] - groups[i], often.sum())
        yield *map(int, counts), digest, own.astype("<u4").tobytes(), often.astype("<u4").tobytes()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def align_tokens(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Tokens, groups and linked pairs of each text: one row per row of ``documents``, written once to the scratch folder.

    ``ranks`` and ``pieces`` are the contents of a byte-pair rank file (side A) and
    of a piece model (side B). ``pairs`` holds the linked pairs of ids in ascending
    order and ``times`` how often each is linked, as little-endian 32-bit integers.
    Texts that are NULL, empty, or not spelled exactly by both sides have no tokens.
    Repeated rows are aligned each, an empty table gives an empty result, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks, pieces)
        lengths = [np.array([len(x) for x in side]) for side in (tokenizers.a_bytes, tokenizers.b_bytes)]
        for batch in batches:
            texts = batch["text"].to_pylist()
            part = np.cumsum([0, *map(len, texts)]) // SLICE
            for piece in np.unique(part[:-1]):
                start, end = np.searchsorted(part[:-1], [piece, piece + 1])
                found = aligned_batch(tokenizers.ids(texts[start:end]), *lengths)
                keys = zip(batch["row"][start:end].to_pylist(), batch["doc_id"][start:end].to_pylist(), strict=True)
                yield _batch([(*key, *values) for key, values in zip(keys, found, strict=True)], ALIGNED)

    return stored(rows.mapInArrow(align, ALIGNED), "aligned")


def _documents_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the task each pair occurs, in parts of bounded size."""
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, documents = np.unique(np.concatenate([np.zeros(0, "<u4"), *waiting]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(documents)], names=["pair", "documents"])

    for batch in batches:
        waiting.append(np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<u4"))
        size += len(waiting[-1])
        if size > 8_000_000:
            yield counted()
            waiting, size = [], 0
    yield counted()


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, the ``documents`` that link it, and whether no pair of its A id has more (``best``)."""
    counts = aligned.select("pairs").mapInArrow(_documents_of_pairs, "pair long, documents long")
    counts = stored(counts.groupBy("pair").agg(F.sum("documents").alias("documents")), "pairs")
    counts = counts.withColumn("a", F.expr(f"pair div {b_size}"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # no more rows than A has ids
    return counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


KEPT = [field.split()[0] for field in ALIGNED.split(", ")[:7]]


def _looked_up(batches: Iterator[pa.RecordBatch], table, others: bool) -> Iterator[pa.RecordBatch]:
    """Each row's sums over its pairs in the table, or with ``others`` the pairs that are not in it."""
    pairs, documents, best = table.value
    for batch in batches:
        size = np.array([len(p) // 4 for p in batch["pairs"].to_pylist()], np.int64)
        own, times = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u4").astype(np.int64) for c in ("pairs", "times"))
        row = np.repeat(np.arange(len(size)), size)
        place = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
        known = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
        if others:
            rows = batch["row"].to_numpy(zero_copy_only=False)[row[~known]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, own[~known], times[~known])], names=["row", "pair", "times"])
            continue
        running = [np.append(0, np.cumsum(x)) for x in (times[known] * best[place[known]], times[known] * documents[place[known]])]
        ends = np.append(0, np.cumsum(np.bincount(row[known], minlength=len(size))))
        sums = [pa.array(np.diff(x[ends])) for x in running]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in KEPT), *sums], names=[*KEPT, "n_best", "count_sum"])


def with_pair_counts(aligned: DataFrame, counts: DataFrame, frequent: int = 2_000_000) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose pair is a best one, and ``count_sum``, the documents of all links' pairs.

    The most frequent pairs, at most ``frequent`` (17 bytes each), go to every
    task: they make up most links, whatever the size of the corpus. The links of
    all other pairs are joined with their counts.
    """
    spark = aligned.sparkSession
    counts = stored(counts.withColumn("level", F.floor(F.log2("documents")).cast("int")), "pair_counts")
    level, total = 64, 0
    for found in sorted(counts.groupBy("level").count().collect(), reverse=True):  # at most 64 levels
        total += found["count"]
        if total > frequent:
            break
        level = found["level"]
    table = counts.where(F.col("level") >= level).select("pair", "documents", "best").toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "documents", "best")))
    schema = ALIGNED.removesuffix(", pairs binary, times binary") + ", n_best long, count_sum long"
    sums = aligned.mapInArrow(partial(_looked_up, table=table, others=False), schema)
    rare = aligned.select("row", "pairs", "times").mapInArrow(partial(_looked_up, table=table, others=True), "row long, pair long, times long")
    rare = rare.join(counts.where(F.col("level") < level), "pair").groupBy("row")
    rare = rare.agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more"))
    return sums.join(rare, "row", "left").select(
        *KEPT[1:],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )


def read_vocabularies(folder: str | None = None, ranks: str = "byte_bpe_50k.tiktoken", pieces: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """The two vocabulary files, from ``folder`` or the folder that TOKENIZER_DIR names."""
    contents = []
    for name in (ranks, pieces):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def aligned_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its linked pairs are in the corpus."""
    ranks, pieces = read_vocabularies()
    aligned = align_tokens(spark.read.parquet(f"{input_dir}/documents.parquet"), ranks, pieces)
    found = with_pair_counts(aligned, pair_counts(aligned, len(Tokenizers(ranks, pieces).b_bytes)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
