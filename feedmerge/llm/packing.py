"""Pack tokenised documents or instruction examples into training sequences.

Every example needs room in three ways at once: tokens, one segment, and tokens
that bear loss. Sequences are filled one after another; the next example is the
one whose needs point most in the direction of the room that is left (largest
dot product). If none fits whole, the best one is cut and its rest waits for a
later sequence, so sequences come out full. Each task packs the rows it reads
through a pool of bounded size, so packing needs no shuffle.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POOL = 512
MARKS = "!#$%&*+,-./:;<=>?@^_|~"
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, loss_tokens long"


class WordIds(dict):
    """Token ids of words as packed 32-bit integers, looked up once for each different word.

    For tokenizers that drop white space, treat upper and lower case alike and
    end every token at a word's end: a text's ids are those of its words in a
    row. Words of letters go straight to the BPE model; all others, and texts
    that normalisation would change, go through the whole tokenizer.
    """

    LIMIT = 1_000_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            raw = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(raw)]).tobytes()
        elif (stem := word.rstrip(MARKS)) != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem) :]]  # the tokenizer, too, takes letters and a run of marks apart
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > self.LIMIT:
            self.clear()
        lower = text.lower()
        plain = text.isascii() or (is_normalized("NFC", text) and is_normalized("NFC", lower) and "Σ" not in text and "İ" not in text)
        if not plain or any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() drops these, the tokenizer doesn't
            return self.whole(text)
        return b"".join(map(self.__getitem__, lower.split()))


class Packer:
    """Examples waiting for a place, and the pieces that have found one."""

    def __init__(self, length: int, max_segments: int, max_loss: int, first_sequence: int):
        self.limits = np.array([length, max_segments, max_loss], float)
        self.sequence, self.waiting, self.placed = first_sequence, [], []

    def add(self, doc_id, ids: bytes, prompt_tokens: int) -> None:
        """An example; full sequences are cut off its front at once."""
        length, total, start = int(self.limits[0]), len(ids) // 4, 0
        while total - start >= length and min(length, total - max(start, prompt_tokens)) <= self.limits[2]:
            self.close([(doc_id, ids, prompt_tokens, start, length)])
            start += length
        if total > start:
            self.waiting.append((doc_id, ids, prompt_tokens, start, total - start))

    @staticmethod
    def loss(piece) -> int:
        _, _, prompt, start, length = piece
        return max(0, start + length - max(start, prompt))

    def pack(self, last: bool) -> None:
        """Fill sequences until less than one is left; with ``last``, place everything."""
        needs = np.array([(p[4], 1, self.loss(p)) for p in self.waiting], float).reshape(-1, 3) / self.limits
        while needs[:, 0].sum() >= 1 or (last and needs[:, 0].sum() > 0):
            room, chosen = np.ones(3), []
            while room[0] * self.limits[0] > 0.5 and room[1] * self.limits[1] > 0.5 and needs[:, 0].any():
                score = np.where(needs[:, 0] > 0, needs @ room, -1)
                fitting = np.where((needs <= room + 1e-9).all(axis=1), score, -1)
                best = int(fitting.argmax())
                if fitting[best] <= 0:
                    best = int(score.argmax())
                doc_id, ids, prompt, start, length = self.waiting[best]
                loss_room = round(room[2] * self.limits[2]) + max(0, prompt - start)
                taken = min(length, round(room[0] * self.limits[0]), loss_room)
                if taken <= 0:
                    break
                chosen.append((doc_id, ids, prompt, start, taken))
                room = room - np.array([taken, 1, self.loss(chosen[-1])]) / self.limits
                rest = (doc_id, ids, prompt, start + taken, length - taken)
                self.waiting[best] = rest
                needs[best] = np.array([rest[4], 1, self.loss(rest)]) / self.limits if rest[4] else 0
            self.close(chosen)
        self.waiting = [p for p in self.waiting if p[4]]

    def close(self, pieces: list) -> None:
        """Give the pieces a sequence; less than a full one becomes several whose lengths are powers of two."""
        left = sum(p[4] for p in pieces)
        room, offset = int(self.limits[0]) if left == self.limits[0] else 1 << max(0, left.bit_length() - 1), 0
        for doc_id, ids, prompt, start, length in pieces:
            while length:
                taken = min(length, room - offset)
                piece = (doc_id, ids, prompt, start, taken)
                self.placed.append((doc_id, start, taken, ids[4 * start : 4 * (start + taken)], len(ids) // 4, self.sequence, offset, self.loss(piece)))
                start, length, offset, left = start + taken, length - taken, offset + taken, left - taken
                if offset == room:
                    self.sequence, offset, room = self.sequence + 1, 0, 1 << max(0, left.bit_length() - 1)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.placed, strict=True)) or [()] * 8
        self.placed = []
        types = [pa.binary() if i == 3 else pa.int64() for i in range(8)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in PIECE.split(", ")])


def pack_examples(
    examples: DataFrame, tokenizer_json: str, end_id: int = 2, length: int = 4096, max_segments: int = 1024, max_loss: int | None = None
) -> DataFrame:
    """Sequences of at most ``length`` tokens from ``doc_id``, ``text`` and, if there is one, ``prompt``.

    An example is the ids of its prompt, which bear no loss, and of its text, then
    ``end_id``. Each row of the result is a piece of one: ``start`` counts the
    example's ids before it, ``ids`` holds its own as little-endian 32-bit integers,
    ``sequence_id`` and ``offset`` say where it lies. A sequence that isn't full
    has a power of two of tokens, so none needs padding. NULL texts are empty and
    still carry ``end_id``; repeated rows are packed each; other columns are ignored.
    """
    prompt = F.coalesce("prompt", F.lit("")) if "prompt" in examples.columns else F.lit("")
    rows = examples.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), prompt.alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_json), np.array([end_id], "<u4").tobytes()
        packer = Packer(length, max_segments, max_loss or length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text, before in zip(*(batch[c] for c in ("doc_id", "text", "prompt")), strict=True):
                first = words.encode(before.as_py())
                packer.add(doc_id.as_py(), first + words.encode(text.as_py()) + end, len(first) // 4)
                if len(packer.waiting) >= POOL:
                    packer.pack(last=False)
                if len(packer.placed) >= POOL:
                    yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return rows.mapInArrow(pack, PIECE)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 4096 tokens, with a checksum of its ids."""
    pieces = pack_examples(spark.read.parquet(f"{input_dir}/documents.parquet"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
