"""Score texts for toxicity with boosted trees over dense features.

Features are rates over the words and characters of a text: words of an insult
lexicon and of one learned from labelled texts, how close they stand to the
second person, capitals, punctuation, and letters replaced by look-alikes. An
isotonic curve, fitted on labelled texts that the trees haven't seen, turns the
trees' sum into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.labelled import fold, labelled_sample
from feedmerge.llm.stored import stored
from feedmerge.llm.trees import BoostedTrees, isotonic
from feedmerge.llm.words import text_slices, word_bounds, word_hashes

LABELLED = 20_000
INSULTS = (
    "asshole bastard bitch bullshit clown coward crap creep cretin cunt damn dick disgusting dumb dumbass fool freak fuck fucking garbage "
    "hate hateful horrible idiot idiotic idiots imbecile jerk kill liar loser losers lunatic moron moronic morons nasty pathetic pig psycho "
    "retard retarded rubbish scum shit shut slut stupid sucks terrible trash ugly useless vermin vile whore worthless wretched"
)
SECOND_PERSON = "you your yours yourself yourselves ur u"
LOOK_ALIKES = dict(zip(b"013457@$", b"oieastas", strict=True))
NEAR = 6
PARTS = 5
SHRINK = 3
Lexicon = tuple[np.ndarray, np.ndarray]  # hashes of words in order, their strengths


def _letters() -> np.ndarray:
    """Each byte's lower-case letter, read through look-alikes; a space for all but letters and bytes beyond ASCII."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    for upper, lower in zip(range(65, 91), range(97, 123), strict=True):
        table[upper] = table[lower] = lower
    for digit, letter in LOOK_ALIKES.items():
        table[digit] = letter
    return table


def _hash_words(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.sort(word_hashes(data, starts, ends))


def _find(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Place of each value in ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def features(data: np.ndarray, offsets: np.ndarray, learned: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """One row of dense features for each text of a slice."""
    starts, ends, firsts = word_bounds(plain := _letters()[data], offsets)
    hashes = word_hashes(plain, starts, ends)
    texts, words, size = len(offsets) - 1, np.maximum(np.diff(firsts), 1), np.maximum(np.diff(offsets), 1)
    row = np.repeat(np.arange(texts), np.diff(firsts))
    per_text = lambda mask, among: np.diff(np.concatenate(([0.0], np.cumsum(mask, dtype=float)))[among])
    insult = _find(hashes, _hash_words(INSULTS)) >= 0
    place = _find(hashes, learned)
    weight = np.where(place >= 0, strength[place] if len(strength) else 0.0, 0.0)
    marked = insult | (weight > 1)
    person = _find(hashes, _hash_words(SECOND_PERSON)) >= 0
    count = np.concatenate(([0], np.cumsum(person)))
    near = count[np.minimum(np.arange(len(row)) + NEAR + 1, firsts[1:][row])] - count[np.maximum(np.arange(len(row)) - NEAR, firsts[:-1][row])]
    swapped = np.isin(data, list(LOOK_ALIKES))
    hidden = np.concatenate(([0], np.cumsum(swapped)))
    hidden = (hidden[ends] - hidden[starts] > 0) & marked
    strongest = np.zeros(texts)
    np.maximum.at(strongest, row, weight)
    upper, mark = (data >= 65) & (data <= 90), np.isin(data, list(b"!?"))
    other = (data > 32) & (data < 128) & (plain == 32)
    sums = [per_text(x, firsts) for x in (insult, weight, marked, person, marked & (near > 0), hidden)]
    return np.stack(
        [*sums, *(s / words for s in sums), strongest, *(per_text(x, offsets) / size for x in (upper, mark, other, swapped)), np.log(words), size / words], axis=1
    )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each labelled text once."""
    for batch in batches:
        labels, parts = batch["label"].to_numpy(), batch["part"].to_numpy()
        for first, data, offsets in text_slices(batch["text"]):
            starts, ends, firsts = word_bounds(plain := _letters()[data], offsets)
            hashes = word_hashes(plain, starts, ends)
            for i in range(len(offsets) - 1):
                own = np.unique(hashes[firsts[i] : firsts[i + 1]]).view(np.int64)
                label, part = (np.full(len(own), of[first + i], kind) for of, kind in ((labels, np.int32), (parts, np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(label), pa.array(part)], names=["word", "label", "part"])


def learned_lexicons(sample: DataFrame, most: int = 2000) -> list[Lexicon]:
    """Words typical of labelled toxic texts: for each part from the texts outside it, and last from all.

    A word's log odds shrink towards 0 the fewer toxic texts hold it.
    """
    part = F.col("part")
    labels = {r.part: (r.toxic, r.texts) for r in sample.groupBy("part").agg(F.sum("label").alias("toxic"), F.count("label").alias("texts")).collect()}
    words = sample.mapInArrow(_distinct_words, "word long, label int, part long").groupBy("word")
    outside = lambda held, value: F.sum(F.when(part != held, value).otherwise(0))
    counts = [c for h in range(PARTS + 1) for c in (outside(h, F.col("label")).alias(f"toxic{h}"), outside(h, F.lit(1)).alias(f"texts{h}"))]
    words = stored(words.agg(*counts).where(f"toxic{PARTS} > 0"), "words")
    found = []
    for held in range(PARTS + 1):
        all_toxic, all_texts = (sum(n[i] for p, n in labels.items() if p != held) for i in (0, 1))
        toxic, texts = F.col(f"toxic{held}"), F.col(f"texts{held}")
        odds = F.log((toxic + 0.1) / (all_toxic + 1)) - F.log((texts - toxic + 0.5) / (all_texts - all_toxic + 1))
        strength = (odds * toxic / (toxic + SHRINK)).alias("strength")
        rows = words.select("word", strength).where("strength > 0.7").orderBy(F.desc("strength"), "word").limit(most).collect()
        hashes, strengths = np.array([r.word for r in rows], np.int64).view(np.uint64), np.array([r.strength for r in rows])
        order = np.argsort(hashes)
        found.append((hashes[order], strengths[order]))
    return found


def _each_slice(texts: pa.Array, work) -> np.ndarray:
    return np.concatenate([np.empty(0), *(work(data, offsets) for _, data, offsets in text_slices(texts))])


def toxicity_model(documents: DataFrame, labels: DataFrame, max_labelled: int = LABELLED):
    """A function from a text column to its chance of being toxic, learned from the given labels.

    Uses at most ``max_labelled`` labelled documents, in five parts. A labelled text
    is described with words learned from the other parts, and the curve is fitted
    on what trees learned from the other parts say of it; so neither trusts what
    it has seen itself. Without labels of both kinds every text gets the same score.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", max_labelled).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), "labelled")
    rate = float(sample.agg(F.avg("label")).first()[0] or 0)
    if rate in (0, 1):
        return lambda text: F.lit(rate)
    *others, (learned, strength) = learned_lexicons(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, lexicon in enumerate(others):
                own = batch.filter(pa.array(batch["part"].to_numpy() == held))
                for row, data, offsets in text_slices(own["text"]):
                    rows = features(data, offsets, *lexicon)
                    part = own.slice(row, len(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(list(rows)), part["label"], part["part"]], names=["x", "label", "part"])

    known = sample.mapInArrow(describe, "x array<double>, label int, part long").orderBy("part", "x").toPandas()
    x, y, part = np.stack(known["x"]), known["label"].to_numpy(float), known["part"].to_numpy()
    unseen = np.zeros(len(y))
    for held in np.unique(part) if len(np.unique(part)) > 1 else ():
        unseen[part == held] = BoostedTrees().fit(x[part != held], y[part != held]).log_odds(x[part == held])
    trees, (odds, chances) = BoostedTrees().fit(x, y), isotonic(unseen, y)

    def score(texts: pa.Array) -> pa.Array:
        work = lambda data, offsets: np.interp(trees.log_odds(features(data, offsets, learned, strength)), odds, chances)
        return pa.array(_each_slice(texts, work))

    return lambda text: F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def with_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = LABELLED, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score``, the chance that ``toxic`` is 1, and ``predicted``, 1 from ``threshold`` on.

    NULL texts score as empty ones; repeated rows score alike.
    """
    chance: Column = toxicity_model(documents, labels, max_labelled)(F.col("text"))
    return documents.withColumn("score", chance).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three folds of the labels; the fourth stays unseen."""
    documents, labels = (spark.read.parquet(f"{input_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(fold("doc_id") == 2, F.lit(False))
    return with_toxicity(documents, labels.where(fold("doc_id") != 2)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
