"""Keep documents that look like chosen good text, by importance resampling.

Two generative models give the chance of a text's hashed character n-grams: one
counted over documents labelled good, one over the whole corpus. The log of
their ratio is a document's importance weight. Documents are then drawn without
replacement by that weight: each weight gets Gumbel noise from a seeded hash, and
the largest k sums stay. k is the number of documents above the weight that
best tells the labelled documents apart, with more care for the good ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.labelled import labelled_sample
from feedmerge.llm.stored import stored
from feedmerge.llm.words import text_slices

LABELLED = 20_000
# Losing a share of the good documents is as bad as keeping this many times that share of the others.
CARE = 20
BITS = 16


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes from every position on, and which of them lie within one text."""
    if len(data) < 3:
        return np.empty(0, np.uint32), np.empty(0, bool)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    inside = np.ones(len(grams), bool)
    for back in (1, 2):
        at = offsets[1:] - back
        inside[at[(at >= 0) & (at < len(grams))]] = False
    return grams, inside


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"]):
            grams, inside = _ngrams(data, offsets)
            counts += np.bincount(grams[inside], minlength=1 << BITS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["gram", "n"])


def log_chances(documents: DataFrame) -> np.ndarray:
    """Log chance of every n-gram bucket in these texts, each bucket counted once more than seen."""
    counted = documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.ones(1 << BITS)
    for row in counted.collect():
        counts[row.gram] += row.n
    return np.log(counts / counts.sum())


def weight_of(text: Column, ratio: np.ndarray) -> Column:
    """Mean log ratio of a text's n-grams, in thousandths; 0 for texts under three bytes."""
    table = (1000 * ratio).astype(np.float32)

    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for _, data, offsets in text_slices(texts):
            grams, inside = _ngrams(data, offsets)
            sums = np.concatenate(([0.0], np.cumsum(np.where(inside, table[grams], 0), dtype=np.float64)))
            ends = np.minimum(offsets, len(sums) - 1)
            out.append((sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(np.diff(offsets) - 2, 1))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(weigh, "double")(F.coalesce(text, F.lit("")))


def best_cut(weights: np.ndarray, labels: np.ndarray) -> float:
    """The weight that best separates the two labels, midway to the next document above it."""
    order = np.argsort(weights)
    weights, good = weights[order], labels[order] > 0
    if good.all() or not good.any():
        return -np.inf
    gain = np.cumsum(~good) / (~good).sum() - CARE * np.cumsum(good) / good.sum()
    at = int(gain.argmax())
    if gain[at] <= 0:
        return -np.inf
    return float(weights[at : at + 2].mean())


def _place_of(keys: DataFrame, k: int) -> int:
    """The k-th largest ``place``, from counts of ranges and then of the places in one range."""
    if k <= 0:
        return 1 << 62
    left, found = k, None
    for shift in (20, 0):
        part = keys if found is None else keys.where(F.shiftright("place", 20) == found)
        for row in sorted(part.groupBy(F.shiftright("place", shift).alias("range")).count().collect(), reverse=True):
            if row["count"] >= left:
                found = row["range"]
                break
            left -= row["count"]
    return found


def quality_filter(documents: DataFrame, labels: DataFrame, max_labelled: int = LABELLED, seed: int = 0) -> DataFrame:
    """``documents`` with ``log_weight``, ``place`` (the weight with its noise) and ``kept``.

    Good text is that of documents whose ``quality`` in ``labels`` is 1, at most
    ``max_labelled`` labelled ones; the corpus model counts every document. NULL
    and very short texts weigh 0. Repeated rows have the same noise and share
    their fate; columns with these names are replaced. Without labels of both kinds every document stays.
    """
    sample = stored(labelled_sample(documents, labels, "quality", max_labelled), "labelled")
    ratio = log_chances(sample.where("label = 1")) - log_chances(documents)
    known = sample.select(weight_of(F.col("text"), ratio).alias("weight"), "label").toPandas()
    cut = best_cut(known["weight"].to_numpy(), known["label"].to_numpy())
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    weighed = documents.withColumn("log_weight", weight_of(F.col("text"), ratio))
    weighed = weighed.withColumn("place", F.floor(1e6 * (F.col("log_weight") - F.log(-F.log(chance)))))
    keys = stored(weighed.select("log_weight", "place"), "weights")
    least = _place_of(keys, keys.where(F.col("log_weight") >= cut).count())
    return weighed.withColumn("kept", F.col("place") >= least)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's importance weight and whether the quality filter keeps it."""
    documents, labels = (spark.read.parquet(f"{input_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_filter(documents, labels).select("doc_id", "log_weight", "place", "kept")
