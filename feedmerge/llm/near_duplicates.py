"""Find documents whose sets of word n-grams overlap, and group them.

Texts are first reduced to their different ones. MinHash signatures are cut
into bands, and two texts become candidates if they agree on a band; the number
and height of the bands follow from the wanted recall. Texts that agree on a
band are brought to one place, in tiles of bounded size, and every pair is
verified on the full n-gram sets at the first band it agrees on. Links are
counted there, never written out pair by pair.

Every table here grows with the documents, so all joins are merge joins: the
stored ones look small by their compressed files, and Spark would gather them on
the driver to broadcast them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.components import connected_components
from feedmerge.llm.stored import stored
from feedmerge.llm.words import mix, run_hashes, text_slices, word_bounds, word_hashes

TILE = 512


def bands_for(similarity: float, recall: float, height: int = 5) -> int:
    """Bands of ``height`` hashes that a pair of this similarity must get to agree on one with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**height))


def ngram_hashes(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all n-grams, index of each text's first one) for slices of the texts.

    A text of fewer than ``n`` words counts as one n-gram; one without words has none.
    """
    for row, data, offsets in text_slices(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        hashes, lengths = word_hashes(data, starts, ends), np.diff(firsts)
        counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
        first = np.concatenate(([0], np.cumsum(counts)))
        begin = np.arange(first[-1]) + np.repeat(firsts[:-1] - first[:-1], counts)
        out = np.empty(len(begin), np.uint64)
        short = np.repeat(lengths < n, counts)
        out[~short] = run_hashes(hashes, begin[~short], n)
        for i in np.flatnonzero(short):
            end = firsts[np.searchsorted(firsts, begin[i], "right")]
            out[i] = run_hashes(hashes[begin[i] : end], np.zeros(1, np.int64), end - begin[i])[0]
        yield row, out, first


def _signatures(n: int, bands: int, height: int):
    """Bands of a MinHash signature for each text; none for a text without words."""
    factors = mix(np.arange(1, bands * height + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = []
            for _, hashes, first in ngram_hashes(batch["text"], n):
                some = np.flatnonzero(np.diff(first))
                lows = np.zeros((len(some), bands, height), np.uint64)
                for k, factor in enumerate(factors if len(some) else ()):
                    lows[:, k // height, k % height] = np.minimum.reduceat(mix_fast(hashes, factor), first[some])
                keys = np.zeros((len(some), bands), np.uint64)
                for j in range(height):
                    keys = mix(keys + lows[:, :, j])
                signed = [[]] * (len(first) - 1)
                for i, key in zip(some.tolist(), keys.view(np.int64).tolist(), strict=True):
                    signed[i] = key
                column += signed
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy_key"], pa.array(column, pa.list_(pa.int64()))], names=["doc_id", "copy_key", "bands"])

    return sign


def mix_fast(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of many cheap orders of well-mixed hashes: multiply, fold the high half down, multiply."""
    x = hashes * factor
    return (x ^ (x >> np.uint64(32))) * factor


def _verifier(n: int, similarity: float):
    """Links within one pair of tiles: for each text its number of linked documents and the smallest text it hangs with.

    Two texts that agree on several bands are compared at the first of them only.
    """

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        band, _, one, two = (k.as_py() for k in key)
        table = table.combine_chunks()
        table = table.take(pa.array(np.argsort(table["node"].to_numpy())))
        tiles = table["tile"].to_numpy()
        new_pairs = (tiles[:, None] != tiles[None, :]) if one != two else ~np.eye(len(tiles), dtype=bool)
        signatures = np.array(table["bands"].to_pylist())
        for values in signatures[:, :band].T:
            new_pairs &= values[:, None] != values[None, :]
        some = new_pairs.any(axis=1)
        new_pairs, table = new_pairs[np.ix_(some, some)], table.filter(pa.array(some))
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        owners, grams = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        done = 0
        for chunk in table["text"].chunks:
            for row, hashes, first in ngram_hashes(chunk, n):
                owners.append(np.repeat(np.arange(len(first) - 1) + row + done, np.diff(first)))
                grams.append(hashes)
            done += len(chunk)
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        grams, owners = grams[new], owners[new]
        sizes = np.bincount(owners, minlength=len(nodes))
        _, columns, counts = np.unique(grams, return_inverse=True, return_counts=True)
        shared = counts[columns] > 1  # an n-gram of one text alone is in no intersection
        owners, columns = owners[shared], np.unique(columns[shared], return_inverse=True)[1]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        width = columns.max() + 1 if len(columns) else 0
        for at in range(0, width, 8192):
            part = slice(*np.searchsorted(columns, (at, at + 8192)))
            held = np.zeros((len(nodes), min(8192, width - at)), np.float32)
            held[owners[part], columns[part] - at] = 1
            common += held @ held.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        linked &= new_pairs & (common > 0)
        low = np.arange(len(nodes))
        while True:  # the smallest text that each hangs with
            lower = np.minimum(low, np.where(linked, low[None, :], len(nodes)).min(axis=1, initial=len(nodes)))
            lower = lower[lower]
            if (lower == low).all():
                break
            low = lower
        links = linked @ copies.astype(np.float64)
        some = links > 0
        return pa.table({"a": nodes[some], "b": nodes[low[some]], "links": pa.array(links[some].astype(np.int64))})

    return verify


def compared_texts(docs: DataFrame, texts: DataFrame, bands: int) -> DataFrame:
    """Each different text once for every band on which it must be compared, with its tile there.

    Texts that agree on a band form a bucket, dealt into tiles of about ``TILE``.
    A bucket whose texts also all agree on an earlier band holds no new pair and is left out.
    """
    banded = texts.select("node", "bands", F.posexplode("bands").alias("band", "value"))
    met = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(met.hint("merge"), ["band", "value"]), "members")
    agreed = F.array(*[F.min(F.col("bands")[i]) == F.max(F.col("bands")[i]) for i in range(bands)])
    buckets = members.groupBy("band", "value").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"), agreed.alias("agreed"))
    buckets = buckets.where(~F.exists(F.slice("agreed", F.lit(1), F.col("band")), lambda same: same)).drop("agreed")
    places = members.join(buckets.hint("merge"), ["band", "value"]).groupBy("node").agg(F.collect_list(F.struct("band", "value", "tiles")).alias("places"))
    placed = places.join(texts.hint("merge"), "node").withColumnsRenamed({"first_id": "doc_id"})
    # One document stands for its copies; rows without an id are told apart by their text alone.
    known = F.coalesce(docs.doc_id, F.lit(-1)) == F.coalesce(placed.doc_id, F.lit(-1))
    held = docs.join(placed.hint("merge"), (docs.copy_key == placed.copy_key) & known).select("node", "copies", "bands", "places", "text")
    held = held.dropDuplicates(["node"])  # equal rows, which also share their id
    return held.select("node", "copies", "bands", "text", F.inline("places")).withColumn("tile", F.pmod(F.hash("node"), "tiles"))


def linked_texts(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> tuple[DataFrame, DataFrame]:
    """The rows of ``documents`` (doc_id, copy_key) and, by ``copy_key``, the group of each different text.

    Groups have ``copy_key``, ``group`` (a number), ``copies`` (documents with
    exactly this text), ``first_id`` (their smallest doc_id) and ``links``: how
    many other documents have this text or one of at least this n-gram
    similarity. A text without words is linked to its exact copies only.
    """
    height, bands = 5, bands_for(similarity, recall)
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("copy_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    signed = stored(docs.mapInArrow(_signatures(n, bands, height), "doc_id long, copy_key binary, bands array<long>"), "signatures")
    # The key fixes the bands, so any copy's will do; grouping by both keeps the aggregation by partial counts.
    texts = signed.groupBy("copy_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    held = compared_texts(docs, texts, bands).select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    tiles = held.select("band", "value", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "node", "tile", "copies", "bands", "text")
    found = stored(tiles.groupBy("band", "value", "one", "two").applyInArrow(_verifier(n, similarity), "a long, b long, links long"), "links")

    group = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("near"))
    groups = texts.drop("bands").join(links.hint("merge"), "node", "left").join(group.hint("merge"), "node", "left")
    return signed.drop("bands"), groups.select(
        "copy_key", F.coalesce("component", "node").alias("group"), "copies", "first_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links")
    )


def near_duplicate_groups(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents of one class are connected by links, that is by pairs whose sets of
    word n-grams have at least this Jaccard similarity; ``class_id`` is the
    smallest doc_id among them and ``n_links`` counts a document's own links.
    Needs ``doc_id`` and ``text``; other columns are ignored. Rows without an id
    take part, and their class has a NULL id only if no member has one. Repeated
    rows are copies of each other. NULL and empty texts count as copies too.
    """
    rows, groups = linked_texts(documents, n, similarity, recall)
    classes = groups.groupBy("group").agg(F.min("first_id").alias("class_id"))
    return rows.join(groups.join(classes.hint("merge"), "group").hint("merge"), "copy_key").select("doc_id", "class_id", F.col("links").alias("n_links"))


def one_of_each_group(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """The rows of ``documents`` without near duplicates: the smallest doc_id of each class stays, once."""
    _, groups = linked_texts(documents, n, similarity, recall)
    best = groups.groupBy("group").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "copy_key")).alias("best"))
    row_key = lambda doc_id, copy_key: F.md5(F.concat(copy_key, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")))
    kept = best.select(row_key(F.col("best.first_id"), F.col("best.copy_key")).alias("row_key"))
    text_key = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    return documents.withColumn("row_key", row_key(F.col("doc_id"), text_key)).join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def document_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's class of near duplicates: five words, similarity 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{input_dir}/documents.parquet"))
