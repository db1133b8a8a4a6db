"""How quality filters interact when they are applied one after another.

What a filter removes depends on the filters before it. Documents that fail the
same set of filters behave alike, so they are counted once by that set. The set's
first filter in an order removes them, and orders that begin alike lie next to
each other when all are listed alphabetically: every set adds its count at the
start of a few intervals of that list and takes it back at their ends. Running
sums then give the removals of every step in every order.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]


def rank_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(failed filters as bits, step, first rank, rank after the last) of all orders in which that step removes such documents.

    Ranks number the alphabetical list of orders from 0. The orders that begin with
    the same letters are one interval of it: the letters' places among those left
    are the leading digits of its first rank in the factorial number system.
    """
    n, out = len(filters), []
    for step in range(1, n + 1):
        for begin in permutations(range(n), step):
            left, first = list(range(n)), 0
            for place, f in enumerate(begin):
                first += left.index(f) * factorial(n - 1 - place)
                left.remove(f)
            for size in range(len(left) + 1):
                for others in combinations(left, size):
                    mask = sum(1 << f for f in (begin[-1], *others))
                    out.append((mask, step, first, first + factorial(n - step)))
    return out


def failing_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language), a digest of the text, and the filters A to D that it fails, as bits 0 to 3.

    A: under 100 words. B: less than 80% of the words differ. C: more than 10% of the
    characters are capitals from A to Z. D: holds one of ``#$%&*|``. NULL is an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    rows = rows.select("doc_id", "part", "text", F.sha2("text", 256).alias("digest"), words.alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * capitals.cast("long") > 10 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    mask = sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))
    return rows.select("doc_id", "part", "digest", mask.alias("mask"))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents``, and how many of them are labelled ``good`` and ``toxic``, by ``part`` and failed filters (``mask``).

    Bit 4 is filter E: a document with a smaller id has the same text. Rows are counted
    by text first, so a text with very many copies leaves each task as a few rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id")
    marks = marks.agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = failing_filters(documents).join(marks, "doc_id", "left")
    same_id = rows.groupBy("doc_id", "digest", "part", "mask").agg(
        F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    # NULL ids come after all others, and are copies of each other like rows that share an id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *COUNTS)).alias("first")
    by_text = same_id.groupBy("digest", "part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS), first)
    smallest = F.min(F.struct("first.unknown", "first.doc_id")).over(Window.partitionBy("digest"))  # one row for each part
    original = F.struct("first.unknown", "first.doc_id").eqNullSafe(F.col("smallest"))
    by_text = by_text.withColumn("smallest", smallest).withColumn("original", original)
    kept = [F.when(F.col("original"), F.col(f"first.{c}")).otherwise(0) for c in COUNTS]
    passing = F.struct("mask", *(k.alias(c) for k, c in zip(kept, COUNTS, strict=True)))
    copies = F.struct((F.col("mask") + 16).alias("mask"), *((F.col(c) - k).alias(c) for k, c in zip(kept, COUNTS, strict=True)))
    split = by_text.select("part", F.inline(F.array(passing, copies)))
    return split.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))


def audit(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each step of every order of the filters does, from ``failure_counts``: one row per part, order and step.

    ``filters`` are letters in alphabetical order, the first one for bit 0 of ``mask``.

    ``kept`` documents remain after the step and ``removed`` go with it; ``redundant``
    ones fail its filter but had gone before; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed.
    ``shapley`` is what the filter removes over all orders together. Steps that
    remove nothing are there too; without documents there are no parts.
    """
    spark = counts.sparkSession
    orders = ["".join(order) for order in permutations(filters)]
    intervals = spark.createDataFrame(rank_intervals(filters), "mask int, step int, start int, stop int")
    steps = [(rank, order, step, filters.index(f), f) for rank, order in enumerate(orders) for step, f in enumerate(order, 1)]
    steps = spark.createDataFrame(steps, "rank int, filter_order string, step int, bit int, filter string")

    edges = counts.join(F.broadcast(intervals), "mask")
    ends = F.array(F.struct(F.col("start").alias("rank"), *COUNTS), F.struct(F.col("stop").alias("rank"), *((-F.col(c)).alias(c) for c in COUNTS)))
    edges = edges.select("part", "step", F.inline(ends)).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in COUNTS))

    fails = F.expr("(mask >> bit) & 1 = 1")
    bits = F.explode(F.array(*(F.lit(i) for i in range(len(filters))))).alias("bit")
    totals = counts.select("*", bits).groupBy("part", "bit").agg(
        F.sum("documents").alias("total"),
        F.coalesce(F.sum(F.when(fails, F.col("documents"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.expr("mask = 1 << bit"), F.col("documents"))), F.lit(0)).alias("unique_fails"),
    )
    grid = totals.join(F.broadcast(steps), "bit").join(edges, ["part", "step", "rank"], "left")
    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    running = [F.coalesce(F.sum(c).over(along_ranks), F.lit(0)).alias(name) for c, name in zip(COUNTS, ("removed", "good_lost", "toxic_lost"), strict=True)]
    table = grid.select("part", "filter_order", "step", "filter", "total", "failing", "unique_fails", *running)
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return table.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - so_far).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The interaction of five filters on the documents of each language, in every order."""
    documents, labels = (spark.read.parquet(f"{input_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(failure_counts(documents, labels))
