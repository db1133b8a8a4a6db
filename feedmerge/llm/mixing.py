"""Mix sources to target weights when documents may belong to several sources.

Documents are first summed by membership pattern, the set of sources they
belong to. Words then flow from patterns to source quotas at least cost: the
first use of a text is free and every repetition costs more than the one
before, so text is repeated only where a quota can't be met otherwise. What a
pattern gives is taken from its documents in a seeded order. Only sums by
pattern and source reach the driver; their number doesn't follow the corpus.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.llm.stored import stored

SMALL = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def weighted_quotas(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), copies: int = 3) -> dict[str | None, float]:
    """Each source's share of all words by weight, at most ``copies`` times its size; the excess goes to the others by weight.

    Weights repeat over the sources in code point order, a NULL source last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    quotas, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > copies * sizes[s]}
        for s in over or open_:
            quotas[s] = float(copies * sizes[s]) if over else unit * weight[s]
            left -= quotas[s]
        open_ -= over or set(open_)
    return quotas


def least_cost_flow(patterns: dict[str, tuple[int, Sequence[str | None]]], quotas: dict[str | None, int], copies: int) -> dict[str, int]:
    """Words taken from each pattern (size, sources) to fill the quotas, by successive cheapest paths."""
    arcs, at = [], {}  # arcs: [to, room, cost]; the reverse of arc i is i ^ 1

    def arc(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            at.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for name, (size, sources) in patterns.items():
        for copy in range(copies):
            arc("start", ("pattern", name), size, copy)
        for source in sources:
            arc(("pattern", name), ("source", source), copies * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", quota, 0)
    while True:
        cost, came, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            here = waiting.popleft()
            for i in at.get(here, ()):
                to, room, price = arcs[i]
                if room > 0 and cost[here] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[here] + price, i
                    waiting.append(to)
        if "end" not in came:
            break
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words
    return {name: sum(arcs[i ^ 1][1] for i in at["start"] if arcs[i][0] == ("pattern", name)) for name in patterns}


def with_sizes(documents: DataFrame, sources: Column, seed: int) -> DataFrame:
    """``documents`` with ``size`` in words, ``pattern`` of sources and ``turn``, the place in the seeded order."""
    return documents.select(
        "*",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"}).alias("pattern"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("turn"),
    )


def _small(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table of few rows, sent to every task; more than ``SMALL`` rows are joined like any other table."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= SMALL else table


def _shares(sized: DataFrame, flow: dict[str, int], sizes: dict[str, int]) -> DataFrame:
    """By pattern: how often every document is taken whole, the ``turn`` where one more copy ends, and the words of that document."""
    spark = sized.sparkSession
    rows = [(p, *divmod(flow[p], sizes[p])) for p in flow if sizes[p]]
    needs = _small(spark, rows, "pattern string, whole long, need long")
    # First the bucket of turns in which the need is met, by sums; then the turn, among that bucket's documents.
    sized = sized.withColumn("bucket", F.shiftright("turn", 47))
    order = Window.partitionBy("pattern").orderBy("bucket")
    sums = sized.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
    ends = sums.withColumn("upto", F.sum("words").over(order)).join(needs, "pattern").where("need > 0 and upto >= need and upto - words < need")
    ends = ends.select("pattern", "bucket", (F.col("need") - F.col("upto") + F.col("words")).alias("need"))
    near = sized.join(ends, ["pattern", "bucket"]).groupBy("pattern", "need", "turn")
    turns = near.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("pattern").orderBy("turn")
    last = turns.withColumn("upto", F.sum("words").over(order)).where("upto >= need and upto - words < need")
    cut = {r.pattern: (r.turn, (r.need - r.upto + r.words) // r.rows) for r in last.select("pattern", "turn", "need", "upto", "words", "rows").collect()}
    return _small(spark, [(p, whole, *cut.get(p, (None, 0))) for p, whole, _ in rows], "pattern string, whole long, last_turn long, last_words long")


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), copies: int = 3) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """(shares by pattern, size of each source, target of each source) for rows of ``with_sizes``."""
    sizes = {r.pattern: r.words for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    members = {p: json.loads(p) for p in sizes}
    source_sizes: dict[str | None, int] = {}
    for p, sources in members.items():
        for s in sources:
            source_sizes[s] = source_sizes.get(s, 0) + sizes[p]
    targets = weighted_quotas(source_sizes, weights, copies)
    flow = least_cost_flow({p: (sizes[p], members[p]) for p in sizes}, {s: round(t) for s, t in targets.items()}, copies)
    return _shares(sized, flow, sizes), source_sizes, targets


def taken_words(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """``sized`` with ``taken``: the words that the mix takes of each document, repetitions counted."""
    more = F.when(F.col("turn") < F.col("last_turn"), F.col("size")).when(F.col("turn") == F.col("last_turn"), F.col("last_words")).otherwise(0)
    taken = F.coalesce(F.col("whole") * F.col("size") + more, F.lit(0))
    return sized.join(shares, "pattern", "left").withColumn("taken", taken).drop("whole", "last_turn", "last_words")


def mixed_documents(documents: DataFrame, sources: Column, weights: Sequence[float] = (1, 2, 3), copies: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``documents``, repeated as often as the mix takes them.

    Texts stay whole: the last document of each pattern is taken once more or not,
    whichever comes nearer to the quota. Documents without words are in no mix.
    Repeated rows share a place in the order and are taken alike. An empty table
    stays so.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text", sources.alias("sources"))
    sized = with_sizes(rows, F.col("sources"), seed)
    shares, _, _ = mixing_plan(stored(sized.select("pattern", "size", "turn"), "sizes"), weights, copies)
    taken = taken_words(sized, shares).where("taken > 0").withColumn("times", F.round(F.col("taken") / F.col("size")).cast("int"))
    copy = taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    return copy.select(*(F.col("row")[c].alias(c) for c in documents.columns))


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's size and the words taken of it when sources weigh 1, 2, 3, repeating."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    sized = stored(with_sizes(documents, F.array("source"), seed=0).select("doc_id", "source", "size", "pattern", "turn"), "sizes")
    shares, sizes, targets = mixing_plan(sized)
    sources = _small(spark, [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    taken = taken_words(sized, shares)
    return taken.join(sources, taken.source.eqNullSafe(sources.source)).select("doc_id", "size", "source_size", "target", "taken")
