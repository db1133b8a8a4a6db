"""Full outer merge of conformed feeds on the film key, one plan for keys of any size.

Semantics (those of a chain of ``full_outer`` joins on a list of key names):
for every key, each combination of one row from every frame that holds the
key; a frame without the key contributes NULLs. Rows with a NULL key part
match nothing and stay single; ``""`` matches ``""``. The result does not
depend on the join order.

Plan: a chain of full outer sort-merge joins reshuffles every intermediate
result, because the coalesced key of a full outer join is a new column. The
merge instead takes the union of all frames. Equal rows are counted first, map
tasks included, and written once: loaders repeat rows, and a re-sent film mostly
has old figures. Each key's different rows are then gathered per frame in one
shuffle, their product is expanded with ``explode_outer``, and the copies are
multiplied out at the end.

A group is a key, or a part of one. Where a frame holds more than ``group_rows``
rows of a key, copies included, these are dealt into buckets, and the other
frames' rows of that key are copied to every bucket; with several such frames the
groups are the combinations of their buckets. Many copies of one row are dealt in
parts. Every combination of rows still meets exactly once, and no group gets much
more than ``group_rows`` rows of a frame, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.schemas import KEY
from feedmerge.session import fresh_location

# Rows of one frame and key that are gathered together.
GROUP_ROWS = 20_000


def _complete(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def prefer(df: DataFrame, out: str, ordered: Sequence[str], drop: bool = True) -> DataFrame:
    """Source precedence: ``out`` is the first non-NULL of ``ordered``; the inputs are dropped."""
    merged = df.withColumn(out, F.coalesce(*[F.col(c) for c in ordered]))
    return merged.drop(*[c for c in ordered if c != out]) if drop else merged


def _written(df: DataFrame, name: str) -> DataFrame:
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _large_keys(counted: DataFrame, keys: Sequence[str], frames: int, group_rows: int) -> DataFrame:
    """Keys with more than ``group_rows`` rows in a frame: ``buckets`` of each frame and which frames hold the key."""
    n = [F.coalesce(F.sum(F.when(F.col("__frame") == i, F.col("__copies"))), F.lit(0)).alias(f"n{i}") for i in range(frames)]
    large = counted.where(_complete(keys)).groupBy(*keys).agg(*n).where(F.array_max(F.array(*[f"n{i}" for i in range(frames)])) > group_rows)
    buckets = F.array(*[F.greatest(F.ceil(F.col(f"n{i}") / group_rows), F.lit(1)).cast("long") for i in range(frames)])
    return large.select(*keys, buckets.alias("__buckets"), F.array(*[F.col(f"n{i}") > 0 for i in range(frames)]).alias("__held"))


def _dealt(counted: DataFrame, large: DataFrame, keys: Sequence[str], group_rows: int) -> DataFrame:
    """Each row in every group it belongs to, numbered ``__group`` within its key; a part has at most ``group_rows`` copies."""
    rows = [c for c in counted.columns if c.startswith("__r")]
    joined = counted.join(large, list(keys), "left")
    parts = F.when(F.col("__buckets").isNull(), F.lit(1)).otherwise(F.ceil(F.col("__copies") / group_rows)).cast("long")
    joined = joined.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    copies = F.when(F.col("__buckets").isNull(), F.col("__copies")).otherwise(F.least(F.lit(group_rows), F.col("__copies") - F.col("__part") * group_rows))
    buckets, frame = F.col("__buckets"), F.col("__frame")
    product = lambda part: F.aggregate(part, F.lit(1).cast("long"), lambda a, b: a * b)
    own = F.get(buckets, frame)
    stride = product(F.slice(buckets, 1, frame))
    mine = F.pmod(F.xxhash64(*rows) + F.col("__part"), own)
    groups = F.filter(F.sequence(F.lit(0).cast("long"), product(buckets) - 1), lambda g: F.pmod(F.floor(g / stride), own) == mine)
    group = F.explode(F.when(buckets.isNull(), F.array(F.lit(0).cast("long"))).otherwise(groups))
    return joined.withColumn("__copies", copies).withColumn("__group", group).drop("__buckets", "__part")


def outer_merge(frames: Sequence[DataFrame], keys: Sequence[str] = KEY, group_rows: int | None = GROUP_ROWS) -> DataFrame:
    """Full outer merge of ``frames`` on ``keys``.

    Counts equal rows first, which also tells the keys to split; with None for
    ``group_rows`` it doesn't, for frames known to have few rows of each key.
    """
    frames, keys = list(frames), list(keys)
    if len(frames) < 2:
        return frames[0]
    values = [[c for c in f.columns if c not in keys] for f in frames]
    types = [T.StructType([f.schema[c] for c in cols]) for f, cols in zip(frames, values, strict=True)]
    wrapped = []
    for i, f in enumerate(frames):
        cols = [
            (F.struct(*[F.col(c) for c in values[i]]) if j == i else F.lit(None).cast(types[j])).alias(f"__r{j}")
            for j in range(len(frames))
        ]
        wrapped.append(f.select(*keys, F.lit(i).alias("__frame"), *cols))
    union = reduce(DataFrame.unionByName, wrapped)
    rows = [f"__r{j}" for j in range(len(frames))]
    # Rows with a NULL key part must not meet another frame's; among their own frame's they stay single anyway.
    alone = F.when(~_complete(keys), F.struct("__frame", F.xxhash64(*rows))).alias("__alone")
    if group_rows is None:
        merged = union.groupBy(*keys, alone).agg(*[F.collect_list(r).alias(r) for r in rows])
    else:
        counted = _written(union.groupBy(*keys, "__frame", *rows).agg(F.count("*").alias("__copies")), "counted_rows")
        large = _large_keys(counted, keys, len(frames), group_rows)
        group = [*keys, alone]
        if not large.isEmpty():
            # Written, so that Spark knows the table's size and sends it to all tasks only if it is small.
            counted = _dealt(counted, _written(large, "large_keys"), keys, group_rows)
            group += ["__group", "__held"]
        gathered = [F.collect_list(F.when(F.col("__frame") == j, F.struct(F.col(r).alias("row"), F.col("__copies").alias("n")))).alias(r) for j, r in enumerate(rows)]
        merged = counted.groupBy(*group).agg(*gathered)
        if "__held" in merged.columns:
            # A bucket may have got no row of a frame that holds the key; its NULLs would be false.
            sizes = F.array(*[F.size(r) for r in rows]).alias("n")
            merged = merged.where(F.col("__held").isNull() | F.forall(F.arrays_zip("__held", sizes), lambda x: ~x["__held"] | (x["n"] > 0)))
    for r in rows:
        others = [c for c in merged.columns if c not in (r, "__alone", "__group", "__held")]
        merged = merged.select(*others, F.explode_outer(r).alias(r))
    if group_rows is not None:
        copies = reduce(lambda a, b: a * b, [F.coalesce(F.col(f"{r}.n"), F.lit(1)) for r in rows])
        merged = merged.select(*keys, *[F.col(f"{r}.row").alias(r) for r in rows], F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("__copy"))
    flat = [F.col(f"__r{j}.{c}").alias(c) for j in range(len(frames)) for c in values[j]]
    return merged.select(*keys, *flat)
