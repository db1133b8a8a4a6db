"""Latest record per film key, the state an upsert-style load keeps.

One hash aggregation: rows are grouped by film key, or by their record
identity (source_file, record_no) when a key part is NULL, and the group keeps
its maximum row under (delivered_at, source_file, record_no). ``max`` over a
struct whose leading fields are the ordering is a partial aggregate, so a hot
key is reduced map-side to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.schemas import KEY

ORDER = ("delivered_at", "source_file", "record_no")
RECORD = ("source_file", "record_no")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    record: Sequence[str] = RECORD,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per complete key (the greatest under ``order``) and one per record otherwise.

    ``df`` must already carry the key columns. ``scope`` columns (for
    example the feed name) always take part in the grouping. Output columns
    are those of ``df``, in the same order.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    group = [F.col(c).alias(f"__s_{c}") for c in scope] + [F.when(complete, F.col(k)).alias(f"__g_{k}") for k in keys] + [
        F.when(~complete, F.col(r)).alias(f"__g_{r}") for r in record
    ]
    rest = [c for c in df.columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    return df.groupBy(*group).agg(best).select(*[F.col(f"__best.{c}").alias(c) for c in df.columns])


def all_records(
    frames: Sequence[DataFrame],
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    record: Sequence[str] = RECORD,
) -> DataFrame:
    """Every row of all frames, as the struct ``__r0``, ``__r1``, ... of its frame, led by ``order``.

    The columns ``__g_*``, NULL for complete keys, tell rows with a NULL key part apart.
    """
    keys, order, record = list(keys), list(order), list(record)
    lead = order + [c for c in record if c not in order]
    values = [[c for c in f.columns if c not in keys and c not in lead] for f in frames]
    types = [T.StructType([f.schema[c] for c in lead + values[i]]) for i, f in enumerate(frames)]
    wrapped = []
    for i, f in enumerate(frames):
        rec = F.struct(*[F.col(c) for c in lead + values[i]])
        cols = [(rec if j == i else F.lit(None).cast(types[j])).alias(f"__r{j}") for j in range(len(frames))]
        wrapped.append(f.select(*keys, *[F.col(c) for c in record], F.lit(i).alias("__frame"), *cols))
    union = reduce(DataFrame.unionByName, wrapped)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    alone = [F.when(~complete, F.col(c)).alias(f"__g_{c}") for c in record + ["__frame"]]
    return union.select(*keys, *alone, *[f"__r{j}" for j in range(len(frames))])


def latest_records(
    frames: Sequence[DataFrame],
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    record: Sequence[str] = RECORD,
) -> DataFrame:
    """Each frame's latest row per key, side by side as structs ``__r0``, ``__r1``, ... in one row per key.

    Rows with a NULL key part are kept once per record and stay alone. All frames are
    unioned, grouped once, and each frame's latest row is a partial ``max``
    over a struct led by ``order``.
    """
    records = all_records(frames, keys, order, record)
    return latest_of(records, [c for c in records.columns if not c.startswith("__r")])


def latest_of(records: DataFrame, group: Sequence[str | Column]) -> DataFrame:
    """The latest of each frame's ``__r*`` structs in every group of ``records``."""
    return records.groupBy(*group).agg(*[F.max(r).alias(r) for r in records.columns if r.startswith("__r")])


def flat_records(records: DataFrame, keys: Sequence[str] = KEY, lead: Sequence[str] = ORDER) -> DataFrame:
    """``keys`` and the fields of every ``__r*`` struct, except those in ``lead``."""
    fields = [
        F.col(f"{r}.{c}").alias(c)
        for r in records.columns
        if r.startswith("__r")
        for c in records.schema[r].dataType.names
        if c not in lead
    ]
    return records.select(*keys, *fields)


def latest_merge(frames: Sequence[DataFrame], keys: Sequence[str] = KEY) -> DataFrame:
    """Merge frames on ``keys`` keeping only each frame's latest row per key, in one aggregation.

    Equivalent to ``latest_per_key`` on every frame followed by a full outer
    merge: with at most one row per complete key and frame the merge yields
    one row per key. Output: ``keys`` then each frame's value columns, in frame order.
    """
    return flat_records(latest_records(frames, keys), keys)
