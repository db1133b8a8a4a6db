"""Previous-record lookups along each film's delivery history, split by delivered file.

``lag`` over a window partitioned by film would put a hot film's whole
history into one task. The history is instead ordered by (delivered_at,
source_file, record_no), so every delivered file is a contiguous block of
it. The previous value is taken with a window inside each (film, file) block;
the first record of a block takes the last record of the film's preceding
block, found with a window over one summary row per (film, file). Both
windows are bounded by the rows of one file or the files of one film.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    block: Sequence[str] = ("delivered_at", "source_file"),
    within: Sequence[str] = ("record_no",),
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding record of the same key (NULL for the first).

    Records are ordered by ``block`` then ``within``; ``block`` must be a
    prefix of that order (rows of one block are contiguous).
    """
    keys, block, within = list(keys), list(block), list(within)
    in_block = Window.partitionBy(*keys, *block).orderBy(*within)
    tail = F.max(F.struct(*[F.col(c) for c in within], F.col(value).alias("__v")))
    blocks = (
        df.groupBy(*keys, *block)
        .agg(tail.alias("__tail"))
        .withColumn(
            "__before",
            F.lag(F.col("__tail.__v")).over(Window.partitionBy(*keys).orderBy(*block)),
        )
        .select(*keys, *block, "__before")
    )
    ranked = df.withColumn("__pos", F.row_number().over(in_block)).withColumn(
        "__lag", F.lag(F.col(value)).over(in_block)
    )
    return (
        ranked.join(blocks, keys + block, "inner")
        .withColumn(out, F.when(F.col("__pos") == 1, F.col("__before")).otherwise(F.col("__lag")))
        .drop("__pos", "__lag", "__before")
    )
