"""Top rows per group without sending a whole group to one task.

A window over the full group would sort every row of a hot group in one
task. Here each group is first cut into hash buckets; each bucket keeps its
own top ``n`` (a row in the global top ``n`` is in the top ``n`` of its
bucket), and only those candidates meet in the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    with_ties: bool = False,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Rows ranked ``1..n`` within each group under ``order``.

    With ``with_ties`` the rank is 1 + the number of rows strictly before
    (``rank()``), and every row with rank <= n is kept; otherwise ranks are
    distinct positions (``row_number()``), so ``order`` should be total.
    """
    rank_fn = F.rank if with_ties else F.row_number
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    candidates = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local", rank_fn().over(local))
        .where(F.col("__local") <= n)
        .drop("__bucket", "__local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, rank_fn().over(final).cast("int")).where(F.col(rank_col) <= n)
