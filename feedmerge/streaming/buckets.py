"""Tables kept as hash buckets of film keys, of which each batch renews only those it touches.

A batch writes the new rows of its buckets into new folders, then a new
version of a small index that names each bucket's folder. Readers follow the
newest index whose write committed, so a run that stops at any moment leaves
the table as it was before the batch or as it is after it.

A ``RecordLog`` keeps the records that such a table is made from. Batches add
to it, and only their own rows are moved: Spark's bucketed files let it gather
old and new records of a film where they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.sinks.publish import current_version, delete_folder, subfolders

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
# Files that a bucket of a log may have before its records are reduced to one file.
LOG_FILES = 16


def film_bucket(title: str, year: str, buckets: int, record=("source_file", "record_no")) -> Column:
    """Bucket of a row: by its film key when complete, else by its record identity."""
    complete = F.col(title).isNotNull() & F.col(year).isNotNull()
    by_key = F.pmod(F.xxhash64(F.col(title), F.col(year)), F.lit(buckets))
    by_record = F.pmod(F.xxhash64(*[F.col(c) for c in record]), F.lit(buckets))
    return F.when(complete, by_key).otherwise(by_record).cast("int")


class BucketTable:
    """A bucketed table at ``location``, written by one run at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.made: set[str] = set()

    def _index(self) -> tuple[str | None, dict[int, str]]:
        """The current index folder and the folder of each bucket that has rows (one entry a bucket)."""
        version = current_version(self.spark, f"{self.location}/index")
        if version is None:
            return None, {}
        return version, dict(self.spark.read.schema("bucket int, folder string").parquet(version).collect())

    def read(self, schema: T.StructType, touched: list[int] | None = None) -> DataFrame:
        """The table's rows with their bucket, optionally only those of the ``touched`` buckets."""
        full = T.StructType([f for f in schema.fields if f.name != BUCKET] + [T.StructField(BUCKET, T.IntegerType())])
        folders = [f for b, f in self._index()[1].items() if touched is None or b in touched]
        return self.spark.read.schema(full).parquet(*folders) if folders else self.spark.createDataFrame([], full)

    def rewrite(self, rows: DataFrame, touched: list[int], gathered: bool = False) -> None:
        """Replace the ``touched`` buckets by ``rows``, which carry their bucket.

        ``gathered`` says that each bucket's rows lie in one partition already.
        """
        target = f"{self.location}/rows/{uuid.uuid4().hex}"
        rows = rows.withColumn("part", F.col(BUCKET))
        (rows if gathered else rows.repartition("part")).write.partitionBy("part").parquet(target)
        written = {int(path.rpartition("=")[2]): path for path in subfolders(self.spark, target)}
        before, old = self._index()
        new = {b: f for b, f in old.items() if b not in touched} | written
        version = self._commit(before, new)
        self._forget({before, version, *old.values(), *new.values()}, {version, *written.values()})

    def _commit(self, before: str | None, folders: dict[int, str]) -> str:
        """Write the next index; it becomes current when Spark marks it complete."""
        number = int(before.rpartition("/v")[2].partition("-")[0]) + 1 if before else 0
        version = f"{self.location}/index/v{number:020d}-{uuid.uuid4().hex[:8]}"
        entries = self.spark.createDataFrame(list(folders.items()), "bucket int, folder string")
        entries.coalesce(1).write.parquet(version)
        return version

    def _forget(self, used: set[str | None], written: set[str]) -> None:
        """Delete folders that this run wrote and neither the current nor the previous version uses."""
        for folder in self.made - used:
            delete_folder(self.spark, folder)
        self.made = (self.made & used) | written

    def merge(self, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Merge ``batch``, which carries its bucket: each touched bucket becomes ``reduce(old and new rows)``.

        Returns the touched buckets, at most as many as the table has.
        """
        touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
        if touched:
            self.rewrite(reduce(self.read(batch.schema, touched).unionByName(batch)), touched)
        return touched


class RecordLog:
    """Records at ``location`` in files bucketed by the columns ``by``, written by one run at a time.

    A record that is added twice must not matter to ``reduce``, which takes all records
    of some buckets to those still needed, without moving rows between partitions.
    """

    def __init__(self, spark: SparkSession, location: str, by: Sequence[str], reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.location, self.by, self.reduce = spark, location.rstrip("/"), list(by), reduce
        self.made: set[str] = set()

    def bucket(self, buckets: int) -> Column:
        """The number of the bucketed file that Spark writes a record to."""
        return F.pmod(F.hash(*self.by), F.lit(buckets)).alias(BUCKET)

    @contextmanager
    def _table(self, like: DataFrame, folder: str, buckets: int) -> Iterator[str]:
        """A passing name in the catalog for the files in ``folder``, which outlast it."""
        name, path = f"record_log_{uuid.uuid4().hex}", folder.replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        by = ", ".join(f"`{c}`" for c in self.by)
        like.sparkSession.sql(f"create table {name} ({columns}) using parquet clustered by ({by}) into {buckets} buckets location '{path}'")
        try:
            yield name
        finally:
            like.sparkSession.sql(f"drop table {name}")

    def _next(self, version: str | None) -> str:
        number = int(version.rpartition("/v")[2].partition("-")[0]) + 1 if version else 0
        folder = f"{self.location}/v{number:020d}-{uuid.uuid4().hex[:8]}"
        self.made.add(folder)
        return folder

    @contextmanager
    def added(self, records: DataFrame, buckets: int) -> Iterator[tuple[DataFrame, list[int]]]:
        """Add ``records``; gives the reduced records of all buckets that they touch, and these buckets."""
        spark, records = records.sparkSession, records.select("*", self.bucket(buckets))
        touched = sorted(r[0] for r in records.select(BUCKET).distinct().collect())
        folder = current_version(self.spark, self.location) or self._next(None)
        with self._table(records, folder, buckets) as table:
            if touched:
                records.repartition(buckets, *self.by).write.insertInto(table)
            found = spark.table(table)
            yield self.reduce(found.where(F.col(BUCKET).isin(touched))), touched
            if len(found.inputFiles()) > LOG_FILES * buckets:
                with self._table(records, self._next(folder), buckets) as smaller:
                    self.reduce(found).select(*records.columns).write.insertInto(smaller)
                if folder in self.made:
                    delete_folder(self.spark, folder)
