"""A keyed table kept as immutable Parquet folders with an append-only commit log.

Rows are dealt into buckets by a hash of their key.  A commit rewrites only the
buckets that its updates touch, into a fresh folder, then appends one log row
per label it applies (an archive's delivery, a micro-batch, ...) naming that
folder and its buckets.  The log is the commit point: a folder written by a run
that stopped before its log rows is never read, so rerunning after any stop
needs no clean-up and nothing is ever deleted or overwritten.

Readers take each bucket from the latest commit that wrote it.  One writer at a
time is assumed (a scheduled job or a single streaming query).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, folder string, buckets array<int>, label string, at timestamp"
PARTS = "array<struct<bucket:int, row_count:bigint, whole:boolean>>"


class KeyedTable:
    log_schema = LOG_SCHEMA

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.log_schema).parquet(f"{self.root}/log")
        except AnalysisException:  # nothing committed yet
            return self.spark.createDataFrame([], self.log_schema)

    def head(self) -> tuple[int, dict[int, str]]:
        """The highest committed version and the folder that holds each bucket; one row per bucket is read."""
        log = self.log()
        latest = log.select("version", "folder", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
            F.max(F.struct("version", "folder")).alias("last")
        )
        version = log.agg(F.max("version")).first()[0] or 0
        return version, {r.bucket: f"{r.last.folder}/bucket={r.bucket}" for r in latest.collect()}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders = sorted(folders)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        return self._read(self.head()[1].values())

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(self.buckets)).alias("bucket")

    def _new_folder(self, version: int) -> str:
        return f"{self.root}/data/v{version:010d}-{uuid.uuid4().hex[:12]}"

    def _write(self, rows: DataFrame, folder: str, touched: int) -> None:
        rows.select("*", self._bucket()).repartition(touched, "bucket").write.partitionBy("bucket").parquet(folder)

    def _record(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.log_schema).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], entries: Iterable[tuple[str, object]]
    ) -> int:
        """Commit ``merge(stored rows of the touched buckets, updates)`` and record ``entries`` ((label, time) pairs) with it."""
        updates = updates.persist()  # read for its buckets and for the merge
        try:
            touched = sorted(r.bucket for r in updates.select(self._bucket()).distinct().collect())
            version, folders = self.head()
            folder = self._new_folder(version + 1)
            if touched:
                self._write(merge(self._read(folders[b] for b in touched if b in folders), updates), folder, len(touched))
        finally:
            updates.unpersist()
        self._record([(version + 1, folder, touched, label, at) for label, at in entries])
        return version + 1


class MergedTable(KeyedTable):
    """A keyed table for a merge that gives the same rows in any order, and however often rows are merged.

    A commit only adds its updates to the buckets that they touch.  A bucket is
    rewritten once more rows have been added to it than were merged before, so
    that all commits together write in proportion to their updates.  What a
    bucket's folders hold is merged when the table is read.
    """

    log_schema = f"{LOG_SCHEMA}, parts {PARTS}"

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 16
    ):
        super().__init__(spark, root, schema, key, buckets)
        self.merge = merge

    def needed(self) -> tuple[int, dict[int, list[Row]]]:
        """The highest committed version, and per bucket its last merged folder and those added since, oldest first."""
        # Commits recorded without their parts had merged every bucket that they wrote.
        merged = F.transform("buckets", lambda b: F.struct(b.alias("bucket"), F.lit(0).cast("long").alias("row_count"), F.lit(True).alias("whole")))
        parts = self.log().select("version", "folder", F.inline_outer(F.coalesce("parts", merged)))
        per_bucket = parts.groupBy("bucket").agg(
            F.max("version").alias("version"),
            F.coalesce(F.max(F.when(F.col("whole"), F.col("version"))), F.lit(0)).alias("since"),
            F.array_sort(F.collect_set(F.struct("version", "folder", "row_count", "whole"))).alias("parts"),
        )
        found = per_bucket.select("bucket", "version", F.filter("parts", lambda p: p["version"] >= F.col("since")).alias("parts")).collect()
        return max((r.version for r in found), default=0), {r.bucket: r.parts for r in found if r.bucket is not None}

    def _rows(self, parts: dict[int, list[Row]]) -> DataFrame:
        return self._read(f"{p.folder}/bucket={bucket}" for bucket, of_bucket in parts.items() for p in of_bucket)

    def current(self) -> DataFrame:
        return self.merge(self._rows(self.needed()[1]), self._read([]))

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], entries: Iterable[tuple[str, object]]
    ) -> int:
        updates = updates.persist()
        try:
            counts = {r.bucket: r["count"] for r in updates.groupBy(self._bucket()).count().collect()}
            version, parts = self.needed()
            total = lambda bucket, whole: sum(p.row_count for p in parts.get(bucket, []) if p.whole == whole)
            due = {b for b, n in counts.items() if total(b, False) + n > total(b, True)}
            folder = self._new_folder(version + 1)
            if counts:
                self._write(merge(self._rows({b: parts[b] for b in due if b in parts}), updates), folder, len(counts))
            if due & set(parts):  # rows that were merged count once from now on
                counts |= {r.bucket: r["count"] for r in self.spark.read.parquet(folder).groupBy("bucket").count().collect()}
        finally:
            updates.unpersist()
        written = [(b, n, b in due) for b, n in sorted(counts.items())]
        self._record([(version + 1, folder, sorted(counts), label, at, written) for label, at in entries])
        return version + 1
