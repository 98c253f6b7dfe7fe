"""Parquet sinks: snapshot folders, publishing a dataset, and the job's shared work folder.

Writes go from the executors straight to any Hadoop filesystem URI the
cluster can reach (``gs://``, ``s3a://``, ``hdfs://``, ``file://``); nothing
passes through the Spark driver except file listings and row counts.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared folder and is used as given.
    Only a local-mode session without the setting gets a fresh folder of its
    own, since there every executor shares the one machine.
    """
    value = _checkpoint_setting(spark)
    if value:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(value)
        except Exception:
            pass
        return value
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="paddock-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the shared checkpoint folder, stable within this application.

    Jobs write their snapshot folders here; rerunning a job in the same
    application replaces its folders.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return f"{base}/paddock/{app}/{name}"


def source_slot(root: str) -> str:
    """A short stable name for a source folder, so state kept for one source is never reused for another."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_root(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that no earlier run has used."""
    return f"{work_root(spark, name)}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the Parquet folder ``<root>/<name>``, replacing what the folder held.

    Spark's default calendar handling (proleptic Gregorian, no rebase) is kept,
    so dates and timestamps before 1900 read back unchanged in any reader.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: its plan is cut, and Spark knows how large it is."""
    return df.sparkSession.read.parquet(write_table(df, fresh_root(df.sparkSession, name), "table"))


def _folder(spark: SparkSession, path: str):
    """A path's Hadoop filesystem and its full form, whatever scheme or relative form it is given in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def source_files(tables: Mapping[str, DataFrame]) -> list[str]:
    """The files that the tables are read from."""
    with ThreadPoolExecutor(max_workers=8) as pool:  # every table's plan is optimized for it
        return sorted({f for files in pool.map(lambda df: df.inputFiles(), tables.values()) for f in files})


def check_destination(spark: SparkSession, dest_root: str, sources: list[str]) -> None:
    """Refuse a destination that holds a source file or lies inside a table that is read.

    A file named ``part-...`` belongs to the table that its folder is; any
    other file is a table of its own.
    """
    dest = f"{_folder(spark, dest_root)[1].toString().rstrip('/')}/"
    for source in sources:
        file = _folder(spark, source)[1]
        table = file.getParent() if file.getName().startswith("part-") else file
        table = f"{table.toString().rstrip('/')}/"
        if table.startswith(dest) or dest.startswith(table):
            raise ValueError(f"destination {dest_root} overlaps the source {source}")


def table_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables under ``root``: its folders, without those that start with ``_`` or a dot."""
    fs, path = _folder(spark, root)
    found = fs.listStatus(path) if fs.exists(path) else []
    return sorted(s.getPath().getName() for s in found if s.isDirectory() and s.getPath().getName()[0] not in "._")


def read_back_counts(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """table_name and row_count of what each table folder under ``root`` holds (Parquet footers only)."""
    frames = [
        spark.read.parquet(f"{root.rstrip('/')}/{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in (table_folders(spark, root) if names is None else names)
    ]
    return reduce(DataFrame.unionByName, frames)


def remove_own(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders; callers pass only those that they have made themselves in this run."""
    for folder in folders:
        fs, path = _folder(spark, folder)
        fs.delete(path, True)


# Table folders that this process has created, by full path.
_created: set[str] = set()


def publish(tables: Mapping[str, DataFrame], dest_root: str, parallelism: int = 8) -> DataFrame:
    """Write every table to ``<dest_root>/<table>``, replacing earlier copies, and report rows read back.

    All plans are resolved and the destination is checked against the inputs
    before the first write.  Tables are written from a small thread pool so
    independent jobs share the cluster.  Overwrite is not atomic: a failed
    publish leaves some folders replaced and is completed by running it again.

    A table that an earlier publish of the same run created and this one
    doesn't hold leaves the destination.  Folders made by anyone else, earlier
    runs included, are never removed; they are listed by ``table_folders``.
    Where each run is a process of its own, use ``Publication``, whose record of
    the tables in force outlives it.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    check_destination(spark, dest_root, source_files(tables))
    for df in tables.values():
        df.schema  # resolve every plan before anything is written
    root = _folder(spark, dest_root)[1]
    there = {f"{root.toString()}/{name}" for name in table_folders(spark, dest_root)}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda item: write_table(item[1], dest_root, item[0]), tables.items()))
    written = {f"{root.toString()}/{name}" for name in tables}
    stale = (there & _created) - written
    remove_own(spark, sorted(stale))
    _created.difference_update(stale)
    _created.update(written - there)
    return read_back_counts(spark, dest_root, list(tables))
