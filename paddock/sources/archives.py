"""ZIP archives of CSV files, unpacked once into one row per text line.

The archives are read by a data source of their own: it reads only each
archive's directory to plan the work, deals the members out to tasks, and every
task seeks to its members and unpacks them line by line.  So neither an archive
nor a member has to fit into memory, and their number, not that of the
archives, limits how many tasks share the work.  Member names are only data;
nothing is ever extracted to a local path.

Archives are opened through pyarrow, which reaches local, HDFS, S3 and Google
Cloud Storage paths.
"""

from __future__ import annotations

import datetime as dt
import zipfile
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from paddock.operators.sinks import stored

LINES_SCHEMA = "archive string, delivered_at timestamp, member string, line_no bigint, line string"
# A member's last row has no line number and says how unpacking went.
ROWS_SCHEMA = f"{LINES_SCHEMA}, damaged boolean, byte_count bigint, line_count bigint, crc32 bigint"
ARROW_SCHEMA = pa.schema(
    [
        ("archive", pa.string()), ("delivered_at", pa.timestamp("us", tz="UTC")), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
        ("damaged", pa.bool_()), ("byte_count", pa.int64()), ("line_count", pa.int64()), ("crc32", pa.int64()),
    ]
)
BATCH_LINES = 8192
TASK_BYTES = 32 << 20  # packed size of the small members that one task takes


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class Members(InputPartition):
    """Some members of one archive, by their places in its directory; None if the directory can't be read."""

    archive: str
    delivered_at: dt.datetime
    places: list[int] | None


def unpack_member(packed: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple]:
    """A member's rows without the archive's columns: its lines, then the result of its checks.

    An empty member gives one line with number 0 and no text.
    """
    name, size, lines, crc = info.orig_filename, 0, 0, 0
    try:
        with packed.open(info) as member:  # checks the content against the recorded checksum at its end
            for n, line in enumerate(member, start=1):
                size, lines, crc = size + len(line), lines + line.endswith(b"\n"), zlib.crc32(line, crc)
                text = line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
                yield name, n, text, None, None, None, None
        if size != info.file_size:
            raise zipfile.BadZipFile("wrong size")
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError):
        yield name, None, None, True, None, None, None
        return
    if not size:
        yield name, 0, None, None, None, None, None
    yield name, None, None, False, size, lines, crc


class ZipReader(DataSourceReader):
    def __init__(self, path: str, task_bytes: int):
        self.path, self.task_bytes = path, task_bytes

    def partitions(self) -> list[Members]:
        """Plan the work from the archives' directories, read side by side."""
        steps = self.path.split("/")
        fixed = next((i for i, step in enumerate(steps) if set(step) & set("*?[")), len(steps))
        system, path = opened("/".join(steps[:fixed]))
        found = system.get_file_info(path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=fixed < len(steps)))
        wanted = "/".join([path, *steps[fixed:]])
        if fixed < len(steps):
            files = [f for f in files if PurePosixPath(f.path).full_match(wanted)]
        start = "/".join(steps[:fixed])
        prefix = start.removesuffix(path)  # the scheme, which the filesystem leaves out

        def plan(file: fs.FileInfo) -> list[Members]:
            part = lambda places: Members(f"{prefix}{file.path}", file.mtime, places)
            try:
                with system.open_input_file(file.path) as f, zipfile.ZipFile(f) as packed:
                    infos = packed.infolist()
            except (zipfile.BadZipFile, OSError):
                return [part(None)]
            out, held = [], self.task_bytes
            for place, info in enumerate(infos):
                if info.is_dir():
                    continue
                if held + info.compress_size > self.task_bytes:
                    out.append(part([]))
                    held = 0
                out[-1].places.append(place)
                held += max(info.compress_size, 1)
            return out

        with ThreadPoolExecutor(max_workers=16) as pool:
            plans = pool.map(plan, [f for f in files if f.is_file and f.path.endswith(".zip")])
            return [p for parts in plans for p in parts]

    def read(self, partition: Members) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [[partition.archive] * len(rows), [partition.delivered_at] * len(rows), *zip(*rows)]
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
            rows.clear()
            return out

        if partition.places is None:
            rows.append((None, None, None, True, None, None, None))
        elif partition.places:
            system, path = opened(partition.archive)
            with system.open_input_file(path) as f, zipfile.ZipFile(f) as packed:
                infos = packed.infolist()
                for place in partition.places:
                    for row in unpack_member(packed, infos[place]):
                        rows.append(row)
                        if len(rows) >= BATCH_LINES:
                            yield batch()
        if rows:
            yield batch()


class ZipSource(DataSource):
    """``spark.read.format("zip_lines").load(path)``: the rows of the ``.zip`` files at a path, folder or glob."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return ROWS_SCHEMA

    def reader(self, schema) -> ZipReader:
        return ZipReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))


@dataclass(frozen=True)
class Unpacked:
    """What some archives held: one row per member with its checks, and the lines of undamaged archives."""

    members: DataFrame
    lines: DataFrame


def unpack_archives(spark: SparkSession, path: str, task_bytes: int = TASK_BYTES) -> Unpacked:
    """Unpack every member of the ZIP archives at ``path`` (a file, folder or glob) once, and keep the result.

    ``members`` has archive, delivered_at (the file's modification time),
    member, ``damaged``, byte_count, line_count, crc32 and ``archive_ok``.  A
    member is damaged if it can't be unpacked or doesn't match the size and
    checksum that its archive records; its counts are NULL.  An archive whose
    directory can't be read has one row without a member's name.

    ``lines`` leaves out archives with any damaged member, so that no table is
    built from half a delivery.  Lines are numbered from 1; a member of zero
    bytes has one with number 0 and NULL text.
    """
    spark.dataSource.register(ZipSource)
    rows = stored(spark.read.format("zip_lines").option("task_bytes", task_bytes).load(path), "unpacked")
    members = rows.where("damaged is not null").drop("line_no", "line")
    broken = members.where("damaged").select("archive").distinct()
    ok = members.join(broken.withColumn("_broken", F.lit(True)), "archive", "left")
    lines = rows.where("damaged is null").join(broken, "archive", "left_anti")
    return Unpacked(
        ok.select(*members.columns, F.col("_broken").isNull().alias("archive_ok")),
        lines.select("archive", "delivered_at", "member", "line_no", "line"),
    )


def load_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every member of the undamaged ZIP archives at ``path``, unpacked once."""
    return unpack_archives(spark, path).lines
