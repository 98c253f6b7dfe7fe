"""CSV files and folders of CSV files as tables.

A table is one ``<name>.csv`` file (or a ``<name>.csv/`` folder of part files)
with a header line.  Declared columns are read as text and cast once by the
contract afterwards, so a value never depends on its neighbours; only columns
the contract does not declare get Spark's type inference, which costs one
extra pass over the file and is skipped when the contract covers the header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class CsvFile:
    name: str
    path: str
    length: int
    is_dir: bool


def _reader(spark: SparkSession, options: Mapping[str, str]):
    r = spark.read.option("header", "true")
    for k, v in options.items():
        r = r.option(k, v)
    return r


def header_columns(spark: SparkSession, path: str, **options) -> list[str]:
    """Column names from the header line (reads only the first line)."""
    return _reader(spark, options).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    declared: Iterable[str] = (),
    several_files: bool = False,
    **options,
) -> DataFrame:
    """Scan a header-first CSV file or folder.

    Without ``infer`` every column is text.  With ``infer``, columns named in
    ``declared`` stay text (their contract casts them later) and the others
    take the type Spark infers from all their values.  Reader ``options``
    (``escape``, ``quote``, ...) pass through; the default dialect is Spark's.
    For a folder of part files, ``several_files`` makes a part whose header
    differs an error instead of silently realigning its columns.
    """
    reader = _reader(spark, options)
    if several_files:
        reader = reader.option("enforceSchema", "false")
    if not infer:
        return reader.csv(path)
    names = header_columns(spark, path, **options)
    declared = set(declared)
    undeclared = [n for n in names if n not in declared]
    if not undeclared:
        return reader.csv(path)
    inferred = {f.name: f.dataType for f in _reader(spark, options).option("inferSchema", "true").csv(path).schema.fields}
    schema = StructType([StructField(n, StringType() if n in declared else inferred.get(n, StringType()), True) for n in names])
    return reader.schema(schema).csv(path)


def list_csv_tables(spark: SparkSession, root: str) -> list[CsvFile]:
    """The CSV tables directly under ``root`` (not recursive; the ``.csv`` suffix is case-sensitive).

    Uses the Hadoop filesystem of the path, so it lists ``gs://``, ``s3a://``
    or ``hdfs://`` folders the same way, and sees zero-byte files and
    ``<name>.csv/`` folders that a file-content listing would skip.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.endswith(CSV_SUFFIX):
            continue
        out.append(CsvFile(name[: -len(CSV_SUFFIX)], st.getPath().toString(), int(st.getLen()), bool(st.isDirectory())))
    return sorted(out, key=lambda f: f.name)


def load_dataset(
    spark: SparkSession,
    root: str,
    contracts: Mapping[str, Mapping[str, str]] | None = None,
    infer: bool = True,
    names: Iterable[str] | None = None,
    **options,
) -> dict[str, DataFrame]:
    """Every CSV table directly under ``root`` as a raw scanned table, keyed by table name.

    ``names`` skips the listing (for sessions without filesystem access).  A
    zero-byte file has no header and cannot become a table: it is reported by
    name before anything is read.
    """
    contracts = contracts or {}
    if names is not None:
        files = [CsvFile(n, f"{root.rstrip('/')}/{n}{CSV_SUFFIX}", 1, False) for n in names]
    else:
        files = list_csv_tables(spark, root)
    empty = [f.name for f in files if not f.is_dir and f.length == 0]
    if empty:
        raise ValueError(f"empty CSV file(s) for table(s) {', '.join(empty)}")
    return {
        f.name: read_csv(spark, f.path, infer=infer, declared=contracts.get(f.name, {}).keys(), several_files=f.is_dir, **options)
        for f in files
    }
