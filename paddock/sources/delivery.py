"""Tables delivered as CSV members of archives, staged as one row per text line.

The staged form has one row per line of every member of every archive:
``archive``, ``delivered_at``, ``member``, ``line_no`` (1-based within the
archive's member) and ``line``.  A file of zero bytes has one row with
``line_no`` 0 and a NULL ``line``.  A member is a table when its name ends in
``.csv`` (case-sensitive); the table name is the member name minus that final
suffix.  Line 1 of each archive's member is its header; empty lines after it
are skipped; every other line is a record, repeats kept.

Records are split with Spark's own CSV reader (``from_csv``), once per line:
comma separated, double quotes removed (a quoted field may hold commas, a
backslash escapes a quote inside quotes), an empty unquoted field and ``""``
are NULL, short records are padded with NULL and long ones cut to the header's
width.  The missing-value marker stays text.

Every file's own header names its columns.  Only the different headers of each
table reach the Spark driver, which needs the names when the plan is built;
what belongs to a single file is joined on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
# What tells one delivered file from all others.
FILE = ["archive", "delivered_at", "member"]

_QUOTED = r'"(?:[^"\\]|\\.)*"'


def table_name_of(member: Column | str = "member") -> Column:
    """Member name minus its final ``.csv`` only (``a.csv.csv`` gives ``a.csv``)."""
    m = F.col(member) if isinstance(member, str) else member
    return F.regexp_replace(m, r"\.csv$", "")


def field_count(line: Column | str = "line") -> Column:
    """Number of comma-separated fields of a line; commas inside double quotes do not split."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, _QUOTED, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def with_fields(lines: DataFrame, width: int) -> DataFrame:
    """``lines`` with ``fields``: the first ``width`` fields of each line as an array of text, padded with NULL.

    The parsed record has a projection of its own, so a line is parsed once
    however many of its fields are used.
    """
    if width <= 0:
        return lines.withColumn("fields", F.array().cast("array<string>"))
    ddl = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = lines.withColumn("_record", F.from_csv("line", ddl))
    return parsed.withColumn("fields", F.array(*[F.col("_record")[f"c{i}"] for i in range(width)])).drop("_record")


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of CSV members, with their table name."""
    return lines.where(F.col("member").endswith(CSV_SUFFIX)).withColumn("table_name", table_name_of())


def is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def is_blank_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") == "")


@dataclass(frozen=True)
class Header:
    """One of the headers that a table's files have."""

    table_name: str
    line: str
    names: tuple[str, ...]


def find_headers(lines: DataFrame) -> list[Header]:
    """The different headers of each table, in the order in which they were first delivered.

    A column without a name is called ``_c`` and its position, a repeated name
    gets its position too.
    """
    first = F.min(F.struct("delivered_at", "archive")).alias("first")
    found = csv_lines(lines).where("line_no = 1").groupBy("table_name", "line").agg(first)
    rows = found.select("table_name", "line", "first", field_count("line").alias("width")).collect()
    if not rows:
        return []
    widest = lines.sparkSession.createDataFrame([(r.line,) for r in rows], "line string")
    fields = {r.line: r.fields for r in with_fields(widest, max(r.width for r in rows)).collect()}
    out = []
    for r in sorted(rows, key=lambda r: (r.table_name, r.first)):
        names: list[str] = []
        for i, name in enumerate(fields[r.line][: r.width] if r.line else []):
            names.append(f"_c{i}" if name is None else f"{name}_{i}" if name in names else name)
        out.append(Header(r.table_name, r.line, tuple(names)))
    return out


def first_headers(headers: list[Header]) -> dict[str, Header]:
    """Per table, the header of its earliest file."""
    best: dict[str, Header] = {}
    for h in headers:
        best.setdefault(h.table_name, h)
    return best


def member_records(lines: DataFrame) -> DataFrame:
    """Every record of every CSV member, as ``fields`` cut or padded to its member's header width.

    Columns: archive, delivered_at, member, table_name, line_no, fields.
    """
    files = csv_lines(lines)
    widths = files.where("line_no = 1").select(*FILE, F.when(F.col("line") == "", 0).otherwise(field_count("line")).alias("width"))
    widest = widths.agg(F.max("width")).first()[0] or 0
    data = with_fields(files.where(is_data_line()), widest).join(widths, FILE)
    return data.select(*FILE, "table_name", "line_no", F.slice("fields", 1, F.col("width")).alias("fields"))


def named_records(lines: DataFrame, with_headers: bool = False) -> DataFrame:
    """Every record of every CSV member with its file's column names: archive, delivered_at, table_name, names, fields.

    With ``with_headers`` each file also has a row for its header, whose
    ``fields`` are NULL, so that columns without any record are seen.

    A file's header is its first line that is neither NULL nor blank.  Names
    are joined to the records on the executors, so no header reaches the
    driver; columns without a name, and repeated ones, are named as in
    ``find_headers``.
    """
    files = csv_lines(lines).where("line <> ''")
    first = files.groupBy(*FILE).agg(F.min(F.struct("line_no", "line")).alias("first"))
    first = first.select(*FILE, F.col("first.line_no").alias("_at"), F.col("first.line").alias("line"), field_count("first.line").alias("width"))
    widest = first.agg(F.max("width")).first()[0] or 0
    written = F.slice("fields", 1, F.col("width"))
    headers = with_fields(first, widest).select(*FILE, "_at", written.alias("_written"))
    name = lambda n, i: F.when(n.isNull(), F.concat(F.lit("_c"), i)).when(
        F.array_contains(F.slice("_written", 1, i), n), F.concat(n, F.lit("_"), i)
    ).otherwise(n)
    headers = headers.select(*FILE, "_at", F.transform("_written", name).alias("names"))
    data = with_fields(files, widest).join(headers, FILE)
    is_record = F.col("line_no") > F.col("_at")
    data = data.where((F.col("line_no") >= F.col("_at")) if with_headers else is_record)
    return data.select("archive", "delivered_at", "table_name", "names", F.when(is_record, F.slice("fields", 1, F.size("names"))).alias("fields"))


def assembled_table(lines: DataFrame, table: str, headers: list[Header] | None = None, with_origin: bool = True) -> DataFrame:
    """One delivered table: the records of every file of it, each read by its own header.

    Columns come in the order of the earliest header, then those that only
    later files have; a file without a column gives NULL there.  All are text
    as delivered.  With ``with_origin`` the archive, delivery time and line
    number of each record lead the columns.
    """
    headers = [h for h in (find_headers(lines) if headers is None else headers) if h.table_name == table]
    if not headers:
        raise ValueError(f"no delivered table named {table!r}")
    names = list(dict.fromkeys(n for h in headers for n in h.names))
    own = lines.where(F.col("member") == table + CSV_SUFFIX)
    data = with_fields(own.where(is_data_line()), max(len(h.names) for h in headers))
    if len(headers) == 1:
        value = {n: F.col("fields")[i] for i, n in enumerate(names)}
    else:
        data = data.join(own.where("line_no = 1").select(*FILE, F.col("line").alias("_header")), FILE)
        places = F.lit(None).cast("array<int>")
        for h in headers:
            at = F.array(*[F.lit(h.names.index(n) if n in h.names else None).cast("int") for n in names])
            places = F.when(F.col("_header") == h.line, at).otherwise(places)
        data = data.withColumn("_places", places)
        value = {n: F.get("fields", F.col("_places")[i]) for i, n in enumerate(names)}
    origin = [F.col("archive"), F.col("delivered_at"), F.col("line_no")] if with_origin else []
    return data.select(*origin, *[v.alias(n) for n, v in value.items()])


def delivered_tables(lines: DataFrame, headers: list[Header] | None = None) -> dict[str, DataFrame]:
    """Every delivered table, text columns only, without origin columns."""
    headers = find_headers(lines) if headers is None else headers
    return {t: assembled_table(lines, t, headers, with_origin=False) for t in sorted(first_headers(headers))}


def empty_files(lines: DataFrame) -> DataFrame:
    """Delivered tables without a header: files of zero bytes or with an empty first line."""
    headless = (F.col("line_no") == 0) | ((F.col("line_no") == 1) & (F.coalesce("line", F.lit("")) == ""))
    return csv_lines(lines).where(headless).select("archive", "delivered_at", "table_name").distinct()
