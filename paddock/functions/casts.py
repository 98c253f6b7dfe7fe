"""Tolerant text-to-type conversions.

Every function takes a column's name, stays inside Spark's built-in
expressions (so it is code-generated and never leaves the JVM) and returns
NULL for text it cannot read instead of raising, whatever the session's ANSI
setting.  Numbers are cast directly to other numbers and rendered as text for
everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits, optional fraction (truncated toward zero).
INTEGER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Plain decimal or exponent number, as a CSV writer renders a double.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same with surrounding space, or NaN.
SPACED_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"
# Elapsed time: s.SSS, m:ss.SSS or h:mm:ss.SSS.
ELAPSED_TEXT = r"^([0-9]+|[0-9]+:[0-5][0-9]|[0-9]+:[0-5][0-9]:[0-5][0-9])\.[0-9]{3}$"
# Clock time of day: H:MM:SS or HH:MM:SS.
CLOCK_TEXT = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"
# A calendar date, optionally with a time of day, or a bare year.
CALENDAR_TEXT = (
    r"^\s*[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}"
    r"([T ]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?( ?(Z|UTC|[+-][0-9:]+))?)?)?\s*$"
)


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# SQL text of each conversion, applied to the SQL text ``x`` of its input: one
# expression per column keeps plan building cheap on wide tables.

def _sql_stripped(x: str) -> str:
    return f"regexp_replace(CAST({x} AS STRING), {sql_literal(r'^\s+|\s+$')}, '')"


def sql_int(x: str, to: str = "int") -> str:
    # Plain integer text takes Spark's own cast (which also trims space and
    # rejects fractions and exponents); only text it rejects is looked at again
    # for a fraction to truncate.
    t = _sql_stripped(x)
    whole = f"concat(regexp_extract({t}, {sql_literal('^([+-]?)')}, 1), '0', regexp_extract({t}, {sql_literal('^[+-]?([0-9]*)')}, 1))"
    fraction = f"CASE WHEN {t} RLIKE {sql_literal(INTEGER_TEXT)} THEN TRY_CAST({whole} AS {to.upper()}) END"
    return f"coalesce(TRY_CAST({x} AS {to.upper()}), {fraction})"


def sql_double(x: str) -> str:
    t = f"CAST({x} AS STRING)"
    return f"CASE WHEN {t} RLIKE {sql_literal(SPACED_DECIMAL_TEXT)} THEN TRY_CAST({t} AS DOUBLE) END"


def sql_date(x: str) -> str:
    t = f"CAST({x} AS STRING)"
    return f"CASE WHEN {t} RLIKE {sql_literal(CALENDAR_TEXT)} THEN TRY_CAST({t} AS DATE) END"


def sql_local_datetime(x: str) -> str:
    t = f"CAST({x} AS STRING)"
    return f"CASE WHEN {t} RLIKE {sql_literal(CALENDAR_TEXT)} THEN TRY_CAST({t} AS TIMESTAMP_NTZ) END"


def sql_timestamp(x: str) -> str:
    # The wall clock printed with an explicit 'Z' zone is read as that UTC
    # instant, exactly and whatever the session time zone.
    return f"TRY_CAST(concat(CAST({sql_local_datetime(x)} AS STRING), 'Z') AS TIMESTAMP)"


def sql_midnight(x: str) -> str:
    return f"TRY_CAST(concat(CAST({sql_date(x)} AS STRING), ' 00:00:00Z') AS TIMESTAMP)"


def sql_clock_seconds(x: str) -> str:
    t = f"CAST({x} AS STRING)"
    pat = sql_literal(CLOCK_TEXT)
    h = f"TRY_CAST(regexp_extract({t}, {pat}, 1) AS INT)"
    m = f"TRY_CAST(regexp_extract({t}, {pat}, 2) AS INT)"
    sec = f"TRY_CAST(regexp_extract({t}, {pat}, 3) AS INT)"
    return f"CASE WHEN {t} RLIKE {pat} AND {h} <= 23 THEN {h} * 3600 + {m} * 60 + {sec} END"


def sql_clock(x: str) -> str:
    return f"timestamp_seconds(CAST({sql_clock_seconds(x)} AS BIGINT))"


def sql_elapsed(x: str) -> str:
    # Once the whole text matches, its parts are the pieces between ':' and
    # '.', read from the right: milliseconds, seconds, minutes, hours.
    t = f"CAST({x} AS STRING)"
    parts = f"reverse(split({t}, '[:.]'))"

    def part(i: int) -> str:
        return f"coalesce(TRY_CAST(try_element_at({parts}, {i}) AS BIGINT), CAST(0 AS BIGINT))"

    def exact(i: int) -> str:
        return f"TRY_CAST(try_element_at({parts}, {i}) AS BIGINT)"

    total = (
        f"try_add(try_add(try_multiply({part(4)}, 3600000), try_multiply({part(3)}, 60000)),"
        f" try_add(try_multiply({exact(2)}, 1000), {exact(1)}))"
    )
    big = f"(size(split({t}, '[:.]')) = 4 AND {exact(4)} IS NULL) OR (size(split({t}, '[:.]')) >= 3 AND {exact(3)} IS NULL)"
    return f"CASE WHEN {t} RLIKE {sql_literal(ELAPSED_TEXT)} AND NOT ({big}) THEN {total} END"


SQL_CONVERTERS = {
    "int": lambda x: sql_int(x, "int"),
    "bigint": lambda x: sql_int(x, "bigint"),
    "double": sql_double,
    "string": lambda x: f"CAST({x} AS STRING)",
    "date": sql_date,
    "timestamp": sql_timestamp,
    "midnight": sql_midnight,
    "clock": sql_clock,
    "elapsed_ms": sql_elapsed,
}


def as_int(name: str, to: str = "int") -> Column:
    """Integer text to INT (or BIGINT with ``to="bigint"``).

    Accepts an optional sign and a fraction, which is truncated toward zero
    (``10.0`` gives 10, ``-1.9`` gives -1, ``.5`` gives 0).  Exponents, junk and
    values outside the target range give NULL.  Surrounding space is ignored.
    """
    return F.expr(sql_int(quote_name(name), to))


def as_bigint(name: str) -> Column:
    return as_int(name, "bigint")


def as_double(name: str) -> Column:
    """Decimal or exponent text to DOUBLE; ``NaN`` is allowed, clocks and junk are not."""
    return F.expr(sql_double(quote_name(name)))


def as_text(name: str) -> Column:
    """Text stays character for character; numbers become their decimal text."""
    return F.col(quote_name(name)).cast("string")


def as_date(name: str) -> Column:
    """Calendar text to DATE.

    Reads ``yyyy-MM-dd``, unpadded ``yyyy-M-d``, a bare year and a date followed
    by a time of day.  Impossible dates and all other text give NULL.
    """
    return F.expr(sql_date(quote_name(name)))


def as_local_datetime(name: str) -> Column:
    """Date or date-and-time text to TIMESTAMP_NTZ (wall clock, no zone).

    A bare date means midnight.  Text without a calendar date, such as a clock
    time or an elapsed time, gives NULL instead of taking today's date.
    """
    return F.expr(sql_local_datetime(quote_name(name)))


def as_timestamp(name: str) -> Column:
    """Date or date-and-time text to a TIMESTAMP read as UTC; midnight for a bare date."""
    return F.expr(sql_timestamp(quote_name(name)))


def clock_seconds(name: str) -> Column:
    """Seconds after midnight of clock text ``H:MM:SS`` (hour 0-23), else NULL."""
    return F.expr(sql_clock_seconds(quote_name(name)))


def clock_to_timestamp(name: str) -> Column:
    """Clock text to the TIMESTAMP of that clock on 1970-01-01 UTC.

    The date is fixed so the value never depends on the day the job runs.
    """
    return F.expr(sql_clock(quote_name(name)))


def clock_on_date(day: Column | str, clock: str) -> Column:
    """A DATE at the clock time that the column ``clock`` holds, as TIMESTAMP_NTZ (local time without a zone)."""
    d = F.col(day) if isinstance(day, str) else day
    secs = clock_seconds(clock)
    return F.when(
        d.isNotNull() & secs.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.floor(secs / 3600).cast("int"), F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("decimal(8,6)"),
        ),
    )


def elapsed_millis(name: str) -> Column:
    """Elapsed-time text to whole milliseconds as BIGINT.

    ``s.SSS``, ``m:ss.SSS`` and ``h:mm:ss.SSS`` give
    h*3600000 + m*60000 + s*1000 + SSS; anything else (signs, junk, markers,
    60 seconds or more beside minutes) gives NULL.  Overflow gives NULL.
    """
    return F.expr(sql_elapsed(quote_name(name)))


# Spark type that each converter of a contract yields, by its simple name.
CONVERTER_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
    "midnight": "timestamp",
    "clock": "timestamp",
    "elapsed_ms": "bigint",
}


def convert_sql(name: str, kind: str, source_type: str = "string", x: str | None = None) -> str:
    """SQL text converting the named column (current simple type ``source_type``) with converter ``kind``.

    ``x`` replaces the column reference with other SQL text of the same type.
    """
    x = x or quote_name(name)
    numeric = source_type in ("tinyint", "smallint", "int", "bigint", "float", "double") or source_type.startswith("decimal")
    if source_type == CONVERTER_TYPES[kind] and kind not in ("midnight", "clock", "elapsed_ms"):
        return x
    if numeric and kind in ("int", "bigint", "double"):
        return f"TRY_CAST({x} AS {kind.upper()})"
    if kind not in SQL_CONVERTERS:
        raise ValueError(f"unknown converter {kind!r}")
    return SQL_CONVERTERS[kind](x)
