"""Driver standings delivered in archives: parsing, latest-delivery merge, and a versioned store.

Each archive re-delivers standings; a standing (``driverStandingsId``) keeps
the values of its latest delivery: later ``delivered_at`` first, then the
higher line number.  This winner rule is associative and commutative, so
applying archives one at a time in delivery order, all at once, or again
gives the same rows; that is what makes restarts and replays safe.

The store records each applied delivery together with the data, so a restart
skips those and applies one that was stopped midway again in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casts import as_double, as_int
from paddock.functions.markers import without_marker
from paddock.operators.store import MergedTable
from paddock.sources.delivery import CSV_SUFFIX, assembled_table, find_headers, is_data_line

STANDINGS_MEMBER_TABLE = "driver_standings"
STANDINGS_COLUMNS = ("driverStandingsId", "raceId", "driverId", "points", "position", "positionText", "wins")

TYPED_SCHEMA = (
    "driverStandingsId bigint, raceId bigint, driverId bigint, points double, position int, "
    "positionText string, wins int, archive string, delivered_at timestamp, line_no bigint"
)


def standings_text(lines: DataFrame) -> DataFrame:
    """Data lines of every archive's ``driver_standings.csv`` as text columns, with archive and line number."""
    return assembled_table(lines, STANDINGS_MEMBER_TABLE)


def type_standings(text: DataFrame) -> DataFrame:
    """Markers to NULL; ids BIGINT, position and wins INT, points DOUBLE; unreadable values NULL."""
    return text.select(
        as_int("driverStandingsId", "bigint").alias("driverStandingsId"),
        as_int("raceId", "bigint").alias("raceId"),
        as_int("driverId", "bigint").alias("driverId"),
        as_double("points").alias("points"),
        as_int("position").alias("position"),
        without_marker("positionText").alias("positionText"),
        as_int("wins").alias("wins"),
        "archive",
        "delivered_at",
        "line_no",
    )


def latest_per_standing(rows: DataFrame) -> DataFrame:
    """Keep, per driverStandingsId, the row of the latest delivery (delivered_at, then line_no, then archive).

    A maximum over a struct whose leading fields are the ordering keys: an
    ordinary aggregate with partial merging in every task, so a standing
    delivered many times never gathers its copies in one place.
    """
    winner = F.max(
        F.struct(
            "delivered_at", "line_no", "archive", "raceId", "driverId", "points", "position", "positionText", "wins"
        )
    ).alias("w")
    return rows.groupBy("driverStandingsId").agg(winner).select(
        "driverStandingsId", "w.raceId", "w.driverId", "w.points", "w.position", "w.positionText", "w.wins",
        "w.archive", "w.delivered_at", "w.line_no",
    )


def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stored`` by driverStandingsId under the latest-delivery rule."""
    return latest_per_standing(stored.unionByName(updates))


def public_columns(df: DataFrame) -> DataFrame:
    """The standings columns users see, with the archive of the winning line."""
    return df.select(*STANDINGS_COLUMNS, "archive")


def delivery_label() -> Column:
    """A delivery's name in the commit log: an archive may come again under the same path at another time."""
    return F.concat_ws("@", F.col("archive"), F.unix_micros("delivered_at").cast("string"))


def of_delivery(label: str) -> Column:
    """Whether a row belongs to a delivery; plain comparisons with its columns, so that scans can skip all others."""
    archive, micros = label.rsplit("@", 1)
    return (F.col("archive") == archive) & (F.col("delivered_at") == F.timestamp_micros(F.lit(int(micros))))


class StandingsStore(MergedTable):
    """The stored standings table; its commit labels are the archive deliveries applied so far."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        super().__init__(spark, root, TYPED_SCHEMA, ["driverStandingsId"], merge, buckets)

    def apply(self, typed_lines: DataFrame, labels: list[str]) -> int:
        """Merge typed lines, which are all those of the deliveries ``labels``, and commit them as one new version."""
        return self.upsert(typed_lines, merge, [(label, None) for label in labels])


def pending_deliveries(lines: DataFrame, store: StandingsStore, at_most: int | None = None) -> list[str]:
    """Labels of the deliveries in the lines that the store doesn't hold yet, in delivery order.

    What has been applied is compared on the executors; only the labels still
    to apply, ``at_most`` of them, reach the driver.
    """
    found = lines.select("delivered_at", "archive", delivery_label().alias("label")).distinct()
    todo = found.join(store.log().select("label"), "label", "left_anti").orderBy("delivered_at", "archive")
    return [r.label for r in (todo if at_most is None else todo.limit(at_most)).collect()]


def apply_incrementally(
    lines: DataFrame, store: StandingsStore, one_at_a_time: bool = True, max_archives: int | None = None
) -> int:
    """Apply deliveries not yet applied, in delivered_at order; returns how many were applied.

    With ``one_at_a_time`` each delivery is its own commit, so a stop loses at
    most the one in progress, which the next run applies again in full.
    ``max_archives`` bounds the work of one run.  Only the lines of deliveries
    to apply are read and parsed; lines without any standings apply nothing.
    """
    own = lines.where(F.col("member") == STANDINGS_MEMBER_TABLE + CSV_SUFFIX)
    todo = pending_deliveries(own.where(is_data_line()), store, max_archives)
    if not todo:
        return 0
    headers = find_headers(own)
    typed = lambda part: type_standings(assembled_table(part, STANDINGS_MEMBER_TABLE, headers))
    if one_at_a_time:
        for label in todo:
            store.apply(typed(own.where(of_delivery(label))), [label])
    else:
        wanted = lines.sparkSession.createDataFrame([(label,) for label in todo], "label string")
        store.apply(typed(own.join(wanted, delivery_label() == F.col("label"), "left_semi")), todo)
    return len(todo)
