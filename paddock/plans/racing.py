"""Race analytics over the cleaned tables: results, laps, stops, qualifying.

Partitioning rules used throughout:

* A race is the natural unit of work: its laps, stops and entries are
  physically bounded (a few thousand rows), while a driver or a team is not
  (one driver may take part in every race).  Lap and stop jobs therefore
  shuffle once, by ``raceId`` (or ``raceId, driverId``), and every later
  de-duplication, window and aggregate reuses that partitioning without a
  second exchange.
* Season and career totals group by (year, driver) or (driver); they use plain
  ``groupBy`` so Spark combines partial sums inside each task before the
  shuffle, which keeps a heavily represented driver cheap.
* Dimension tables (races, drivers, constructors, status, circuits) are joined
  with ordinary joins; Spark broadcasts them only when their measured size is
  under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
  re-plans from runtime sizes otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.casts import as_date, as_int, clock_on_date, elapsed_millis
from paddock.functions.markers import without_marker
from paddock.operators.components import connected_components
from paddock.operators.sinks import stored
from paddock.plans.casting import duck_elapsed, duck_int
from paddock.sources.tables import read_table


# --- shared inputs -------------------------------------------------------

def lap_rows(spark: SparkSession, root: str, by: tuple[str, ...] = ("raceId", "driverId")) -> DataFrame:
    """Distinct lap rows with ``ms`` (the milliseconds text as an integer) and ``pos``.

    Repeated rows are dropped with a hash aggregate over whole rows; since rows
    with equal (raceId, driverId, lap) are copies, lap numbers are then unique
    per driver and race.  One shuffle by ``by``; the de-duplication and
    whatever groups by a superset of ``by`` afterwards reuse that partitioning.
    """
    lt = read_table(spark, root, "lap_times")
    return (
        lt.repartition(*by)
        .distinct()
        .withColumn("ms", as_int("milliseconds").cast("bigint"))
        .withColumn("pos", as_int("position"))
    )


def enough_partitions(rows: DataFrame, most: int = 500_000) -> int:
    """How many partitions hold ``rows`` with about ``most`` rows each; no fewer than there are cores."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / most))


def race_years(spark: SparkSession, root: str) -> DataFrame:
    """raceId and the season (INT) of every race."""
    return read_table(spark, root, "races").select("raceId", as_int("year").alias("year"))


def results_with_position(spark: SparkSession, root: str) -> DataFrame:
    """Results with ``pos``, the finishing position text read as an integer (NULL when unclassified)."""
    return read_table(spark, root, "results").withColumn("pos", as_int("position"))


# --- results -------------------------------------------------------------

def race_results_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every result with its race, driver, team and status names attached (missing references give NULLs)."""
    res = read_table(spark, root, "results")
    races = read_table(spark, root, "races").select(
        "raceId", as_int("year").alias("year"), without_marker("name").alias("race_name"), as_date("date").alias("race_date")
    )
    drivers = read_table(spark, root, "drivers").select(
        "driverId",
        F.concat(without_marker("forename"), F.lit(" "), without_marker("surname")).alias("driver_name"),
    )
    teams = read_table(spark, root, "constructors").select("constructorId", without_marker("name").alias("constructor_name"))
    status = read_table(spark, root, "status").select(F.col("statusId"), without_marker("status").alias("status"))
    return (
        res.join(races, "raceId", "left")
        .join(drivers, "driverId", "left")
        .join(teams, "constructorId", "left")
        .join(status, "statusId", "left")
        .select(
            "resultId", "raceId", "year", "race_name", "race_date", "driverId", "driver_name", "constructorId",
            "constructor_name", as_int("position").alias("position"), as_int("positionOrder").alias("positionOrder"),
            "points", "status",
        )
    )


def driver_season_points(spark: SparkSession, root: str) -> DataFrame:
    """Per season and driver: races entered, points, wins and podiums."""
    res = results_with_position(spark, root).join(race_years(spark, root), "raceId")
    return res.groupBy("year", "driverId").agg(
        F.count_distinct("raceId").alias("races"),
        F.sum("points").alias("points"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos").isin(1, 2, 3)).alias("podiums"),
    )


def constructor_season_points(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: entries, races, points and wins."""
    res = results_with_position(spark, root).join(race_years(spark, root), "raceId")
    return res.groupBy("year", "constructorId").agg(
        F.count("*").alias("entries"),
        F.count_distinct("raceId").alias("races"),
        F.sum("points").alias("points"),
        F.count_if(F.col("pos") == 1).alias("wins"),
    )


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: first and last season, races, wins, podiums, points and unclassified results."""
    res = results_with_position(spark, root).join(race_years(spark, root), "raceId")
    return res.groupBy("driverId").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("raceId").alias("races"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos").isin(1, 2, 3)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count_if(F.col("pos").isNull()).alias("unclassified"),
    )


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    """Places gained (grid minus finish) for classified starters that did not start from the pit lane."""
    res = read_table(spark, root, "results").select(
        "resultId", "raceId", "driverId", as_int("grid").alias("grid"), as_int("position").alias("position")
    )
    return res.where((F.col("grid") != 0) & F.col("position").isNotNull()).withColumn(
        "gained", F.col("grid") - F.col("position")
    )


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per season and finishing status: results and their share of the season."""
    res = read_table(spark, root, "results").select("raceId", "statusId").join(race_years(spark, root), "raceId")
    status = read_table(spark, root, "status").select("statusId", "status")
    counts = res.join(status, "statusId", "left").groupBy("year", "status").agg(F.count("*").alias("results"))
    season = Window.partitionBy("year")
    return counts.withColumn("share", F.col("results") / F.sum("results").over(season))


def qualifying_best_time(spark: SparkSession, root: str) -> DataFrame:
    """Best qualifying time over the three sessions and the session that set it (the later one on a tie)."""
    q = read_table(spark, root, "qualifying")
    q1, q2, q3 = (elapsed_millis(c) for c in ("q1", "q2", "q3"))
    best = F.least(q1, q2, q3)
    session = F.when(q3 == best, "q3").when(q2 == best, "q2").when(q1 == best, "q1")
    return q.select("qualifyId", "raceId", "driverId", best.alias("best_ms"), session.alias("best_session"))


def qualifying_grid_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying position against starting grid for entries present in both tables."""
    q = read_table(spark, root, "qualifying").select("raceId", "driverId", as_int("position").alias("qualifying_position"))
    r = read_table(spark, root, "results").select("raceId", "driverId", as_int("grid").alias("grid"))
    both = q.join(r, ["raceId", "driverId"])
    return both.select(
        "raceId", "driverId", "qualifying_position", "grid",
        F.when(F.col("grid") != 0, F.col("grid") - F.col("qualifying_position")).alias("shift"),
    )


def driver_age_at_race(spark: SparkSession, root: str) -> DataFrame:
    """Age of the driver on race day for every result, in days and in completed years."""
    res = read_table(spark, root, "results").select("resultId", "driverId", "raceId")
    races = read_table(spark, root, "races").select("raceId", as_date("date").alias("race_date"))
    drivers = read_table(spark, root, "drivers").select("driverId", as_date("dob").alias("dob"))
    j = res.join(races, "raceId", "left").join(drivers, "driverId", "left")
    rd, bd = F.col("race_date"), F.col("dob")
    before_birthday = (F.month(rd) < F.month(bd)) | ((F.month(rd) == F.month(bd)) & (F.dayofmonth(rd) < F.dayofmonth(bd)))
    years = F.year(rd) - F.year(bd) - F.when(before_birthday, 1).otherwise(0)
    return j.select(
        "resultId", "driverId", "raceId",
        F.datediff(rd, bd).alias("age_days"),
        F.when(rd.isNotNull() & bd.isNotNull(), years).cast("int").alias("age_years"),
    )


def head_to_head_teammates(spark: SparkSession, root: str) -> DataFrame:
    """Races together and who finished ahead, for every pair of drivers who shared a team in a race.

    The pair list is the output itself, so the self-join is bounded by the
    entries of one team in one race; it is an equi-join on (raceId,
    constructorId), never a cross join.
    """
    entries = (
        read_table(spark, root, "results")
        .repartition("raceId", "constructorId")
        .groupBy("raceId", "constructorId", "driverId")
        .agg(F.min("positionOrder").alias("order"))
    )
    a = entries.select("raceId", "constructorId", F.col("driverId").alias("driver_a"), F.col("order").alias("oa"))
    b = entries.select("raceId", "constructorId", F.col("driverId").alias("driver_b"), F.col("order").alias("ob"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("driver_a", "driver_b").agg(
        F.count("*").alias("races_together"),
        F.count_if(F.col("oa") < F.col("ob")).alias("a_ahead"),
        F.count_if(F.col("ob") < F.col("oa")).alias("b_ahead"),
    )


# --- laps ----------------------------------------------------------------

def lap_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and race: laps, timed laps, best, mean and (lower) median lap time."""
    laps = lap_rows(spark, root)
    return laps.groupBy("raceId", "driverId").agg(
        F.count("lap").alias("laps"),
        F.count("ms").alias("timed_laps"),
        F.min("ms").alias("best_ms"),
        F.avg("ms").alias("mean_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("median_ms"),
    )


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap of each race with driver and lap; ties all listed.

    The best time of each race is a minimum that every task takes of its own
    laps first; joined back, it leaves only the leading laps to de-duplicate.
    """
    laps = read_table(spark, root, "lap_times").select("raceId", "driverId", "lap", as_int("milliseconds").cast("bigint").alias("ms"))
    best = laps.groupBy("raceId").agg(F.min("ms").alias("ms"))
    return laps.join(best, ["raceId", "ms"]).select("raceId", "driverId", "lap", "ms").distinct()


def circuit_lap_record(spark: SparkSession, root: str) -> DataFrame:
    """Lap record of every circuit and the lap that set it (ties to the smallest raceId, driverId, lap).

    A minimum over a struct orders by time first and breaks ties by the ids;
    it is an ordinary aggregate, combined inside each task before the shuffle.
    """
    lt = read_table(spark, root, "lap_times").select("raceId", "driverId", "lap", as_int("milliseconds").cast("bigint").alias("ms"))
    races = read_table(spark, root, "races").select("raceId", "circuitId")
    best = (
        lt.where(F.col("ms").isNotNull())
        .join(races, "raceId")
        .groupBy("circuitId")
        .agg(F.min(F.struct("ms", "raceId", "driverId", "lap")).alias("b"))
    )
    return best.select("circuitId", F.col("b.ms").alias("record_ms"), "b.raceId", "b.driverId", "b.lap")


def laps_led_from(lap_times: DataFrame) -> DataFrame:
    """Laps led per (raceId, driverId): distinct laps at position 1, first and last such lap.

    Distinct counts and extremes are insensitive to repeated rows, so no
    separate de-duplication pass is needed.  The leading laps (a small share
    of all rows) are clustered by driver and race once, and the distinct count
    and extremes are computed without a second shuffle.
    """
    led = lap_times.where(as_int("position") == 1).select("raceId", "driverId", "lap").repartition("raceId", "driverId")
    return led.groupBy("raceId", "driverId").agg(
        F.count_distinct("lap").alias("laps_led"),
        F.min("lap").alias("first_led"),
        F.max("lap").alias("last_led"),
    )


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps led by each driver in each race, from the running order of every lap."""
    return laps_led_from(read_table(spark, root, "lap_times"))


def lap_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the quickest driver at that lap.

    One shuffle by race; the running sum per driver and the minimum per lap
    are both windows inside a race and reuse it.
    """
    laps = lap_rows(spark, root, by=("raceId",))
    upto = Window.partitionBy("raceId", "driverId").orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.col("lap") >= 1
    total = F.sum(F.when(counted, F.col("ms"))).over(upto)
    timed = F.sum(F.when(counted & F.col("ms").isNotNull(), 1).otherwise(0)).over(upto)
    with_elapsed = laps.select(
        "raceId", "driverId", "lap", F.when(timed == F.col("lap"), total).alias("elapsed_ms")
    )
    at_lap = Window.partitionBy("raceId", "lap")
    return with_elapsed.withColumn("gap_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(at_lap))


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stints between pit stops per driver and race: first and last lap, laps and mean lap time.

    Laps and pit laps are stacked into one ordered stream per driver and race
    (pit rows after the lap rows of the same lap), and a running count of pit
    rows numbers the stints: a sort-based as-of assignment, no range join.
    """
    laps = lap_rows(spark, root, by=("raceId",)).select("raceId", "driverId", "lap", "ms", F.lit(0).alias("kind"))
    pits = (
        read_table(spark, root, "pit_stops")
        .select("raceId", "driverId", "lap")
        .repartition("raceId")
        .distinct()
        .select("raceId", "driverId", "lap", F.lit(None).cast("bigint").alias("ms"), F.lit(1).alias("kind"))
    )
    stream = laps.unionByName(pits)
    before = Window.partitionBy("raceId", "driverId").orderBy("lap", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stream.withColumn("stint", (F.sum("kind").over(before) + 1).cast("int")).where(F.col("kind") == 0)
    return numbered.groupBy("raceId", "driverId", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("lap").alias("laps"),
        F.avg("ms").alias("mean_ms"),
    )


# Categories of agreement between a lap's time text and its milliseconds text.
CONSISTENCY_CATEGORIES = ("equal", "differ", "time_only", "ms_only", "neither")


def lap_time_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """How many lap rows state the same duration in their time text and their milliseconds text.

    One global aggregate (partial counts per task) unfolded into the five
    categories, zeros included.
    """
    lt = read_table(spark, root, "lap_times").select(elapsed_millis("time").alias("t"), as_int("milliseconds").cast("bigint").alias("m"))
    t, m = F.col("t"), F.col("m")
    cases = {
        "equal": t.isNotNull() & m.isNotNull() & (t == m),
        "differ": t.isNotNull() & m.isNotNull() & (t != m),
        "time_only": t.isNotNull() & m.isNull(),
        "ms_only": t.isNull() & m.isNotNull(),
        "neither": t.isNull() & m.isNull(),
    }
    counts = lt.agg(*[F.count_if(cases[c]).alias(c) for c in CONSISTENCY_CATEGORIES])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("bigint").alias("row_count")) for c in CONSISTENCY_CATEGORIES]))
    )


def approx_lap_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time of every race.

    ``percentile_approx`` keeps a mergeable quantile sketch per race whose rank
    error is at most n/``accuracy``, and every value it returns is an actual
    lap time.  One shuffle by race for the de-duplication; the sketch reuses it.
    """
    laps = lap_rows(spark, root, by=("raceId",)).where(F.col("ms").isNotNull())
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return laps.groupBy("raceId").agg(F.count("ms").alias("timed_laps"), q.alias("q")).select(
        "raceId", "timed_laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")
    )


# --- pit stops -----------------------------------------------------------

def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and race: stops, timed stops, total and longest stop time in milliseconds."""
    stops = (
        read_table(spark, root, "pit_stops")
        .repartition("raceId", "driverId")
        .distinct()
        .withColumn("dur", elapsed_millis("duration"))
    )
    return stops.groupBy("raceId", "driverId").agg(
        F.count("stop").alias("stops"),
        F.count("dur").alias("timed_stops"),
        F.sum("dur").alias("total_ms"),
        F.max("dur").alias("longest_ms"),
    )


def pit_stop_wall_clock(spark: SparkSession, root: str) -> DataFrame:
    """Local date and time of every pit stop: the race date at the stop's clock time."""
    stops = read_table(spark, root, "pit_stops").select("raceId", "driverId", "stop", "time")
    races = read_table(spark, root, "races").select("raceId", as_date("date").alias("race_date"))
    return stops.join(races, "raceId", "left").select(
        "raceId", "driverId", "stop", clock_on_date("race_date", "time").alias("stop_at")
    )


# --- race calendar -------------------------------------------------------

# Sessions of a race weekend and the columns holding their date and clock.
SESSIONS = (
    ("fp1", "fp1_date", "fp1_time"),
    ("fp2", "fp2_date", "fp2_time"),
    ("fp3", "fp3_date", "fp3_time"),
    ("quali", "quali_date", "quali_time"),
    ("sprint", "sprint_date", "sprint_time"),
    ("race", "date", "time"),
)


def race_weekend_schedule(spark: SparkSession, root: str) -> DataFrame:
    """One dated row per session of every race weekend whose date is present."""
    races = read_table(spark, root, "races")
    unfolded = races.select(
        "raceId",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("session"), without_marker(d).alias("d"), without_marker(t).alias("t"))
                    for s, d, t in SESSIONS
                ]
            )
        ),
    ).where(F.col("d").isNotNull())
    day = as_date("d")
    return unfolded.select("raceId", "session", day.alias("session_date"), clock_on_date(day, "t").alias("starts_at"))


# --- runs and overtakes --------------------------------------------------

def spans(first: str, end: str) -> Column:
    """The blocks that make up the numbers from ``first`` up to, not including, ``end``.

    A block (level, block) holds the 2^level numbers n with n >> level = block.
    There are at most two blocks a level, however long the stretch is.
    """
    def of_level(k: Column) -> Column:
        size = F.pow(F.lit(2.0), k)
        low, high = F.ceil(F.col(first) / size), F.floor(F.col(end) / size)
        block = lambda number: F.struct(k.cast("int").alias("level"), number.cast("bigint").alias("block"))
        left = F.when((low < high) & (low % 2 == 1), block(low))
        right = F.when((low < high) & (high % 2 == 1), block(high - 1))
        return F.array(left, right)

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.col(end) - F.col(first))).cast("int"))
    return F.array_compact(F.flatten(F.transform(levels, of_level)))


def championship_decided(spark: SparkSession, root: str) -> DataFrame:
    """The race after which no driver could catch the season's leader any more, and the leader's margin then.

    What can still be won after a race is the highest score of each later one.
    A driver's total holds until their next race.  Each such stretch is noted
    in a few blocks of races, where only the two highest totals are kept, so
    drivers who miss most of a season add no row for the races they miss.
    """
    races = read_table(spark, root, "races").select("raceId", F.col("year").cast("int").alias("year"), "round")
    results = read_table(spark, root, "results").groupBy("raceId", "driverId").agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    scores = results.join(races, "raceId").where("year is not null")
    calendar = scores.groupBy("year", "round", "raceId").agg(F.greatest(F.max("points"), F.lit(0.0)).alias("best"))
    order = Window.partitionBy("year").orderBy("round", "raceId")
    calendar = stored(calendar.select(
        "year", "raceId", F.row_number().over(order).alias("nth"), F.count("*").over(Window.partitionBy("year")).alias("races"),
        F.coalesce(F.sum("best").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)).alias("open"),
    ), "calendar")
    driver = Window.partitionBy("year", "driverId").orderBy("nth")
    own = scores.join(calendar, ["year", "raceId"]).select(
        "year", "driverId", "nth", "races", F.when(F.col("driverId").isNotNull(), F.col("points")).otherwise(0.0).alias("points")
    )
    totals = own.select(
        "year", "driverId", F.sum("points").over(driver).alias("total"), F.col("nth").alias("since"),
        F.lead("nth", 1).over(driver).alias("next"), F.lag("nth").over(driver).isNull().alias("opens"), "races",
    )
    # Before the first race a driver has no points.
    stretch = lambda total, since, until: F.struct(total.alias("total"), since.alias("since"), until.alias("until"))
    held = stretch(F.col("total"), F.col("since"), F.coalesce("next", F.col("races") + 1))
    none = F.when(F.col("opens") & (F.col("since") > 1), stretch(F.lit(0.0), F.lit(1), F.col("since").cast("bigint")))
    stretches = totals.select("year", "driverId", F.inline(F.array_compact(F.array(held, none)))).where("since < until")
    top = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("total"), "driverId"))
    blocks = stretches.select("year", "driverId", "total", F.inline(spans("since", "until")))
    blocks = blocks.withColumn("place", top("year", "level", "block")).where("place <= 2").drop("place")
    levels = F.explode(F.sequence(F.lit(0), F.floor(F.log2("races")).cast("int")))
    lookup = calendar.withColumn("level", levels).withColumn("block", F.floor(F.col("nth") / F.pow(F.lit(2.0), "level")))
    leaders = lookup.join(blocks, ["year", "level", "block"]).withColumn("place", top("year", "nth")).where("place <= 2").groupBy(
        "year", "raceId", "nth", "races", "open"
    ).agg(
        F.max(F.when(F.col("place") == 1, F.col("driverId"))).alias("driverId"),
        (F.max(F.when(F.col("place") == 1, F.col("total"))) - F.max(F.when(F.col("place") == 2, F.col("total")))).alias("lead"),
    )
    decided = F.when(F.col("lead").isNull() | (F.col("lead") > F.col("open")), F.struct("nth", "raceId", "driverId", "lead"))
    found = leaders.groupBy("year").agg(F.max("races").alias("races"), F.min(decided).alias("first"))
    return found.select(
        "year", "races", F.col("first.raceId").alias("decided_race"), (F.col("races") - F.col("first.nth")).alias("races_left"), "first.driverId", "first.lead"
    )


def points_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's longest unbroken run of races in the points, and the run after their last race.

    A running count of a driver's races without points numbers the runs: all
    races between two of them share a number.
    """
    races = read_table(spark, root, "races").select("raceId", "year", "round")
    entries = read_table(spark, root, "results").where("driverId is not null").groupBy("driverId", "raceId").agg(
        (F.sum(F.coalesce("points", F.lit(0.0))) > 0).alias("scored")
    )
    order = Window.partitionBy("driverId").orderBy("year", "round", "raceId")
    numbered = entries.join(races, "raceId").withColumns(
        {"nth": F.row_number().over(order), "run": F.count_if(~F.col("scored")).over(order)}
    )
    scored = F.when(F.col("scored"), F.struct("nth", "raceId"))
    runs = numbered.groupBy("driverId", "run").agg(
        F.count("*").alias("races"), F.count_if("scored").alias("length"), F.min(scored).alias("first"), F.max(scored).alias("last")
    )
    best = F.max(F.struct("length", (-F.col("first.nth")).alias("earliest"), "first", "last"))
    out = runs.groupBy("driverId").agg(F.sum("races").alias("races"), best.alias("best"), F.max(F.struct("run", "length")).alias("now"))
    return out.select(
        "driverId", "races", F.col("best.length").alias("longest"), F.col("best.first.raceId").alias("first_race"),
        F.col("best.last.raceId").alias("last_race"), F.col("now.length").alias("current_streak"),
    )


def race_overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Places that each driver took and lost in each race, lap by lap, and those taken while the other one pitted.

    The drivers of one lap of a race stand in one array and are compared
    there, so no pair of drivers becomes a row.  Laps and stops are shuffled
    once, by race, into partitions whose size doesn't grow with the tables.
    """
    laps = read_table(spark, root, "lap_times").select("raceId", "driverId", "lap", as_int("position").alias("now"), F.lit(None).cast("boolean").alias("stop"))
    stops = read_table(spark, root, "pit_stops").select("raceId", "driverId", "lap", F.lit(None).cast("int").alias("now"), F.lit(True).alias("stop"))
    both = laps.unionByName(stops)
    rows = both.repartition(enough_partitions(both), "raceId").distinct()
    own = Window.partitionBy("raceId", "driverId").orderBy("lap")
    places = rows.withColumns({"before": F.max("now").over(own.rangeBetween(-1, -1)), "pits": F.max("stop").over(own.rangeBetween(0, 0))}).where("stop is null")
    field = places.groupBy("raceId", "lap").agg(F.collect_list(F.struct("driverId", "before", "now", "pits")).alias("field"))
    passed = lambda a, b: (a["before"] > b["before"]) & (a["now"] < b["now"])
    count = lambda fits: F.size(F.filter("field", fits)).cast("bigint")
    each = F.transform(
        "field",
        lambda a: F.struct(
            a["driverId"].alias("driverId"),
            count(lambda b: passed(a, b)).alias("made"),
            count(lambda b: passed(b, a)).alias("suffered"),
            count(lambda b: passed(a, b) & b["pits"]).alias("at_stops"),
        ),
    )
    return field.select("raceId", F.inline(each)).groupBy("raceId", "driverId").agg(
        F.sum("made").alias("overtakes"), F.sum("suffered").alias("overtaken"), F.sum("at_stops").alias("overtakes_at_stops")
    )


# --- teammate graph ------------------------------------------------------

def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Drivers grouped into connected components of the teammate graph, with component size.

    Each driver is linked to the smallest driver id of each of their teams in a
    race, so no team emits all its pairs.
    """
    entries = read_table(spark, root, "results").select("raceId", "constructorId", "driverId").where("driverId is not null").distinct()
    first = entries.groupBy("raceId", "constructorId").agg(F.min("driverId").alias("first"))
    links = entries.join(first, ["raceId", "constructorId"]).select("driverId", "first").where("driverId <> first")
    groups = connected_components(links, "driverId", "first").withColumnRenamed("node", "driverId")
    drivers = entries.select("driverId").distinct().join(groups, "driverId", "left")
    drivers = drivers.select("driverId", F.coalesce("component", "driverId").alias("component"))
    return drivers.join(drivers.groupBy("component").agg(F.count("*").alias("size")), "component").select("driverId", "component", "size")


# --- DuckDB statements of the same results -------------------------------

def _duck_int(c: str) -> str:
    return duck_int(c)


def _duck_ms(c: str = "milliseconds") -> str:
    return f"CAST({duck_int(c)} AS BIGINT)"


def _duck_date(c: str) -> str:
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}$') THEN {c} || '-01-01' "
        f"ELSE regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) END AS DATE)"
    )


def _duck_clock_secs(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])$') "
        f"AND CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INTEGER) <= 23 "
        f"THEN CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INTEGER)*3600 + CAST(regexp_extract({c}, ':([0-9]{{2}}):', 1) AS INTEGER)*60 "
        f"+ CAST(regexp_extract({c}, ':([0-9]{{2}})$', 1) AS INTEGER) END"
    )


RACE_RESULTS_ENRICHED_SQL = f"""
SELECT r.resultId, r.raceId, CAST(x.year AS INTEGER) AS year, nullif(x.name, '\\N') AS race_name, {_duck_date('x.date')} AS race_date,
       r.driverId, nullif(d.forename, '\\N') || ' ' || nullif(d.surname, '\\N') AS driver_name,
       r.constructorId, nullif(c.name, '\\N') AS constructor_name, {_duck_int('r.position')} AS position,
       CAST(r.positionOrder AS INTEGER) AS positionOrder, r.points, nullif(s.status, '\\N') AS status
FROM results r LEFT JOIN races x USING (raceId) LEFT JOIN drivers d ON d.driverId = r.driverId
LEFT JOIN constructors c ON c.constructorId = r.constructorId LEFT JOIN status s ON s.statusId = r.statusId
"""

DRIVER_SEASON_POINTS_SQL = f"""
SELECT CAST(x.year AS INTEGER) AS year, r.driverId, count(DISTINCT r.raceId) AS races, sum(r.points) AS points,
       count(*) FILTER (WHERE {_duck_int('r.position')} = 1) AS wins,
       count(*) FILTER (WHERE {_duck_int('r.position')} IN (1, 2, 3)) AS podiums
FROM results r JOIN races x USING (raceId) GROUP BY 1, 2
"""

CONSTRUCTOR_SEASON_POINTS_SQL = f"""
SELECT CAST(x.year AS INTEGER) AS year, r.constructorId, count(*) AS entries, count(DISTINCT r.raceId) AS races,
       sum(r.points) AS points, count(*) FILTER (WHERE {_duck_int('r.position')} = 1) AS wins
FROM results r JOIN races x USING (raceId) GROUP BY 1, 2
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT r.driverId, min(CAST(x.year AS INTEGER)) AS first_year, max(CAST(x.year AS INTEGER)) AS last_year,
       count(DISTINCT r.raceId) AS races, count(*) FILTER (WHERE {_duck_int('r.position')} = 1) AS wins,
       count(*) FILTER (WHERE {_duck_int('r.position')} IN (1, 2, 3)) AS podiums, sum(r.points) AS points,
       count(*) FILTER (WHERE {_duck_int('r.position')} IS NULL) AS unclassified
FROM results r JOIN races x USING (raceId) GROUP BY 1
"""

POSITIONS_GAINED_SQL = f"""
SELECT resultId, raceId, driverId, CAST(grid AS INTEGER) AS grid, {_duck_int('position')} AS position,
       CAST(grid AS INTEGER) - {_duck_int('position')} AS gained
FROM results WHERE grid <> 0 AND grid IS NOT NULL AND {_duck_int('position')} IS NOT NULL
"""

STATUS_BREAKDOWN_SQL = """
WITH c AS (
  SELECT CAST(x.year AS INTEGER) AS year, s.status, count(*) AS results
  FROM results r JOIN races x USING (raceId) LEFT JOIN status s ON s.statusId = r.statusId GROUP BY 1, 2)
SELECT year, status, results, results / sum(results) OVER (PARTITION BY year) AS share FROM c
"""

LAP_TIME_STATS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM lap_times), t AS (SELECT *, {_duck_ms()} AS ms FROM l)
SELECT raceId, driverId, count(DISTINCT lap) AS laps, count(DISTINCT lap) FILTER (WHERE ms IS NOT NULL) AS timed_laps,
       min(ms) AS best_ms, avg(ms) AS mean_ms, quantile_disc(ms, 0.5) AS median_ms
FROM t GROUP BY 1, 2
"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH t AS (SELECT DISTINCT raceId, driverId, lap, {_duck_ms()} AS ms FROM (SELECT DISTINCT * FROM lap_times))
SELECT raceId, driverId, lap, ms FROM t
WHERE ms IS NOT NULL AND ms = (SELECT min(ms) FROM t t2 WHERE t2.raceId = t.raceId)
"""

CIRCUIT_LAP_RECORD_SQL = f"""
WITH t AS (SELECT l.raceId, l.driverId, l.lap, {_duck_ms('l.milliseconds')} AS ms, x.circuitId
           FROM lap_times l JOIN races x USING (raceId)),
r AS (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY ms, raceId, driverId, lap) AS rn FROM t WHERE ms IS NOT NULL)
SELECT circuitId, ms AS record_ms, raceId, driverId, lap FROM r WHERE rn = 1
"""

LAPS_LED_SQL = f"""
SELECT raceId, driverId, count(DISTINCT lap) AS laps_led, min(lap) AS first_led, max(lap) AS last_led
FROM lap_times WHERE {_duck_int('position')} = 1 GROUP BY 1, 2
"""

LAP_GAP_TO_LEADER_SQL = f"""
WITH t AS (SELECT raceId, driverId, lap, {_duck_ms()} AS ms FROM (SELECT DISTINCT * FROM lap_times)),
e AS (
  SELECT raceId, driverId, lap,
         CASE WHEN sum(CASE WHEN lap >= 1 AND ms IS NOT NULL THEN 1 ELSE 0 END)
                   OVER (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = lap
              THEN sum(CASE WHEN lap >= 1 THEN ms END)
                   OVER (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS elapsed_ms
  FROM t)
SELECT raceId, driverId, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM e
"""

STINT_SUMMARY_SQL = f"""
WITH l AS (SELECT raceId, driverId, lap, {_duck_ms()} AS ms FROM (SELECT DISTINCT * FROM lap_times)),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (SELECT l.*, CAST(1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS INTEGER) AS stint FROM l)
SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(DISTINCT lap) AS laps, avg(ms) AS mean_ms
FROM s GROUP BY 1, 2, 3
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {duck_elapsed('duration')} AS dur
           FROM (SELECT DISTINCT * FROM pit_stops))
SELECT raceId, driverId, count(DISTINCT stop) AS stops, count(DISTINCT stop) FILTER (WHERE dur IS NOT NULL) AS timed_stops,
       sum(dur) AS total_ms, max(dur) AS longest_ms
FROM s GROUP BY 1, 2
"""

PIT_STOP_WALL_CLOCK_SQL = f"""
SELECT p.raceId, p.driverId, p.stop,
       CAST({_duck_date('x.date')} AS TIMESTAMP) + to_seconds({_duck_clock_secs('p.time')}) AS stop_at
FROM pit_stops p LEFT JOIN races x USING (raceId)
"""

QUALIFYING_BEST_TIME_SQL = f"""
WITH q AS (
  SELECT qualifyId, raceId, driverId,
         {duck_elapsed('q1')} AS a,
         {duck_elapsed('q2')} AS b,
         {duck_elapsed('q3')} AS c
  FROM qualifying)
SELECT qualifyId, raceId, driverId, least(a, b, c) AS best_ms,
       CASE WHEN c = least(a, b, c) THEN 'q3' WHEN b = least(a, b, c) THEN 'q2' WHEN a = least(a, b, c) THEN 'q1' END AS best_session
FROM q
"""

QUALIFYING_GRID_COMPARISON_SQL = """
SELECT q.raceId, q.driverId, CAST(q.position AS INTEGER) AS qualifying_position, CAST(r.grid AS INTEGER) AS grid,
       CASE WHEN r.grid <> 0 THEN CAST(r.grid - q.position AS INTEGER) END AS shift
FROM qualifying q JOIN results r ON r.raceId = q.raceId AND r.driverId = q.driverId
"""

DRIVER_AGE_AT_RACE_SQL = f"""
WITH j AS (
  SELECT r.resultId, r.driverId, r.raceId, {_duck_date('x.date')} AS rd, {_duck_date('d.dob')} AS bd
  FROM results r LEFT JOIN races x USING (raceId) LEFT JOIN drivers d ON d.driverId = r.driverId)
SELECT resultId, driverId, raceId, CAST(rd - bd AS INTEGER) AS age_days,
       CAST(year(rd) - year(bd) - CASE WHEN month(rd) < month(bd) OR (month(rd) = month(bd) AND day(rd) < day(bd)) THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM j
"""

HEAD_TO_HEAD_TEAMMATES_SQL = """
WITH e AS (SELECT raceId, constructorId, driverId, min(positionOrder) AS o FROM results GROUP BY 1, 2, 3)
SELECT a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races_together,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2
"""

LAP_TIME_CONSISTENCY_CHECK_SQL = f"""
WITH t AS (SELECT {duck_elapsed('time')} AS t, {_duck_ms()} AS m FROM lap_times),
c AS (SELECT CASE WHEN t IS NOT NULL AND m IS NOT NULL AND t = m THEN 'equal'
                  WHEN t IS NOT NULL AND m IS NOT NULL THEN 'differ'
                  WHEN t IS NOT NULL THEN 'time_only' WHEN m IS NOT NULL THEN 'ms_only' ELSE 'neither' END AS category FROM t),
k AS (SELECT unnest(['equal', 'differ', 'time_only', 'ms_only', 'neither']) AS category)
SELECT k.category, count(c.category) AS row_count FROM k LEFT JOIN c USING (category) GROUP BY 1
"""

RACE_WEEKEND_SCHEDULE_SQL = f"""
WITH u AS (
  SELECT raceId, 'fp1' AS session, fp1_date AS d, fp1_time AS t FROM races UNION ALL
  SELECT raceId, 'fp2', fp2_date, fp2_time FROM races UNION ALL
  SELECT raceId, 'fp3', fp3_date, fp3_time FROM races UNION ALL
  SELECT raceId, 'quali', quali_date, quali_time FROM races UNION ALL
  SELECT raceId, 'sprint', sprint_date, sprint_time FROM races UNION ALL
  SELECT raceId, 'race', date, time FROM races)
SELECT raceId, session, {_duck_date('d')} AS session_date,
       CAST({_duck_date('d')} AS TIMESTAMP) + to_seconds({_duck_clock_secs('t')}) AS starts_at
FROM u WHERE d IS NOT NULL AND d <> '\\N'
"""

POINTS_STREAKS_SQL = """
WITH entries AS (
  SELECT r.driverId, r.raceId, coalesce(sum(r.points), 0) > 0 AS scored, any_value(a.year) AS year, any_value(a.round) AS round
  FROM results r JOIN races a USING (raceId) WHERE r.driverId IS NOT NULL GROUP BY r.driverId, r.raceId
), numbered AS (
  SELECT *, row_number() OVER w AS nth, count(*) FILTER (WHERE NOT scored) OVER w AS run
  FROM entries WINDOW w AS (PARTITION BY driverId ORDER BY year, round, raceId)
), runs AS (
  SELECT driverId, run, count(*) FILTER (WHERE scored) AS length, min(nth) AS started,
         arg_min(raceId, nth) FILTER (WHERE scored) AS first_race, arg_max(raceId, nth) FILTER (WHERE scored) AS last_race
  FROM numbered GROUP BY driverId, run
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY length DESC, started) AS best,
         row_number() OVER (PARTITION BY driverId ORDER BY run DESC) AS latest
  FROM runs
)
SELECT driverId, (SELECT count(*) FROM entries e WHERE e.driverId = b.driverId) AS races, b.length AS longest,
       b.first_race, b.last_race, l.length AS current_streak
FROM ranked b JOIN ranked l USING (driverId) WHERE b.best = 1 AND l.latest = 1
"""

RACE_OVERTAKES_SQL = f"""
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, {duck_int('position')} AS now FROM lap_times),
moves AS (
  SELECT b.raceId, b.driverId, b.lap, a.now AS before, b.now
  FROM laps a JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND a.lap = b.lap - 1
), passes AS (
  SELECT x.raceId, x.driverId AS ahead, y.driverId AS behind,
         EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = y.raceId AND p.driverId = y.driverId AND p.lap = y.lap) AS at_stop
  FROM moves x JOIN moves y ON x.raceId = y.raceId AND x.lap = y.lap AND x.before > y.before AND x.now < y.now
), made AS (SELECT raceId, ahead AS driverId, count(*) AS n, count(*) FILTER (WHERE at_stop) AS s FROM passes GROUP BY ALL),
suffered AS (SELECT raceId, behind AS driverId, count(*) AS n FROM passes GROUP BY ALL)
SELECT raceId, driverId, coalesce(made.n, 0) AS overtakes, coalesce(suffered.n, 0) AS overtaken, coalesce(made.s, 0) AS overtakes_at_stops
FROM (SELECT DISTINCT raceId, driverId FROM laps)
LEFT JOIN made USING (raceId, driverId) LEFT JOIN suffered USING (raceId, driverId)
"""
