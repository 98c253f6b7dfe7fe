"""Learned models over the cleaned tables.

The finish model is a Spark ML logistic regression fitted by distributed
L-BFGS (partial gradients combined per task) on all but the latest seasons,
so its quality is measured on seasons it has not seen.  The lap-time model is
a robust additive model fitted with grouped medians, so it needs no list of
categories on the Spark driver however many races and drivers there are.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.casts import as_int
from paddock.operators.sinks import stored
from paddock.plans.racing import enough_partitions
from paddock.sources.tables import read_table

HELD_OUT_SEASONS = 0.2


def season_split(df: DataFrame, year: str = "year", held_out: float = HELD_OUT_SEASONS) -> DataFrame:
    """Mark the latest ``held_out`` share of seasons as 'test', the rest as 'train'.

    The cut-off year is one approximate quantile over the rows' seasons.
    """
    cut = df.agg(F.percentile_approx(year, 1.0 - held_out, 1000).alias("cut")).first().cut
    return df.withColumn("split", F.when(F.col(year) > F.lit(cut), "test").otherwise("train"))


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def finish_examples(spark: SparkSession, root: str) -> DataFrame:
    """One row per result: grid, qualifying place, team, circuit, season and whether the entry finished."""
    res = read_table(spark, root, "results").select(
        "resultId", "raceId", "driverId", "constructorId", as_int("grid").alias("grid"),
        as_int("position").isNotNull().cast("double").alias("finished"),
    )
    races = read_table(spark, root, "races").select("raceId", "circuitId", as_int("year").alias("year"))
    quali = (
        read_table(spark, root, "qualifying")
        .groupBy("raceId", "driverId")
        .agg(F.min(as_int("position")).alias("quali_pos"))
    )
    return (
        res.join(races, "raceId")
        .join(quali, ["raceId", "driverId"], "left")
        .where(F.col("year").isNotNull())
        .select(
            "resultId", "raceId", "driverId", "year", "finished",
            F.coalesce("grid", F.lit(0)).cast("double").alias("grid"),
            F.coalesce(F.col("grid") == 0, F.lit(False)).cast("double").alias("pit_lane_start"),
            F.coalesce("quali_pos", F.lit(0)).cast("double").alias("quali_pos"),
            F.col("quali_pos").isNull().cast("double").alias("no_quali"),
            F.col("constructorId").cast("string").alias("team"),
            F.col("circuitId").cast("string").alias("circuit"),
            F.col("year").cast("double").alias("season"),
        )
    )


def finish_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each entry finishes (is classified), learned from earlier seasons.

    Logistic regression on grid slot, pit-lane start, qualifying place, team,
    circuit and season; trained on all but the latest seasons and scored on
    every result.  Columns: resultId, raceId, driverId, year, split, finished
    (what happened) and p_finish.
    """
    data = season_split(finish_examples(spark, root))
    features = VectorAssembler(
        inputCols=["grid", "pit_lane_start", "quali_pos", "no_quali", "season", "team_vec", "circuit_vec"],
        outputCol="features",
    )
    lr = LogisticRegression(labelCol="finished", featuresCol="features", maxIter=25, regParam=0.01, standardization=True)
    model = Pipeline(stages=[*_categorical(["team", "circuit"]), features, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "resultId", "raceId", "driverId", F.col("year").cast("int").alias("year"), "split",
        F.col("finished").cast("boolean").alias("finished"),
        vector_to_array("probability")[1].alias("p_finish"),
    )


def lap_examples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct timed laps with their race's circuit and season."""
    laps = (
        read_table(spark, root, "lap_times")
        .select("raceId", "driverId", "lap", "milliseconds")  # the other columns of a lap's copies are equal too
        .repartition("raceId")
        .distinct()
        .select("raceId", "driverId", "lap", as_int("milliseconds").cast("bigint").alias("ms"))
        .where(F.col("ms") > 0)
    )
    races = read_table(spark, root, "races").select("raceId", "circuitId", as_int("year").alias("year"))
    return laps.join(races, "raceId").select("raceId", "driverId", "lap", "ms", "circuitId", "year")


def _median_effect(df: DataFrame, keys: list[str], target, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.percentile_approx(target, 0.5, 1000).alias(name))


def fit_lap_model(laps: DataFrame, rounds: int = 2) -> tuple[DataFrame, DataFrame, float]:
    """Robust additive model of log lap time: circuit-season level + driver effect + lap trend.

    Fitted by backfitting medians: each round re-estimates the circuit-season
    levels from what the driver effects leave, then the driver effects from
    what the levels leave.  Every step is a grouped approximate median (a
    mergeable sketch, combined inside each task, so a driver present in every
    race costs no more than any other) joined back to the laps.  The lap trend
    is one least-squares slope of the remaining residual on the lap number.
    Returns the level table, the driver table and the slope.  The effect
    tables are small (one row per circuit-season or driver) and are
    written and read back each round, so the plan does not grow with the rounds
    and Spark can broadcast them by their measured size.
    """
    with_d = laps.withColumn("d", F.lit(0.0))
    for _ in range(rounds):
        levels = stored(_median_effect(with_d, ["circuitId", "year"], F.col("y") - F.col("d"), "b"), "lap_levels")
        with_b = laps.join(levels, ["circuitId", "year"])
        drivers = stored(_median_effect(with_b, ["driverId"], F.col("y") - F.col("b"), "d"), "lap_drivers")
        with_d = laps.join(drivers, "driverId", "left").withColumn("d", F.coalesce("d", F.lit(0.0)))
    rest = laps.join(levels, ["circuitId", "year"]).join(drivers, "driverId").withColumn("r", F.col("y") - F.col("b") - F.col("d"))
    stats = rest.agg(F.covar_pop("r", "lap").alias("c"), F.var_pop("lap").alias("v")).first()
    slope = float(stats.c / stats.v) if stats.v else 0.0
    return levels, drivers, slope


def lap_time_anomaly_model(spark: SparkSession, root: str, threshold: float = 6.0, min_ratio: float = 1.5) -> DataFrame:
    """Flag lap times far from what a model of circuit, season, lap and driver predicts.

    The model is ``fit_lap_model``.  A lap is flagged when its residual
    exceeds ``threshold`` robust deviations (1.4826 x median absolute
    residual) of its race and it is at least ``min_ratio`` times slower or
    faster than predicted, as stoppage or incident laps are; ordinary pit laps
    stay unflagged.  Columns: raceId, driverId, lap, ms, expected_ms, residual
    (log of actual over expected), is_anomaly.
    """
    # Every fitting round and the scoring read the laps, so they are written once.
    laps = stored(lap_examples(spark, root), "lap_examples").withColumn("y", F.log(F.col("ms").cast("double")))
    levels, drivers, slope = fit_lap_model(laps)
    pred = F.col("b") + F.col("d") + F.lit(slope) * F.col("lap")
    # Dealt by race before the joins: the effects and predictions needn't be shuffled.
    scored = (
        laps.drop("y")
        .repartition(enough_partitions(laps), "raceId")
        .withColumn("y", F.log(F.col("ms").cast("double")))
        .join(levels, ["circuitId", "year"])
        .join(drivers, "driverId")
        .withColumn("prediction", pred)
        .withColumn("residual", F.col("y") - F.col("prediction"))
    )
    race = Window.partitionBy("raceId")
    med = F.percentile_approx("residual", 0.5, 1000).over(race)
    centred = scored.withColumn("centred", F.col("residual") - med)
    mad = F.percentile_approx(F.abs("centred"), 0.5, 1000).over(race)
    spread = F.greatest(mad * 1.4826, F.lit(1e-3))
    return centred.withColumn("score", F.col("centred") / spread).select(
        "raceId", "driverId", "lap", "ms",
        F.round(F.exp("prediction")).cast("bigint").alias("expected_ms"),
        "residual",
        ((F.abs("score") > threshold) & (F.abs("residual") > math.log(min_ratio))).alias("is_anomaly"),
    )
