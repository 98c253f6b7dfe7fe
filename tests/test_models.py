"""Learned models: held-out quality and agreement with plainly visible anomalies."""

from pyspark.sql import functions as F

from paddock.plans import models


def test_finish_probability_beats_base_rate_on_held_out_seasons(spark, data_dir):
    scored = models.finish_probability_model(spark, f"{data_dir}/sf0.1").cache()
    assert scored.where("p_finish < 0 OR p_finish > 1").count() == 0
    base = scored.where(F.col("split") == "train").agg(F.avg(F.col("finished").cast("double"))).first()[0]
    test = scored.where(F.col("split") == "test")
    assert test.count() > 0

    def log_loss(p):
        y = F.col("finished").cast("double")
        q = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return test.agg(F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q)))).first()[0]

    assert log_loss(F.col("p_finish")) < log_loss(F.lit(base))


def test_lap_time_anomalies_catch_stoppage_laps(spark, sf):
    scored = models.lap_time_anomaly_model(spark, sf).cache()
    total = scored.count()
    flagged = scored.where("is_anomaly").count()
    assert 0 < flagged < 0.05 * total
    # Laps of ten minutes or more are stoppages in this data; the model must flag them.
    long_laps = scored.where("ms >= 600000")
    assert long_laps.count() > 0
    assert long_laps.where("NOT is_anomaly").count() == 0


def test_finish_probability_scores_every_odd_result(spark, data_dir):
    odd = f"{data_dir}/odd"
    scored = models.finish_probability_model(spark, odd)
    assert scored.where("p_finish IS NULL").count() == 0
    assert scored.count() == spark.read.parquet(f"{odd}/results.parquet").join(
        spark.read.parquet(f"{odd}/races.parquet").where("year IS NOT NULL").select("raceId"), "raceId"
    ).count()


def test_finish_probability_learns_from_the_grid(spark, tmp_path):
    # Made up for the test: whoever starts in the first ten finishes.
    races = spark.range(60).selectExpr("id AS raceId", "id % 3 AS circuitId", "2000 + id div 3 AS year")
    entries = races.selectExpr("raceId", "explode(sequence(1, 20)) AS grid").selectExpr(
        "raceId * 100 + grid AS resultId", "raceId", "grid AS driverId", "grid % 4 AS constructorId", "grid",
        "if(grid <= 10, '1', '\\\\N') AS position",
    )
    empty = spark.createDataFrame([], "raceId long, driverId long, position string")
    for name, df in {"races": races, "results": entries, "qualifying": empty}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    held_out = models.finish_probability_model(spark, str(tmp_path)).where("split = 'test'")
    assert held_out.groupBy("finished").agg(F.min("p_finish").alias("low"), F.max("p_finish").alias("high")).count() == 2
    assert held_out.where("finished").agg(F.min("p_finish")).first()[0] > held_out.where("not finished").agg(F.max("p_finish")).first()[0]


def test_lap_examples_hold_what_the_model_needs(spark, sf):
    """Texts that repeat the lap time, and values worked out from it, aren't shuffled or stored."""
    laps = models.lap_examples(spark, sf)
    assert laps.columns == ["raceId", "driverId", "lap", "ms", "circuitId", "year"]
    assert laps.count() == laps.select("raceId", "driverId", "lap").distinct().count()
