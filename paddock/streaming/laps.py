"""Streaming jobs over lap rows: de-duplication and laps led.

A re-sent lap row may arrive at any time, so there is no watermark.  Stored
laps are told by their keys in the stored table itself, so nothing is kept in
the executors' memory for them (rows with equal keys are copies).  Laps led
need a state: one key per leading lap seen.  On a cluster, use the RocksDB state
store provider so that it lives on local disk rather than executor memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casts import as_int
from paddock.operators.sinks import source_slot, work_root
from paddock.operators.store import KeyedTable
from paddock.plans.racing import enough_partitions
from paddock.sources.tables import table_path
from paddock.streaming.sources import read_stream, run_to_end

LAP_KEY = ["raceId", "driverId", "lap"]
DRIVER_KEY = ["raceId", "driverId"]
LAPS_LED_SCHEMA = "raceId bigint, driverId bigint, laps_led bigint, first_led bigint, last_led bigint"


def start_lap_dedup(laps_stream: DataFrame, sink: str, checkpoint: str):
    """Append only the first arrival of every lap row to the Parquet table at ``sink``.

    Laps that are stored already are left out of each batch, so one that is
    replayed after a stop stores nothing twice.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        try:
            stored = batch.sparkSession.read.schema(batch.schema).parquet(sink).select(*[F.col(c).alias(f"_{c}") for c in LAP_KEY])
            batch = batch.join(stored, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LAP_KEY], "left_anti")
        except AnalysisException:  # nothing stored yet
            pass
        batch.repartition(enough_partitions(batch), *LAP_KEY).dropDuplicates(LAP_KEY).write.mode("append").parquet(sink)

    return (
        laps_stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_laps_led(laps_stream: DataFrame, table: KeyedTable, checkpoint: str):
    """Maintain laps led per (raceId, driverId) in ``table`` as lap rows arrive.

    Only leading laps are kept, de-duplicated by key, then counted in a
    streaming aggregate; each micro-batch brings the new totals of the keys it
    touched, which replace the stored ones (a replayed batch writes the same
    values again).
    """
    led = laps_stream.where(as_int("position") == 1).dropDuplicates(LAP_KEY)
    totals = led.groupBy("raceId", "driverId").agg(
        F.count("*").alias("laps_led"), F.min("lap").alias("first_led"), F.max("lap").alias("last_led")
    )

    def replace(stored: DataFrame, totals: DataFrame) -> DataFrame:
        return stored.join(totals, DRIVER_KEY, "left_anti").unionByName(totals)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, replace, [(f"batch-{batch_id}", None)])

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_dedup_lap_times(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, dest: str | None = None
) -> DataFrame:
    """Store each driver's lap once while lap rows stream in; returns the stored rows.

    ``dest`` holds the table and the stream's checkpoint, so a rerun resumes.
    """
    base = dest or work_root(spark, f"stream_dedup_lap_times/{source_slot(root)}")
    source = read_stream(spark, table_path(root, "lap_times"), max_files_per_trigger)
    run_to_end(start_lap_dedup(source, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def stream_laps_led(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, dest: str | None = None
) -> DataFrame:
    """Keep laps led per driver and race up to date while lap rows stream in; returns the stored table.

    ``dest`` holds the table and the stream's checkpoint, so a rerun resumes.
    """
    base = dest or work_root(spark, f"stream_laps_led/{source_slot(root)}")
    table = KeyedTable(spark, f"{base}/table", LAPS_LED_SCHEMA, DRIVER_KEY)
    source = read_stream(spark, table_path(root, "lap_times"), max_files_per_trigger)
    run_to_end(start_laps_led(source, table, f"{base}/checkpoint"))
    return table.current()
