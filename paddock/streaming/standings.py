"""Streaming ingest of archive lines into the driver standings tables.

Lines may arrive in any order and in any batches, headers included, so a
record is recognised by its position (line 1 of a member is the header) and
split into the declared standings columns, never by looking for its
member's header first.  Both jobs keep their progress in a checkpoint: the
parsed-lines table is an exactly-once file sink, and the latest-standings
table is upserted per micro-batch under the latest-delivery rule, which is
idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import source_slot, work_root
from paddock.operators.standings import STANDINGS_COLUMNS, StandingsStore, merge, public_columns, type_standings
from paddock.sources.delivery import is_data_line, with_fields
from paddock.sources.tables import table_path
from paddock.streaming.sources import read_stream, run_to_end

STANDINGS_MEMBER = "driver_standings.csv"


def standings_records(lines: DataFrame) -> DataFrame:
    """Data lines of ``driver_standings.csv`` members split into the seven standings columns (text)."""
    data = lines.where((F.col("member") == STANDINGS_MEMBER) & is_data_line())
    columns = [F.col("fields")[i].alias(c) for i, c in enumerate(STANDINGS_COLUMNS)]
    return with_fields(data, len(STANDINGS_COLUMNS)).select("archive", "delivered_at", "line_no", *columns)


def start_standings_ingest(lines_stream: DataFrame, sink: str, checkpoint: str):
    """Append every parsed standings line to the Parquet table at ``sink``, exactly once."""
    rows = standings_records(lines_stream).drop("delivered_at")
    return (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_latest_standings(lines_stream: DataFrame, store: StandingsStore, checkpoint: str):
    """Upsert each micro-batch of standings lines into ``store``; a late, older line never wins."""
    typed = type_standings(standings_records(lines_stream))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, merge, [(f"batch-{batch_id}", None)])

    return typed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_delivery_ingest(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, dest: str | None = None
) -> DataFrame:
    """Parse archive lines into the standings table as they arrive; returns the table written so far.

    ``dest`` holds the table and the stream's checkpoint; running again with
    the same ``dest`` resumes after the last line already ingested.
    """
    base = dest or work_root(spark, f"stream_delivery_ingest/{source_slot(root)}")
    source = read_stream(spark, table_path(root, "delivery_lines"), max_files_per_trigger)
    run_to_end(start_standings_ingest(source, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def stream_standings_latest(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, dest: str | None = None
) -> DataFrame:
    """Keep the latest delivery of every standing while archive lines stream in; returns the stored table.

    ``dest`` holds the store and the stream's checkpoint, so a rerun resumes.
    """
    base = dest or work_root(spark, f"stream_standings_latest/{source_slot(root)}")
    store = StandingsStore(spark, f"{base}/store")
    source = read_stream(spark, table_path(root, "delivery_lines"), max_files_per_trigger)
    run_to_end(start_latest_standings(source, store, f"{base}/checkpoint"))
    return public_columns(store.current())
