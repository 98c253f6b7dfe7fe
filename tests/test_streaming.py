"""Streaming jobs: rows arrive shuffled, in several files, with re-sent copies and a restart midway."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
from support import duck
from paddock.operators.store import KeyedTable
from paddock.plans import racing
from paddock.streaming import laps as lap_streams
from paddock.streaming import standings as standing_streams
from paddock.streaming.sources import read_stream, run_to_end


def _land(table_path, landing, parts=6, seed=7):
    """Split a table into shuffled files; return a function that lands part i, plus a re-sent copy of part 0."""
    t = pq.read_table(table_path)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [t.take(idx[i::parts]) for i in range(parts)]
    os.makedirs(landing, exist_ok=True)

    def land(i, name=None):
        pq.write_table(chunks[i], os.path.join(landing, name or f"part-{i:03d}.parquet"))

    return land, parts


def _run_in_two_goes(spark, tmp_path, table, start):
    landing = str(tmp_path / "landing")
    land, parts = _land(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{table}.parquet"), landing)
    for i in range(parts // 2):
        land(i)
    run_to_end(start(read_stream(spark, landing, 1)))
    for i in range(parts // 2, parts):
        land(i)
    land(0, "resent-000.parquet")
    run_to_end(start(read_stream(spark, landing, 1)))


def test_stream_laps_led_equals_batch(spark, data_dir, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), lap_streams.LAPS_LED_SCHEMA, lap_streams.DRIVER_KEY)
    ck = str(tmp_path / "ck")
    _run_in_two_goes(spark, tmp_path, "lap_times", lambda s: lap_streams.start_laps_led(s, table, ck))
    got = sorted(tuple(r) for r in table.current().collect())
    expected = sorted(tuple(r) for r in racing.laps_led(spark, f"{data_dir}/odd").collect())
    assert got == expected


def test_stream_dedup_lap_times_equals_distinct(spark, data_dir, tmp_path):
    sink, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_in_two_goes(spark, tmp_path, "lap_times", lambda s: lap_streams.start_lap_dedup(s, sink, ck))
    got = Counter(tuple(r) for r in spark.read.parquet(sink).collect())
    _, rows = duck(f"{data_dir}/odd", "SELECT DISTINCT * FROM lap_times")
    assert got == Counter(tuple(r) for r in rows)


def stream_count(df):
    return df.count()


def test_stream_jobs_resume_from_dest(spark, sf, tmp_path):
    dest = str(tmp_path / "laps_led")
    first = sorted(tuple(r) for r in lap_streams.stream_laps_led(spark, sf, dest=dest).collect())
    again = sorted(tuple(r) for r in lap_streams.stream_laps_led(spark, sf, dest=dest).collect())
    assert first == again == sorted(tuple(r) for r in racing.laps_led(spark, sf).collect())


def test_stream_state_is_kept_per_source(spark, data_dir):
    small = lap_streams.stream_dedup_lap_times(spark, f"{data_dir}/sf0.001").count()
    larger = lap_streams.stream_dedup_lap_times(spark, f"{data_dir}/sf0.01").count()
    assert small == duck(f"{data_dir}/sf0.001", "SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)")[1][0][0]
    assert larger == duck(f"{data_dir}/sf0.01", "SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)")[1][0][0]


def test_stream_jobs_read_tables_of_several_files(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/odd", str(tmp_path / "tables")
    for table in ("lap_times", "delivery_lines"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    for job in (lap_streams.stream_laps_led, lap_streams.stream_dedup_lap_times, standing_streams.stream_delivery_ingest, standing_streams.stream_standings_latest):
        whole, parts = (Counter(tuple(r) for r in job(spark, r, dest=str(tmp_path / job.__name__ / n)).collect()) for n, r in (("one", source), ("many", root)))
        assert whole == parts, job.__name__


def test_stored_laps_are_known_without_the_stream_state(spark, sf, tmp_path):
    """Reading all laps again, as after the loss of a checkpoint, stores none of them twice."""
    sink = str(tmp_path / "table")
    for checkpoint in ("first", "second"):
        run_to_end(lap_streams.start_lap_dedup(read_stream(spark, f"{sf}/lap_times.parquet"), sink, str(tmp_path / checkpoint)))
    assert Counter(tuple(r) for r in spark.read.parquet(sink).collect()) == Counter(tuple(r) for r in duck(sf, "SELECT DISTINCT * FROM lap_times")[1])
