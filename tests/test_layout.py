"""Clustered snapshots, repeatable samples and decided championships against plain versions of their rules."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from support import assert_same, parquet_rows

from paddock.operators.layout import smallest_draws, write_clustered
from paddock.plans import racing, snapshots


def test_clustered_laps_skip_files(spark, sf, tmp_path):
    out = snapshots.clustered_laps(spark, sf, str(tmp_path)).collect()
    stored = spark.read.parquet(f"{tmp_path}/lap_times")
    rows = parquet_rows(sf, "lap_times")
    assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r.values()) for r in rows)
    files = len(stored.inputFiles())
    assert files >= 16
    for name in ("raceId", "driverId"):
        found = {r.value: r for r in out if r.column_name == name}
        assert {v: r.row_count for v, r in found.items()} == Counter(r[name] for r in rows)
        assert sum(r.files_read for r in found.values()) / len(found) <= files / 2


def test_clustering_of_few_and_missing_values(spark, tmp_path):
    rows = [(None, 1), (5, None), (5, 1), (None, None)] * 3
    path = write_clustered(spark.createDataFrame(rows, "a int, b int"), str(tmp_path), "t", ["a", "b"], 4)
    assert Counter(tuple(r) for r in spark.read.parquet(path).collect()) == Counter(rows)


def test_sampled_laps(spark, data_dir):
    for d in ("sf0.01", "odd"):
        assert_same(snapshots.sampled_laps(spark, f"{data_dir}/{d}"), f"{data_dir}/{d}", snapshots.STRATIFIED_LAP_SAMPLE_SQL)


def test_samples_of_parts_give_the_sample_of_the_whole(spark):
    rows = spark.range(1000).withColumn("g", F.col("id") % 3)
    draw = F.sha2(F.col("id").cast("string"), 256)
    take = lambda df: smallest_draws(df, ["g"], draw, 7)
    parts = take(rows.where("id < 300")).unionByName(take(rows.where("id >= 300"))).drop("draw_rank")
    assert sorted(take(parts).collect()) == sorted(take(rows.repartition(5)).collect())


def test_championship_decided(spark, data_dir):
    for d in ("odd", "sf0.01"):
        root = f"{data_dir}/{d}"
        races = {r["raceId"]: r for r in parquet_rows(root, "races")}
        scores = defaultdict(lambda: defaultdict(Counter))
        for r in parquet_rows(root, "results"):
            if r["raceId"] in races:
                race = races[r["raceId"]]
                scores[race["year"]][race["round"], r["raceId"]][r["driverId"]] += r["points"] or 0
        expected = {}
        for year, season in scores.items():
            order, totals = sorted(season), Counter({driver: 0 for race in season.values() for driver in race})
            expected[year] = (year, len(order), None, None, None, None)
            for i, race in enumerate(order):
                for driver, points in season[race].items():
                    totals[driver] += points
                left = sum(max(0, *season[r].values(), 0) for r in order[i + 1 :])
                (champion, most), *others = totals.most_common()
                if all(most > points + left for _, points in others):
                    expected[year] = (year, len(order), race[1], len(order) - i - 1, champion, most - others[0][1] if others else None)
                    break
        assert {r.year: tuple(r) for r in racing.championship_decided(spark, root).collect()} == expected
