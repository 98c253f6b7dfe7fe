"""Race analytics against DuckDB statements and brute-force versions of the same result."""

import pytest
from support import assert_same, duck

from paddock.operators.components import connected_components
from paddock.plans import racing

CASES = [
    (racing.race_results_enriched, racing.RACE_RESULTS_ENRICHED_SQL),
    (racing.driver_season_points, racing.DRIVER_SEASON_POINTS_SQL),
    (racing.constructor_season_points, racing.CONSTRUCTOR_SEASON_POINTS_SQL),
    (racing.driver_career_summary, racing.DRIVER_CAREER_SUMMARY_SQL),
    (racing.positions_gained, racing.POSITIONS_GAINED_SQL),
    (racing.status_breakdown, racing.STATUS_BREAKDOWN_SQL),
    (racing.lap_time_stats, racing.LAP_TIME_STATS_SQL),
    (racing.fastest_lap_per_race, racing.FASTEST_LAP_PER_RACE_SQL),
    (racing.circuit_lap_record, racing.CIRCUIT_LAP_RECORD_SQL),
    (racing.laps_led, racing.LAPS_LED_SQL),
    (racing.lap_gap_to_leader, racing.LAP_GAP_TO_LEADER_SQL),
    (racing.stint_summary, racing.STINT_SUMMARY_SQL),
    (racing.pit_stop_summary, racing.PIT_STOP_SUMMARY_SQL),
    (racing.pit_stop_wall_clock, racing.PIT_STOP_WALL_CLOCK_SQL),
    (racing.qualifying_best_time, racing.QUALIFYING_BEST_TIME_SQL),
    (racing.qualifying_grid_comparison, racing.QUALIFYING_GRID_COMPARISON_SQL),
    (racing.driver_age_at_race, racing.DRIVER_AGE_AT_RACE_SQL),
    (racing.head_to_head_teammates, racing.HEAD_TO_HEAD_TEAMMATES_SQL),
    (racing.points_streaks, racing.POINTS_STREAKS_SQL),
    (racing.race_overtakes, racing.RACE_OVERTAKES_SQL),
    (racing.race_weekend_schedule, racing.RACE_WEEKEND_SCHEDULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_duckdb_on_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_teammate_components_brute_force(spark, sf):
    _, rows = duck(sf, "SELECT raceId, constructorId, driverId FROM results")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for race, team, driver in rows:
        parent.setdefault(driver, driver)
        groups.setdefault((race, team), []).append(driver)
    for members in groups.values():
        for d in members[1:]:
            a, b = find(members[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    got = {r.driverId: (r.component, r.size) for r in racing.teammate_components(spark, sf).collect()}
    assert got == {d: (c, size[c]) for d, c in comp.items()}


def test_connected_components_on_a_long_chain(spark):
    # A made-up chain 1-2-3-...-60, a pair 100-101, a hub, and links that join nothing.
    links = [(i, i + 1) for i in range(1, 60)] + [(101, 100), (7, 6), (5, 5), (None, 3)] + [(300, i) for i in range(200, 230)]
    hub = {i: 200 for i in (*range(200, 230), 300)}
    for task_links in (1_000_000, 5):  # joined in one task, or contracted first
        found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b", task_links)
        assert {r.node: r.component for r in found.collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, **hub}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_spans_cover_each_number_once(spark):
    stretches = [(a, b) for a in range(1, 40) for b in range(a + 1, 41)] + [(1, 3000), (777, 2999)]
    df = spark.createDataFrame(stretches, "a long, b long")
    for r in df.select("a", "b", racing.spans("a", "b").alias("blocks")).collect():
        assert sorted(n for k, block in r.blocks for n in range(block << k, block + 1 << k)) == list(range(r.a, r.b))
        assert len(r.blocks) <= 2 * (r.b - r.a).bit_length()


def test_partitions_grow_with_the_rows(spark):
    """A task's share of the laps stays the same, however many there are."""
    assert racing.enough_partitions(spark.range(100_000), 100) == 1000
    assert racing.enough_partitions(spark.range(10), 100) == spark.sparkContext.defaultParallelism
