"""Cleaning and conversion jobs against DuckDB statements of the same result."""

from support import assert_same

from paddock.plans import casting


def test_null_markers(spark, sf):
    out = casting.results_without_markers(spark, sf)
    assert_same(out, sf, casting.NULL_MARKERS_SQL)
    assert out.where(" OR ".join(f"`{c}` = '\\\\N'" for c, t in out.dtypes if t == "string")).count() == 0


def test_conform_table(spark, sf):
    out = casting.conformed_results(spark, sf)
    assert [t for _, t in out.dtypes] == [
        "bigint", "bigint", "bigint", "bigint", "int", "int", "int", "string", "int", "double", "int", "string",
        "int", "int", "int", "string", "double", "bigint",
    ]
    assert_same(out, sf, casting.CONFORMED_RESULTS_SQL)


def test_null_rows(spark, sf):
    assert_same(casting.unplaced_results(spark, sf), sf, casting.UNPLACED_RESULTS_SQL)


def test_cast_int(spark, sf):
    assert_same(casting.results_integer_columns(spark, sf), sf, casting.RESULTS_INTEGER_COLUMNS_SQL)


def test_cast_double(spark, sf):
    assert_same(casting.duration_and_speed_doubles(spark, sf), sf, casting.DURATION_AND_SPEED_DOUBLES_SQL)


def test_cast_text(spark, sf):
    assert_same(casting.driver_codes_as_text(spark, sf), sf, casting.DRIVER_CODES_AS_TEXT_SQL)


def test_cast_date(spark, sf):
    assert_same(casting.race_dates(spark, sf), sf, casting.RACE_DATES_SQL)


def test_cast_timestamp(spark, sf):
    assert_same(casting.driver_birth_timestamps(spark, sf), sf, casting.DRIVER_BIRTH_TIMESTAMPS_SQL)


def test_clock_timestamp(spark, sf):
    assert_same(casting.pit_stop_clock_timestamps(spark, sf), sf, casting.PIT_STOP_CLOCK_TIMESTAMPS_SQL)


def test_elapsed_millis(spark, sf):
    assert_same(casting.lap_time_millis(spark, sf), sf, casting.LAP_TIME_MILLIS_SQL)


def test_null_profile(spark, sf):
    assert_same(casting.results_null_profile(spark, sf), sf, casting.RESULTS_NULL_PROFILE_SQL)


def test_preview(spark, sf):
    assert_same(casting.first_races(spark, sf), sf, casting.FIRST_RACES_SQL, ordered=True)
