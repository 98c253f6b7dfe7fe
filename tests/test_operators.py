"""Small operators on rows invented here: null rows, preview, conform rules, contracts."""

import pytest

from paddock.operators.conform import conform, conform_dataset
from paddock.operators.contracts import contract, shipped_contracts
from paddock.operators.profile import column_report, null_profile, preview, rows_with_null, validate_dataset


def test_rows_with_null_and_preview(spark):
    df = spark.createDataFrame([(3, None), (1, "a"), (2, None)], "k int, v string")
    assert sorted(r.k for r in rows_with_null(df, "v").collect()) == [2, 3]
    assert [r.k for r in preview(df, 2, order_by=["k"]).collect()] == [1, 2]
    assert preview(df, 2).count() == 2


def test_conform_matches_names_exactly_and_keeps_extras(spark):
    df = spark.createDataFrame([("1", "7", "x")], "RaceID string, driverId string, extra string")
    out = conform(df, contract("results"))
    assert out.columns == ["RaceID", "driverId", "extra"]
    assert dict(out.dtypes) == {"RaceID": "string", "driverId": "bigint", "extra": "string"}


def test_conform_is_idempotent_and_keeps_rows(spark):
    df = spark.createDataFrame([("1", "2.0", "\\N"), ("x", "-1.9", "7")], "resultId string, grid string, number string")
    once = conform(df, contract("results"))
    twice = conform(once, contract("results"))
    assert once.collect() == twice.collect()
    assert [tuple(r) for r in once.collect()] == [(1, 2, None), (None, -1, 7)]


def test_conform_dataset_passes_undeclared_tables(spark):
    a = spark.createDataFrame([("1", "\\N")], "statusId string, status string")
    b = spark.createDataFrame([("\\N", 5)], "note string, n int")
    out = conform_dataset({"status": a, "notes": b}, shipped_contracts())
    assert [tuple(r) for r in out["status"].collect()] == [(1, None)]
    assert [tuple(r) for r in out["notes"].collect()] == [(None, 5)]
    assert out["notes"].dtypes == [("note", "string"), ("n", "int")]


def test_reports_keep_zero_counts_and_empty_tables(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert null_profile(empty).count() == 0
    rows = {(r.column_name, r.null_count) for r in validate_dataset({"t": empty}).collect()}
    assert rows == {("a", 0), ("b", 0)}
    ordinals = [r.ordinal for r in column_report(empty, "t").orderBy("ordinal").collect()]
    assert ordinals == [1, 2]


def test_contract_ids_are_wide_and_overrides_apply():
    c = contract("pit_stops", overrides={"duration": "elapsed_ms"})
    assert c["raceId"] == "bigint" and c["stop"] == "int" and c["duration"] == "elapsed_ms"
    assert contract("pit_stops", wide_ids=False)["raceId"] == "int"
    assert shipped_contracts()["pit_stops"]["time"] == "clock"
    assert contract("no_such_table") == {}
    with pytest.raises(KeyError):
        contract("results")["nope"]
