"""Properties: conversions against a plain statement of their rules, and plan shapes."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.casts import as_double, as_int
from paddock.functions.markers import normalize_nulls
from paddock.operators.conform import conform
from paddock.operators.contracts import contract
from paddock.operators.profile import column_report
from paddock.sources.csv import read_csv

TEXT = st.text(alphabet="0123456789+-.eE \tNa\\", max_size=8)


def int_rule(v, bits=32):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    digits = re.match(r"[+-]?([0-9]*)", t).group(1) or "0"
    n = -int(digits) if t.startswith("-") else int(digits)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def double_rule(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    if t == "NaN":
        return "NaN"
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT, min_size=40, max_size=120))
def test_integer_and_double_readers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", as_int("t").alias("i"), as_double("t").alias("d")).collect()
    for r in rows:
        assert r.i == int_rule(r.t), r.t
        expected = double_rule(r.t)
        if expected == "NaN":
            assert r.d != r.d
        else:
            assert r.d == expected, r.t


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_profile_scans_each_table_once(spark, sf, capsys):
    df = spark.read.parquet(f"{sf}/results.parquet")
    plan = _plan(column_report(df, "results"), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_scan_clean_conform_has_no_shuffle_or_python(spark, tmp_path, capsys):
    path = tmp_path / "r.csv"
    path.write_text("resultId,grid,time\n1,2,\\N\n")
    df = conform(normalize_nulls(read_csv(spark, str(path))), contract("results"))
    plan = _plan(df, capsys)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
