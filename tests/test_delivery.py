"""Delivered-archive jobs against brute-force Python versions of the same result."""

import re

import pytest
from support import fit, parquet_rows, split_csv

from paddock.operators.standings import StandingsStore


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(root):
    return parquet_rows(root, "delivery_lines")


def _csv(lines):
    return [r for r in lines if r["member"].endswith(".csv")]


def _headers(lines):
    return {(r["archive"], r["member"]): r for r in _csv(lines) if r["line_no"] == 1}


def _table_headers(lines):
    best = {}
    for r in sorted(_headers(lines).values(), key=lambda r: (r["delivered_at"], r["archive"])):
        best.setdefault(re.sub(r"\.csv$", "", r["member"]), r)
    return best


def _kind(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in vals):
        return "int"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    import datetime as dt

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    if all(is_date(v) for v in vals):
        return "date"
    return "string"


def _nfields(line):
    return len(re.sub(r'"(?:[^"\\]|\\.)*"', "", line).split(","))


def _standings(lines):
    th = _table_headers(lines)["driver_standings"]
    names = split_csv(th["line"])
    out = []
    for r in _csv(lines):
        if r["member"] == "driver_standings.csv" and r["line_no"] > 1 and r["line"] != "":
            out.append((r["archive"], r["delivered_at"], r["line_no"], dict(zip(names, fit(split_csv(r["line"]), len(names))))))
    return out


def delivery_columns():
    return ("driverStandingsId", "raceId", "driverId", "points", "position", "positionText", "wins")


def _int(v, bits=32):
    if v is None or v == "\\N":
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = re.match(r"[+-]?([0-9]*)", t).group(1) or "0"
    n = sign * int(digits)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _double(v):
    if v is None or v == "\\N":
        return None
    t = v.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


def _latest(lines):
    best = {}
    for a, d, n, f in _standings(lines):
        sid = _int(f["driverStandingsId"], 64)
        key = (d, n, a)
        if sid not in best or key > best[sid][0]:
            best[sid] = (key, f)
    out = {}
    for sid, ((d, n, a), f) in best.items():
        pt = f["positionText"]
        out[sid] = (
            sid, _int(f["raceId"], 64), _int(f["driverId"], 64), _double(f["points"]), _int(f["position"]),
            None if pt == "\\N" else pt, _int(f["wins"]), a,
        )
    return out


def test_small_deliveries_do_not_rewrite_the_store(spark, tmp_path):
    def typed(ids, day):
        columns = "0L AS raceId", "0L AS driverId", "1D AS points", "1 AS position", "'1' AS positionText", "0 AS wins"
        rows = spark.range(*ids).selectExpr("id AS driverStandingsId", *columns, f"'day {day}' AS archive")
        return rows.selectExpr("*", f"timestamp_seconds({day}) AS delivered_at", "1L AS line_no")

    store = StandingsStore(spark, str(tmp_path), buckets=2)
    store.apply(typed((0, 400), 0), ["first"])
    for day in range(1, 13):
        store.apply(typed((350 + 50 * day, 401 + 50 * day), day), [f"day {day}"])  # one standing comes again the day after
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/data").count()
    assert written <= 3 * (400 + 12 * 51)
    rows = {r.driverStandingsId: r.archive for r in store.current().collect()}
    assert len(rows) == store.current().count() == 1001
    assert rows[0] == "day 0" and rows[450] == "day 2" and rows[1000] == "day 12"
