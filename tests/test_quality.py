"""Validation and profiling jobs against DuckDB statements and brute-force versions."""

import datetime as dt
import re
from collections import Counter

import pytest
from support import duck, parquet_rows

from paddock.operators.contracts import GRAIN, shipped_contracts
from paddock.plans import quality
from paddock.sources.tables import SCANNED_TABLES

DUCK_TYPES = {"BIGINT": "bigint", "VARCHAR": "string", "DOUBLE": "double", "TIMESTAMP WITH TIME ZONE": "timestamp"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


def _columns(root, table):
    _, rows = duck(root, f"DESCRIBE SELECT * FROM {table}")
    return [(r[0], r[1]) for r in rows]


def test_validation_report(spark, root):
    expected = set()
    for t in SCANNED_TABLES:
        cols = _columns(root, t)
        counts = duck(root, "SELECT " + ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c, _ in cols) + f" FROM {t}")[1][0]
        for i, ((c, ty), n) in enumerate(zip(cols, counts)):
            expected.add((t, c, i + 1, DUCK_TYPES[ty], n))
    got = {tuple(r) for r in quality.validation_report(spark, root).collect()}
    assert got == expected


def test_marker_count_report(spark, root):
    expected = set()
    for t in SCANNED_TABLES:
        cols = [c for c, ty in _columns(root, t) if ty == "VARCHAR"]
        sel = ", ".join(f"count(*) FILTER (WHERE \"{c}\" = '\\N'), count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols)
        row = duck(root, f"SELECT {sel} FROM {t}")[1][0]
        for i, c in enumerate(cols):
            expected.add((t, c, row[2 * i], row[2 * i + 1]))
    got = {tuple(r) for r in quality.marker_count_report(spark, root).collect()}
    assert got == expected


def test_cleaned_validation_report_laws(spark, root):
    raw = {(r.table_name, r.column_name): r.null_count for r in quality.validation_report(spark, root).collect()}
    markers = {(r.table_name, r.column_name): r.marker_count for r in quality.marker_count_report(spark, root).collect()}
    got = {(r.table_name, r.column_name): r for r in quality.cleaned_validation_report(spark, root).collect()}
    assert set(got) == set(raw)
    for k, r in got.items():
        assert r.null_count >= raw[k] + markers.get(k, 0)
    assert got[("drivers", "dob")].dtype == "timestamp"
    assert got[("races", "date")].dtype == "date"
    assert got[("pit_stops", "time")].dtype == "timestamp"
    assert got[("results", "number")].dtype == "int"
    assert got[("results", "resultId")].dtype == "bigint"
    assert got[("lap_times", "time")].null_count == duck(root, "SELECT count(*) FROM lap_times")[1][0][0]
    summary = {(r.table_name, r.column_name): r for r in quality.conformed_dataset_summary(spark, root).collect()}
    rows = {t: duck(root, f"SELECT count(*) FROM {t}")[1][0][0] for t in SCANNED_TABLES}
    for (t, c), r in summary.items():
        assert r.non_null_count + got[(t, c)].null_count == rows[t]
        assert (r.ordinal, r.dtype) == (got[(t, c)].ordinal, got[(t, c)].dtype)


def _int_ok(v, bits=32):
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return False
    n = int(re.match(r"[+-]?([0-9]*)", t).group(1) or "0")
    return -(2 ** (bits - 1)) <= (-n if t.startswith("-") else n) < 2 ** (bits - 1)


def _date_ok(v):
    m = re.fullmatch(r"\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\s*", v) or re.fullmatch(r"\s*([0-9]{4})()()\s*", v)
    if not m:
        return False
    try:
        dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
        return True
    except ValueError:
        return False


def _clock_ok(v):
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", v)
    return bool(m) and int(m.group(1)) <= 23


def _elapsed_ok(v):
    return bool(re.fullmatch(r"(?:(?:[0-9]+:)?[0-9]+:)?[0-9]+\.[0-9]{3}", v))


CHECKS = {
    "int": _int_ok,
    "bigint": lambda v: _int_ok(v, 64),
    "double": lambda v: bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN", v.strip())),
    "date": _date_ok,
    "midnight": lambda v: _date_ok(v) and not re.fullmatch(r"\s*[0-9]{4}-[0-9]{1,2}\s*", v),
    "timestamp": lambda v: _date_ok(v) and not re.fullmatch(r"\s*[0-9]{4}-[0-9]{1,2}\s*", v),
    "clock": _clock_ok,
    "elapsed_ms": _elapsed_ok,
}


def _failures(root, contracts):
    out = []
    for t in SCANNED_TABLES:
        for row in parquet_rows(root, t):
            for c, kind in contracts[t].items():
                if c not in row or kind == "string":
                    continue
                v = row[c]
                if v is None or v == "\\N":
                    continue
                if not CHECKS[kind](str(v)):
                    out.append((t, "|".join(str(row[k]) for k in GRAIN[t]), c, str(v)))
    return out


def test_cast_failure_report(spark, root):
    fails = _failures(root, shipped_contracts())
    expected = {}
    for t, _, c, v in fails:
        expected.setdefault((t, c), []).append(v)
    expected = {k: (len(v), len(set(v)), min(v)) for k, v in expected.items()}
    got = {(r.table_name, r.column_name): (r.failures, r.distinct_failures, r.example) for r in quality.cast_failure_report(spark, root).collect()}
    assert got == expected
    assert ("lap_times", "time") in got


def test_quarantine_bad_rows(spark, root, tmp_path):
    dest = str(tmp_path / "q")
    got = Counter(tuple(r) for r in quality.quarantine_bad_rows(spark, root, dest).collect())
    expected = Counter(_failures(root, quality.quarantine_contracts()))
    assert got == expected
    for t in SCANNED_TABLES:
        total = duck(root, f"SELECT count(*) FROM {t}")[1][0][0]
        clean = spark.read.parquet(f"{dest}/clean/{t}").count()
        held = spark.read.parquet(f"{dest}/quarantine/{t}").count()
        assert clean + held == total


def test_key_uniqueness_check(spark, root):
    got = {r.table_name: tuple(r)[1:] for r in quality.key_uniqueness_check(spark, root).collect()}
    for t in SCANNED_TABLES:
        rows = parquet_rows(root, t)
        keys = GRAIN[t]
        per_key = {}
        for r in rows:
            per_key.setdefault(tuple(r[k] for k in keys), set()).add(tuple(sorted((k, str(v)) for k, v in r.items())))
        counts = Counter(tuple(r[k] for k in keys) for r in rows)
        exp = (",".join(keys), len(rows), len(counts), sum(1 for n in counts.values() if n > 1), sum(1 for s in per_key.values() if len(s) > 1))
        assert got[t] == exp, t


def test_exact_duplicate_rows(spark, root):
    got = {r.table_name: tuple(r)[1:] for r in quality.exact_duplicate_rows(spark, root).collect()}
    for t in (*SCANNED_TABLES, "delivery_lines"):
        n, d = duck(root, f"SELECT (SELECT count(*) FROM {t}), (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")[1][0]
        assert got[t] == (n, d, n - d), t


def test_orphan_reference_check(spark, root):
    got = {r.child: tuple(r)[1:] for r in quality.orphan_reference_check(spark, root).collect()}
    assert len(got) == len(quality.REFERENCES)
    for child, col, parent in quality.REFERENCES:
        n, d = duck(
            root,
            f"SELECT count(*), count(DISTINCT {col}) FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL)",
        )[1][0]
        assert got[f"{child}.{col}"] == (f"{parent}.{col}", n, d)


def test_approx_distinct_within_five_percent(spark, root):
    got = {(r.table_name, r.column_name): r.approx_distinct for r in quality.approx_distinct_profile(spark, root).collect()}
    for t in (*SCANNED_TABLES, "delivery_lines"):
        for c, _ in _columns(root, t):
            exact = duck(root, f'SELECT count(DISTINCT "{c}") FROM {t}')[1][0][0]
            assert abs(got[(t, c)] - exact) <= 0.05 * exact, (t, c, got[(t, c)], exact)


def test_top_values_profile(spark, root):
    got = {tuple(r) for r in quality.top_values_profile(spark, root).collect()}
    expected = set()
    for t in SCANNED_TABLES:
        for c, ty in _columns(root, t):
            if ty != "VARCHAR":
                continue
            rows = duck(
                root,
                f'SELECT v, n FROM (SELECT "{c}" AS v, count(*) AS n FROM {t} WHERE "{c}" IS NOT NULL GROUP BY 1) '
                f"ORDER BY n DESC, encode(v) ASC LIMIT 5",
            )[1]
            expected |= {(t, c, i + 1, v, n) for i, (v, n) in enumerate(rows)}
    assert got == expected


def test_schema_drift_report(spark, root):
    got = {(r.table_name, r.column_name): (r.ordinal, r.state) for r in quality.schema_drift_report(spark, root).collect()}
    assert got[("results", "resultId")] == (1, "match")
    assert got[("driver_standings", "wins")] == (7, "match")
    assert got[("seasons", "year")] == (1, "match")
    assert all(state == "undeclared" for (t, _), (_, state) in got.items() if t == "standings_copy.csv")
    scanned_states = {state for (t, _), (_, state) in got.items() if t in SCANNED_TABLES}
    assert scanned_states <= {"match", "extra", "missing", "case_only"}


def test_duplicate_key_and_orphan_reports_match_duckdb(spark, root):
    from support import assert_same

    assert_same(quality.exact_duplicate_rows(spark, root), root, quality.EXACT_DUPLICATE_ROWS_SQL)
    assert_same(quality.key_uniqueness_check(spark, root), root, quality.KEY_UNIQUENESS_CHECK_SQL)
    assert_same(quality.orphan_reference_check(spark, root), root, quality.ORPHAN_REFERENCE_CHECK_SQL)
