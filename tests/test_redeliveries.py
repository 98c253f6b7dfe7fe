"""Row histories and running profiles of redelivered bundles against plain Python versions of their rules."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timezone

import pytest
from support import fit, parquet_rows, split_csv

from paddock.operators.history import valid_at
from paddock.plans.redeliveries import bundle_row_history, bundle_running_profile


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def accepted(root):
    """Per path its accepted deliveries in order: time and, per table, the header and the records."""
    files = defaultdict(lambda: defaultdict(list))
    for r in sorted(parquet_rows(root, "bundle_lines"), key=lambda r: r["line_no"]):
        files[r["path"], r["delivered_at"]][r["member"]].append(r["line"])
    out = defaultdict(list)
    for (path, at), members in sorted(files.items()):
        tables = {m[:-4]: x for m, x in members.items() if m.endswith(".csv")}
        if all(any(line is not None for line in x) for x in tables.values()):
            found = {}
            for name, lines in tables.items():
                header, *records = [split_csv(line) for line in lines if line]
                found[name] = header, [fit(r, len(header))[: len(header)] for r in records]
            out[path].append((at, found))
    return out


def test_periods_of_every_row(spark, root):
    expected, standing = set(), defaultdict(dict)
    for path, steps in accepted(root).items():
        counts = [
            Counter((t, tuple(f"{n}={v}" for n, v in sorted(zip(header, r)) if v not in (None, "\\N"))) for t, (header, rows) in tables.items() for r in rows)
            for _, tables in steps
        ]
        for i, (at, _) in enumerate(steps):
            standing[at][path] = counts[i]
            for row, copies in counts[i].items():
                if not i or counts[i - 1][row] != copies:
                    end = next((steps[j][0] for j in range(i + 1, len(steps)) if counts[j][row] != copies), None)
                    expected.add((path, *row, copies, at, end))
    utc = lambda t: t and t.replace(tzinfo=timezone.utc)
    history = bundle_row_history(spark, root)
    got = {(r.path, r.table_name, tuple(r.fields), r.copies, utc(r.valid_from), utc(r.valid_to)) for r in history.collect()}
    assert got == expected
    at = sorted(standing)[-1]
    rows = Counter((r.path, r.table_name, tuple(r.fields)) for r in valid_at(history, at).where(f"path = '{[*standing[at]][0]}'").collect())
    assert rows == Counter({(path, *row): n for path, found in standing[at].items() for row, n in found.items()})


def narrowest(values):
    """The type that texts have in common."""
    def is_date(v):
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", v)) and bool(date.fromisoformat(v))
        except ValueError:
            return False

    whole = lambda v, bits: re.fullmatch(r"[+-]?[0-9]+", v) and -(1 << bits - 1) <= int(v) < 1 << bits - 1
    tests = {"int": lambda v: whole(v, 32), "bigint": lambda v: whole(v, 64), "double": lambda v: re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v), "date": is_date}
    return next((kind for kind, fits in tests.items() if values and all(fits(v) for v in values)), "string")


def test_profiles_after_every_delivery(spark, root):
    steps = sorted((at, tables) for found in accepted(root).values() for at, tables in found)
    got = {(r.profiled_at.replace(tzinfo=timezone.utc), r.table_name, r.column_name): r for r in bundle_running_profile(spark, root).collect()}
    values, missing, seen = defaultdict(list), Counter(), 0
    for at, tables in steps:
        for table, (header, rows) in tables.items():
            for i, name in enumerate(header):
                present = [r[i] for r in rows if r[i] not in (None, "\\N")]
                values[table, name] += present
                missing[table, name] += len(rows) - len(present)
        seen += len(values)
        for (table, name), all_ in values.items():
            r = got[at, table, name]
            assert (r.missing_count, r.value_count, r.dtype) == (missing[table, name], len(all_), narrowest(set(all_))), (table, name)
            assert abs(r.approx_distinct - len({*all_})) <= 0.05 * len({*all_})
            if r.dtype in ("int", "bigint", "double"):
                numbers = sorted(map(float, all_))
                ranks = [i for i, v in enumerate(numbers, 1) if v == r.approx_median]
                middle, slack = math.ceil(len(numbers) / 2), 0.01 * len(numbers)
                assert ranks and ranks[0] - slack <= middle <= ranks[-1] + slack
            else:
                assert r.approx_median is None
    assert len(got) == seen
