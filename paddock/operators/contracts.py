"""Declared table contracts.

A contract maps column names to converter names (see
``paddock.functions.casts.SQL_CONVERTERS``).  It is open: columns it does not name
pass through, columns it names but the table lacks are skipped, and the
table's own column order is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

# The declared column types of the fourteen motor-racing tables, in source
# column order, as the source declares them (ids as 32-bit integers).
DECLARED: dict[str, tuple[tuple[str, str], ...]] = {
    "circuits": (
        ("circuitId", "int"), ("circuitRef", "string"), ("name", "string"), ("location", "string"),
        ("country", "string"), ("lat", "double"), ("lng", "double"), ("alt", "int"), ("url", "string"),
    ),
    "constructor_results": (
        ("constructorResultsId", "int"), ("raceId", "int"), ("constructorId", "int"), ("points", "double"),
        ("status", "string"),
    ),
    "constructor_standings": (
        ("constructorStandingsId", "int"), ("raceId", "int"), ("constructorId", "int"), ("points", "double"),
        ("position", "int"), ("positionText", "string"), ("wins", "int"),
    ),
    "constructors": (
        ("constructorId", "int"), ("constructorRef", "string"), ("name", "string"), ("nationality", "string"),
        ("url", "string"),
    ),
    "driver_standings": (
        ("driverStandingsId", "int"), ("raceId", "int"), ("driverId", "int"), ("points", "double"),
        ("position", "int"), ("positionText", "string"), ("wins", "int"),
    ),
    "drivers": (
        ("driverId", "int"), ("driverRef", "string"), ("number", "string"), ("code", "string"),
        ("forename", "string"), ("surname", "string"), ("dob", "timestamp"), ("nationality", "string"),
        ("url", "string"),
    ),
    "lap_times": (
        ("raceId", "int"), ("driverId", "int"), ("lap", "int"), ("position", "int"), ("time", "timestamp"),
        ("milliseconds", "int"),
    ),
    "pit_stops": (
        ("raceId", "int"), ("driverId", "int"), ("stop", "int"), ("lap", "int"), ("time", "timestamp"),
        ("duration", "double"), ("milliseconds", "int"),
    ),
    "qualifying": (
        ("qualifyId", "int"), ("raceId", "int"), ("driverId", "int"), ("constructorId", "int"), ("number", "int"),
        ("position", "int"), ("q1", "string"), ("q2", "string"), ("q3", "string"),
    ),
    "races": (
        ("raceId", "int"), ("year", "int"), ("round", "int"), ("circuitId", "int"), ("name", "string"),
        ("date", "date"), ("time", "string"), ("url", "string"), ("fp1_date", "string"), ("fp1_time", "string"),
        ("fp2_date", "string"), ("fp2_time", "string"), ("fp3_date", "string"), ("fp3_time", "string"),
        ("quali_date", "string"), ("quali_time", "string"), ("sprint_date", "string"), ("sprint_time", "string"),
    ),
    "results": (
        ("resultId", "int"), ("raceId", "int"), ("driverId", "int"), ("constructorId", "int"), ("number", "int"),
        ("grid", "int"), ("position", "int"), ("positionText", "string"), ("positionOrder", "int"),
        ("points", "double"), ("laps", "int"), ("time", "string"), ("milliseconds", "int"), ("fastestLap", "int"),
        ("rank", "int"), ("fastestLapTime", "string"), ("fastestLapSpeed", "double"), ("statusId", "int"),
    ),
    "seasons": (("year", "int"), ("url", "string")),
    "sprint_results": (
        ("resultId", "int"), ("raceId", "int"), ("driverId", "int"), ("constructorId", "int"), ("number", "int"),
        ("grid", "int"), ("position", "int"), ("positionText", "string"), ("positionOrder", "int"),
        ("points", "int"), ("laps", "int"), ("time", "string"), ("milliseconds", "int"), ("fastestLap", "string"),
        ("fastestLapTime", "string"), ("statusId", "int"),
    ),
    "status": (("statusId", "int"), ("status", "string")),
}

# The grain of each scanned table: the columns that name one row.
GRAIN: dict[str, tuple[str, ...]] = {
    "circuits": ("circuitId",),
    "constructors": ("constructorId",),
    "status": ("statusId",),
    "drivers": ("driverId",),
    "races": ("raceId",),
    "results": ("resultId",),
    "qualifying": ("qualifyId",),
    "lap_times": ("raceId", "driverId", "lap"),
    "pit_stops": ("raceId", "driverId", "stop"),
}

# Per-column overrides of the shipped contract set: a clock of day has no
# date, so it is read on a fixed date instead of taking the run's date, and a
# birth date is a day, whatever time its text may hold.
SHIPPED_OVERRIDES: dict[str, dict[str, str]] = {"pit_stops": {"time": "clock"}, "drivers": {"dob": "midnight"}}

# Overrides that keep elapsed times readable, as milliseconds.
ELAPSED_OVERRIDES: dict[str, dict[str, str]] = {
    "lap_times": {"time": "elapsed_ms"},
    "pit_stops": {"time": "clock", "duration": "elapsed_ms"},
    "qualifying": {"q1": "elapsed_ms", "q2": "elapsed_ms", "q3": "elapsed_ms"},
}


def is_id_column(name: str) -> bool:
    """Id columns end in ``Id`` (raceId, driverStandingsId, ...)."""
    return name.endswith("Id") and len(name) > 2


def contract(
    table: str,
    wide_ids: bool = True,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """The declared contract of ``table`` as an ordered column -> converter dict.

    ``wide_ids`` declares every id column BIGINT, since delivered ids do not
    fit 32 bits.  ``overrides`` replaces converters of single columns.
    Tables without a declaration give an empty contract (everything passes).
    """
    declared = DECLARED.get(table, ())
    out = {name: ("bigint" if wide_ids and is_id_column(name) else kind) for name, kind in declared}
    for name, kind in (overrides or {}).items():
        if name in out:
            out[name] = kind
    return out


def shipped_contracts(wide_ids: bool = True, overrides: Mapping[str, Mapping[str, str]] | None = None) -> dict[str, dict[str, str]]:
    """All declared contracts with the shipped overrides applied (plus any extra ``overrides``)."""
    merged: dict[str, dict[str, str]] = {t: dict(o) for t, o in SHIPPED_OVERRIDES.items()}
    for t, o in (overrides or {}).items():
        merged.setdefault(t, {}).update(o)
    return {t: contract(t, wide_ids, merged.get(t)) for t in DECLARED}
