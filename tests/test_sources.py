"""File sources: CSV files and folders, dataset loading, ZIP archives.  All inputs are invented here."""

import datetime as dt
import os
import zipfile
import zlib

import pytest

from paddock.operators.conform import clean_and_conform
from paddock.operators.contracts import contract, shipped_contracts
from paddock.operators.profile import null_profile
from paddock.operators.standings import StandingsStore, apply_incrementally
from paddock.plans.snapshots import refresh
from paddock.sources.archives import BATCH_LINES, ZipReader, load_archives, unpack_archives
from paddock.sources.csv import load_dataset, read_csv
from paddock.sources.delivery import delivered_tables

PIT_STOPS = (
    "driverId,raceId,stop,lap,time,duration,crew\n"
    "7,1,1,12,14:05:23,24.500,north\n"
    "7,1,2.0,\\N,\\N,1:02.250,\\N\n"
    "8,1,x,30,15:00:00,,south\n"
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return str(path)


def test_dirty_pit_stops_end_to_end(spark, tmp_path):
    path = _write(tmp_path / "pit_stops.csv", PIT_STOPS)
    raw = read_csv(spark, path)
    assert dict((r.column_name, r.null_count) for r in null_profile(raw).collect()) == {"duration": 1}
    out = clean_and_conform(raw, shipped_contracts()["pit_stops"])
    assert out.columns == ["driverId", "raceId", "stop", "lap", "time", "duration", "crew"]
    rows = [tuple(r) for r in out.orderBy("driverId", "lap").collect()]
    assert rows[0][:4] == (7, 1, 2, None) and rows[0][4:] == (None, None, None)
    assert rows[1][:4] == (7, 1, 1, 12) and rows[1][4] == dt.datetime(1970, 1, 1, 14, 5, 23) and rows[1][5:] == (24.5, "north")
    assert rows[2][:4] == (8, 1, None, 30) and rows[2][4] == dt.datetime(1970, 1, 1, 15, 0, 0) and rows[2][5:] == (None, "south")
    prof = {r.column_name: r.null_count for r in null_profile(out).collect()}
    assert prof == {"stop": 1, "lap": 1, "time": 1, "duration": 2, "crew": 1}
    elapsed = clean_and_conform(raw, contract("pit_stops", overrides={"duration": "elapsed_ms"}))
    assert sorted((r.duration for r in elapsed.collect()), key=lambda v: (v is None, v)) == [24500, 62250, None]


def test_csv_dialect(spark, tmp_path):
    path = _write(tmp_path / "t.csv", 'a,b,c\n1,2\n1,2,3,4\n\n,"",x\n"p,q",\\N,"r\\"s"\n')
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert rows == [("1", "2", None), ("1", "2", "3"), (None, None, "x"), ("p,q", "\\N", 'r"s')]


def test_duplicate_and_blank_header_names(spark, tmp_path):
    path = _write(tmp_path / "t.csv", "a,a,\n1,2,3\n")
    assert read_csv(spark, path).columns == ["a0", "a1", "_c2"]


def test_inference_only_for_undeclared_columns(spark, tmp_path):
    path = _write(tmp_path / "t.csv", "n,m,d,h,keep\n1,1,2020-01-02,x,007\n2,\\N,2020-01-03,y,010\n")
    df = read_csv(spark, path, infer=True, declared=["keep"])
    assert dict(df.dtypes) == {"n": "int", "m": "string", "d": "date", "h": "string", "keep": "string"}
    assert [r.keep for r in df.collect()] == ["007", "010"]
    header_only = _write(tmp_path / "h.csv", "a,b\n")
    assert dict(read_csv(spark, header_only, infer=True).dtypes) == {"a": "string", "b": "string"}


def test_load_dataset_finds_csv_tables_only(spark, tmp_path):
    _write(tmp_path / "notes.txt", "hello\n")
    _write(tmp_path / "X.CSV", "a\n1\n")
    _write(tmp_path / "a.csv.csv", "a\n1\n")
    _write(tmp_path / "status.csv", "statusId,status\n1,Finished\n2,\\N\n")
    tables = load_dataset(spark, str(tmp_path), shipped_contracts())
    assert sorted(tables) == ["a.csv", "status"]
    assert dict(tables["status"].dtypes) == {"statusId": "string", "status": "string"}
    typed = clean_and_conform(tables["status"], shipped_contracts()["status"])
    assert [tuple(r) for r in typed.orderBy("statusId").collect()] == [(1, "Finished"), (2, None)]


def test_load_dataset_rejects_empty_file(spark, tmp_path):
    _write(tmp_path / "good.csv", "a\n1\n")
    _write(tmp_path / "empty.csv", "")
    with pytest.raises(ValueError, match="empty"):
        load_dataset(spark, str(tmp_path))


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_archives_and_folders_give_equal_tables(spark, tmp_path):
    arch = tmp_path / "arch"
    arch.mkdir()
    _zip(arch / "a1.zip", {"seasons.csv": 'year,url\n1950,"u,1"\n1951,u2\n', "readme.txt": "x\n"})
    os.utime(arch / "a1.zip", (1_700_000_000, 1_700_000_000))
    _zip(arch / "a2.zip", {"seasons.csv": "year,url\r\n1952,u3\r\n\r\n", "dir/": ""})
    os.utime(arch / "a2.zip", (1_700_100_000, 1_700_100_000))
    lines = load_archives(spark, str(arch))
    got = sorted((r.archive.rsplit("/", 1)[1], r.member, r.line_no, r.line) for r in lines.collect())
    assert ("a2.zip", "seasons.csv", 2, "1952,u3") in got
    assert ("a1.zip", "readme.txt", 1, "x") in got
    tables = delivered_tables(lines)
    assert sorted(tables) == ["seasons"]
    rows = sorted(tuple(r) for r in tables["seasons"].collect())
    assert rows == [("1950", "u,1"), ("1951", "u2"), ("1952", "u3")]
    flat = tmp_path / "flat"
    flat.mkdir()
    _write(flat / "seasons.csv", 'year,url\n1950,"u,1"\n1951,u2\n1952,u3\n')
    assert sorted(tuple(r) for r in load_dataset(spark, str(flat), infer=False)["seasons"].collect()) == rows


def test_empty_members_and_repeated_deliveries(spark, tmp_path):
    member = "driverStandingsId,raceId,driverId,points,position,positionText,wins\n"
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        _zip(tmp_path / folder / "day.zip", {"driver_standings.csv": f"{member}{ord(folder)},1,1,5,1,1,0\n"})
    store = StandingsStore(spark, str(tmp_path / "store"), buckets=4)
    assert apply_incrementally(load_archives(spark, f"{tmp_path}/*/day.zip"), store) == 2
    assert apply_incrementally(load_archives(spark, f"{tmp_path}/*/day.zip"), store) == 0
    _zip(tmp_path / "a" / "day.zip", {"driver_standings.csv": f"{member}97,1,1,9,1,1,0\n"})
    os.utime(tmp_path / "a" / "day.zip", (2_000_000_000, 2_000_000_000))
    assert apply_incrementally(load_archives(spark, f"{tmp_path}/*/day.zip"), store) == 1
    assert {r.driverStandingsId: r.points for r in store.current().collect()} == {97: 9.0, 98: 5.0}
    assert [len(r.buckets) for r in store.log().orderBy("version").collect()] == [1, 1, 1]  # only touched buckets are rewritten

    _zip(tmp_path / "bad.zip", {"good.csv": "a\n1\n", "empty.csv": ""})
    lines = load_archives(spark, f"{tmp_path}/bad.zip")
    assert (0, None) in {(r.line_no, r.line) for r in lines.collect()}
    with pytest.raises(ValueError, match="empty"):
        refresh({}, lines, str(tmp_path / "published"))
    assert not (tmp_path / "published").exists()


def test_members_are_dealt_out_checked_and_unpacked_once(spark, tmp_path):
    names = ["a.csv", "b.csv", "empty.csv", "../up.csv"]
    _zip(tmp_path / "good.zip", {name: "" if name == "empty.csv" else f"{name}\n1\n2" for name in names})
    _zip(tmp_path / "bad.zip", {"a.csv": "x\n1\n", "b.csv": "made up for the test\n"})
    data = (tmp_path / "bad.zip").read_bytes()
    (tmp_path / "bad.zip").write_bytes(data.replace(b"made up", b"made UP", 1))
    (tmp_path / "cut.zip").write_bytes(data[:40])
    reader = ZipReader(str(tmp_path), task_bytes=0)
    assert sorted(len(p.places or []) for p in reader.partitions()) == [0, 1, 1, 1, 1, 1, 1]
    assert sorted(len(p.places or []) for p in ZipReader(str(tmp_path), 1 << 20).partitions()) == [0, 2, 4]

    found = unpack_archives(spark, f"file://{tmp_path}", task_bytes=0)
    for name in ("good", "bad", "cut"):  # what was unpacked is kept, so the archives are no longer needed
        (tmp_path / f"{name}.zip").write_bytes(b"")
    got = {(r.archive.split("/")[-1], r.member): (r.damaged, r.byte_count, r.line_count, r.crc32, r.archive_ok) for r in found.members.collect()}
    expected = {("good.zip", n): (False, len(t), t.count(b"\n"), zlib.crc32(t), True) for n in names for t in [b"" if n == "empty.csv" else f"{n}\n1\n2".encode()]}
    expected |= {("bad.zip", "a.csv"): (False, 4, 2, zlib.crc32(b"x\n1\n"), False), ("bad.zip", "b.csv"): (True, None, None, None, False)}
    assert got == expected | {("cut.zip", None): (True, None, None, None, False)}
    tables = delivered_tables(found.lines.where("member <> 'empty.csv'"))
    assert {name: df.count() for name, df in tables.items()} == {"a": 2, "b": 2, "../up": 2}
    assert found.lines.where("line_no = 0 and line is null").count() == 1


def test_a_member_larger_than_a_batch_is_read_piece_by_piece(tmp_path):
    with zipfile.ZipFile(tmp_path / "large.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("large.csv", "line\n" * 100_000)
    reader = ZipReader(str(tmp_path / "large.zip"), 0)
    (partition,) = reader.partitions()
    sizes = [batch.num_rows for batch in reader.read(partition)]
    assert sum(sizes) == 100_001 and max(sizes) == BATCH_LINES
