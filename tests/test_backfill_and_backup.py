"""Late records are loaded into their place, and a target survives a backup and a restore exactly."""

from __future__ import annotations

import datetime

import pytest

from pacelake import jobs
from pacelake.plans import loads
from pacelake.schemas import TARGET_SCHEMA
from pacelake.sinks.files import mark, names_in
from pacelake.sinks.target import ParquetTarget
from pacelake.sources.files import read_file_tree
from tests import brute
from tests.compare import diff_multisets
from tests.test_loads import _copy_target, _py_files, _py_target, _repair, _rows

RUN = datetime.datetime(2016, 5, 13, 18)
DAY = datetime.date(2016, 5, 1)


def _low(v):
    return (0, 0) if v is None else (1, v)


def plain_backfill(target, records):
    """The backfill as nested loops over each person's rows."""
    repaired = _repair(target)
    watermark, loaded = max(r[1] for r in target), {(r[0], r[1]) for r in repaired}
    late = {}
    for person, day, *metrics in records:
        key = (str(person), day)
        if person is not None and datetime.date(2016, 3, 24) < day <= watermark and key not in loaded:
            metrics = tuple(metrics[:3])
            late[key] = max(late.get(key, metrics), metrics, key=lambda m: [_low(v) for v in m])
    series = {}
    for r in repaired:
        series.setdefault(r[0], []).append((r[1], r[2:5], r[5:], False))
    for (person, day), metrics in late.items():
        series.setdefault(person, []).append((day, metrics, None, True))
    out = []
    for person, rows in series.items():
        rows.sort(key=lambda r: (r[0], [_low(v) for v in r[1]]))
        for i, (day, metrics, changes, added) in enumerate(rows):
            if added or (i and rows[i - 1][3]):
                before = rows[i - 1][1] if i else (None, None, None)
                changes = [0 if a is None or b is None else a - b for a, b in zip(metrics, before)]
            out.append((person, day, *[m or 0 for m in metrics], *changes))
    return out, len(late)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backfill_equals_a_plain_version_and_adds_nothing_twice(spark, data_root, tmp_dir, name):
    folder = data_root / name
    target, files = _copy_target(spark, folder, tmp_dir), jobs.landed_files(spark, str(folder))
    want, added = plain_backfill(_py_target(folder), brute.dated(brute.export_records(_py_files(folder))))
    want = [(*r[:3], float(r[3]), *r[4:6], float(r[6]), r[7]) for r in want]
    assert added
    got = _rows(loads.backfill_late_records(spark, files, target, tmp_dir))
    assert not diff_multisets(got, want), diff_multisets(got, want)
    records, _ = loads.staged_export_records(spark, files)
    assert loads.late_records_skipped(records, target.read(), max(r[1] for r in want)).isEmpty()
    again = _rows(loads.backfill_late_records(spark, files, target, f"{tmp_dir}/again"))
    assert not diff_multisets(again, want)


def test_a_replacement_that_stopped_halfway_is_finished_by_its_retry(spark, data_root, tmp_dir):
    folder = data_root / "sf0.001"
    target, files = _copy_target(spark, folder, tmp_dir), jobs.landed_files(spark, str(folder))
    want = _rows(loads.backfill_late_records(spark, files, target, f"{tmp_dir}/done"))
    # The state after a stop in the middle: the old rows are gone and only some of the new ones are written.
    [staged] = [n for n in names_in(spark, f"{tmp_dir}/done") if n.startswith("backfilled-")]
    spark.read.parquet(f"{tmp_dir}/done/{staged}").write.parquet(f"{tmp_dir}/stopped/backfilled-1")
    mark(spark, f"{tmp_dir}/stopped/backfilled-1/_REPLACING")
    target.overwrite(spark.createDataFrame(want[:5], TARGET_SCHEMA))
    got = _rows(loads.backfill_late_records(spark, files, target, f"{tmp_dir}/stopped"))
    assert not diff_multisets(got, want)


# Made-up ids with everything a CSV field can trip over.
IDS = ["007", " 5 ", "a,b", 'q"x', '"all"', "", "line\nbreak", "cr\r\nlf", "é　", 'a\\"b', "back\\", None, ",", '""', "\t7\t", "7", "7"]


def test_backup_keeps_every_id_and_number(spark, tmp_dir):
    values = [0.1 + 0.2, -1e-300, float("inf"), float("nan"), 12345678.9, -0.0]
    rows = [(i, DAY, n, values[n % 6], -n, 2**31 - 1, values[-n % 6], -(2**31)) for n, i in enumerate(IDS[:-1])]
    rows += rows[-1:]
    stored = spark.createDataFrame(rows, TARGET_SCHEMA)
    backup = loads.backup_target(stored, f"{tmp_dir}/backups", RUN)
    target = ParquetTarget(spark, f"{tmp_dir}/new")
    restored = loads.restore_target(spark, backup, target, tmp_dir)
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, stored.collect()))
    header = read_file_tree(spark, backup).first()["content"].split(b"\n")[0]
    assert header == b"Id,dateFor,TotalSteps,TotalDistance,Calories,TotalStepsDiff,TotalDistanceDiff,CaloriesDiff"
    with pytest.raises(Exception, match="already exists"):
        loads.backup_target(stored, f"{tmp_dir}/backups", RUN)
    with pytest.raises(ValueError, match="empty"):
        loads.restore_target(spark, backup, target, tmp_dir)


def test_a_damaged_backup_restores_nothing(spark, tmp_dir):
    stored = spark.createDataFrame([("1", DAY, 1, 1.0, 1, 0, 0.0, 0)], TARGET_SCHEMA)
    backup = loads.backup_target(stored, tmp_dir, RUN)
    with open(f"{backup}/part-9.csv".removeprefix("file:"), "w") as fh:
        fh.write('Id,dateFor,a,b,c,d,e,f\n"never closed,2016-05-01,1,1.0,1,0,0.0,0\n')
    target = ParquetTarget(spark, f"{tmp_dir}/new")
    with pytest.raises(ValueError, match="part-9"):
        loads.restore_target(spark, backup, target, tmp_dir)
    assert target.read().isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_the_restored_target_equals_the_loaded_one(spark, data_root, name):
    got = _rows(jobs.backup_restore_target(spark, str(data_root / name)))
    assert not diff_multisets(got, _py_target(data_root / name))
