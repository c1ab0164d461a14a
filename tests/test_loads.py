"""Loads into the warehouse target agree with plain-Python versions of the same rules."""

from __future__ import annotations

import datetime
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacelake import jobs
from pacelake.plans import loads
from pacelake.sinks.target import ParquetTarget
from tests import brute
from tests.compare import diff_multisets, normalize

RUN = datetime.datetime(2016, 5, 13, 18, 0, 0)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


def _py_files(folder):
    return [(r["path"], r["content"]) for r in pq.read_table(folder / "landing_files.parquet").to_pylist()]


def _py_target(folder):
    rows = pq.read_table(folder / "loaded_days.parquet").to_pylist()
    cols = ["id", "dateFor", "TotalSteps", "TotalDistance", "Calories", "TotalStepsDiff", "TotalDistanceDiff", "CaloriesDiff"]
    return [tuple(r[c] for c in cols) for r in rows]


def _copy_target(spark, folder, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/target")
    target.append(jobs.loaded_days(spark, str(folder)))
    return target


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _assert_same(got, want):
    problem = diff_multisets(got, want)
    assert not problem, problem


def test_incremental_load_appends_batch_and_rerun_adds_nothing(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    before = _py_target(folder)
    w = max(r[1] for r in before)
    files = jobs.landed_files(spark, str(folder))
    result = loads.incremental_load(spark, files, target, f"{tmp_dir}/archive", RUN)
    want = brute.incremental(brute.dated(brute.export_records(_py_files(folder))), w)
    _assert_same(_rows(result.appended), want)
    _assert_same(_rows(target.read()), before + want)
    assert result.archive.endswith("results_20160513_180000")
    again = loads.incremental_load(spark, files, target, f"{tmp_dir}/archive", RUN + datetime.timedelta(seconds=1))
    assert again.archive is None and again.appended.count() == 0
    assert target.read().count() == len(before) + len(want)


def test_full_rebuild_takes_changes_over_whole_history(spark, folder, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/rebuilt")
    result = loads.full_rebuild(spark, jobs.landed_files(spark, str(folder)), target)
    rows = [r for r in brute.dated(brute.export_records(_py_files(folder))) if r[1] > datetime.date(2016, 3, 24)]
    _assert_same(_rows(result.appended), [brute.target_row(d) for d in brute.deltas(rows)])


def test_catchup_equals_a_literal_daily_loop(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    w = max(r[1] for r in _py_target(folder))
    got = loads.catchup_daily_loads(spark, jobs.landed_files(spark, str(folder)), target, tmp_dir)
    want = brute.catchup(brute.dated(brute.export_records(_py_files(folder))), w)
    _assert_same(_rows(got), want)
    _assert_same(_rows(target.read()), _py_target(folder) + want)


def test_upsert_replaces_batch_dates_and_is_repeatable(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    before = _py_target(folder)
    w = max(r[1] for r in before)
    files = jobs.landed_files(spark, str(folder))
    got = _rows(loads.upsert_batch_by_date(spark, files, target, f"{tmp_dir}/one"))
    batch = brute.incremental(brute.dated(brute.export_records(_py_files(folder))), w)
    dates = {r[1] for r in batch}
    _assert_same(got, [r for r in before if r[1] not in dates] + batch)
    _assert_same(_rows(loads.upsert_batch_by_date(spark, files, target, f"{tmp_dir}/two")), got)


def _repair(rows):
    groups = {}
    for r in set(rows):
        groups.setdefault((r[0], r[1]), []).append(r)
    out = []
    for rs in groups.values():
        nonzero = [r for r in rs if any(v not in (0, 0.0, None) for v in (r[5], r[6], r[7]))]
        out += nonzero if (len(rs) > 1 and nonzero) else rs
    return out


def test_repair_drops_zero_copies_of_changed_days(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    got = _rows(loads.repair_boundary_duplicates(spark, target, tmp_dir))
    _assert_same(got, _repair(_py_target(folder)))
    _assert_same(_rows(loads.repair_boundary_duplicates(spark, target, f"{tmp_dir}/again")), got)


def _archives(folder):
    out, rejected = [], []
    for path, content in _py_files(folder):
        if loads.ARCHIVE_PATTERN and path.startswith("results/results_") and path.endswith(".csv"):
            rows = brute.positional_archive(content)
            (rejected.append(path) if rows is None else out.extend(rows))
    return out, rejected


def test_recovery_replaces_archived_dates(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    files = jobs.landed_files(spark, str(folder))
    got, rejected = loads.recover_from_archives(spark, files, target)
    archived, bad = _archives(folder)
    dates = {r[1] for r in archived}
    want = [r for r in _py_target(folder) if r[1] not in dates] + archived
    _assert_same(_rows(got), want)
    assert sorted(r.path for r in rejected.collect()) == sorted(bad)
    again, _ = loads.recover_from_archives(spark, files, target)
    _assert_same(_rows(again), want)


def test_bulk_append_takes_whole_files_by_position(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    appended, rejected = loads.bulk_append(jobs.landed_files(spark, str(folder)), target)
    archived, bad = _archives(folder)
    _assert_same(_rows(appended), archived)
    assert sorted(r.path for r in rejected.collect()) == sorted(bad)
    assert target.read().count() == len(_py_target(folder)) + len(archived)


def test_reconcile_reports_person_days_that_differ(spark, folder):
    got = _rows(jobs.reconcile_target_with_rebuild(spark, str(folder)))
    t = _py_target(folder)
    w = max(r[1] for r in t)
    rows = [r for r in brute.dated(brute.export_records(_py_files(folder))) if r[1] > datetime.date(2016, 3, 24)]
    r = [x for x in (brute.target_row(d) for d in brute.deltas(rows)) if x[1] <= w]
    tc, rc = Counter(normalize(t)), Counter(normalize(r))
    keys = {k[:2] for k in tc} | {k[:2] for k in rc}
    want = []
    for k in keys:
        a = {x: n for x, n in tc.items() if x[:2] == k}
        b = {x: n for x, n in rc.items() if x[:2] == k}
        if a != b:
            want.append((k[0], k[1], sum(a.values()), sum(b.values())))
    assert sorted(normalize(got)) == sorted(want)


def test_late_records_are_those_never_loaded(spark, folder):
    got = _rows(jobs.late_records_skipped(spark, str(folder)))
    t = _py_target(folder)
    w = max(r[1] for r in t)
    loaded = {(r[0], r[1]) for r in t}
    counts = Counter()
    for i, day, *_rest, path in brute.dated(brute.export_records(_py_files(folder))):
        if i is not None and datetime.date(2016, 3, 24) < day <= w and (str(i), day) not in loaded:
            counts[(i, day, path)] += 1
    _assert_same(got, [(*k, n) for k, n in counts.items()])


def _staged_rows(folder):
    out = []
    for path, content in _py_files(folder):
        if path.startswith("staging/") and path.endswith(".csv"):
            for rec in brute.staged_csv(content):
                day = brute.parse_mdy(rec.get("ActivityDate"))
                if day is None:
                    continue
                out.append((brute.whole(rec.get("Id")), day, brute.whole(rec.get("TotalSteps")),
                            brute.real(rec.get("TotalDistance")), brute.whole(rec.get("Calories")), path))
    return out


def test_staged_deltas_run_per_file(spark, folder):
    got = _rows(jobs.staged_csv_deltas(spark, str(folder)))
    rows = _staged_rows(folder)
    want = [(d[0][0], *d[1:9]) for d in brute.deltas(rows, key=lambda r: (r[5], r[0] if r[0] is not None else 0))]
    _assert_same(got, want)


def test_load_staged_results_leaves_out_the_watermark_day(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    w = max(r[1] for r in _py_target(folder))
    result = loads.load_staged_results(spark, jobs.landed_files(spark, str(folder)), target, f"{tmp_dir}/archive", RUN)
    rows = _staged_rows(folder)
    want = [brute.target_row(d) for d in brute.deltas(rows, key=lambda r: (r[5], r[0] if r[0] is not None else 0)) if d[2] != w]
    _assert_same(_rows(result.appended), want)


def test_extract_since_watermark_keeps_records_on_or_after_it(spark, folder):
    got = _rows(jobs.extract_since_watermark(spark, str(folder)))
    w = max(r[1] for r in _py_target(folder))
    want = [t[:12] for t in brute.export_records(_py_files(folder)) if (brute.parse_mdy(t[2]) or datetime.date.min) >= w]
    _assert_same(got, want)


def test_load_from_table_quarantines_bad_dates(spark, folder, tmp_dir):
    target = _copy_target(spark, folder, tmp_dir)
    records = jobs.activity_days(spark, str(folder))
    result = loads.load_from_table(spark, records, target, tmp_dir, RUN)
    w = max(r[1] for r in _py_target(folder))
    rows = [(r["Id"], brute.parse_mdy(r["ActivityDate"]), r["TotalSteps"], r["TotalDistance"], r["Calories"])
            for r in pq.read_table(folder / "activity_days.parquet").to_pylist()]
    want = brute.incremental([r for r in rows if r[1] is not None], w)
    _assert_same(_rows(result.appended), want)
    bad = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert bad.where(F.col("reason") != "bad_date").count() == 0


def test_load_history_summarizes_each_archive(spark, folder):
    got = {r.path: r for r in jobs.load_history(spark, str(folder)).collect()}
    for path, content in _py_files(folder):
        if not (path.startswith("results/results_") and path.endswith(".csv")):
            continue
        rows = brute.positional_archive(content)
        r = got.pop(path)
        assert r.run_at == datetime.datetime.strptime(path[len("results/results_"):-4], "%Y%m%d_%H%M%S")
        if rows is None:
            assert (r.accepted, r.rows, r.persons) == (False, None, None)
        else:
            assert r.accepted and r.rows == len(rows) and r.persons == len({x[0] for x in rows})
            assert (r.first_day, r.last_day) == (min(x[1] for x in rows), max(x[1] for x in rows))
    assert not got


def test_catchup_resumes_from_the_targets_watermark(spark, data_root, tmp_dir):
    folder = data_root / "sf0.01"
    files = jobs.landed_files(spark, str(folder))
    full = _copy_target(spark, folder, f"{tmp_dir}/full")
    appended = loads.catchup_daily_loads(spark, files, full, f"{tmp_dir}/full")
    days = sorted({r.dateFor for r in appended.select("dateFor").distinct().collect()})
    # A run that stopped after its first three days left only those days in the target.
    stopped = _copy_target(spark, folder, f"{tmp_dir}/stopped")
    stopped.append(appended.where(F.col("dateFor") <= F.lit(days[2])))
    resumed = loads.catchup_daily_loads(spark, files, stopped, f"{tmp_dir}/stopped")
    assert sorted({r.dateFor for r in resumed.select("dateFor").distinct().collect()}) == days[3:]
    _assert_same(_rows(stopped.read()), _rows(full.read()))


def test_interrupted_load_is_recovered_from_its_own_archive(spark, data_root, tmp_dir):
    from pacelake.sources.files import read_file_tree

    folder = data_root / "sf0.01"
    files = jobs.landed_files(spark, str(folder))
    finished = _copy_target(spark, folder, f"{tmp_dir}/finished")
    result = loads.incremental_load(spark, files, finished, f"{tmp_dir}/archive", RUN)
    # The other target stopped after the archive was written and before the append.
    stopped = _copy_target(spark, folder, f"{tmp_dir}/stopped")
    recovered, rejected = loads.recover_from_archives(spark, read_file_tree(spark, f"{tmp_dir}/archive"), stopped)
    assert rejected.count() == 0 and result.appended.count() > 0
    _assert_same(_rows(recovered), _rows(finished.read()))
