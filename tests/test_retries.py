"""Loads and streams can be repeated after a stop, with the same arguments, without losing or adding rows."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from pacelake import jobs
from pacelake.plans import loads
from pacelake.sinks.files import archive_name
from pacelake.sinks.target import ParquetTarget
from pacelake.sources.exports import scan_json_array
from pacelake.sources.files import read_file_tree
from tests.compare import diff_multisets

RUN = datetime.datetime(2016, 5, 13, 18)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture()
def target(spark, small, tmp_dir):
    t = ParquetTarget(spark, f"{tmp_dir}/target")
    t.append(jobs.loaded_days(spark, small))
    return t


@pytest.mark.parametrize("load", ["exports", "table", "catchup", "upsert", "repair"])
def test_a_repeated_load_changes_nothing(spark, small, target, tmp_dir, load):
    files = jobs.landed_files(spark, small)
    run = {
        "exports": lambda: loads.incremental_load(spark, files, target, tmp_dir, RUN),
        "table": lambda: loads.load_from_table(spark, jobs.activity_days(spark, small), target, tmp_dir, RUN),
        "catchup": lambda: loads.catchup_daily_loads(spark, files, target, tmp_dir),
        "upsert": lambda: loads.upsert_batch_by_date(spark, files, target, tmp_dir, since=datetime.date(2016, 4, 15)),
        "repair": lambda: loads.repair_boundary_duplicates(spark, target, tmp_dir),
    }[load]
    run()
    once = rows(target.read())
    run()
    assert not diff_multisets(rows(target.read()), once)


def test_an_unfinished_archive_is_written_again(spark, small, target, tmp_dir):
    os.makedirs(f"{tmp_dir.removeprefix('file:')}/{archive_name(RUN)}")
    result = loads.incremental_load(spark, jobs.landed_files(spark, small), target, tmp_dir, RUN)
    assert result.appended.count() > 0


def test_one_bad_part_rejects_the_whole_archive(spark, tmp_dir):
    good = b"id,dateFor,a,b,c,d,e,f\n1,2016-05-01,5,1.0,5,0,0.0,0\n"
    parts = [("x/results_20160501_000000/part-0.csv", good), ("x/results_20160501_000000/part-1.csv", good.replace(b"5,1.0", b"5.0,1.0"))]
    parts += [("x/results_20160502_000000/part-0.csv", good.replace(b"05-01", b"05-02"))]
    target = ParquetTarget(spark, f"{tmp_dir}/t")
    target.ensure()
    recovered, rejected = loads.recover_from_archives(spark, spark.createDataFrame(parts, "path string, content binary"), target)
    assert [str(r["dateFor"]) for r in recovered.collect()] == ["2016-05-02"] and rejected.count() == 1


def test_only_one_whole_json_array_is_accepted(spark):
    texts = ['[{"Id": 6}]', "[{'Id': 1}]", '[{"Id": 6}], []] junk', '[{"Id": 6}], [{"Note": "x"}]]', "[]"]
    files = spark.createDataFrame([(str(i), t.encode()) for i, t in enumerate(texts)], "path string, content binary")
    assert {r["path"] for r in scan_json_array(files)[1].collect()} == {"1", "2", "3"}


def test_corrected_records_replace_loaded_ones(spark, target, tmp_dir):
    since = datetime.date(2016, 4, 15)
    for steps in (100, 250):
        text = f'[{{"Id": 5, "ActivityDate": "5/1/2016", "TotalSteps": {steps}}}]'
        files = spark.createDataFrame([("exports/activity/a.json", text.encode())], "path string, content binary")
        got = loads.upsert_batch_by_date(spark, files, target, tmp_dir, since=since)
    assert [r["TotalSteps"] for r in got.where(F.col("dateFor") == "2016-05-01").collect()] == [250]


def test_rollback_removes_one_row_per_archived_line(spark, data_root, tmp_dir):
    folder = str(data_root / "sf0.001")
    files, before = jobs.landed_files(spark, folder), jobs.loaded_days(spark, folder)
    results, _ = loads.positional_results(loads.landed_results(files))
    last = results.agg({"path": "max"}).first()[0]
    target = ParquetTarget(spark, f"{tmp_dir}/target")
    target.append(before)
    target.append(results.where(results["path"] == last).drop("path"))
    with pytest.raises(ValueError):
        loads.rollback_load(spark, files, target, tmp_dir, archive="results/none.csv")
    after = loads.rollback_load(spark, files, target, tmp_dir)
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def _export(spark, *days):
    records = ", ".join(f'{{"Id": {i}, "ActivityDate": "{day}", "TotalSteps": {i}}}' for i, day in enumerate(days, 1))
    return spark.createDataFrame([("exports/activity/a.json", f"[{records}]".encode())], "path string, content binary")


def _days(target):
    return sorted(str(r["dateFor"]) for r in target.read().collect())


def test_new_records_with_a_run_time_used_before_are_loaded(spark, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/t")
    for day in ("5/1/2016", "5/2/2016", "5/3/2016"):
        result = loads.incremental_load(spark, _export(spark, day), target, f"{tmp_dir}/archive", RUN)
        assert result.appended.count() == 1
    assert _days(target) == ["2016-05-01", "2016-05-02", "2016-05-03"]


def test_a_load_stopped_during_its_append_is_finished_by_its_retry(spark, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/t")
    files = _export(spark, "5/1/2016", "5/1/2016", "5/2/2016")
    done = loads.incremental_load(spark, files, target, f"{tmp_dir}/archive", RUN)
    os.remove(f"{done.archive}/_APPENDED".removeprefix("file:"))
    # Only the row of the latest day had arrived.
    target.overwrite(spark.createDataFrame(done.appended.where("dateFor = '2016-05-02'").collect(), done.appended.schema))
    result = loads.incremental_load(spark, files, target, f"{tmp_dir}/archive", RUN)
    assert result.appended.count() == 3 and _days(target) == ["2016-05-01", "2016-05-01", "2016-05-02"]


def test_staged_results_loaded_twice_are_appended_once(spark, small, target, tmp_dir):
    files = jobs.landed_files(spark, small)
    before = target.read().count()
    done = loads.load_staged_results(spark, files, target, f"{tmp_dir}/archive", RUN)
    once = rows(target.read())
    assert loads.load_staged_results(spark, files, target, f"{tmp_dir}/archive", RUN).appended.isEmpty()
    # Stopped right after the append, then right before it.
    os.remove(f"{done.archive}/_APPENDED".removeprefix("file:"))
    loads.load_staged_results(spark, files, target, f"{tmp_dir}/archive", RUN)
    assert not diff_multisets(rows(target.read()), once)
    os.remove(f"{done.archive}/_APPENDED".removeprefix("file:"))
    target.overwrite(jobs.loaded_days(spark, small))
    assert target.read().count() == before
    assert loads.load_staged_results(spark, files, target, f"{tmp_dir}/archive", RUN).appended.count() == len(once) - before
    assert not diff_multisets(rows(target.read()), once)


def test_an_unfinished_archive_is_left_out_of_recovery_and_rollback(spark, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/t")
    done = loads.incremental_load(spark, _export(spark, "5/1/2016", "5/1/2016"), target, f"{tmp_dir}/archive", RUN)
    folder = done.archive.removeprefix("file:")
    half = f"{folder[:-2]}30"
    os.makedirs(half)
    with open(f"{half}/part-00000.csv", "w") as fh:
        fh.write("Id,dateFor,a,b,c,d,e,f\n1,2016-05-01,1,0.0,0,0,0.0,0\n")
    before = rows(target.read())
    tree = read_file_tree(spark, f"{tmp_dir}/archive")
    loads.recover_from_archives(spark, tree, target)
    assert not diff_multisets(rows(target.read()), before)
    with pytest.raises(ValueError):
        loads.rollback_load(spark, tree, target, tmp_dir, archive=os.path.basename(half))
    assert loads.rollback_load(spark, tree, target, tmp_dir).isEmpty()
