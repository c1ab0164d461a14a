"""A sequence of incremental loads from an empty target, on export documents the test builds."""

from __future__ import annotations

import datetime
import json

from pacelake.plans import loads
from pacelake.sinks.target import ParquetTarget
from pacelake.sources.exports import accepted_export_records

# Made-up records: person 101 with a missing value and a gap, a 64-bit id with a padded date, a
# person with one row in range and one before the start date, and a record without a date.
RECORDS = [
    {"Id": 101, "ActivityDate": "3/25/2016", "TotalSteps": 1000, "TotalDistance": 1.5, "Calories": 1800},
    {"Id": 101, "ActivityDate": "3/26/2016", "TotalSteps": 1500, "TotalDistance": 2.25, "Calories": 1900},
    {"Id": 101, "ActivityDate": "3/27/2016", "TotalSteps": None, "TotalDistance": 0.0, "Calories": 1500},
    {"Id": 101, "ActivityDate": "4/1/2016", "TotalSteps": 800, "TotalDistance": 1.0, "Calories": 1700},
    {"Id": 4000000001, "ActivityDate": "3/27/2016", "TotalSteps": 500, "TotalDistance": 0.75, "Calories": 1450},
    {"Id": 4000000001, "ActivityDate": "03/25/2016", "TotalSteps": 200, "TotalDistance": 0.25, "Calories": 1400},
    {"Id": 7, "ActivityDate": "3/26/2016", "TotalSteps": 300, "TotalDistance": 0.5, "Calories": 1300},
    {"Id": 7, "ActivityDate": "3/23/2016", "TotalSteps": 999, "TotalDistance": 9.0, "Calories": 999},
    {"Id": 9, "TotalSteps": 5},
]


def _files(spark, records):
    content = bytearray(json.dumps(records).encode())
    return spark.createDataFrame([("exports/activity/daily-activity-1.json", len(content), content,
                                   datetime.datetime(2016, 5, 1))],
                                 "path string, length bigint, content binary, modified_at timestamp")


def _day(s):
    return datetime.date.fromisoformat(s)


def test_first_next_rerun_and_late_record(spark, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/target")
    run = datetime.datetime(2016, 3, 27, 18, 0, 0)
    first = [r for r in RECORDS if r.get("ActivityDate") in ("3/25/2016", "3/26/2016", "03/25/2016", "3/23/2016")]

    r1 = loads.incremental_load(spark, _files(spark, first), target, f"{tmp_dir}/archive", run)
    assert r1.watermark == _day("2016-03-24")
    assert sorted((r.id, r.dateFor.isoformat()) for r in r1.appended.collect()) == [
        ("101", "2016-03-25"), ("101", "2016-03-26"), ("4000000001", "2016-03-25"), ("7", "2016-03-26")]

    r2 = loads.incremental_load(spark, _files(spark, RECORDS), target, f"{tmp_dir}/archive", run + datetime.timedelta(days=6))
    assert r2.watermark == _day("2016-03-26")
    got = sorted((r.id, r.dateFor.isoformat(), r.TotalSteps, r.TotalStepsDiff, r.TotalDistanceDiff, r.CaloriesDiff)
                 for r in r2.appended.collect())
    assert got == [
        ("101", "2016-03-27", 0, 0, -2.25, -400),
        ("101", "2016-04-01", 800, 0, 1.0, 200),
        # No row of this person on the watermark day: the change starts from 0 within the batch.
        ("4000000001", "2016-03-27", 500, 0, 0.0, 0),
    ]
    assert target.read().count() == 7

    r3 = loads.incremental_load(spark, _files(spark, RECORDS), target, f"{tmp_dir}/archive", run + datetime.timedelta(days=7))
    assert r3.archive is None and r3.appended.count() == 0

    late = RECORDS + [{"Id": 101, "ActivityDate": "3/28/2016", "TotalSteps": 1, "TotalDistance": 0.1, "Calories": 1}]
    r4 = loads.incremental_load(spark, _files(spark, late), target, f"{tmp_dir}/archive", run + datetime.timedelta(days=8))
    assert r4.watermark == _day("2016-04-01") and r4.appended.count() == 0
    assert target.read().count() == 7
    records, _ = accepted_export_records(loads.export_files(_files(spark, late)))
    skipped = loads.late_records_skipped(records, target.read(), r4.watermark).collect()
    assert [(r.Id, r.dateFor.isoformat(), r.records) for r in skipped] == [(101, "2016-03-28", 1)]
