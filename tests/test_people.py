"""Counts of active people and last loaded rows against plain versions."""

from __future__ import annotations

import datetime

import pytest

from pacelake import jobs
from pacelake.plans import people
from tests import brute
from tests.compare import diff_multisets, duck
from tests.test_loads import _py_files, _py_target, _rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


def test_active_people_are_close_to_exact_counts(spark, folder):
    _, days = duck(f"{people._DATED_SQL} SELECT DISTINCT Id, dateFor FROM dated", folder)
    got = {r["dateFor"]: r for r in jobs.active_people(spark, str(folder)).collect()}
    assert set(got) == {day for _, day in days}
    for day, row in got.items():
        for n in (7, 28):
            exact = len({i for i, d in days if 0 <= (day - d).days < n})
            assert abs(row[f"people_{n}"] - exact) <= 0.05 * exact
    summaries = people.daily_people(jobs.activity_days(spark, str(folder)))
    first, last = datetime.date(2016, 4, 3), datetime.date(2016, 4, 20)
    exact = len({i for i, d in days if first <= d <= last})
    assert abs(people.people_between(summaries, first, last).first()[0] - exact) <= 0.05 * exact
    assert people.people_between(summaries, "1999-01-01", "1999-01-02").first()[0] == 0


def test_exports_stand_beside_the_last_earlier_row(spark, folder):
    loaded = {}
    for r in _py_target(folder):
        loaded.setdefault(r[0], []).append(r[1:5])
    want = []
    for person, day, steps, distance, calories, *_, path in brute.dated(brute.export_records(_py_files(folder))):
        before = max((r for r in loaded.get(str(person), []) if r[0] < day), default=(None,) * 4)
        want.append((path, person, day, steps, distance, calories, *before))
    got = _rows(jobs.compare_exports_with_target(spark, str(folder)))
    assert not diff_multisets(got, want), diff_multisets(got, want)
