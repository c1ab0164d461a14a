"""Approximate statistics within their stated error, and staged CSV scans."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from pacelake import jobs
from tests import brute
from tests.compare import diff_multisets, duck

@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


EXACT_DAILY_STEPS = """
SELECT CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS dateFor, list(TotalSteps ORDER BY TotalSteps) AS steps
FROM activity_days
WHERE TotalSteps IS NOT NULL AND regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL
GROUP BY 1
"""

EXACT_DAILY_PEOPLE = """
SELECT CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS dateFor, count(*) AS records, count(DISTINCT Id) AS people
FROM activity_days
WHERE Id IS NOT NULL AND regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL
GROUP BY 1
"""


def test_step_percentiles_within_rank_error(spark, folder):
    got = {r.dateFor: r for r in jobs.approx_step_percentiles(spark, str(folder)).collect()}
    _, exact = duck(EXACT_DAILY_STEPS, folder)
    assert set(got) == {d for d, _ in exact}
    for day, steps in exact:
        row = got[day]
        n = len(steps)
        assert row.rows == n
        for q, value in ((0.5, row.p50_steps), (0.9, row.p90_steps)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(steps) if v == value]
            assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * n


def test_distinct_people_within_relative_error(spark, folder):
    got = {r.dateFor: r for r in jobs.approx_entities_per_day(spark, str(folder)).collect()}
    _, exact = duck(EXACT_DAILY_PEOPLE, folder)
    assert set(got) == {d for d, _, _ in exact}
    for day, records, people in exact:
        assert got[day].records == records
        assert abs(got[day].entities - people) <= 0.05 * people


def test_scan_csv_matches_plain_csv_parse(spark, folder):
    got = [tuple(r) for r in jobs.scan_csv(spark, str(folder)).collect()]
    want = []
    for r in pq.read_table(folder / "landing_files.parquet").to_pylist():
        if r["path"].startswith("staging/") and r["path"].endswith(".csv"):
            for rec in brute.staged_csv(r["content"]):
                want.append((r["path"], brute.whole(rec.get("Id")), rec.get("ActivityDate"),
                             *[brute.real(rec.get(c)) for c in brute.FIELDS[2:11]]))
    assert not diff_multisets(got, want), diff_multisets(got, want)
