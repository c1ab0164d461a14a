"""Fields and types found in files agree with a plain-Python reading of the same files."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from pacelake import jobs
from tests import brute

DIGITS, NUMBER = r"[+-]?[0-9]+", r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def plain_fields(files) -> set[tuple]:
    found: dict[tuple, tuple[set, list]] = {}
    for path, content in files:
        if path.endswith(".json"):
            records, _ = brute.load_doc(content, lossy=True)
            names, kind = {k for r in records or [] for k in r}, "json"
        elif path.startswith("staging/") and path.endswith(".csv"):
            records, kind = list(brute.staged_csv(content)), "csv"
            names = {n.strip(" ") for n in content.decode().splitlines()[0].split(",")} if content else set()
        else:
            continue
        for name in names:
            paths, values = found.setdefault((kind, name), (set(), []))
            paths.add(path)
            values += [brute.text(r[name]).strip(" ") for r in records if r.get(name) not in (None, "")]
    out = set()
    for (kind, name), (paths, values) in found.items():
        whole = values and all(re.fullmatch(DIGITS, v) and -(2**63) <= int(v) < 2**63 for v in values)
        number = values and all(re.fullmatch(NUMBER, v) for v in values)
        out.add((kind, name, "bigint" if whole else "double" if number else "string", len(paths), len(values)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_a_plain_reading(spark, data_root, folder):
    rows = pq.read_table(data_root / folder / "landing_files.parquet").to_pylist()
    got = {tuple(r) for r in jobs.scan_inferred_schema(spark, str(data_root / folder)).collect()}
    assert got == plain_fields([(r["path"], r["content"]) for r in rows])


@pytest.fixture()
def landed(spark, tmp_dir):
    # Made-up files: numbers in every notation, names that differ only in case, a repeated key.
    files = {
        "a.json": b'[{"w": 1, "m": 1, "q": "7", "f": 1.0, "big": 9223372036854775808, "Id": 1, "id": "x", "e": 1e3, "n": null, "t": true},'
                  b' {"w": -5, "m": 2.5, "q": 8, "f": 2, "r": 1, "r": "last", "n": ""}]',
        "b.json": b'[{"m": "1.5d"}]',
        "c.json": b'[{"w": NaN}]',
        "staging/s.csv": b" Id , day,empty\n 1 ,3/25/2016,\n 2.0,x,\n",
        "staging/header-only.csv": b"Id,later\n",
    }
    rows = [(p, len(c), bytearray(c)) for p, c in files.items()]
    table = spark.createDataFrame(rows, "path string, length long, content binary").selectExpr("*", "timestamp'2016-05-01' modified_at")
    table.write.parquet(f"{tmp_dir}/landing_files.parquet")
    return tmp_dir


def test_types_follow_the_notation_of_all_values(spark, landed, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: f"{landed}/out")
    got = {(r["format"], r["field"]): (r["type"], r["files"], r["filled"]) for r in jobs.scan_inferred_schema(spark, landed).collect()}
    assert got == {
        ("json", "w"): ("bigint", 1, 2), ("json", "m"): ("string", 2, 3), ("json", "q"): ("bigint", 1, 2),
        ("json", "f"): ("double", 1, 2), ("json", "big"): ("double", 1, 1), ("json", "Id"): ("bigint", 1, 1),
        ("json", "id"): ("string", 1, 1), ("json", "e"): ("double", 1, 1), ("json", "n"): ("string", 1, 0),
        ("json", "t"): ("string", 1, 1), ("json", "r"): ("string", 1, 1),
        ("csv", "Id"): ("double", 2, 2), ("csv", "day"): ("string", 1, 2), ("csv", "empty"): ("string", 1, 0),
        ("csv", "later"): ("string", 1, 0),
    }
    table = pq.read_table(f"{landed}/out/json".removeprefix("file:"))
    assert sorted(zip(table["w"].to_pylist(), table["Id"].to_pylist(), table["id"].to_pylist(), table["r"].to_pylist()), key=repr) == [
        (-5, None, None, "last"), (1, 1, "x", None), (None, None, None, None)]
    assert [r["path"] for r in spark.read.parquet(f"{landed}/out/rejected").collect()] == ["c.json"]


def test_a_given_schema_replaces_the_one_found(spark, landed, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: f"{landed}/out")
    given = T.StructType([T.StructField("day", T.DateType()), T.StructField("Id", T.IntegerType()), T.StructField("none", T.StringType())])
    report = jobs.scan_inferred_schema(spark, landed, {"csv": given}).where("format = 'csv'")
    assert {tuple(r)[1:] for r in report.collect()} == {("day", "date", 1, 2), ("Id", "int", 2, 2), ("none", "string", 0, 0)}
    table = spark.read.parquet(f"{landed}/out/csv")
    assert sorted((str(r["day"]), r["Id"], r["none"]) for r in table.collect()) == [("2016-03-25", 1, None), ("None", 2, None)]
    assert {tuple(r) for r in spark.read.parquet(f"{landed}/out/misfits/csv").collect()} == {("day", 1), ("Id", 0), ("none", 0)}
