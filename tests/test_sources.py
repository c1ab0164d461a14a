"""Date rule, files and sinks on small inputs the tests build."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pacelake.functions.dates import parse_mdy
from pacelake.schemas import TARGET_SCHEMA
from pacelake.sinks import files as sink_files
from pacelake.sinks.target import ParquetTarget
from pacelake.sources.delimited import positional_results, split_fields, staged_records
from pacelake.sources.exports import document_report, scan_json_array
from pacelake.sources.files import land_file_tree, read_file_tree


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3/25/2016", datetime.date(2016, 3, 25)),
        ("03/25/2016", datetime.date(2016, 3, 25)),
        ("2/29/2016", datetime.date(2016, 2, 29)),
        ("2/30/2016", None),
        ("2/29/2015", None),
        ("13/1/2016", None),
        ("3/25/16", None),
        ("3/25/2016 12:00:00 AM", None),
        (" 3/25/2016", None),
        ("3/25/2016 ", None),
        ("2016-03-25", None),
        ("003/25/2016", None),
        ("3/25/20160", None),
        ("3/25/2016\n", None),
        (None, None),
    ],
)
def test_month_day_year_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_mdy(F.col("t"))).first()[0] == expected


def _files(spark, items):
    rows = [(p, len(c), bytearray(c), datetime.datetime(2016, 5, 1)) for p, c in items]
    return spark.createDataFrame(rows, "path string, length bigint, content binary, modified_at timestamp")


def test_json_documents_are_accepted_or_rejected_whole(spark):
    # Made-up export documents: a truncated one, an empty array, mixed keys, quoted numbers, a stray
    # 0xFF byte inside a date, a non-object element and a lone object.
    docs = [
        ("a.json", b'[{"Id": 1, "ActivityDate": "3/25/2016", "TotalSteps": "12", "Note": "\xc3\xa9t\xc3\xa9"}]'),
        ("truncated.json", b'[{"Id": 1, "ActivityDate": "3/25/2016"}, {"Id": 2'),
        ("empty.json", b"[]"),
        ("keys.json", b'[{"Id": 2, "TotalDistance": 1.5}, {"ActivityDate": "3/26/2016", "Calories": 1500.0, "id": 9}]'),
        ("byte.json", b'[{"Id": 3, "ActivityDate": "3\xff/25/2016"}]'),
        ("scalar.json", b'[{"Id": 4}, 5]'),
        ("object.json", b'{"Id": 5}'),
        ("trailing.json", b'[{"Id": 6}] ]'),
        ("two.json", b'[{"Id": 7}][{"Id": 8}]'),
    ]
    files = _files(spark, docs)
    strict, rejected = scan_json_array(files)
    got = sorted(((r.path, r.Id, r.ActivityDate, r.TotalSteps, r.TotalDistance, r.Calories, r.Note) for r in strict.collect()),
                 key=repr)
    assert got == sorted([
        ("a.json", 1, "3/25/2016", 12, None, None, "été"),
        ("keys.json", 2, None, None, 1.5, None, None),
        ("keys.json", None, "3/26/2016", None, None, 1500, None),
    ], key=repr)
    assert {r.path: r.reason for r in rejected.collect()} == {
        "truncated.json": "unreadable", "byte.json": "invalid_utf8", "scalar.json": "unreadable", "object.json": "unreadable",
        "trailing.json": "unreadable", "two.json": "unreadable",
    }
    lossy, _ = scan_json_array(files, lossy=True)
    assert ("byte.json", 3, "3/25/2016") in {(r.path, r.Id, r.ActivityDate) for r in lossy.collect()}
    report = {r.path: (r.invalid_bytes, r.status, r.records, r.dated) for r in document_report(files).collect()}
    assert report["byte.json"] == (True, "ok", 1, 1)
    assert report["empty.json"] == (False, "ok", 0, 0)
    assert report["truncated.json"] == (False, "unreadable", None, None)


def test_csv_fields_are_trimmed_and_matched_by_header(spark):
    # A made-up staged batch with spaces, an empty field, a whole number written as 1234.0 and
    # its columns in a different order.
    content = b'ActivityDate , Id,TotalSteps,Calories\n 3/25/2016 , 7 , 1234.0,\n"4/1/2016",8,"1,5",2000\n\n'
    rows = staged_records(_files(spark, [("staging/b.csv", content)])).collect()
    assert [(r.Id, r.ActivityDate, r.TotalSteps, r.Calories) for r in rows] == [
        (7, "3/25/2016", 1234.0, None),
        (8, "4/1/2016", None, 2000.0),
    ]
    fields = spark.createDataFrame([('a, "b,c" ,"d""e",',)], "l string").select(split_fields(F.col("l"))).first()[0]
    assert fields == ["a", "b,c", 'd"e', None]


def test_archives_with_a_bad_field_are_rejected_whole(spark):
    good = b"Id,dateFor,a,b,c,d,e,f\n1,2016-04-16,5,0.01,1500,0,0.0,0\n1,2016-04-17,120,0.09,1510,115,0.08,10\n"
    bad = b"Id,dateFor,a,b,c,d,e,f\n1,2016-04-16,5.0,0.01,1500,0,0.0,0\n"
    short = b"Id,dateFor,a,b,c,d,e,f\n1,2016-04-16,5\n"
    rows, rejected = positional_results(_files(spark, [("g.csv", good), ("b.csv", bad), ("s.csv", short)]))
    assert sorted(r.path for r in rejected.collect()) == ["b.csv", "s.csv"]
    assert sorted((r.id, r.dateFor, r.TotalSteps) for r in rows.collect()) == [
        ("1", datetime.date(2016, 4, 16), 5), ("1", datetime.date(2016, 4, 17), 120)]


def test_file_tree_lands_relative_keys_and_skips_hidden_and_empty(spark, tmp_dir):
    root = tmp_dir[len("file:"):] if tmp_dir.startswith("file:") else tmp_dir
    layout = {"a/b/x.json": b"[1]", "y z.csv": b"h\n", "Übersicht.txt": b"\xc3\xbc", "empty.txt": b"",
              ".hidden/h.txt": b"h", "_tmp/u.txt": b"u", "a/_SUCCESS": b"s"}
    for rel, data in layout.items():
        path = os.path.join(root, "tree", *rel.split("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    landed = land_file_tree(spark, f"{tmp_dir}/tree", f"{tmp_dir}/landed")
    got = {r.key: bytes(r.content) for r in landed.collect()}
    assert got == {"a/b/x.json": b"[1]", "y z.csv": b"h\n", "Übersicht.txt": b"\xc3\xbc"}
    with pytest.raises(AnalysisException):
        read_file_tree(spark, f"{tmp_dir}/missing").count()


def test_csv_round_trip_keeps_values_exactly(spark, tmp_dir):
    # Made-up text values with surrounding spaces, an empty string, a quote, a line break and Unicode.
    schema = "t string, d double, ts timestamp"
    rows = [(" a ", 0.1 + 0.2, datetime.datetime(2016, 3, 25, 1, 2, 3, 456789)), ("", None, None),
            ('q"x', float("inf"), None), ("line\nbreak ü", -0.0, None), (None, 1e300, None)]
    df = spark.createDataFrame(rows, schema)
    sink_files.write_csv(df, f"{tmp_dir}/out")
    sink_files.write_csv(df, f"{tmp_dir}/out")
    back = sink_files.read_csv(spark, f"{tmp_dir}/out", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_archive_never_overwrites(spark, tmp_dir):
    df = spark.createDataFrame([(1,)], "x int")
    run = datetime.datetime(2016, 5, 13, 18, 0, 0)
    path = sink_files.archive_batch(df, f"{tmp_dir}/arch", run)
    assert path.endswith("/results_20160513_180000")
    with pytest.raises(AnalysisException):
        sink_files.archive_batch(df, f"{tmp_dir}/arch", run)


def test_target_is_created_once_and_left_alone(spark, tmp_dir):
    target = ParquetTarget(spark, f"{tmp_dir}/t")
    assert not target.exists()
    target.ensure()
    assert target.exists() and target.read().count() == 0 and target.read().schema == TARGET_SCHEMA
    target.append(spark.createDataFrame([("1", datetime.date(2016, 4, 1), 1, 1.0, 1, 0, 0.0, 0)], TARGET_SCHEMA))
    target.ensure()
    assert target.read().count() == 1


def test_scan_csv_folder_reads_live_files_and_fails_when_missing(spark, tmp_dir):
    from pacelake.sources.delimited import scan_csv_folder

    root = tmp_dir[len("file:"):] if tmp_dir.startswith("file:") else tmp_dir
    os.makedirs(os.path.join(root, "staging"), exist_ok=True)
    with open(os.path.join(root, "staging", "b.csv"), "wb") as fh:
        fh.write(b"Id,ActivityDate,TotalSteps\n 7 , 3/25/2016 ,12.0\n")
    rows = scan_csv_folder(spark, f"{tmp_dir}/staging").collect()
    assert [(r.path, r.Id, r.ActivityDate, r.TotalSteps) for r in rows] == [("b.csv", 7, "3/25/2016", 12.0)]
    with pytest.raises(AnalysisException):
        scan_csv_folder(spark, f"{tmp_dir}/nowhere").collect()


@pytest.mark.parametrize(
    "raw",
    [
        b"a\xffb",
        b"x\xe2\x82y",
        b"\xed\xa0\x80z",
        b"\xc0\xaf!",
        b"\xf0\x9f\x98",
        b"\xf4\x90\x80\x80q",
        b"\xe2\x82\xac\xff\xe2\x82\xac",
        b"\xef\xbf\xbd kept \xff",
        b"\x80\x80\x80",
    ],
)
def test_lossy_decoding_drops_exactly_the_invalid_bytes(spark, raw):
    from pacelake.sources.exports import decode_documents

    # Deliberately corrupted bytes, made up for the test.
    files = _files(spark, [("d.json", raw)])
    got = decode_documents(files, lossy=True).select("text").first()[0]
    assert got == raw.decode("utf-8", errors="ignore")


def test_large_csv_exports_are_split_into_files(spark, tmp_dir):
    sink_files.write_csv(spark.range(1_200_000).coalesce(1), f"{tmp_dir}/out")
    back = sink_files.read_csv(spark, f"{tmp_dir}/out", spark.range(1).schema)
    assert back.count() == 1_200_000 and len(back.inputFiles()) == 3
