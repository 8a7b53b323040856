"""Headered CSV read by header name and typed with the load rules."""

import csv
import io
import os
import random
import struct

import pytest
from pyspark.sql import types as T

from rowaudit import preset
from rowaudit.sources.csv_files import normalize, read_csv_table, write_csv_table

HEADER_REORDERED = ("supervisor_id,record_id,employee_id,employee_name,campus,department,pay_period_end,"
                    "hours_worked,hourly_rate,calculated_pay,pay_status,submitted_date,approved_date,source_system")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


def test_reordered_extra_crlf_quotes_and_empties(spark, scratch):
    # Made-up upload rows: reordered header with an extra column, CRLF line ends,
    # a doubled quote inside a quoted name, and empty fields of every type.
    rows = [
        'SUP-001,TS-1,EMP-1,"Ann ""Jr"" Lee",Campus A,Library,2026-01-01,10,10,100,Approved,2026-01-02,2026-01-03,x',
        'SUP-002,TS-2,EMP-2,,,,2026-01-01,,,,,2026-01-02,2026-01-03,y',
    ]
    path = _write(os.path.join(scratch, "csv1"), "part-0.csv", HEADER_REORDERED + "\r\n" + "\r\n".join(rows) + "\r\n")
    df = normalize(read_csv_table(spark, path, preset.TIMESHEET_COLUMNS), preset.NUMERIC_COLUMNS, ["campus"])
    got = {r.record_id: r for r in df.collect()}
    assert got["TS-1"].employee_name == 'Ann "Jr" Lee'
    assert got["TS-1"].hours_worked == 10.0 and got["TS-1"].supervisor_id == "SUP-001"
    assert got["TS-2"].campus is None
    assert got["TS-2"].hourly_rate is None and got["TS-2"].calculated_pay is None
    assert got["TS-2"].employee_name == "" and got["TS-2"].pay_status == ""
    assert got["TS-1"].approved_date == "2026-01-03"


def test_junk_number_stops_the_load(spark, scratch):
    header = ",".join(preset.TIMESHEET_COLUMNS)
    row = "TS-1,EMP-1,A,Campus A,Library,2026-01-01,n/a,10,100,Approved,2026-01-02,2026-01-03,SUP-001"
    path = _write(os.path.join(scratch, "csv2"), "part-0.csv", header + "\n" + row + "\n")
    df = normalize(read_csv_table(spark, path, preset.TIMESHEET_COLUMNS), preset.NUMERIC_COLUMNS, ["campus"])
    with pytest.raises(Exception, match="malformed number"):
        df.collect()


def test_missing_column_is_an_error(spark, scratch):
    header = ",".join(c for c in preset.TIMESHEET_COLUMNS if c != "hourly_rate")
    path = _write(os.path.join(scratch, "csv3"), "part-0.csv", header + "\n")
    with pytest.raises(ValueError, match="lacks columns"):
        read_csv_table(spark, path, preset.TIMESHEET_COLUMNS)


def test_write_then_read_round_trip(spark, scratch):
    ts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "timesheets.parquet"))
    path = os.path.join(scratch, "rt")
    write_csv_table(ts, preset.TIMESHEET_COLUMNS, path)
    back = normalize(read_csv_table(spark, path, preset.TIMESHEET_COLUMNS), preset.NUMERIC_COLUMNS, ["campus"])
    assert back.count() == ts.count()
    text = [c for c in preset.TIMESHEET_COLUMNS if c not in preset.NUMERIC_COLUMNS and c != "campus"]
    a = ts.select(*text).fillna("")
    b = back.select(*text)
    assert a.exceptAll(b).count() == 0


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch):
    # Made-up rows; notes hold line breaks, quotes and commas, some longer than a split.
    pick = random.Random(9)
    pieces = ["a", ",", "\n", '"', "\r\n", " b ", "\n\n", "é", "1"]
    rows = [(str(i), "".join(pick.choice(pieces) for _ in range(pick.choice([1, 5, 40]))) + "x", "end") for i in range(900)]
    rows[450] = ("450", "long\n" * 3000 + "x", "end")
    text = io.StringIO()
    csv.writer(text, lineterminator="\r\n").writerows([("id", "note", "last"), *rows])
    path = os.path.join(_write(os.path.join(scratch, "broken"), "one.csv", text.getvalue() + "\r\n"), "one.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        assert spark.read.text(path).rdd.getNumPartitions() > 8
        got = [tuple(r) for r in read_csv_table(spark, path, ["id", "note", "last"], multi_line=True).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(rows)
    assert [r[0] for r in got] == [r[0] for r in rows]


def test_another_header_in_the_folder_raises(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    _write(folder, "a.csv", "id,note\n1,x\n")
    _write(folder, "b.csv", "note,id\nx,1\n")
    with pytest.raises(Exception, match="unlike header"):
        read_csv_table(spark, folder, ["id", "note"], multi_line=True).collect()
