"""Upload parsing, typing, refusals and loading against a plain Python CSV reader."""

import csv
import re

import pandas as pd
import pytest

from rowaudit import preset
from rowaudit.plans import uploads as q
from rowaudit.sources import upload_csv
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF

NUMBER = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$")


def brute_parse(tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/upload_lines.parquet").drop_duplicates(["upload_id", "line_no"])
    text, typed, refused = [], [], {}
    for uid, grp in lines.groupby("upload_id"):
        grp = grp.sort_values("line_no")
        head = grp[grp.line_no == 0]
        if head.empty:
            refused[uid] = "missing_column"
            continue
        header = next(csv.reader([re.sub(r"\r$", "", head.line.iloc[0])]))
        data = []
        for _, r in grp[grp.line_no > 0].iterrows():
            clean = re.sub(r"\r$", "", r.line)
            if clean == "":
                continue
            data.append((r.line_no, next(csv.reader([clean]))))
        if any(c not in header for c in preset.TIMESHEET_COLUMNS):
            refused[uid] = "missing_column"
            continue
        if any(len(f) != len(header) for _, f in data):
            refused[uid] = "bad_field_count"
            continue
        rows = [(uid, ln, *[f[header.index(c)] for c in preset.TIMESHEET_COLUMNS]) for ln, f in data]
        text.extend(rows)
        bad = any(v != "" and not NUMBER.match(v) for r in rows for v in r[8:11])
        if bad:
            refused[uid] = "bad_number"
            continue
        if not rows:
            refused[uid] = "no_data_lines"
        typed.extend(rows)
    return text, typed, refused


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_text_rows_match_python_csv(spark, tables_dir):
    text, _, _ = brute_parse(tables_dir)
    got = sorted(tuple(r) for r in q.read_upload_csv(spark, tables_dir).collect())
    assert got == sorted(text)


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_refusals_and_typed_rows(spark, tables_dir):
    _, typed, refused = brute_parse(tables_dir)
    got = {r.upload_id: r.reason for r in q.upload_rejections(spark, tables_dir).collect()}
    assert got == refused
    rows = q.normalize_timesheet_fields(spark, tables_dir).collect()
    assert len(rows) == len(typed)
    want = {(r[0], r[1]): r for r in typed}
    for r in rows:
        w = want[(r.upload_id, r.line_no)]
        assert r.campus == (w[5] or None)
        for i, c in zip(range(8, 11), preset.NUMERIC_COLUMNS):
            assert r[c] == (float(w[i]) if w[i] != "" else None)
        assert r.pay_status == w[11]


def test_every_upload_is_loaded_or_refused(spark):
    loaded = {r.upload_id for r in q.timesheet_upload_ingest(spark, SF).select("upload_id").distinct().collect()}
    refused = {r.upload_id for r in q.upload_rejections(spark, SF).collect()}
    all_ids = {r.upload_id for r in spark.read.parquet(f"{SF}/upload_lines.parquet").select("upload_id").distinct().collect()}
    assert loaded | refused == all_ids
    assert not loaded & refused


def test_ingest_is_idempotent(spark):
    first = sorted(tuple(r) for r in q.timesheet_upload_ingest(spark, SF).collect())
    second = sorted(tuple(r) for r in q.timesheet_upload_ingest(spark, SF).collect())
    assert first == second


def test_csv_split_handles_quotes_and_commas(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, empty fields, a trailing CR.
    lines = ['a,"b,c",d', '"x ""y"" z",,', '"",e', 'plain\r']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(upload_csv.split_fields(upload_csv.without_cr("line"))).collect()]
    assert got == [["a", "b,c", "d"], ['x "y" z', "", ""], ["", "e"], ["plain"]]


def test_malformed_numbers(spark):
    # Made-up number fields: valid forms, then the malformed ones seen in uploads.
    values = ["12", "12.50", " 3.5 ", "-1e3", "+0.25", "", "n/a", "12,50", "1.2.3", "TBD"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(upload_csv.malformed_number(df.v)).collect()]
    assert got == [False, False, False, False, False, False, True, True, True, True]


def test_files_of_a_header_only_are_judged_by_the_header(spark):
    # Made-up files for the test: a full header, one without its last column, blank data lines, no header.
    full, short = ",".join(preset.TIMESHEET_COLUMNS), ",".join(preset.TIMESHEET_COLUMNS[:-1])
    lines = spark.createDataFrame([(1, 0, full), (2, 0, short + "\r"), (3, 0, full), (3, 1, "\r"), (4, 1, "")],
                                  "upload_id long, line_no int, line string").selectExpr("*", "current_timestamp() as received_at")
    refused = {r.upload_id: (r.reason, r.detail) for r in upload_csv.rejections(lines, upload_csv.parse(lines)).collect()}
    assert {k: v[0] for k, v in refused.items()} == {1: "no_data_lines", 2: "missing_column", 3: "no_data_lines", 4: "missing_column"}
    assert preset.TIMESHEET_COLUMNS[-1] in refused[2][1]
    manifest = spark.createDataFrame([(1, 5), (2, 0), (9, 3)], "upload_id long, declared_rows int")
    status = {r.upload_id: r.status for r in upload_csv.reconciliation(manifest, lines).collect()}
    assert status == {1: "short", 2: "complete", 3: "unlisted", 4: "unlisted", 9: "missing"}


def test_lines_are_dealt_out_once_for_verdicts_and_once_for_rows(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for files too many to broadcast their headers
    try:
        rows = upload_csv.typed(upload_csv.parse(read_table(spark, SF, "upload_lines")), keep=["received_at"])
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert len(re.findall(r"Exchange hashpartitioning\(upload_id#\d+L?, (?:__|line_no)[^\n]*", plan)) == 4  # two of them for headers
