"""The command-line runner lists reports and writes a result."""

import os

from rowaudit import preset
from rowaudit.__main__ import main

from tables_and_rows import SF


def test_list(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "defect_rollup" in out and "validate_suite" in out


def test_run_and_write(spark, scratch):
    target = os.path.join(scratch, "rollup")
    main(["defect_rollup", SF, "--out", target])
    assert spark.read.parquet(target).count() == 8


def test_load_binds_columns_by_name(spark, scratch, capsys):
    names = list(preset.TIMESHEET_COLUMNS)
    for file, order in (("a.csv", names), ("b.csv", names[::-1])):
        values = ["8.5" if c in preset.NUMERIC_COLUMNS else f'"{c},\n{file}"' for c in order]
        with open(os.path.join(scratch, file), "w", encoding="utf-8") as out:
            out.write(",".join(order) + "\n" + ",".join(values) + "\n")
    for _ in range(2):
        main(["load", scratch, "--csv", os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")])
        assert "2 rows loaded" in capsys.readouterr().out
    rows = spark.read.parquet(os.path.join(scratch, "timesheets.parquet")).collect()
    assert {r.campus for r in rows} == {"campus,\na.csv", "campus,\nb.csv"}
    assert {r.hours_worked for r in rows} == {8.5} and len({r.row_id for r in rows}) == 2
