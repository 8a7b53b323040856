"""Approximate profiles stay within their stated error of the exact values."""

import numpy as np
import pandas as pd
import pytest

from rowaudit import preset
from rowaudit.plans import records

from tables_and_rows import ODD, SF


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_approx_distinct_error(spark, tables_dir):
    ts = pd.read_parquet(f"{tables_dir}/timesheets.parquet")
    got = {r.column_name: r for r in records.approx_distinct_profile(spark, tables_dir).collect()}
    assert set(got) == set(preset.TIMESHEET_COLUMNS)
    for c in preset.TIMESHEET_COLUMNS:
        s = ts[c]
        exact = s[s.notna()].nunique() if s.dtype.kind != "f" else s[s.notna() & ~np.isnan(s)].nunique()
        est = got[c].approx_distinct
        if exact < 1000:
            assert est == exact, c
        else:
            assert abs(est - exact) <= 0.05 * exact, c
        assert got[c].exact_rows == len(ts)


def test_quantiles_rank_error(spark):
    ts = pd.read_parquet(f"{SF}/timesheets.parquet")
    got = records.approx_hours_quantiles(spark, SF).collect()
    for r in got:
        grp = ts[ts.department == r.department] if r.department is not None else ts[ts.department.isna()]
        vals = np.sort(grp.hours_worked[grp.hours_worked.notna()].to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        assert r.n == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            assert v in set(vals)
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo - 1 <= q * n + 0.01 * n + 1 and hi + 1 >= q * n - 0.01 * n - 1
