"""Each query with reference SQL returns the same rows as the SQL, on clean-ish and odd data."""

import pytest

from rowaudit.plans import reference_sql
from rowaudit.plans.catalog import QUERIES

from tables_and_rows import ODD, SF, assert_same, duck_for

NAMES = [n for n in reference_sql.names() if n in QUERIES]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, tables_dir):
    con = duck_for(tables_dir)
    want = con.execute(reference_sql.sql(name)).fetchall()
    got = QUERIES[name](spark, tables_dir)
    assert_same(got, want)
