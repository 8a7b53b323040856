"""Generated data is clean and seeded; planted defects are recovered exactly."""

import pytest
from pyspark.sql import functions as F

from rowaudit.operators import summaries, synth
from rowaudit.plans import synth as jobs
from rowaudit.sources.tables import read_table

from tables_and_rows import SF


@pytest.fixture(scope="module")
def campuses(spark):
    return read_table(spark, SF, "valid_campuses")


def test_generated_rows_pass_every_check(spark, campuses):
    rows = synth.generate_records(spark, 5000, 3, synth.campus_names(campuses))
    counts = {r.check_name: r.failing_rows for r in summaries.defect_rollup(rows, campuses).collect()}
    assert set(counts.values()) == {0}
    assert rows.select("employee_id").distinct().count() <= 767
    assert rows.where(F.length("record_id") < 9).count() == 0


def test_generation_ignores_partitioning(spark, campuses):
    names = synth.campus_names(campuses)
    a = synth.generate_records(spark, 3000, 11, names)
    b = synth.generate_records(spark, 3000, 11, names).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_long_ids_are_not_truncated(spark, campuses):
    rows = synth.generate_records(spark, 1_000_001, 1, synth.campus_names(campuses))
    assert rows.where(F.col("record_id") == "TS-1000001").count() == 1


@pytest.mark.parametrize("seed", [42, 7])
def test_planted_counts_are_recovered_from_csv(spark, campuses, scratch, seed):
    got = jobs.recover_planted(spark, campuses, f"{scratch}/csv", seed=seed).collect()
    assert len(got) == 8
    assert all(r.planted == r.found for r in got)
    assert [r.found for r in got] == [12, 53, 34, 25, 106, 18, 10, 8]


def test_defect_sets_are_disjoint_and_exact(spark, campuses):
    planted = synth.inject_defects(synth.generate_records(spark, 2500, 5, synth.campus_names(campuses)), "record_id")
    counts = {r.defect: r["count"] for r in planted.groupBy("defect").count().collect()}
    assert {k: v for k, v in counts.items() if k is not None} == synth.DEFAULT_PLAN
    assert planted.count() == 2500


def test_duplicates_and_positions(spark, campuses):
    planted = synth.inject_defects(synth.generate_records(spark, 2500, 5, synth.campus_names(campuses)), "record_id")
    shuffled = synth.inject_duplicates(planted, "record_id", 12, 5)
    assert shuffled.count() == 2512
    positions = sorted(r.position for r in shuffled.select("position").collect())
    assert positions == list(range(1, 2513))
    dup = shuffled.groupBy("record_id").count().where("count > 1")
    assert dup.count() == 12 and {r["count"] for r in dup.collect()} == {2}
    assert shuffled.join(dup, "record_id").where(F.col("defect").isNotNull()).count() == 0


def test_block_injection_scales_exactly(spark, campuses):
    found = [r.failing_rows for r in jobs.scaled_injection(spark, campuses, 4).orderBy("check_no").collect()]
    assert found == [4 * x for x in (12, 53, 34, 25, 106, 18, 10, 8)]
