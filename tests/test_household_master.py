import pytest
from pyspark.sql import functions as F
from netwise.plans import household_master as hm
from netwise.plans import reconciliation as rc
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("mod,name,sql", [
    (hm, "household_master", "HOUSEHOLD_MASTER_SQL"), (rc, "plan_reconciliation", "PLAN_RECONCILIATION_SQL"),
])
def test_matches_sql(spark, request, which, mod, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, d), d, getattr(mod, sql))


def test_exports_merge_in_any_order_and_twice(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    files = sorted(r[0] for r in lines.select("export_file").distinct().collect())
    middle = files[len(files) // 2]
    late, early = lines.where(F.col("export_file") > middle), lines.where(F.col("export_file") <= middle)
    for part in (late, early, late):
        master = hm.merge_exports(spark, part, f"{scratch}/master")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(master) == rows(hm.household_master(spark, small_dir))


def test_lines_are_shuffled_once_and_summaries_once(spark, small_dir):
    master = hm.household_master(spark, small_dir)
    assert master._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
