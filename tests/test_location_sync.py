import pytest

from netwise.operators import hierarchy as h
from netwise.plans import location_sync as ls
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql,json_cols", [
    ("location_sync_by_unit", "LOCATION_SYNC_BY_UNIT_SQL", ("body",)),
    ("location_parent_repairs", "LOCATION_PARENT_REPAIRS_SQL", ()),
])
def test_matches_sql(spark, request, which, name, sql, json_cols):
    d = request.getfixturevalue(which)
    assert_same(getattr(ls, name)(spark, d), d, getattr(ls, sql), json_cols)


def test_repaired_locations_leave_only_those_without_a_parent(spark, small_dir):
    plan = ls.location_plan(h.latest_units(spark.read.parquet(f"{small_dir}/org_units.parquet")))
    existing = spark.read.parquet(f"{small_dir}/existing_locations.parquet")
    fixes = ls.misplaced_locations(plan, existing).select("location_uuid", "new_parent_uuid").where("new_parent_uuid is not null")
    mended = existing.join(fixes, "location_uuid", "left").selectExpr(
        "location_uuid", "name", "coalesce(new_parent_uuid, parent_uuid) parent_uuid", "retired", "date_created"
    )
    assert ls.misplaced_locations(plan, mended).where("new_parent_uuid is not null").isEmpty()
