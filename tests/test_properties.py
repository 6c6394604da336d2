"""Properties that must hold for any input, on small generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from netwise.operators import hierarchy as h
from netwise.operators.usernames import allocate_in_order
from netwise.plans import accounts as ac
from netwise.plans import locations as lo

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

sizes = st.sampled_from(["1", "2", " 3", "4.0", "5", "6", "7", "12", "-1", "0", "", None, "NA", "4.5", "ten"])
units = st.sampled_from(["A (F1)", "B (F1)", "C (F2)", "D", None, "E ()", "G (F2) (x)"])
line = st.tuples(units, st.sampled_from(["h1", "h2", "h3", None]), sizes)


def households(spark, rows):
    data = [(f"e{i}", i, u, None, hh, m, None) for i, (u, hh, m) in enumerate(rows)]
    schema = ("event_uid string, row_seq bigint, org_unit_name string, created_by string, "
              "household_id string, members string, village string")
    return spark.createDataFrame(data, schema)


names = st.lists(
    st.sampled_from(["Grace Tembo", "grace  TEMBO", "John Banda", "J Banda", "Jo Hara", "Jim Hara",
                     "Jane Ohara", "John Paul Banda", "Ann", "   ", "A B C D"]),
    min_size=1, max_size=25,
)


@SETTINGS
@given(names, st.lists(st.sampled_from(["gtembo", "gracetembo", "gracetembo1", "jbanda", "johara"]), max_size=5))
def test_unique_usernames(spark, full_names, taken):
    roster = spark.createDataFrame([(i, n) for i, n in enumerate(full_names)], "row_seq bigint, full_name string")
    reg = spark.createDataFrame([(t,) for t in taken] or [("nobody",)], "username string")
    got = [r["username"] for r in allocate_in_order(ac.roster_ladders(roster), reg).collect()]
    given_names = [g for g in got if g is not None]
    assert len(given_names) == len(set(given_names))
    assert not set(given_names) & set(taken)
    assert len(got) == len(full_names)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(-1, 9), st.sampled_from(["N1", "N2", "N3"])),
                min_size=1, max_size=12, unique_by=lambda t: t[0]))
def test_location_parents_come_first(spark, edges):
    rows = [(f"u{u}", u, name, None, 4, (f"u{p}", None) if p >= 0 else None) for u, p, name in edges]
    org = spark.createDataFrame(
        rows, "uid string, row_seq bigint, name string, code string, level int, parent struct<id:string,name:string>")
    plan = {r["name"]: r for r in lo.location_plan(h.latest_units(org)).collect()}
    for r in plan.values():
        if r["parent_name"] is None:
            assert r["wave"] == 0
        else:
            assert plan[r["parent_name"]]["wave"] == r["wave"] - 1
