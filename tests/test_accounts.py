import json
import random
import re

import pytest
from pyspark.sql import functions as F

from netwise.operators import usernames
from netwise.operators.usernames import allocate_in_order, allocate_snapshot
from netwise.plans import accounts as ac
from tests.oracle import assert_same

CASES = [
    ("usernames_snapshot", "USERNAMES_SNAPSHOT_SQL"),
    ("user_group_lookup", "USER_GROUP_LOOKUP_SQL"),
    ("registry_case_collisions", "REGISTRY_CASE_COLLISIONS_SQL"),
    ("roster_duplicate_people", "ROSTER_DUPLICATE_PEOPLE_SQL"),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(ac, name)(spark, d), d, getattr(ac, sql))


# A plain in-memory model of the ladders, written from the rules.
def model_ladder(full_name):
    toks = [t.lower() for t in re.findall(r"\S+", full_name or "")]
    if not toks:
        return None, None
    a, z = toks[0], toks[-1]
    if len(toks) == 3:
        b = toks[1]
        return [a[0] + z, a[0] + b[0] + z, a + b + z], a + b + z
    return [a[0] + z, a + z], a + z


def model_in_order(rows, registry, unchecked_last=False):
    taken = set(registry)
    out = {}
    for seq, fixed, base in sorted(rows):
        if base is None:
            out[seq] = None
            continue
        name = next((r for r in fixed if r not in taken), None)
        if name is None:
            if unchecked_last:
                name = base + "1"
            else:
                n = 1
                while f"{base}{n}" in taken:
                    n += 1
                name = f"{base}{n}"
        taken.add(name)
        out[seq] = name
    return out


def model_snapshot(rows, registry):
    taken = set(registry)
    out = {}
    for seq, fixed, base in rows:
        if base is None:
            out[seq] = None
            continue
        name = next((r for r in fixed if r not in taken), None)
        if name is None:
            n = 1
            while f"{base}{n}" in taken:
                n += 1
            name = f"{base}{n}"
        out[seq] = name
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unique_usernames_match_model(spark, request, which):
    d = request.getfixturevalue(which)
    roster = spark.read.parquet(f"{d}/staff_roster.parquet").collect()
    registry = [r["username"] for r in spark.read.parquet(f"{d}/user_accounts.parquet").collect()]
    rows = [(r["row_seq"], *model_ladder(r["full_name"])) for r in roster]
    want = model_in_order(rows, registry)
    got = {r["row_seq"]: r["username"] for r in ac.usernames_unique(spark, d).collect()}
    assert got == want
    names = [v for v in got.values() if v is not None]
    assert len(names) == len(set(names)) and not set(names) & set(registry)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exact_provisioning_matches_model(spark, request, which):
    d = request.getfixturevalue(which)
    levels = spark.read.parquet(f"{d}/roster_levels.parquet").collect()
    registry = [r["username"] for r in spark.read.parquet(f"{d}/user_accounts.parquet").collect()]
    units = spark.read.parquet(f"{d}/org_units.parquet").collect()
    groups = spark.read.parquet(f"{d}/user_groups.parquet").collect()

    def strip(s):
        return re.sub(r"^\s+|\s+$", "", s) if s is not None else None

    def first(dim, name_col, val_col, name):
        hits = sorted((r["row_seq"], r[val_col]) for r in dim if r[name_col] == name)
        return hits[0][1] if hits else None

    rows, extra = [], {}
    for r in levels:
        f, s = strip(r["first_name"]), strip(r["surname"])
        if f and s:
            F_, S_ = f.lower(), s.lower()
            rows.append((r["row_seq"], [F_[0] + S_, F_ + S_], F_ + S_))
            pw = f[0].upper() + S_ + "@2026"
        else:
            rows.append((r["row_seq"], None, None))
            pw = None
        extra[r["row_seq"]] = (pw, first(units, "name", "uid", r["level_5"]),
                               first(groups, "name", "group_uid", r["user_group_name"]))
    names = model_in_order(rows, registry, unchecked_last=True)
    want = {k: (names[k],) + v for k, v in extra.items()}
    got = ac.exact_provisioning(
        spark.read.parquet(f"{d}/roster_levels.parquet"), spark.read.parquet(f"{d}/org_units.parquet"),
        spark.read.parquet(f"{d}/user_groups.parquet"), spark.read.parquet(f"{d}/user_accounts.parquet"), 2026,
    )
    got = {r["row_seq"]: (r["username"], r["password"], r["org_unit_uid"], r["user_group_uid"]) for r in got.collect()}
    assert got == want


def ladder_rows(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "row_seq bigint, full_name string")
    return ac.roster_ladders(df)


def registry(spark, names):
    return spark.createDataFrame([(n,) for n in names], "username string")


def test_hand_worked_snapshot(spark):
    reg = registry(spark, ["jbanda", "jpbanda", "johnpaulbanda", "johnpaulbanda1", "johnpaulbanda3", "mphiri", "maryphiri"])
    names = ["Grace Tembo", "John Banda", "John Mark Banda", "John Paul Banda", "Mary Phiri", "Ann Bea Cee Dube", "Chikondi", "   "]
    got = {r["row_seq"]: r["username"] for r in allocate_snapshot(ladder_rows(spark, names), reg).collect()}
    assert [got[i] for i in range(len(names))] == [
        "gtembo", "johnbanda", "jmbanda", "johnpaulbanda2", "maryphiri1", "adube", "cchikondi", None]


def test_hand_worked_in_order(spark):
    empty = registry(spark, ["unrelated"])
    rows = ladder_rows(spark, ["Grace Tembo"] * 4 + ["Jim Hara", "Jo Hara", "Jane Ohara"])
    snap = {r[0]: r[1] for r in allocate_snapshot(rows, empty).collect()}
    uniq = {r[0]: r[1] for r in allocate_in_order(rows, empty).collect()}
    assert [snap[i] for i in range(7)] == ["gtembo"] * 4 + ["jhara", "jhara", "johara"]
    assert [uniq[i] for i in range(7)] == ["gtembo", "gracetembo", "gracetembo1", "gracetembo2",
                                           "jhara", "johara", "janeohara"]
    seq = {r[0]: r[1] for r in allocate_in_order(rows, empty, unchecked_last=True).collect()}
    assert [seq[i] for i in range(4)] == ["gtembo", "gracetembo", "gracetembo1", "gracetembo1"]


def test_exact_bodies_omit_unknown_fields(spark):
    p = spark.createDataFrame(
        [(1, "kape", "Kape", "Ngo", "pw", None, "+99", None, "OU1", None)],
        "row_seq bigint, username string, first string, last string, password string, email string, "
        "phone_number string, user_role_id string, org_unit_uid string, user_group_uid string",
    )
    body = json.loads(ac.exact_bodies(p).first()["body"])
    assert body == {"firstName": "Kape", "surname": "Ngo", "username": "kape", "password": "pw", "phoneNumber": "+99",
                    "organisationUnits": [{"id": "OU1"}], "dataViewOrganisationUnits": [{"id": "OU1"}],
                    "teiSearchOrganisationUnits": [{"id": "OU1"}]}


def test_in_order_digit_tokens_cross_ladders(spark):
    # Made-up names whose tokens are digits, so a numbered rung of one ladder
    # equals a fixed rung of another.
    names = ["Jo 2", "J O21", "Jo 2", "J O21", "Ann 7", "A N71", "a n7"]
    reg_names = ["j2", "jo2", "a7"]
    rows = ladder_rows(spark, names)
    got = {r[0]: r[1] for r in allocate_in_order(rows, registry(spark, reg_names)).collect()}
    model_rows = [(i, *model_ladder(n)) for i, n in enumerate(names)]
    assert got == model_in_order(model_rows, reg_names)
    assert len(set(got.values())) == len(names)


@pytest.mark.parametrize("unchecked_last", [False, True])
def test_in_order_with_many_namesakes(spark, monkeypatch, unchecked_last):
    """Half of a made-up roster shares a surname; numbers of the registry lie between theirs."""
    monkeypatch.setattr(usernames, "BLOCK", 8)
    draw = random.Random(3)
    surnames = ["smith"] * 3 + ["li", "bo", "bo"]
    people = [(seq, draw.choice(["an", "al", "bob", "a"]), draw.choice(surnames)) for seq in draw.sample(range(5000), 200)]
    rows = [(seq, [a[0] + z, a + z], a + z) for seq, a, z in people] + [(5001, None, None)]
    taken = [f"{a}{z}{n}" for a in ("an", "al") for z in ("smith", "bo") for n in ("", "01", 1, 2, 5, 6, 7, 30, "9" * 30)]
    got = allocate_in_order(
        spark.createDataFrame(rows, "row_seq long, fixed array<string>, base string"), registry(spark, taken), unchecked_last
    )
    used, want = set(taken), {5001: None}
    for seq, fixed, base in sorted(rows[:-1]):
        numbered = (f"{base}{n}" for n in range(1, 1000))
        name = next((n for n in fixed if n not in used), None)
        want[seq] = name or (f"{base}1" if unchecked_last else next(n for n in numbered if n not in used))
        used.add(want[seq])
    assert {r["row_seq"]: r["username"] for r in got.collect()} == want
