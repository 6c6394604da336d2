"""Connected groups, load order and the jobs built on them, against brute force."""

from __future__ import annotations

import random

import pytest

from netwise.operators.graph import connected, load_waves
from netwise.plans import concepts, households
from netwise.sources.schemas import CONCEPT_ROWS, HOUSEHOLD_REGISTRATIONS


def groups(edges: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        x, y = sorted((top(a), top(b)))
        parent[y] = x
    linked = {x for a, b in edges if a != b for x in (a, b)}
    return {x: top(x) for x in linked}


def test_connected_equals_union_find(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + chain + [(7, i) for i in range(2000, 2100)] + [(900, 900)]
    got = connected(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["group_id"] for r in got.collect()} == groups(edges)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def waves(needs: set[tuple[int, int]]) -> dict[int, int | None]:
    listed: dict[int, set[int]] = {}
    for a, b in needs:
        listed.setdefault(a, set()).add(b)
    wave = {x: 0 for _, x in needs if x not in listed}
    while new := {a: 1 + max(wave[b] for b in listed[a]) for a in listed if a not in wave and all(b in wave for b in listed[a])}:
        wave |= new
    return {a: wave.get(a) for a in listed}


def test_load_waves_equal_longest_paths(spark):
    rng = random.Random(2)
    needs = {tuple(sorted((rng.randrange(60), rng.randrange(60)), reverse=True)) for _ in range(90)}
    needs = {(a, b) for a, b in needs if a != b} | {(100 + i, 101 + i) for i in range(23)}
    needs |= {(200, 201), (201, 202), (202, 200), (203, 200), (203, 1), (204, 204)}
    got = load_waves(spark.createDataFrame(sorted(needs), "node long, needed long"))
    assert {r["node"]: r["wave"] for r in got.collect()} == waves(needs)


def test_concepts_in_waves(spark):
    """Made-up dictionary rows."""
    rows = [
        (1, " Fever ", "yes; NO;;maybe", ""), (2, "Yes", "", ""), (3, "no", "", ""), (4, "YES", "fever", ""), (5, "Exam", "", "FEVER;Exam 2"),
        (6, "Loop", "loop", ""), (7, "After", "Loop;yes", ""), (8, " ", "yes", ""), (9, "Exam 2", "Gone", ""),
    ]
    full = [{"row_seq": i, "name": n, "answers": a, "set_members": s, "field_count": 10} for i, n, a, s in rows]
    shifted = [{"row_seq": 10, "name": "Maybe", "answers": "", "set_members": "", "field_count": 11}]
    order = concepts.load_order(spark.createDataFrame([{f: r.get(f) for f in CONCEPT_ROWS.names} for r in full + shifted], CONCEPT_ROWS))
    assert {r["row_seq"]: (r["name_key"], r["wave"], r["unknown_references"]) for r in order.collect()} == {
        1: ("fever", 1, ["maybe"]), 2: ("yes", 0, []), 3: ("no", 0, []), 5: ("exam", 2, []), 6: ("loop", None, []),
        7: ("after", None, []), 9: ("exam 2", 0, ["gone"]),
    }
    assert {r["row_seq"] for r in concepts.unordered(order).collect()} == {6, 7}


def test_one_head_of_many_households(spark):
    """Made-up lines: a tenth of all households name one head, and one household links two heads."""
    lines = [(f"e{i}", i, f"HH_{i:04}", "head" if i % 10 == 0 else f"own {i}", "3") for i in range(3000)]
    lines += [("x1", 9000, "HH_0010", " own 11\t", "7"), ("x2", 9001, "HH_0012", "NA", "7"), ("x3", 9002, None, "own 12", "7"), lines[5]]
    names = ("event_uid", "row_seq", "household_id", "head_id", "members")
    table = spark.createDataFrame([{f: dict(zip(names, r)).get(f) for f in HOUSEHOLD_REGISTRATIONS.names} for r in lines], HOUSEHOLD_REGISTRATIONS)
    (row,) = households.shared_heads(table).collect()
    assert row["group_id"] == "HH_0000" and row["household_ids"] == sorted([f"HH_{i:04}" for i in range(0, 3000, 10)] + ["HH_0011"])
    assert (row["planned_nets"], row["surplus_nets"]) == (300 * 2 + 4, 300 * 2)
