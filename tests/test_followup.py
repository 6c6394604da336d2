"""Jobs that pick up after requests were sent: what to resend, attach, repair or leave out."""

import json

import pytest

from netwise.plans import accounts as ac
from netwise.plans import concepts as cc
from netwise.plans import data_elements as de
from tests.oracle import assert_same

ANSWERS = "response_id bigint, request_key string, attempt int, status int, body string, received_at timestamp_ntz"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_element_sync_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(de.data_element_sync(spark, d), d, de.DATA_ELEMENT_SYNC_SQL, ("body",))


def test_import_documents_hold_the_definitions(spark, small_dir, scratch):
    updates = de.data_element_sync(spark, small_dir)
    de.write_import_documents(updates, f"{scratch}/import")
    docs = {r["target_instance"]: json.loads(r["value"])["dataElements"] for r in spark.read.text(f"{scratch}/import").collect()}
    want = {(r["target_instance"], r["id"]) for r in updates.collect()}
    assert {(name, e["id"]) for name, elements in docs.items() for e in elements} == want


def test_account_outcomes(spark):
    levels = spark.createDataFrame([(i, "Area") for i in range(1, 6)], "row_seq bigint, level_5 string")
    names = spark.createDataFrame(
        [(1, "ann", "u"), (2, "bob", None), (3, "cy", "u"), (4, None, "u"), (5, "di", "u")],
        "row_seq bigint, username string, org_unit_uid string",
    )
    error = '{"response": {"errorReports": [{"message": "taken"}]}}'
    sent = spark.createDataFrame([
        (1, "roster_levels:1", 1, 500, error, None), (2, "roster_levels:1", 2, 201, "", None),
        (3, "roster_levels:2", 1, 409, error, None), (4, "roster_levels:3", 1, 200, "<html>", None),
        (5, "roster_levels:4", 1, 201, "", None),
    ], ANSWERS)
    got = {r["row_seq"]: (r["outcome"], r["error_message"]) for r in ac.account_outcomes(levels, names, sent).collect()}
    assert got == {
        1: ("created", None), 2: ("failed", "taken"), 3: ("failed", "Unknown error"), 4: ("rejected", None), 5: ("pending", None),
    }


def test_people_with_an_account_stay_out_of_the_outbox(spark):
    people = spark.createDataFrame(
        [("a", " MARY Jane  Phiri", "u1"), ("b", "Mary Phiri", "u9"), ("c", "Mary Banda", "u1"), ("d", " ", None), ("e", "Mary Phiri", None)],
        "request_key string, name string, unit string",
    )
    known = spark.createDataFrame(
        [("k2", "Mary", "Phiri", "u1"), ("k1", "mary", "phiri ", "u1"), ("k3", "Mary", "Phiri", None), ("k4", "", "", "u1")],
        "user_uid string, first_name string, surname string, org_unit_uid string",
    )
    found = ac.existing_accounts(people, known)
    namesake = ("namesake", ["k1", "k2", "k3"])
    assert {r["request_key"]: (r["state"], r["user_uids"]) for r in found.collect()} == {
        "a": ("has_account", ["k1", "k2"]), "b": namesake, "c": ("new", []), "d": ("new", []), "e": namesake,
    }
    assert {r["request_key"] for r in ac.without_account(people, found).collect()} == {"b", "c", "d", "e"}


def test_answers_are_attached_to_created_concepts(spark):
    rows = spark.createDataFrame([
        (1, "Test", "Yes; no;YES;;Maybe", " panel", 10), (2, " yes ", "", "", 10), (3, "No", "Later", "", 10),
        (4, "YES", "", "", 10), (5, "Panel", "", "", 12),
    ], "row_seq bigint, name string, answers string, set_members string, field_count int")
    sent = spark.createDataFrame([(i, f"concept_rows:{i}", 1, 201, json.dumps({"uuid": f"c{i}"}), None) for i in range(1, 6)], ANSWERS)
    got = {r["row_seq"]: (r["concept_uuid"], json.loads(r["body"]), r["missing"]) for r in cc.answer_requests(rows, sent).collect()}
    assert got == {1: ("c1", {"answers": ["c2", "c3"]}, ["maybe", "panel"]), 3: ("c3", {}, ["later"])}
