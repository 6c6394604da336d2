import csv
import os

import pytest

from pyspark.sql import functions as F

from netwise.plans import concepts as cc
from netwise.sources import tables as tb


def test_concept_csv_ragged_lines(spark, scratch):
    path = os.path.join(scratch, "concepts.csv")
    # Made-up dictionary lines; the third has an unquoted comma in its description.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Concept Id,Name,Description,Synonyms,Answers,Set Members,Class,Datatype,Changed By,Creator\n")
        f.write('1, Fever ,"Hot, dry skin",,Yes;No,,Symptom,Coded,,\n')
        f.write("2,Cough,,,,,,N/A,,\n")
        f.write("3,Rash,red, itchy,,,,Finding,Text,,\n")
    df = tb.read_concept_csv(spark, path)
    rows = {r["concept_id"]: r for r in df.collect()}
    assert rows["1"]["description"] == "Hot, dry skin" and rows["1"]["field_count"] == 10
    assert rows["2"]["description"] == "" and rows["2"]["datatype"] == "N/A" and rows["2"]["field_count"] == 10
    assert rows["3"]["field_count"] == 11
    plan = {r["row_seq"]: r["status"] for r in cc.concept_requests(df).collect()}
    assert sorted(plan.values()) == ["ready", "ready", "rejected"]


def test_latest_file_and_envelope(spark, scratch):
    import json
    import time

    folder = os.path.join(scratch, "drops")
    os.makedirs(folder)
    for i, name in enumerate(["b.csv", "a.csv"]):
        with open(os.path.join(folder, name), "w") as f:
            f.write("x\n1\n")
        os.utime(os.path.join(folder, name), (time.time() + i * 10, time.time() + i * 10))
    assert tb.latest_file(spark, folder).endswith("a.csv")
    env = os.path.join(scratch, "units.json")
    with open(env, "w") as f:
        json.dump({"organisationUnits": [{"id": "u2", "name": "B"}, {"id": "u1", "name": "A"}]}, f)
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("id", StringType()), StructField("name", StringType())])
    got = [tuple(r) for r in tb.read_envelope(spark, env, "organisationUnits", schema).orderBy("row_seq").collect()]
    assert got == [(0, "u2", "B"), (1, "u1", "A")]


def test_read_roster_layouts(spark, scratch):
    path = os.path.join(scratch, "roster.csv")
    # Made-up roster lines in the name-matching layout.
    with open(path, "w") as f:
        f.write("User Full Name,orgUnitName,Email,Phone Number\n")
        f.write("Grace Tembo,Hill (Clinic A),g@example.org,\n")
        f.write("  John  Banda ,Lake,,99123456789.0\n")
    df = tb.read_roster(spark, path, "staff_roster", district="East")
    rows = df.orderBy("row_seq").collect()
    assert [r["full_name"] for r in rows] == ["Grace Tembo", "  John  Banda "]
    assert {r["district"] for r in rows} == {"East"} and rows[0]["user_role"] is None
    assert df.columns == ["row_seq", "district", "full_name", "org_unit_name", "user_role", "user_group", "email", "phone_number"]


def test_fill_defaults_skips_absent_columns(spark):
    from netwise.functions.text import fill_defaults

    df = spark.createDataFrame([(None, None)], "household_id string, members bigint")
    got = fill_defaults(df, {"household_id": "MISSING_ID", "members": 0, "village": "Unspecified"}).first()
    assert tuple(got) == ("MISSING_ID", 0)


def test_shared_dir_follows_session_setting(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    a, b = tb.shared_dir(spark, "probe"), tb.shared_dir(spark, "probe")
    assert a.startswith(base.rstrip("/") + "/netwise/probe-") and a != b
    assert spark.sparkContext.getCheckpointDir() is not None


@pytest.mark.parametrize("split", [None, 64])
def test_csv_records_keep_quoted_line_breaks_in_order(spark, scratch, split):
    """Made-up lines; small splits start inside quotes and between the lines of one record."""
    rows = [[f"Area {i} (Clinic)", "a\nb,\n\n\"quoted\"\r\nc" if i % 7 == 3 else "plain " * (i % 5), "NA" if i % 4 else " NA", ""] for i in range(200)]
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name, part in (("b.csv", rows[100:]), ("a.csv", rows[:100])):
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig", newline="") as f:
            csv.writer(f, lineterminator="\r\n" if name == "a.csv" else "\n").writerows([["Organisation unit name", "note", "Household System ID", "x,y"], *part])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        read = tb.read_household_csv(spark, folder)
        got = read.orderBy("row_seq").select("org_unit_name", "note", "household_id", "`x,y`").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == [(a, b or None, None if c == "NA" else c, None) for a, b, c, _ in rows]
    assert read.select("event_uid").distinct().count() == 200
