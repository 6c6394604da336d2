import json

import pytest
from netwise.plans import concepts as cc
from netwise.plans import data_elements as de
from netwise.plans import locations as lo
from tests.oracle import assert_same


def test_concept_rows_shifted_are_rejected(spark):
    rows = spark.createDataFrame(
        [(1, " Fever ", "Hot ", "A; B;;c ", "Diagnosis", "N/A", 10), (2, "Cough", "x", "", "", "Coded", 12)],
        "row_seq bigint, name string, description string, answers string, concept_class string, datatype string, field_count int",
    )
    plan = {r["row_seq"]: (r["status"], r["body"]) for r in cc.concept_requests(rows).collect()}
    assert plan[2] == ("rejected", None)
    assert json.loads(plan[1][1]) == {
        "names": [{"name": "Fever", "locale": "en", "conceptNameType": "FULLY_SPECIFIED"}],
        "descriptions": [{"description": "Hot", "locale": "en"}],
        "datatype": "N/A", "conceptClass": "Diagnosis",
    }
    ans = [(r["position"], r["answer"]) for r in cc.answers(rows).orderBy("position").collect()]
    assert ans == [(1, "A"), (2, "B"), (3, "c")]


def test_catalogue_merge_is_idempotent(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/data_element_docs.parquet")
    table = f"{scratch}/catalogue"
    first = sorted(map(tuple, de.merge_catalogue(spark, docs, table).collect()))
    again = sorted(map(tuple, de.merge_catalogue(spark, docs, table).collect()))
    assert first == again
    assert first == sorted(map(tuple, de.current_definitions(docs).collect()))
    late = sorted(r[0] for r in docs.select("doc_uid").collect())[::2]
    parts = f"{scratch}/parts"
    de.merge_catalogue(spark, docs.where(docs.doc_uid.isin(late)), parts)
    assert first == sorted(map(tuple, de.merge_catalogue(spark, docs.where(~docs.doc_uid.isin(late)), parts).collect()))


def test_catalogue_merge_goes_on_after_a_stop(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/data_element_docs.parquet")
    table = f"{scratch}/catalogue"
    first = sorted(map(tuple, de.merge_catalogue(spark, docs, table).collect()))
    # What a merge stopped midway leaves: a version with some of its rows and no mark of success.
    half = spark.read.parquet(f"{table}/version=0").limit(1)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=1")
    assert sorted(map(tuple, de.merge_catalogue(spark, docs.limit(0), table).collect())) == first


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("mod,name,sql", [
    (lo, "location_rejects", "LOCATION_REJECTS_SQL"),
    (cc, "concept_rejects", "CONCEPT_REJECTS_SQL"),
])
def test_rejects_match_sql(spark, request, which, mod, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, d), d, getattr(mod, sql))


def test_concept_defaults_only_for_absent_columns(spark):
    rows = spark.createDataFrame([(1, "Itch", "x", 10)], "row_seq bigint, name string, description string, field_count int")
    body = json.loads(cc.concept_requests(rows).first()["body"])
    assert body["datatype"] == "N/A" and body["conceptClass"] == "Symptom"
