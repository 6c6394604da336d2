"""Operators give back the user's columns as they were."""

import pytest
from pyspark.sql import functions as F

from netwise.llm import language_model, repeats

INTERNAL = ["size", "rate", "copies", "taken", "mean", "edge", "_source", "_size", "gone", "_mark", "kept", "key_id", "n", "whole_row"]


@pytest.mark.parametrize("operator,replaced", [
    (lambda docs: language_model.score_texts(docs, docs), "score"), (repeats.remove_repeats, "spans"),
], ids=["score_texts", "remove_repeats"])
def test_added_columns_meet_none_of_the_users(spark, operator, replaced):
    names = ["gain", "rare", "counted", "row", "word", "gaps", "key_id", "key_mark", "_mark", "given_0", "Stop", "a`b.c"]
    docs = spark.createDataFrame([(1, "some words", 5), (2, None, 6)], f"doc_id bigint, text string, {replaced} int")
    docs = docs.select("*", *[(F.col("doc_id") * 100 + i).alias(c) for i, c in enumerate(names)])
    out = operator(docs)
    assert out.columns.count(replaced) == 1 and out.schema[replaced].dataType.typeName() != "integer"
    got = {r["doc_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2]
    assert all(got[d][c] == d * 100 + i for d in got for i, c in enumerate(names))
