"""Outbox and wave writers: what is written is what the jobs planned, once."""

import json
from netwise.plans import accounts as ac


def test_exact_outbox_round_trip(spark, small_dir, scratch):
    prov = ac._exact(spark, small_dir, 2026)
    ac.write_exact_outbox(prov, f"{scratch}/out")
    back = spark.read.json(f"{scratch}/out")
    want = ac.exact_bodies(prov).count()
    assert back.count() == want
    assert back.select("request_key").distinct().count() == want
    one = back.first()
    assert one["resource"] == "roster_levels" and "password" in json.loads(one["body"])
