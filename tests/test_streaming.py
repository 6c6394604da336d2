from datetime import datetime

import pytest
from pyspark.sql import functions as F

from netwise.plans import ingest as ig
from netwise.streaming import registrations as st
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [
    ("registration_stream_dedup", "REGISTRATION_STREAM_DEDUP_SQL"),
    ("facility_plan_streaming", "FACILITY_PLAN_STREAMING_SQL"),
    ("hourly_registrations_by_facility", "HOURLY_REGISTRATIONS_BY_FACILITY_SQL"),
])
def test_stream_results_match_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(st, name)(spark, d), d, getattr(st, sql))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(ig.household_export_ingest(spark, d), d, ig.HOUSEHOLD_EXPORT_INGEST_SQL)


def test_stream_restart_counts_each_event_once(spark, small_dir, scratch):
    """Two exports arrive in turn; the stream stops and restarts between them."""
    hh = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    landing = f"{scratch}/landing"
    files = sorted(r[0] for r in hh.select("export_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    hh.where(hh.export_file.isin(first)).coalesce(1).write.parquet(f"{landing}/part1")
    dirs = st.StreamDirs(f"{scratch}/ck", f"{scratch}/tables")
    st.start_facility_summary(st.registration_stream(spark, f"{landing}/*"), dirs).awaitTermination()
    # Re-delivered copies of the first export arrive with the second one.
    hh.where(hh.export_file.isin(second) | hh.export_file.isin(first[-1:])).coalesce(1).write.parquet(f"{landing}/part2")
    st.start_facility_summary(st.registration_stream(spark, f"{landing}/*"), dirs).awaitTermination()
    got = spark.read.parquet(f"{dirs.tables}/summary")
    assert_same(got, small_dir, st.FACILITY_PLAN_STREAMING_SQL)


def test_ingest_rerun_adds_nothing(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    table, quarantine = f"{scratch}/typed", f"{scratch}/quarantine"
    added, bad = ig.load_exports(spark, lines, table, quarantine)
    assert (added, bad) != (0, 0)
    assert ig.load_exports(spark, lines, table, quarantine) == (0, 0)
    assert spark.read.parquet(table).count() == lines.select("event_uid").distinct().count()
    assert spark.read.parquet(quarantine).where("members_text IS NULL").count() == 0
    newest = lines.orderBy("exported_at", ascending=False).limit(1).selectExpr("to_date(exported_at) AS export_date")
    plan = ig.stored_between(spark.read.parquet(table), newest)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(export_date" in plan and "(export_date#" in plan.split(" >= ")[0].split("PartitionFilters")[-1]


@pytest.mark.parametrize("name,sql", [
    ("registration_stream_dedup", "REGISTRATION_STREAM_DEDUP_SQL"),
    ("facility_plan_streaming", "FACILITY_PLAN_STREAMING_SQL"),
    ("hourly_registrations_by_facility", "HOURLY_REGISTRATIONS_BY_FACILITY_SQL"),
])
def test_streams_lose_nothing_from_files_out_of_order(spark, small_dir, scratch, name, sql):
    """The table is a folder of part files in no order of receipt; one part comes twice."""
    hh = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    path = f"{scratch}/household_registrations.parquet"
    hh.repartition(4, "household_id").write.parquet(path)
    hh.where("row_seq % 5 = 0").coalesce(1).write.mode("append").parquet(path)
    assert_same(getattr(st, name)(spark, scratch), small_dir, getattr(st, sql))


def test_streams_over_an_empty_table(spark, small_dir, scratch):
    hh = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    hh.limit(0).write.parquet(f"{scratch}/household_registrations.parquet")
    for job in (st.registration_stream_dedup, st.facility_plan_streaming, st.hourly_registrations_by_facility):
        assert job(spark, scratch).count() == 0


def test_batches_without_receipt_time_are_kept_once(spark, scratch):
    sink = st.bronze_sink(f"{scratch}/tables")
    for batch_id, events in enumerate([{"a": datetime(2024, 5, 1)}, {"b": None, "c": None}, {"b": None, "d": None}, {}]):
        lines = [tuple({"event_uid": uid, "stored_at": at}.get(f.name) for f in st.HOUSEHOLD_REGISTRATIONS) for uid, at in events.items()]
        sink(spark.createDataFrame(lines, st.HOUSEHOLD_REGISTRATIONS), batch_id)
    stored = st.read_bronze(spark, st.StreamDirs(f"{scratch}/checkpoint", f"{scratch}/tables"))
    assert sorted(r["event_uid"] for r in stored.collect()) == ["a", "b", "c", "d"]


def test_small_files_share_a_batch(spark, small_dir, scratch):
    """Many small files are one batch with few files a day; a small limit still takes them one by one."""
    hh = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    path = f"{scratch}/household_registrations.parquet"
    hh.repartition(5, "household_id").write.parquet(path)
    hh.where("row_seq % 5 = 0").coalesce(1).write.mode("append").parquet(path)
    for limit, batches in ({}, 1), ({"batch_bytes": 1}, 6):
        dirs = st.StreamDirs.fresh(spark, "bronze-test")
        st.start_bronze(st.registration_stream(spark, path, **limit), dirs).awaitTermination()
        assert len(spark.read.json(f"{dirs.checkpoint}/bronze/commits/[0-9]*").inputFiles()) == batches
        assert_same(st.read_bronze(spark, dirs), small_dir, st.REGISTRATION_STREAM_DEDUP_SQL)
        files = spark.read.parquet(f"{dirs.tables}/bronze").select("stored_date", "batch_id", "_metadata.file_path").distinct()
        assert files.groupBy("stored_date", "batch_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("start,read,sql", [
    (st.start_facility_summary, lambda spark, dirs: spark.read.parquet(f"{dirs.tables}/summary"), st.FACILITY_PLAN_STREAMING_SQL),
    (st.start_hourly, st.read_hourly, st.HOURLY_REGISTRATIONS_BY_FACILITY_SQL),
])
def test_summaries_over_many_batches(spark, small_dir, scratch, start, read, sql):
    hh = spark.read.parquet(f"{small_dir}/household_registrations.parquet")
    hh.repartition(3, "household_id").write.parquet(f"{scratch}/lines")
    hh.where("row_seq % 5 = 0").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    dirs = st.StreamDirs.fresh(spark, "summary-test")
    start(st.registration_stream(spark, f"{scratch}/lines", batch_bytes=1), dirs).awaitTermination()
    assert_same(read(spark, dirs), small_dir, sql)


def test_ingest_tasks_grow_with_the_table(spark):
    """A task holds a fixed share of the lines, so its memory doesn't grow with the table."""
    for parts in (1, 5):
        texts = {f.name: F.col("id").cast("string") for f in st.HOUSEHOLD_REGISTRATIONS}
        times = {c: F.lit(datetime(2026, 9, 1)) for c in ("created_at", "stored_at", "exported_at")}
        lines = spark.range(0, 50, 1, parts).withColumns(texts | times)
        typed = ig.typed_registrations(lines)
        assert typed.rdd.getNumPartitions() == 8 * parts and typed.count() == 50
