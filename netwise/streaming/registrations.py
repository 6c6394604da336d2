"""Structured Streaming jobs over household registration exports.

Export files land in a folder; the stream picks them up oldest first
(``maxBytesPerTrigger`` bounds a micro-batch, so many small files cost no more
than a few large ones). Every job first appends the
batch's new events to a bronze table: a repeated line is an identical copy
with the same server receipt time, so only the stored events of the batch's
receipt days need to be compared. No line is dropped for arriving late, and
summaries are built from the events a batch added.

Sinks are ``foreachBatch`` functions that are idempotent per batch id: each
batch writes its own partition (``batch_id=N``) with dynamic partition
overwrite, and reads earlier state only from partitions ``batch_id < N``. A
batch re-run after a stop therefore rewrites the same rows, and the
checkpoint's offset log makes the stream resume from the last committed
position, so no event is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from netwise.functions import sqltext as _q
from netwise.functions.counts import bales, loose, members_or_zero, nets_required
from netwise.functions.text import facility_name
from netwise.plans.facility import MISSING_ID
from netwise.sources.schemas import HOUSEHOLD_REGISTRATIONS
from netwise.plans.registrations import lag_micros
from netwise.sources.tables import read_if_exists, shared_dir, table_path

LATE_HOURS = 48
BATCH_BYTES = 1 << 30  # of export files, read by one micro-batch

BRONZE_COLUMNS = ["event_uid", "row_seq", "household_id", "org_unit_name", "created_by", "members", "stored_at"]
BRONZE_SCHEMA = StructType([
    *[f for f in HOUSEHOLD_REGISTRATIONS.fields if f.name in (*BRONZE_COLUMNS, "created_at")],
    StructField("stored_date", DateType()), StructField("batch_id", IntegerType()),
])
SUMMARY_SCHEMA = (
    "health_facility string, households bigint, total_population bigint, unallocated_households bigint, "
    "total_itns_required bigint, bales_required bigint, loose_nets bigint"
)
PAIRS_SCHEMA = "health_facility string, household_id string, batch_id int"
DELTAS_SCHEMA = (
    "health_facility string, total_population bigint, unallocated_households bigint, total_itns_required bigint, "
    "households bigint, batch_id int"
)
HOURLY_SCHEMA = "window_start timestamp_ntz, health_facility string, registrations bigint, batch_id int"


def registration_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Registration lines of the export files at ``path`` (a file, folder or glob) as a stream.

    A micro-batch takes files up to ``batch_bytes`` in all, and at least one.
    """
    return (
        spark.readStream.schema(HOUSEHOLD_REGISTRATIONS)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, *extra_partitions: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, "batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    stored = read_if_exists(spark, path)
    return None if stored is None else stored.where(F.col("batch_id") < batch_id)


@dataclass
class StreamDirs:
    """Where a streaming job keeps its checkpoint and tables."""

    checkpoint: str
    tables: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamDirs":
        base = shared_dir(spark, purpose)
        return cls(f"{base}/checkpoint", f"{base}/tables")


# --- bronze table ------------------------------------------------------------


def bronze_sink(tables: str):
    """foreachBatch sink appending each new event once to ``tables/bronze``."""
    path = f"{tables}/bronze"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*BRONZE_COLUMNS, "created_at").distinct().withColumn("stored_date", F.to_date("stored_at"))
        earlier = _earlier(batch.sparkSession, path, batch_id)
        if earlier is not None:
            first, last, n = rows.agg(F.min("stored_date"), F.max("stored_date"), F.count("*")).first()
            if not n:
                return
            # Events without a receipt time are compared with the stored ones that have none.
            days = F.col("stored_date").isNull() | F.col("stored_date").between(F.lit(first), F.lit(last))
            seen = earlier.where(days).select(F.col("stored_date").alias("seen_date"), F.col("event_uid").alias("seen_uid"))
            rows = rows.join(seen, F.col("stored_date").eqNullSafe(F.col("seen_date")) & (F.col("event_uid") == F.col("seen_uid")), "left_anti")
        # Clustered by day, a batch adds a few files a day, not one from every task.
        _write_batch(rows.hint("rebalance", "stored_date"), path, batch_id, "stored_date")

    return sink


def _added(spark: SparkSession, tables: str, batch_id: int) -> DataFrame:
    """The events a batch added to the bronze table."""
    return _table(spark, f"{tables}/bronze", BRONZE_SCHEMA).where(F.col("batch_id") == batch_id)


def _table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, without rows when no batch has written it."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def start_bronze(lines: DataFrame, dirs: StreamDirs, available_now: bool = True) -> StreamingQuery:
    w = lines.writeStream.foreachBatch(bronze_sink(dirs.tables)).option(
        "checkpointLocation", f"{dirs.checkpoint}/bronze"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_bronze(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return _table(spark, f"{dirs.tables}/bronze", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


# --- facility summary ----------------------------------------------------------


def facility_sink(tables: str):
    """foreachBatch sink keeping the facility nets summary current.

    Per batch: the new (facility, household) pairs not seen in earlier
    batches, and the batch's additive totals, each in the batch's own
    partition; then the summary table is rebuilt from the small per-batch
    totals.
    """
    pairs_path, deltas_path, summary_path = f"{tables}/pairs", f"{tables}/deltas", f"{tables}/summary"

    bronze = bronze_sink(tables)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bronze(batch, batch_id)
        ev = _added(spark, tables, batch_id).select(
            facility_name("org_unit_name").alias("health_facility"),
            F.coalesce("household_id", F.lit(MISSING_ID)).alias("household_id"),
            members_or_zero("members").alias("m"),
        ).withColumn("nets", nets_required("m"))
        pairs = ev.select("health_facility", "household_id").distinct()
        earlier = _earlier(spark, pairs_path, batch_id)
        if earlier is not None:
            pairs = pairs.join(earlier.select("health_facility", "household_id"),
                               ["health_facility", "household_id"], "left_anti")
        _write_batch(pairs, pairs_path, batch_id)
        new_pairs = _table(spark, pairs_path, PAIRS_SCHEMA).where(F.col("batch_id") == batch_id)
        sums = ev.groupBy("health_facility").agg(
            F.sum("m").alias("total_population"),
            F.count_if(F.col("m") <= 0).alias("unallocated_households"),
            F.sum("nets").alias("total_itns_required"),
        )
        households = new_pairs.groupBy("health_facility").agg(F.count("*").alias("households"))
        delta = sums.join(households, "health_facility", "full_outer").na.fill(0)
        _write_batch(delta, deltas_path, batch_id)
        summary = _table(spark, deltas_path, DELTAS_SCHEMA).groupBy("health_facility").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in
              ["households", "total_population", "unallocated_households", "total_itns_required"]]
        )
        summary.select(
            "health_facility", "households", "total_population", "unallocated_households",
            "total_itns_required", bales("total_itns_required").alias("bales_required"),
            loose("total_itns_required").alias("loose_nets"),
        ).write.mode("overwrite").parquet(summary_path)

    return sink


def start_facility_summary(lines: DataFrame, dirs: StreamDirs, available_now: bool = True) -> StreamingQuery:
    w = lines.writeStream.foreachBatch(facility_sink(dirs.tables)).option(
        "checkpointLocation", f"{dirs.checkpoint}/facility"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --- hourly counts ---------------------------------------------------------------


def hourly_sink(tables: str, late_hours: int = LATE_HOURS):
    """foreachBatch sink adding the batch's hourly counts per facility."""
    deltas_path = f"{tables}/hourly_deltas"

    bronze = bronze_sink(tables)
    # Taking the minutes off leaves the device's clock time, whatever the session's zone.
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("created_at"), F.date_part(F.lit("SECOND"), "created_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        bronze(batch, batch_id)
        kept = _added(batch.sparkSession, tables, batch_id).where(lag_micros() <= F.lit(late_hours * 3600 * 1_000_000))
        counts = kept.groupBy(
            (F.col("created_at") - past).alias("window_start"),
            facility_name("org_unit_name").alias("health_facility"),
        ).agg(F.count("*").alias("registrations"))
        _write_batch(counts, deltas_path, batch_id)

    return sink


def start_hourly(lines: DataFrame, dirs: StreamDirs, available_now: bool = True) -> StreamingQuery:
    w = lines.writeStream.foreachBatch(hourly_sink(dirs.tables)).option(
        "checkpointLocation", f"{dirs.checkpoint}/hourly"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_hourly(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return (
        _table(spark, f"{dirs.tables}/hourly_deltas", HOURLY_SCHEMA)
        .groupBy("window_start", "health_facility")
        .agg(F.sum("registrations").cast("bigint").alias("registrations"))
    )


# --- jobs over a folder holding the registration table -----------------------------


def _run(spark: SparkSession, source_dir: str, purpose: str, start) -> StreamDirs:
    dirs = StreamDirs.fresh(spark, purpose)
    # As a glob, the path may be one file as well as a folder of files.
    path = table_path(source_dir, "household_registrations")
    lines = registration_stream(spark, f"{path[:-1]}[{path[-1]}]")
    start(lines, dirs).awaitTermination()
    return dirs


def registration_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze table holding each registration event once, built by a stream."""
    return read_bronze(spark, _run(spark, source_dir, "bronze", start_bronze))


def facility_plan_streaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility nets summary maintained by a stream, each event counted once."""
    dirs = _run(spark, source_dir, "facility-stream", start_facility_summary)
    return _table(spark, f"{dirs.tables}/summary", SUMMARY_SCHEMA)


def hourly_registrations_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly registrations per facility by device time, late lines left out."""
    return read_hourly(spark, _run(spark, source_dir, "hourly-stream", start_hourly))


# --- reference SQL (DuckDB): the state each stream reaches -------------------------

_EV = "(SELECT DISTINCT ON (event_uid) * FROM household_registrations)"
_M = _q.members_or_zero("members")

REGISTRATION_STREAM_DEDUP_SQL = f"""
SELECT event_uid, row_seq, household_id, org_unit_name, created_by, members, stored_at FROM {_EV}
"""

FACILITY_PLAN_STREAMING_SQL = f"""
SELECT {_q.facility('org_unit_name')} AS health_facility,
  count(DISTINCT coalesce(household_id, 'MISSING_ID')) AS households,
  CAST(sum({_M}) AS BIGINT) AS total_population,
  count(*) FILTER (WHERE {_M} <= 0) AS unallocated_households,
  CAST(sum({_q.nets(_M)}) AS BIGINT) AS total_itns_required,
  CAST(sum({_q.nets(_M)}) // 50 AS BIGINT) AS bales_required,
  CAST(sum({_q.nets(_M)}) % 50 AS BIGINT) AS loose_nets
FROM {_EV} GROUP BY 1
"""

HOURLY_REGISTRATIONS_BY_FACILITY_SQL = f"""
SELECT date_trunc('hour', created_at) AS window_start, {_q.facility('org_unit_name')} AS health_facility,
  count(*) AS registrations
FROM {_EV} WHERE epoch_us(stored_at) - epoch_us(created_at) <= 172800000000
GROUP BY 1, 2
"""
