"""Registration analytics over the household export.

A registration line delivered twice repeats every value, so "each event once"
is a ``distinct`` over the event id and the columns a job needs: one hashed
shuffle without hot keys, and filters on those columns reach the scan. Aggregations after it are partially aggregated map-side, so a
worker or facility holding a large share of lines does not pile up in one
task. Nothing is collected to the driver; the top-ten report uses Spark's
per-partition top-k (``orderBy().limit()``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.counts import count_issue, members_or_zero, nets_required, parse_count
from netwise.functions.text import facility_name
from netwise.sources.tables import read_table

DAY_MICROS = 24 * 3600 * 1_000_000


def events_once(households: DataFrame, *columns: str) -> DataFrame:
    """event_uid and ``columns``, one row per event (repeated lines are identical copies)."""
    return households.select("event_uid", *columns).distinct()


def lag_micros(start: str = "created_at", end: str = "stored_at"):
    """Microseconds from capture on the device to receipt on the server.

    Taken from the clock times themselves, so the session's time zone and its
    clock changes play no part.
    """
    def clock(col: str) -> F.Column:
        second = (F.date_part(F.lit("SECOND"), F.col(col)) * 1_000_000).cast("bigint")
        return (F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint") * 1_000_000 + second

    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * DAY_MICROS + clock(end) - clock(start)


def size_band(members) -> F.Column:
    """Allocation band of a parsed household size."""
    m = members
    return (
        F.when(m.isNull(), "missing")
        .when(m <= 0, "<=0")
        .when(m <= 2, "1-2")
        .when(m <= 4, "3-4")
        .when(m <= 6, "5-6")
        .otherwise("7+")
    )


# --- operators on a household DataFrame -------------------------------------


def typed_parse(households: DataFrame) -> DataFrame:
    ev = events_once(households, "row_seq", "members", "reported_nets")
    return ev.select(
        "event_uid",
        "row_seq",
        parse_count("members").alias("members"),
        count_issue("members").alias("members_issue"),
        parse_count("reported_nets").alias("reported_nets"),
    )


def newest_export_lines(households: DataFrame) -> DataFrame:
    """Lines of the export with the greatest ``exported_at`` (ties: greatest name)."""
    newest = households.agg(
        F.max(F.struct("exported_at", "export_file")).alias("k")
    ).select(F.col("k.export_file").alias("newest_file"))
    # The right side is one row by construction, so broadcasting it is safe.
    return households.join(
        F.broadcast(newest), households["export_file"] == newest["newest_file"]
    ).select("event_uid", "row_seq", "export_file")


def daily_by_worker(households: DataFrame) -> DataFrame:
    ev = events_once(households, "created_by", "created_at", "household_id").where(F.col("created_by").isNotNull())
    return ev.groupBy("created_by", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_distinct("household_id").alias("households"),
    )


def late_by_worker(households: DataFrame, hours: int = 24) -> DataFrame:
    ev = events_once(households, "created_by", "created_at", "stored_at").withColumn("lag", lag_micros())
    limit = hours * 3600 * 1_000_000
    return (
        ev.groupBy("created_by")
        .agg(
            F.count_if(F.col("lag") > limit).alias("late_events"),
            F.count("*").alias("events"),
            F.max("lag").alias("max_lag"),
        )
        .where(F.col("late_events") > 0)
        .select(
            "created_by",
            "late_events",
            "events",
            F.floor(F.col("max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        )
    )


def top_workers(households: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        events_once(households, "created_by")
        .where(F.col("created_by").isNotNull())
        .groupBy("created_by")
        .agg(F.count("*").alias("events"))
    )
    top = counts.orderBy(F.desc("events"), F.asc("created_by")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("created_by")))
    return top.select(rank.cast("int").alias("rank"), "created_by", "events")


def export_audit(households: DataFrame, hours: int = 24) -> DataFrame:
    late = lag_micros() > hours * 3600 * 1_000_000
    # By event first, so that distinct events are counted without multiplying lines.
    events = households.groupBy("export_file", "event_uid").agg(
        F.max("exported_at").alias("exported_at"),
        F.count("*").alias("lines"),
        F.max(late).alias("late"),
        F.min("stored_at").alias("first"),
        F.max("stored_at").alias("last"),
    )
    return events.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.sum("lines").alias("lines"),
        F.count("event_uid").alias("events"),
        (F.sum("lines") - F.count("event_uid")).alias("repeated_lines"),
        F.count_if("late").alias("late_events"),
        F.min("first").alias("first_stored_at"),
        F.max("last").alias("last_stored_at"),
    )


def area_overlap(households: DataFrame) -> DataFrame:
    per_worker = (
        events_once(households, "org_unit_name", "created_by")
        .where(F.col("created_by").isNotNull())
        .groupBy("org_unit_name", "created_by")
        .agg(F.count("*").alias("n"))
    )
    best = F.min_by(F.struct("created_by", "n"), F.struct(-F.col("n"), F.col("created_by")))
    return (
        per_worker.groupBy("org_unit_name")
        .agg(F.count("*").alias("workers"), F.sum("n").alias("events"), best.alias("top"))
        .where(F.col("workers") >= 2)
        .select(
            "org_unit_name",
            "workers",
            F.col("events").cast("bigint"),
            F.col("top.created_by").alias("top_worker"),
            F.col("top.n").alias("top_worker_events"),
        )
    )


def with_plan_values(ev: DataFrame) -> DataFrame:
    return ev.select(
        "*",
        facility_name("org_unit_name").alias("health_facility"),
        nets_required(members_or_zero("members")).alias("nets"),
    )


def village_counts(households: DataFrame) -> DataFrame:
    ev = with_plan_values(events_once(households, "org_unit_name", "village", "household_id", "members"))
    return ev.groupBy(
        "health_facility", F.coalesce("village", F.lit("Unspecified")).alias("village")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("household_id").alias("households"),
        F.sum("nets").cast("bigint").alias("nets"),
    )


def daily_progress(households: DataFrame) -> DataFrame:
    ev = with_plan_values(events_once(households, "org_unit_name", "created_at", "members"))
    days = ev.groupBy("health_facility", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("day_events"), F.sum("nets").cast("bigint").alias("day_nets")
    )
    # One row per facility and day reaches the window, not one per line.
    upto = Window.partitionBy("health_facility").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "health_facility",
        "day",
        "day_events",
        "day_nets",
        F.sum("day_events").over(upto).cast("bigint").alias("cumulative_events"),
        F.sum("day_nets").over(upto).cast("bigint").alias("cumulative_nets"),
    )


def size_histogram(households: DataFrame) -> DataFrame:
    ev = events_once(households, "org_unit_name", "members")
    return ev.groupBy(
        facility_name("org_unit_name").alias("health_facility"),
        size_band(parse_count("members")).alias("size_band"),
    ).agg(F.count("*").alias("events"))


def size_quantiles(households: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of household size per facility.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n/accuracy), so a facility with a third of all lines costs no more
    memory than a small one; an exact percentile would hold every value.
    """
    ev = events_once(households, "org_unit_name", "members").select(
        facility_name("org_unit_name").alias("health_facility"),
        parse_count("members").alias("m"),
    ).where(F.col("m").isNotNull())
    p = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("health_facility").agg(F.count("*").alias("n"), p.alias("p")).select(
        "health_facility",
        "n",
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p90"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def member_changes(households: DataFrame) -> DataFrame:
    ev = events_once(households, "household_id", "row_seq", "members").where(F.col("household_id").isNotNull()).select(
        "household_id", "row_seq", "event_uid", parse_count("members").alias("m")
    )
    return (
        ev.groupBy("household_id")
        .agg(
            F.count("*").alias("events"),
            F.min("m").alias("min_members"),
            F.max("m").alias("max_members"),
            F.count_distinct("m").alias("sizes"),
            F.max_by("m", F.struct("row_seq", "event_uid")).alias("latest_members"),
        )
        .where(F.col("sizes") >= 2)
        .drop("sizes")
    )


def households_across_workers(households: DataFrame) -> DataFrame:
    ev = events_once(households, "household_id", "created_by", "org_unit_name").where(
        F.col("household_id").isNotNull() & F.col("created_by").isNotNull()
    )
    return (
        ev.groupBy("household_id")
        .agg(
            F.count_distinct("created_by").alias("workers"),
            F.count("*").alias("events"),
            F.array_sort(F.collect_set(facility_name("org_unit_name"))).alias("facilities"),
        )
        .where(F.col("workers") >= 2)
    )


def plan_change(households: DataFrame) -> DataFrame:
    ev = with_plan_values(events_once(households, "export_file", "exported_at", "org_unit_name", "members"))
    per_export = ev.groupBy("export_file", "health_facility").agg(
        F.max("exported_at").alias("exported_at"),
        F.count("*").alias("new_events"),
        F.sum("nets").cast("bigint").alias("new_nets"),
    )
    upto = (
        Window.partitionBy("health_facility")
        .orderBy("exported_at", "export_file")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_export.select(
        "export_file",
        "health_facility",
        "new_events",
        "new_nets",
        F.sum("new_events").over(upto).cast("bigint").alias("cumulative_events"),
        F.sum("new_nets").over(upto).cast("bigint").alias("cumulative_nets"),
    )


# --- jobs over the campaign tables -------------------------------------------


def _hh(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "household_registrations")


def household_typed_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed household size and reported nets per event, with why a size is missing."""
    return typed_parse(_hh(spark, source_dir))


def latest_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the newest export only."""
    return newest_export_lines(_hh(spark, source_dir))


def daily_registrations_by_worker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct households per worker and device date."""
    return daily_by_worker(_hh(spark, source_dir))


def late_registrations_by_worker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workers with events received more than a day after capture."""
    return late_by_worker(_hh(spark, source_dir))


def top_workers_by_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten workers with the most events."""
    return top_workers(_hh(spark, source_dir))


def export_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line, event, repeat and late counts per export file."""
    return export_audit(_hh(spark, source_dir))


def worker_area_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catchment areas registered by two or more workers."""
    return area_overlap(_hh(spark, source_dir))


def village_household_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, households and nets per facility and village."""
    return village_counts(_hh(spark, source_dir))


def facility_daily_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and cumulative events and nets per facility."""
    return daily_progress(_hh(spark, source_dir))


def household_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per facility and allocation size band."""
    return size_histogram(_hh(spark, source_dir))


def household_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate household-size quantiles per facility."""
    return size_quantiles(_hh(spark, source_dir))


def household_member_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-registered households whose size changed."""
    return member_changes(_hh(spark, source_dir))


def duplicate_households_across_workers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households registered by two or more workers."""
    return households_across_workers(_hh(spark, source_dir))


def plan_change_between_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and cumulative events and nets per facility, export by export."""
    return plan_change(_hh(spark, source_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

_FAC = q.facility("org_unit_name")
_EV = "(SELECT DISTINCT ON (event_uid) * FROM household_registrations)"
_LAG = "(epoch_us(stored_at) - epoch_us(created_at))"
_PC = q.parse_count("members")
_NA = f"(members IS NULL OR {q.strip('members')} IN {q.NA_TOKENS_SQL})"

HOUSEHOLD_TYPED_PARSE_SQL = f"""
SELECT event_uid, row_seq, {_PC} AS members,
  CASE WHEN {_NA} THEN 'missing' WHEN {_PC} IS NOT NULL THEN NULL
       WHEN regexp_matches({q.strip('members')}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN 'fraction'
       ELSE 'unparsable' END AS members_issue,
  {q.parse_count('reported_nets')} AS reported_nets
FROM {_EV}
"""

LATEST_EXPORT_ROWS_SQL = """
SELECT event_uid, row_seq, export_file FROM household_registrations
WHERE export_file = (SELECT export_file FROM household_registrations
                     ORDER BY exported_at DESC, export_file DESC LIMIT 1)
"""

DAILY_REGISTRATIONS_BY_WORKER_SQL = f"""
SELECT created_by, CAST(created_at AS DATE) AS day, count(*) AS events, count(DISTINCT household_id) AS households
FROM {_EV} WHERE created_by IS NOT NULL GROUP BY 1, 2
"""

LATE_REGISTRATIONS_BY_WORKER_SQL = f"""
SELECT created_by, count(*) FILTER (WHERE {_LAG} > 86400000000) AS late_events, count(*) AS events,
       CAST(floor(max({_LAG}) / 1000000) AS BIGINT) AS max_lag_seconds
FROM {_EV} GROUP BY created_by HAVING count(*) FILTER (WHERE {_LAG} > 86400000000) > 0
"""

TOP_WORKERS_BY_REGISTRATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, created_by) AS INTEGER) AS rank, created_by, events
FROM (SELECT created_by, count(*) AS events FROM {_EV} WHERE created_by IS NOT NULL GROUP BY 1)
ORDER BY events DESC, created_by LIMIT 10
"""

EXPORT_FILE_AUDIT_SQL = f"""
SELECT export_file, max(exported_at) AS exported_at, count(*) AS lines, count(DISTINCT event_uid) AS events,
       count(*) - count(DISTINCT event_uid) AS repeated_lines,
       count(DISTINCT event_uid) FILTER (WHERE {_LAG} > 86400000000) AS late_events,
       min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM household_registrations GROUP BY export_file
"""

WORKER_AREA_OVERLAP_SQL = f"""
WITH w AS (SELECT org_unit_name, created_by, count(*) AS n FROM {_EV}
           WHERE created_by IS NOT NULL GROUP BY 1, 2)
SELECT org_unit_name, count(*) AS workers, CAST(sum(n) AS BIGINT) AS events,
       arg_min(created_by, (-n, created_by)) AS top_worker, max(n) AS top_worker_events
FROM w GROUP BY org_unit_name HAVING count(*) >= 2
"""

_NETS = q.nets(q.members_or_zero("members"))

VILLAGE_HOUSEHOLD_COUNTS_SQL = f"""
SELECT {_FAC} AS health_facility, coalesce(village, 'Unspecified') AS village, count(*) AS events,
       count(DISTINCT household_id) AS households, CAST(sum({_NETS}) AS BIGINT) AS nets
FROM {_EV} GROUP BY 1, 2
"""

FACILITY_DAILY_PROGRESS_SQL = f"""
WITH d AS (SELECT {_FAC} AS health_facility, CAST(created_at AS DATE) AS day, count(*) AS day_events,
                  CAST(sum({_NETS}) AS BIGINT) AS day_nets FROM {_EV} GROUP BY 1, 2)
SELECT health_facility, day, day_events, day_nets,
  CAST(sum(day_events) OVER (PARTITION BY health_facility ORDER BY day) AS BIGINT) AS cumulative_events,
  CAST(sum(day_nets) OVER (PARTITION BY health_facility ORDER BY day) AS BIGINT) AS cumulative_nets
FROM d
"""

HOUSEHOLD_SIZE_HISTOGRAM_SQL = f"""
SELECT {_FAC} AS health_facility,
  CASE WHEN m IS NULL THEN 'missing' WHEN m <= 0 THEN '<=0' WHEN m <= 2 THEN '1-2' WHEN m <= 4 THEN '3-4'
       WHEN m <= 6 THEN '5-6' ELSE '7+' END AS size_band, count(*) AS events
FROM (SELECT *, {_PC} AS m FROM {_EV}) GROUP BY 1, 2
"""

HOUSEHOLD_MEMBER_CHANGES_SQL = f"""
SELECT household_id, count(*) AS events, min(m) AS min_members, max(m) AS max_members,
       (list(m ORDER BY row_seq DESC, event_uid DESC))[1] AS latest_members
FROM (SELECT household_id, row_seq, event_uid, {_PC} AS m FROM {_EV} WHERE household_id IS NOT NULL)
GROUP BY household_id HAVING count(DISTINCT m) >= 2
"""

DUPLICATE_HOUSEHOLDS_ACROSS_WORKERS_SQL = f"""
SELECT household_id, count(DISTINCT created_by) AS workers, count(*) AS events,
       list_sort(list(DISTINCT {_FAC})) AS facilities
FROM {_EV} WHERE household_id IS NOT NULL AND created_by IS NOT NULL
GROUP BY household_id HAVING count(DISTINCT created_by) >= 2
"""

PLAN_CHANGE_BETWEEN_EXPORTS_SQL = f"""
WITH e AS (SELECT export_file, {_FAC} AS health_facility, max(exported_at) AS ex, count(*) AS new_events,
                  CAST(sum({_NETS}) AS BIGINT) AS new_nets FROM {_EV} GROUP BY 1, 2)
SELECT export_file, health_facility, new_events, new_nets,
  CAST(sum(new_events) OVER w AS BIGINT) AS cumulative_events,
  CAST(sum(new_nets) OVER w AS BIGINT) AS cumulative_nets
FROM e WINDOW w AS (PARTITION BY health_facility ORDER BY ex, export_file
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
