"""Load household export lines into a typed, deduplicated registration table.

The source schema is declared (all counts stay text until parsed by rule).
Lines whose household size cannot be read go to a quarantine table with
their export file. Loading merges on ``event_uid``: a repeated line is an
identical copy, so it carries the same export date, and the merge only reads
the table partitions between the first and last incoming export date. Each
append is committed as a whole by Spark's output committer, and a rerun of
an export already loaded adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.counts import is_na_like, parse_count
from netwise.plans.registrations import events_once
from netwise.sources.tables import read_if_exists, read_table, shuffle_tasks

SOURCE_COLUMNS = (
    "row_seq", "org_unit_name", "created_by", "household_id", "village", "members", "reported_nets",
    "registration_type", "created_at", "stored_at", "export_file", "exported_at",
)


def typed_registrations(lines: DataFrame) -> DataFrame:
    """One typed row per event: counts parsed, ``members_valid`` flags unreadable sizes."""
    # Copies meet by their id. A row is wide, so the number of tasks goes with the number of lines.
    ev = events_once(lines.repartition(shuffle_tasks(lines), "event_uid"), *SOURCE_COLUMNS)
    members = parse_count("members")
    valid = is_na_like("members") | members.isNotNull()
    return ev.select(
        "event_uid", "row_seq", "org_unit_name", "created_by", "household_id", "village",
        members.alias("members"), valid.alias("members_valid"),
        parse_count("reported_nets").alias("reported_nets"),
        "registration_type", "created_at", "stored_at", "export_file", "exported_at",
    )


def _merge_append(spark: SparkSession, rows: DataFrame, path: str) -> int:
    rows = rows.withColumn("export_date", F.to_date("exported_at"))
    stored = read_if_exists(spark, path)
    if stored is not None:
        rows = rows.join(stored_between(stored, rows), ["export_date", "event_uid"], "left_anti")
    elif rows.isEmpty():
        return 0
    added = Observation()
    rows.hint("rebalance", "export_date").observe(added, F.count("*").alias("n")).write.mode("append").partitionBy(
        "export_date"
    ).parquet(path)
    return added.get["n"]


def stored_between(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys of stored events in the span of export dates that ``rows`` cover; other partitions aren't read."""
    first, last = rows.agg(F.min("export_date"), F.max("export_date")).first()
    return stored.where(F.col("export_date").between(first, last)).select("export_date", "event_uid")


def load_exports(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> tuple[int, int]:
    """Merge export lines into the typed table and quarantine unreadable sizes.

    Returns (rows added to the table, rows added to the quarantine).
    """
    typed = typed_registrations(lines)
    bad = events_once(lines, "row_seq", "export_file", "exported_at", "members").where(~(is_na_like("members") | parse_count("members").isNotNull())).select(
        "event_uid", "row_seq", "export_file", "exported_at", F.col("members").alias("members_text"),
        F.lit("unreadable household size").alias("reason"),
    )
    return _merge_append(spark, typed, table_dir), _merge_append(spark, bad, quarantine_dir)


def household_export_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, deduplicated registration table the load produces."""
    return typed_registrations(read_table(spark, source_dir, "household_registrations"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_EV = "(SELECT DISTINCT ON (event_uid) * FROM household_registrations)"
_NA = f"(members IS NULL OR {q.strip('members')} IN {q.NA_TOKENS_SQL})"

HOUSEHOLD_EXPORT_INGEST_SQL = f"""
SELECT event_uid, row_seq, org_unit_name, created_by, household_id, village,
  {q.parse_count('members')} AS members, ({_NA} OR {q.parse_count('members')} IS NOT NULL) AS members_valid,
  {q.parse_count('reported_nets')} AS reported_nets, registration_type, created_at, stored_at, export_file, exported_at
FROM {_EV}
"""
