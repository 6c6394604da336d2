"""One current record per household, merged over workers and exports.

Each export is first summed up per household: for every detail, the latest
event that states it. These summaries merge in any order, so exports can be
loaded late or twice without replacing a newer detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.counts import is_na_like, nets_required, parse_count
from netwise.sources.tables import read_if_exists, read_table, shuffle_tasks

DETAILS = ["org_unit_name", "created_by", "village", "head", "members"]


def _latest(stated: Column, *values: Column) -> Column:
    """The greatest (row_seq, event_uid, values) of the events that state a detail."""
    return F.max(F.when(stated, F.struct("row_seq", "event_uid", *values)))


def export_summaries(households: DataFrame) -> DataFrame:
    """Per export and household: number of events and the latest statement of every detail.

    Repeated lines count once; events without a household id are left out. A
    text is missing when it is null or says so ("N/A", blank and the like).
    One shuffle by export and household serves both steps.
    """
    known = lambda c: F.when(~is_na_like(c), F.col(c)).alias(c)
    events = households.where(~is_na_like("household_id")).select(
        "export_file", "household_id", "event_uid", "row_seq", *map(known, ["org_unit_name", "created_by", "village", "head_name", "head_id"]),
        parse_count("members").alias("members"),
    ).repartition(shuffle_tasks(households), "export_file", "household_id").distinct()
    alone = ["org_unit_name", "created_by", "village", "members"]
    return events.groupBy("export_file", "household_id").agg(
        F.count("*").alias("registrations"),
        *[_latest(F.col(c).isNotNull(), F.col(c)).alias(c) for c in alone],
        _latest(F.coalesce("head_name", "head_id").isNotNull(), F.col("head_name"), F.col("head_id")).alias("head"),
    )


def merged_households(summaries: DataFrame, tasks: int) -> DataFrame:
    """One record per household from the summaries of any exports, merged by that many tasks.

    Name and id of the head come from one event, so that they name one person.
    """
    merged = summaries.repartition(tasks, "household_id").groupBy("household_id").agg(
        F.sum("registrations").alias("registrations"), *[F.max(c).alias(c) for c in DETAILS]
    )
    return merged.select(
        "household_id", "registrations", "org_unit_name.org_unit_name", "created_by.created_by", "village.village",
        "head.head_name", "head.head_id", "members.members",
        nets_required(F.coalesce("members.members", F.lit(0))).alias("itns"),
    )


def merge_exports(spark: SparkSession, households: DataFrame, table_dir: str) -> DataFrame:
    """Merge whole exports into the master table at ``table_dir``; returns the current records.

    The table holds one partition of summaries per export file. Loading an
    export again replaces its partition only.
    """
    export_summaries(households).hint("rebalance", "export_file").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("export_file").parquet(table_dir)
    summaries = read_if_exists(spark, table_dir)
    return merged_households(summaries, shuffle_tasks(summaries))


def household_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record of every household over all exports."""
    households = read_table(spark, source_dir, "household_registrations")
    return merged_households(export_summaries(households), shuffle_tasks(households))


# --- reference SQL (DuckDB) ---------------------------------------------------


def _stated(x: str) -> str:
    return f"coalesce({q.strip(x)}, '') NOT IN {q.NA_TOKENS_SQL}"


def _last(x: str, stated: str) -> str:
    return f"arg_max({x}, (row_seq, event_uid)) FILTER (WHERE {stated})"


_HEAD = f"({_stated('head_name')} OR {_stated('head_id')})"

HOUSEHOLD_MASTER_SQL = f"""WITH e AS (
  SELECT DISTINCT event_uid, row_seq, household_id, org_unit_name, created_by, village, head_name, head_id,
         {q.parse_count('members')} AS members
  FROM household_registrations WHERE {_stated('household_id')}
), m AS (
  SELECT household_id, count(*) AS registrations,
    {', '.join(f"{_last(c, _stated(c))} AS {c}" for c in ('org_unit_name', 'created_by', 'village'))},
    {_last("{'n': head_name, 'i': head_id}", _HEAD)} AS head, {_last('members', 'members IS NOT NULL')} AS members
  FROM e GROUP BY household_id
)
SELECT household_id, registrations, org_unit_name, created_by, village,
  CASE WHEN {_stated('head.n')} THEN head.n END AS head_name, CASE WHEN {_stated('head.i')} THEN head.i END AS head_id,
  members, CAST(CASE WHEN members IS NULL THEN 0 ELSE {q.nets('members')} END AS BIGINT) AS itns
FROM m
"""
