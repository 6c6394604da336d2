"""Why the facility plan asks for more nets than the plan per health worker.

The facility plan counts every registration line. The worker plan keeps each
worker's last registration of a household, and no line without a worker. This
job gives every line that only the first counts one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.counts import members_or_zero, nets_required
from netwise.functions.text import facility_name
from netwise.sources.tables import read_table


def uncounted_lines(households: DataFrame) -> DataFrame:
    """Lines and nets that the worker plan leaves out, by facility and reason.

    Reasons: "repeated_line" (a copy of an event), "no_worker",
    "no_household_id" and "registered_again" (the same worker registered the
    household later). Kept events are found by an aggregation and joined back
    by event, so no worker's or household's lines meet in one task.
    """
    columns = ["event_uid", "row_seq", "org_unit_name", "created_by", "household_id", "members"]
    events = households.groupBy(*columns).agg(F.count("*").alias("copies"))
    kept = households.where("created_by is not null").groupBy(
        "created_by", F.coalesce("household_id", F.lit("")).alias("household")
    ).agg(F.max(F.struct("row_seq", "event_uid")).alias("last")).select(F.col("last.event_uid").alias("event_uid"), F.lit(True).alias("kept"))
    reason = (
        F.when(F.col("kept"), None).when(F.col("created_by").isNull(), "no_worker")
        .when(F.coalesce("household_id", F.lit("")) == "", "no_household_id").otherwise("registered_again")
    )
    left_out = F.array(
        F.struct(F.lit("repeated_line").alias("reason"), (F.col("copies") - 1).alias("lines")),
        F.struct(reason.alias("reason"), F.lit(1).cast("bigint").alias("lines")),
    )
    return events.join(kept, "event_uid", "left").select(
        facility_name("org_unit_name").alias("health_facility"), nets_required(members_or_zero("members")).alias("each"),
        F.inline(left_out),
    ).where("reason is not null and lines > 0").groupBy("health_facility", "reason").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("lines") * F.col("each")).alias("nets")
    )


def plan_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that only the facility plan counts, by facility and reason."""
    return uncounted_lines(read_table(spark, source_dir, "household_registrations"))


# --- reference SQL (DuckDB) ---------------------------------------------------

PLAN_RECONCILIATION_SQL = f"""WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY event_uid) AS copy, coalesce(household_id, '') AS hh FROM household_registrations
), r AS (
  SELECT {q.facility('org_unit_name')} AS health_facility, {q.nets(q.members_or_zero('members'))} AS nets,
    CASE WHEN copy > 1 THEN 'repeated_line' WHEN created_by IS NULL THEN 'no_worker'
         WHEN row_number() OVER (PARTITION BY created_by, hh, copy > 1 ORDER BY row_seq DESC, event_uid DESC) = 1 THEN NULL
         WHEN hh = '' THEN 'no_household_id' ELSE 'registered_again' END AS reason
  FROM l
)
SELECT health_facility, reason, count(*) AS lines, CAST(sum(nets) AS BIGINT) AS nets
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""
