"""Organisation units as locations of the clinical system, one for each unit.

``locations.py`` plans one location per name. Here a unit keeps its identity,
so units of equal name stay apart, and each shows how far its creation has
come. Locations that an interrupted copy left under a wrong parent are found
by comparing the target's tree with the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.operators.hierarchy import ancestry, latest_units, with_parent
from netwise.operators.responses import created_uuid, latest_attempts, request_rows, write_outbox
from netwise.plans.locations import _PLAN, DESCRIPTION_PREFIX, location_plan
from netwise.sources.tables import read_table


def unit_locations(units: DataFrame, responses: DataFrame) -> DataFrame:
    """Every unit with its creation wave, state, location and next request.

    A unit is "rejected" on or below a parent cycle, "created" once the target
    has confirmed it, "ready" when its parent's location is known or it has no
    parent, and "waiting" otherwise. Only ready units have a body.
    """
    answered = latest_attempts(responses).where("resource = 'org_units'").select(
        F.substring_index("request_key", ":", -1).alias("uid"), F.col("final_status").isin(200, 201).alias("created"),
        F.when(F.col("final_status").isin(200, 201), created_uuid(F.col("final_body"))).alias("location_uuid"),
    )
    waves = ancestry(units).select("uid", F.col("depth").cast("int").alias("wave"))
    parents = answered.select(F.col("uid").alias("parent_uid"), F.col("location_uuid").alias("parent_location"))
    rows = with_parent(units).select("uid", "name", "parent_uid").join(waves, "uid", "left").join(
        answered, "uid", "left"
    ).join(parents, "parent_uid", "left")
    state = (
        F.when(F.col("wave").isNull(), "rejected").when(F.col("created"), "created")
        .when(F.col("parent_uid").isNull() | F.col("parent_location").isNotNull(), "ready").otherwise("waiting")
    )
    body = F.to_json(F.struct(
        "name", F.concat(F.lit(DESCRIPTION_PREFIX), "uid").alias("description"), F.col("parent_location").alias("parentLocation")
    ))
    return rows.withColumn("state", state).select(
        "uid", "name", "parent_uid", "wave", "state", "location_uuid", F.when(F.col("state") == "ready", body).alias("body")
    )


def write_ready_locations(locations: DataFrame, outbox_dir: str) -> None:
    """Write the requests that can be sent now, by creation wave."""
    ready = locations.where("state = 'ready'")
    write_outbox(request_rows(ready, "org_units", F.col("uid"), F.col("body"), F.col("wave")), outbox_dir)


def misplaced_locations(plan: DataFrame, existing: DataFrame) -> DataFrame:
    """Locations in use that hang under no location of their planned parent's name.

    ``new_parent_uuid`` is the oldest location of that name, null while there
    is none. Names planned without a parent may hang anywhere.
    """
    used = existing.where("not retired")
    planned = plan.where("parent_name is not null").select("name", F.col("parent_name").alias("planned_parent"))
    parents = used.select(F.col("location_uuid").alias("parent_uuid"), F.col("name").alias("planned_parent"))
    oldest = used.groupBy(F.col("name").alias("planned_parent")).agg(
        F.min_by("location_uuid", F.struct("date_created", "location_uuid")).alias("new_parent_uuid")
    )
    return (
        used.select("location_uuid", "name", "parent_uuid").join(planned, "name")
        .join(parents, ["parent_uuid", "planned_parent"], "left_anti")
        .join(oldest, "planned_parent", "left")
        .select("location_uuid", "name", "parent_uuid", "planned_parent", "new_parent_uuid")
    )


def write_parent_repairs(misplaced: DataFrame, outbox_dir: str, wave: int = 0) -> None:
    """Write one update request for each location whose right parent exists."""
    body = F.to_json(F.struct(F.col("new_parent_uuid").alias("parentLocation")))
    known = misplaced.where("new_parent_uuid is not null")
    write_outbox(request_rows(known, "location_parents", F.col("location_uuid"), body, wave), outbox_dir)


def location_sync_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unit as its own location: created, ready to send, waiting or rejected."""
    return unit_locations(
        latest_units(read_table(spark, source_dir, "org_units")), read_table(spark, source_dir, "api_responses")
    )


def location_parent_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations under a wrong parent, with the right one where it exists."""
    return misplaced_locations(
        location_plan(latest_units(read_table(spark, source_dir, "org_units"))), read_table(spark, source_dir, "existing_locations")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

LOCATION_SYNC_BY_UNIT_SQL = f"""WITH RECURSIVE {_PLAN}, r AS (
  SELECT split_part(request_key, ':', 2) AS uid, arg_max(status, (attempt, received_at, response_id)) IN (200, 201) AS ok,
         arg_max(coalesce(body, ''), (attempt, received_at, response_id)) AS b
  FROM api_responses WHERE starts_with(request_key, 'org_units:') GROUP BY request_key
), c AS (
  SELECT uid, ok, CASE WHEN ok AND json_valid(b) THEN json_extract_string(b, '$.uuid') END AS location_uuid FROM r
), t AS (
  SELECT e.uid, e.name, e.parent_uid, CAST(a.depth AS INTEGER) AS wave, c.location_uuid, p.location_uuid AS above,
    CASE WHEN a.depth IS NULL THEN 'rejected' WHEN c.ok THEN 'created'
         WHEN e.parent_uid IS NULL OR p.location_uuid IS NOT NULL THEN 'ready' ELSE 'waiting' END AS state
  FROM e LEFT JOIN a USING (uid) LEFT JOIN c USING (uid) LEFT JOIN c p ON p.uid = e.parent_uid
)
SELECT uid, name, parent_uid, wave, state, location_uuid, CASE WHEN state = 'ready' THEN
  CASE WHEN above IS NULL THEN json_object('name', name, 'description', 'DHIS2 ID: ' || uid)
       ELSE json_object('name', name, 'description', 'DHIS2 ID: ' || uid, 'parentLocation', above) END::VARCHAR END AS body
FROM t
"""

LOCATION_PARENT_REPAIRS_SQL = f"""WITH RECURSIVE {_PLAN}, x AS (
  SELECT * FROM existing_locations WHERE NOT retired
)
SELECT x.location_uuid, x.name, x.parent_uuid, plan.parent_name AS planned_parent,
  (SELECT arg_min(o.location_uuid, (o.date_created, o.location_uuid)) FROM x o WHERE o.name = plan.parent_name) AS new_parent_uuid
FROM x JOIN plan ON plan.name = x.name
WHERE plan.parent_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM x p WHERE p.location_uuid = x.parent_uuid AND p.name = plan.parent_name)
"""
