"""Copy of the organisation tree into the clinical system's locations.

One location per exact unit name: among units of a name the shallowest,
then the earliest listed, survives, and later namesakes reuse it. Units on
or below a parent cycle are rejected. A location's parent must exist in the
target before it can be created, so the plan carries a ``wave``: roots are
wave 0 and every other location comes one wave after its parent. Requests
are sent wave by wave; a wave's bodies need the uuids the target returned
for earlier waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions.text import strip_lower
from netwise.operators.hierarchy import ancestry, cut, latest_units, with_parent
from netwise.operators.responses import created_uuid, latest_attempts, request_rows, write_outbox
from netwise.sources.tables import read_table

# Description of a migrated location: this prefix and the source unit id.
DESCRIPTION_PREFIX = "DHIS2 ID: "


def location_plan(units: DataFrame) -> DataFrame:
    """One row per name: name, source_uid, description, parent_name, wave."""
    u = with_parent(units)
    depth = ancestry(units).select("uid", "depth")
    placed = u.join(depth, "uid")  # units on or below a cycle have no depth
    survivors = placed.groupBy("name").agg(
        F.min_by(F.struct("uid", "parent_uid"), F.struct("depth", "row_seq", "uid")).alias("s")
    ).select("name", F.col("s.uid").alias("source_uid"), F.col("s.parent_uid").alias("parent_uid"))
    names = units.select(F.col("uid").alias("p_uid"), F.col("name").alias("parent_name"))
    plan = cut(
        survivors.join(names, survivors["parent_uid"] == names["p_uid"], "left").select(
            "name",
            "source_uid",
            F.concat(F.lit(DESCRIPTION_PREFIX), F.col("source_uid")).alias("description"),
            "parent_name",
        )
    )
    # Waves over the name graph: a survivor's parent is strictly shallower, so
    # the chain of parent names always ends at a root.
    wave = cut(plan.where(F.col("parent_name").isNull()).select("name", F.lit(0).alias("wave")))
    waves = [wave]
    rest = plan.where(F.col("parent_name").isNotNull()).select("name", "parent_name")
    n = 0
    while True:
        n += 1
        nxt = rest.join(wave.select(F.col("name").alias("parent_name")), "parent_name").select(
            "name", F.lit(n).alias("wave")
        )
        nxt = cut(nxt)
        if nxt.isEmpty():
            break
        waves.append(nxt)
        wave = nxt
    all_waves = waves[0]
    for w in waves[1:]:
        all_waves = all_waves.unionByName(w)
    return plan.join(all_waves, "name").select(
        "name", "source_uid", "description", "parent_name", F.col("wave").cast("int")
    )


def cycle_rejects(units: DataFrame) -> DataFrame:
    """Units left out of the plan because they are on or below a parent cycle."""
    reached = ancestry(units).select("uid")
    return units.join(reached, "uid", "left_anti").select(
        "uid", "name", F.lit("on or below a parent cycle").alias("reason")
    )


def created_locations(responses: DataFrame) -> DataFrame:
    """uuid the target returned per source uid (latest attempt 200 or 201)."""
    last = latest_attempts(responses).where(
        (F.col("resource") == "org_units") & F.col("final_status").isin(200, 201)
    )
    return last.select(
        F.substring_index("request_key", ":", -1).alias("source_uid"),
        created_uuid(F.col("final_body")).alias("uuid"),
    ).where(F.col("uuid").isNotNull())


def location_requests(plan: DataFrame, created: DataFrame) -> DataFrame:
    """Body and readiness per planned location.

    ``parentLocation`` is the uuid created for the parent name's survivor;
    it is omitted (not null) while unknown, and ``ready`` says whether the
    location can be sent now.
    """
    parents = plan.select(F.col("name").alias("pn"), F.col("source_uid").alias("parent_source"))
    known = created.select(F.col("source_uid").alias("cs"), F.col("uuid").alias("parent_uuid"))
    rows = plan.join(parents, plan["parent_name"] == parents["pn"], "left").join(
        known, F.col("parent_source") == F.col("cs"), "left"
    )
    body = F.to_json(F.struct("name", "description", F.col("parent_uuid").alias("parentLocation")))
    return rows.select(
        "name",
        "source_uid",
        "wave",
        body.alias("body"),
        (F.col("parent_name").isNull() | F.col("parent_uuid").isNotNull()).alias("ready"),
    )


def write_location_wave(requests: DataFrame, created: DataFrame, out_dir: str, wave: int) -> None:
    """Write the ready requests of one wave that were not created yet."""
    todo = requests.where((F.col("wave") == wave) & F.col("ready")).join(
        created.select("source_uid"), "source_uid", "left_anti"
    )
    write_outbox(request_rows(todo, "org_units", F.col("source_uid"), F.col("body"), wave), out_dir)


def not_in_target(plan: DataFrame, existing: DataFrame) -> DataFrame:
    names = existing.select(F.col("name").alias("n")).distinct()
    return plan.join(names, plan["name"] == names["n"], "left_anti").select("name", "source_uid", "wave")


def near_duplicates(plan: DataFrame, existing: DataFrame) -> DataFrame:
    ex = existing.select(F.col("name").alias("existing_name"), strip_lower("name").alias("key"))
    exact = existing.select(F.col("name").alias("n")).distinct()
    planned = plan.select("name").join(exact, F.col("name") == F.col("n"), "left_anti")
    return (
        planned.select("name", strip_lower("name").alias("key"))
        .join(ex, "key")
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("existing_name")).alias("existing_names"))
    )


def _plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_plan(latest_units(read_table(spark, source_dir, "org_units")))


def location_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location plan: one per name, parent name and creation wave."""
    return _plan(spark, source_dir)


def location_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request bodies with each parent replaced by the uuid the target returned."""
    req = location_requests(
        _plan(spark, source_dir), created_locations(read_table(spark, source_dir, "api_responses"))
    )
    return req.select("name", "body", "ready")


def new_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned locations whose name the target does not have yet."""
    return not_in_target(_plan(spark, source_dir), read_table(spark, source_dir, "existing_locations"))


def location_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned names equal to an existing name only after ignoring case and padding."""
    return near_duplicates(_plan(spark, source_dir), read_table(spark, source_dir, "existing_locations"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_PLAN = """u AS (
  SELECT uid, row_seq, name, level, parent.id AS parent_id
  FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY row_seq DESC) AS rn FROM org_units) WHERE rn = 1
), e AS (
  SELECT u.*, p.uid AS parent_uid FROM u LEFT JOIN u p ON u.parent_id = p.uid
), a(uid, depth) AS (
  SELECT uid, 0 FROM e WHERE parent_uid IS NULL
  UNION ALL SELECT e.uid, a.depth + 1 FROM a JOIN e ON e.parent_uid = a.uid
), s AS (
  SELECT name, k.u AS source_uid, k.p AS parent_uid FROM (
    SELECT e.name, arg_min({'u': e.uid, 'p': e.parent_uid}, (a.depth, e.row_seq, e.uid)) AS k
    FROM e JOIN a ON a.uid = e.uid GROUP BY e.name)
), p AS (
  SELECT s.name, s.source_uid, 'DHIS2 ID: ' || s.source_uid AS description, pu.name AS parent_name
  FROM s LEFT JOIN u pu ON pu.uid = s.parent_uid
), w(name, wave) AS (
  SELECT name, 0 FROM p WHERE parent_name IS NULL
  UNION ALL SELECT p.name, w.wave + 1 FROM p JOIN w ON p.parent_name = w.name
), plan AS (
  SELECT p.*, CAST(w.wave AS INTEGER) AS wave FROM p JOIN w ON w.name = p.name
)"""

LOCATION_MIGRATION_SQL = f"WITH RECURSIVE {_PLAN} SELECT name, source_uid, description, parent_name, wave FROM plan"

LOCATION_BODIES_SQL = f"""WITH RECURSIVE {_PLAN}, l AS (
  SELECT request_key, arg_max(status, (attempt, received_at, response_id)) AS st,
         arg_max(body, (attempt, received_at, response_id)) AS body
  FROM api_responses GROUP BY request_key
), c AS (
  SELECT split_part(request_key, ':', 2) AS source_uid,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.uuid') END AS uuid
  FROM l WHERE request_key LIKE 'org\\_units:%' ESCAPE '\\' AND st IN (200, 201)
)
SELECT plan.name,
  CASE WHEN c.uuid IS NULL
       THEN json_object('name', plan.name, 'description', plan.description)
       ELSE json_object('name', plan.name, 'description', plan.description, 'parentLocation', c.uuid) END::VARCHAR AS body,
  plan.parent_name IS NULL OR c.uuid IS NOT NULL AS ready
FROM plan LEFT JOIN plan pp ON pp.name = plan.parent_name LEFT JOIN c ON c.source_uid = pp.source_uid
"""

NEW_LOCATIONS_SQL = f"""WITH RECURSIVE {_PLAN}
SELECT name, source_uid, wave FROM plan WHERE name NOT IN (SELECT name FROM existing_locations)
"""

_KEY = "lower(regexp_replace({x}, '^[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+|[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+$', '', 'g'))"

LOCATION_NAME_CONFLICTS_SQL = f"""WITH RECURSIVE {_PLAN}
SELECT plan.name, list_sort(list(DISTINCT x.name)) AS existing_names
FROM plan JOIN existing_locations x ON {_KEY.format(x='x.name')} = {_KEY.format(x='plan.name')}
WHERE plan.name NOT IN (SELECT name FROM existing_locations)
GROUP BY plan.name
"""


def location_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units left out of the location plan, with the reason."""
    return cycle_rejects(latest_units(read_table(spark, source_dir, "org_units")))


LOCATION_REJECTS_SQL = f"""WITH RECURSIVE {_PLAN}
SELECT uid, name, 'on or below a parent cycle' AS reason FROM u WHERE uid NOT IN (SELECT uid FROM a)
"""
