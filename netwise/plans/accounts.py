"""Account provisioning: usernames, initial passwords, unit and group lookups,
request bodies and registry checks.

Every lookup the account scripts did one request at a time (is this
username taken, which unit has this name, which group) is a join against a
snapshot table here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.text import name_key, strip, tokens
from netwise.operators.responses import outcomes, request_rows, write_outbox
from netwise.operators.usernames import allocate_in_order, allocate_snapshot, ladder_from_tokens
from netwise.sources.tables import read_table


def roster_ladders(roster: DataFrame) -> DataFrame:
    """row_seq, fixed rungs and numbered base of each roster row's full name."""
    fixed, base = ladder_from_tokens(tokens(F.lower("full_name")))
    return roster.select("row_seq", fixed.alias("fixed"), base.alias("base"))


def exact_names(levels: DataFrame) -> DataFrame:
    """Stripped first and last names, null when blank."""
    first = strip("first_name")
    last = strip("surname")
    return levels.select(
        "*",
        F.when(first != "", first).alias("first"),
        F.when(last != "", last).alias("last"),
    )


def exact_ladders(levels: DataFrame) -> DataFrame:
    """f+S, then F+S, then F+S+"1" unchecked (F, S lower case, f the initial)."""
    n = exact_names(levels)
    lf, ls = F.lower("first"), F.lower("last")
    ok = F.col("first").isNotNull() & F.col("last").isNotNull()
    return n.select(
        "row_seq",
        F.when(ok, F.array(F.concat(F.substring(lf, 1, 1), ls), F.concat(lf, ls))).alias("fixed"),
        F.when(ok, F.concat(lf, ls)).alias("base"),
    )


def initial_password(first: Column, last: Column, year: Column) -> Column:
    """Upper-case initial, lower-case surname, "@", year. Guessable: opt-in only."""
    return F.concat(F.upper(F.substring(first, 1, 1)), F.lower(last), F.lit("@"), year.cast("string"))


def run_year(year: int | None) -> Column:
    return F.lit(year) if year is not None else F.year(F.current_date())


def first_match(dim: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Per exact name: value of the row with the smallest row_seq and the number of rows."""
    return dim.groupBy(F.col(name_col).alias("match_name")).agg(
        F.min_by(value_col, F.struct("row_seq", value_col)).alias("match_value"),
        F.count("*").alias("match_count"),
    )


def group_lookup(levels: DataFrame, groups: DataFrame) -> DataFrame:
    found = first_match(groups, "name", "group_uid")
    rows = levels.where(F.col("user_group_name").isNotNull())
    return rows.join(found, rows["user_group_name"] == found["match_name"], "left").select(
        "row_seq",
        "user_group_name",
        F.col("match_value").alias("group_uid"),
        F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"),
    )


def exact_provisioning(
    levels: DataFrame, org_units: DataFrame, groups: DataFrame, registry: DataFrame, year: int | None = None
) -> DataFrame:
    names = allocate_in_order(exact_ladders(levels), registry, unchecked_last=True)
    units = first_match(org_units, "name", "uid")
    grp = first_match(groups, "name", "group_uid")
    n = exact_names(levels)
    return (
        n.join(names, "row_seq", "left")
        .join(units.select(F.col("match_name").alias("u_name"), F.col("match_value").alias("org_unit_uid")),
              F.col("level_5") == F.col("u_name"), "left")
        .join(grp.select(F.col("match_name").alias("g_name"), F.col("match_value").alias("user_group_uid")),
              F.col("user_group_name") == F.col("g_name"), "left")
        .select(
            "row_seq",
            "username",
            F.when(F.col("username").isNotNull(), initial_password(F.col("first"), F.col("last"), run_year(year)))
            .alias("password"),
            "org_unit_uid",
            "user_group_uid",
            "first",
            "last",
            "email",
            "phone_number",
            "user_role_id",
        )
    )


def _ids(c: Column) -> Column:
    """``[{id: c}]`` when c is known, else null (so ``to_json`` omits the key)."""
    return F.when(c.isNotNull(), F.array(F.struct(c.alias("id"))))


def exact_body(p: DataFrame) -> Column:
    unit = _ids(F.col("org_unit_uid"))
    return F.to_json(
        F.struct(
            F.col("first").alias("firstName"),
            F.col("last").alias("surname"),
            "username",
            "password",
            "email",
            F.col("phone_number").alias("phoneNumber"),
            _ids(F.col("user_role_id")).alias("userRoles"),
            unit.alias("organisationUnits"),
            unit.alias("dataViewOrganisationUnits"),
            unit.alias("teiSearchOrganisationUnits"),
            _ids(F.col("user_group_uid")).alias("userGroups"),
        )
    )


def exact_bodies(provisioned: DataFrame) -> DataFrame:
    return provisioned.where(F.col("username").isNotNull()).select("row_seq", exact_body(provisioned).alias("body"))


def write_exact_outbox(provisioned: DataFrame, out_dir: str) -> None:
    """One user-creation request per row; passwords travel only in the bodies."""
    bodies = exact_bodies(provisioned)
    write_outbox(request_rows(bodies, "roster_levels", F.col("row_seq"), F.col("body")), out_dir)


def case_collisions(accounts: DataFrame) -> DataFrame:
    return (
        accounts.groupBy(F.lower("username").alias("lower_username"))
        .agg(F.count("*").alias("accounts"), F.array_sort(F.collect_set("username")).alias("usernames"))
        .where(F.col("accounts") >= 2)
    )


def duplicate_people(roster: DataFrame) -> DataFrame:
    key = name_key("full_name")
    return (
        roster.where(F.coalesce(key, F.lit("")) != "")
        .groupBy("district", key.alias("name_key"))
        .agg(F.count("*").alias("rows"), F.array_sort(F.collect_list("row_seq")).alias("row_seqs"))
        .where(F.col("rows") >= 2)
    )


def account_outcomes(levels: DataFrame, provisioned: DataFrame, responses: DataFrame) -> DataFrame:
    """Every row with its username, unit and what became of its creation request.

    A row without a username is "rejected", as no request is made for it; one
    without an answer is "pending". An unresolved unit changes neither.
    """
    sent = outcomes(responses).where("resource = 'roster_levels'").select(
        F.substring_index("request_key", ":", -1).alias("key"), F.col("outcome").alias("answer"), "error_message"
    )
    rows = levels.select("row_seq", F.col("level_5").alias("unit_name")).join(
        provisioned.select("row_seq", "username", "org_unit_uid"), "row_seq"
    ).join(sent, F.col("row_seq").cast("string") == F.col("key"), "left")
    outcome = F.when(F.col("username").isNull(), "rejected").otherwise(F.coalesce("answer", F.lit("pending")))
    return rows.select(
        "row_seq", "username", "unit_name", "org_unit_uid", outcome.alias("outcome"),
        F.when(outcome == "failed", F.col("error_message")).alias("error_message"),
    )


def existing_accounts(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whether each person already has an account: "has_account", "namesake" or "new".

    ``people`` has request_key, name and unit. Names are equal when their first
    and their last words are, whatever their case. An account of that name in
    the person's unit is theirs; elsewhere it belongs to a namesake until
    someone has looked. ``user_uids`` lists the accounts that decide.
    """
    words = tokens(F.lower("name"))
    ends = [F.try_element_at(words, F.lit(1)).alias("first"), F.try_element_at(words, F.lit(-1)).alias("last")]
    uids = F.array_sort(F.collect_list("user_uid"))
    known = accounts.select("user_uid", F.col("org_unit_uid").alias("unit"), F.concat_ws(" ", "first_name", "surname").alias("name")).select(
        "user_uid", "unit", *ends
    )
    here = known.groupBy("first", "last", "unit").agg(uids.alias("here"))
    anywhere = known.groupBy("first", "last").agg(uids.alias("anywhere"))
    state = F.when(F.col("here").isNotNull(), "has_account").when(F.col("anywhere").isNotNull(), "namesake").otherwise("new")
    return people.select("request_key", "unit", *ends).join(here, ["first", "last", "unit"], "left").join(
        anywhere, ["first", "last"], "left"
    ).select("request_key", state.alias("state"), F.coalesce("here", "anywhere", F.array().cast("array<string>")).alias("user_uids"))


def without_account(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """The creation requests of people who have no account yet."""
    return requests.join(existing.where("state = 'has_account'").select("request_key"), "request_key", "left_anti")


# --- jobs ------------------------------------------------------------------------


def usernames_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Username per roster row checked only against existing accounts."""
    return allocate_snapshot(
        roster_ladders(read_table(spark, source_dir, "staff_roster")),
        read_table(spark, source_dir, "user_accounts"),
    )


def usernames_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Username per roster row, unique across the batch and the registry."""
    return allocate_in_order(
        roster_ladders(read_table(spark, source_dir, "staff_roster")),
        read_table(spark, source_dir, "user_accounts"),
    )


def user_group_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group id per roster group name, first listed match winning."""
    return group_lookup(read_table(spark, source_dir, "roster_levels"), read_table(spark, source_dir, "user_groups"))


def _exact(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return exact_provisioning(
        read_table(spark, source_dir, "roster_levels"),
        read_table(spark, source_dir, "org_units"),
        read_table(spark, source_dir, "user_groups"),
        read_table(spark, source_dir, "user_accounts"),
        year,
    )


def exact_account_provisioning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Username in order, initial password, unit id and group id per exact-name roster row."""
    return _exact(spark, source_dir).select("row_seq", "username", "password", "org_unit_uid", "user_group_uid")


def exact_user_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-creation bodies of the exact-name roster."""
    return exact_bodies(_exact(spark, source_dir))


def registry_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry usernames that repeat or differ only by case."""
    return case_collisions(read_table(spark, source_dir, "user_accounts"))


def roster_duplicate_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows naming the same person twice in a district."""
    return duplicate_people(read_table(spark, source_dir, "staff_roster"))


def exact_account_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of the creation request of every exact-name roster row."""
    return account_outcomes(
        read_table(spark, source_dir, "roster_levels"), _exact(spark, source_dir), read_table(spark, source_dir, "api_responses")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

_TOK = f"regexp_extract_all(lower(full_name), '[^{q.WS[1:-1]}]+')"

USERNAMES_SNAPSHOT_SQL = f"""
WITH t AS (SELECT row_seq, {_TOK} AS k FROM staff_roster),
l AS (
  SELECT row_seq,
    CASE WHEN len(k) = 0 THEN NULL
         WHEN len(k) = 3 THEN [k[1][1] || k[3], k[1][1] || k[2][1] || k[3], k[1] || k[2] || k[3]]
         ELSE [k[1][1] || k[-1], k[1] || k[-1]] END AS fixed,
    CASE WHEN len(k) = 0 THEN NULL WHEN len(k) = 3 THEN k[1] || k[2] || k[3] ELSE k[1] || k[-1] END AS base
  FROM t
), r AS (SELECT DISTINCT username FROM user_accounts),
f AS (
  SELECT row_seq, arg_min(rung, i) AS fixed_free FROM (
    SELECT row_seq, fixed[i] AS rung, i FROM (SELECT row_seq, fixed, generate_subscripts(fixed, 1) AS i FROM l))
  WHERE rung NOT IN (SELECT username FROM r) GROUP BY row_seq
), n AS (
  SELECT b.base, min(g.n) AS n FROM (SELECT DISTINCT base FROM l WHERE base IS NOT NULL) b,
    LATERAL (SELECT unnest(generate_series(1, (SELECT count(*) FROM r) + 1)) AS n) g
  WHERE b.base || g.n NOT IN (SELECT username FROM r) GROUP BY b.base
)
SELECT l.row_seq, CASE WHEN l.base IS NULL THEN NULL ELSE coalesce(f.fixed_free, l.base || n.n) END AS username
FROM l LEFT JOIN f ON f.row_seq = l.row_seq LEFT JOIN n ON n.base = l.base
"""

USER_GROUP_LOOKUP_SQL = """
SELECT r.row_seq, r.user_group_name,
  (SELECT arg_min(group_uid, (row_seq, group_uid)) FROM user_groups g WHERE g.name = r.user_group_name) AS group_uid,
  (SELECT count(*) FROM user_groups g WHERE g.name = r.user_group_name) AS match_count
FROM roster_levels r WHERE r.user_group_name IS NOT NULL
"""

REGISTRY_CASE_COLLISIONS_SQL = """
SELECT lower(username) AS lower_username, count(*) AS accounts, list_sort(list(DISTINCT username)) AS usernames
FROM user_accounts GROUP BY 1 HAVING count(*) >= 2
"""

ROSTER_DUPLICATE_PEOPLE_SQL = f"""
SELECT district, name_key, count(*) AS rows, list_sort(list(row_seq)) AS row_seqs FROM (
  SELECT district, row_seq, array_to_string({_TOK}, ' ') AS name_key FROM staff_roster)
WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1, 2 HAVING count(*) >= 2
"""
