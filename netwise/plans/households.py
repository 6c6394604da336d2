"""Families registered more than once: households that share a household head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.counts import is_na_like, members_or_zero, nets_required
from netwise.functions.text import strip
from netwise.operators.graph import connected
from netwise.operators.hierarchy import cut
from netwise.sources.tables import read_table


def shared_heads(households: DataFrame) -> DataFrame:
    """Groups of household ids that registrations with the same head connect.

    A household that names two heads joins their groups. Each group carries
    the nets planned for all its ids, by the last registration of each, and the
    surplus over what its largest household would get alone. A head named by
    very many households costs no pairs: each id is linked with the head's
    smallest id only. Returns group_id (the smallest id), household_ids,
    planned_nets and surplus_nets.
    """
    lines = households.where(strip("household_id") != "")
    named = cut(lines.where(~is_na_like("head_id")).select("household_id", strip("head_id").alias("head")).distinct())
    first = named.groupBy("head").agg(F.min("household_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = cut(connected(named.join(first, "head").select(F.col("household_id").alias("a"), "b")))
    last = lines.join(groups, F.col("household_id") == F.col("node"), "left_semi").groupBy("household_id").agg(
        F.max_by("members", F.struct("row_seq", "event_uid")).alias("members")
    ).select("household_id", nets_required(members_or_zero("members")).alias("nets"))
    return groups.join(last, F.col("node") == F.col("household_id")).groupBy("group_id").agg(
        F.array_sort(F.collect_list("household_id")).alias("household_ids"),
        F.sum("nets").alias("planned_nets"), (F.sum("nets") - F.max("nets")).alias("surplus_nets"),
    )


def shared_head_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households registered under several ids with the same head, with the nets planned twice."""
    return shared_heads(read_table(spark, source_dir, "household_registrations"))


# --- reference SQL (DuckDB) ---------------------------------------------------

SHARED_HEAD_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT event_uid, row_seq, household_id, members, {q.strip('head_id')} AS head
  FROM household_registrations WHERE {q.strip('household_id')} <> ''
), h AS (
  SELECT DISTINCT household_id AS id, head FROM e WHERE head NOT IN {q.NA_TOKENS_SQL}
), l AS (
  SELECT id AS a, min(id) OVER (PARTITION BY head) AS b FROM h
), r AS (
  SELECT a AS id, b AS other FROM l UNION SELECT b, a FROM l
  UNION
  SELECT r.id, s.other FROM r JOIN (SELECT a AS id, b AS other FROM l UNION SELECT b, a FROM l) s ON s.id = r.other
), g AS (
  SELECT id, min(other) AS group_id FROM r GROUP BY id
), n AS (
  SELECT household_id AS id, {q.nets(q.members_or_zero('m'))} AS nets
  FROM (SELECT household_id, arg_max(coalesce(members, ''), (row_seq, event_uid)) AS m FROM e GROUP BY household_id)
)
SELECT group_id, list_sort(list(id)) AS household_ids, CAST(sum(nets) AS BIGINT) AS planned_nets,
       CAST(sum(nets) - max(nets) AS BIGINT) AS surplus_nets
FROM g JOIN n USING (id) GROUP BY group_id HAVING count(*) > 1
"""
