"""Concept dictionary migration: creation requests, answers and duplicate checks.

Rows come from a CSV reader that records how many fields each source line
had; a count other than 10 means an unquoted comma shifted the later fields,
so those rows are rejected instead of sent with the wrong class and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.functions import sqltext as q
from netwise.functions.text import column_or, strip, strip_lower
from netwise.operators.graph import load_waves
from netwise.operators.hierarchy import cut
from netwise.operators.responses import outcomes, request_rows, write_outbox
from netwise.sources.tables import read_table

EXPECTED_FIELDS = 10
LOCALE = "en"
# Used only when the dictionary has no such column at all.
DEFAULT_CLASS = "Symptom"
DEFAULT_DATATYPE = "N/A"


def concept_body(df: DataFrame):
    """JSON body of a concept creation request."""
    return F.to_json(
        F.struct(
            F.array(F.struct(
                strip("name").alias("name"), F.lit(LOCALE).alias("locale"),
                F.lit("FULLY_SPECIFIED").alias("conceptNameType"),
            )).alias("names"),
            F.array(F.struct(
                strip("description").alias("description"), F.lit(LOCALE).alias("locale"),
            )).alias("descriptions"),
            strip(column_or(df, "datatype", DEFAULT_DATATYPE)).alias("datatype"),
            strip(column_or(df, "concept_class", DEFAULT_CLASS)).alias("conceptClass"),
        )
    )


def concept_requests(concepts: DataFrame) -> DataFrame:
    ok = F.col("field_count") == EXPECTED_FIELDS
    return concepts.select(
        "row_seq",
        F.when(ok, "ready").otherwise("rejected").alias("status"),
        F.when(ok, concept_body(concepts)).alias("body"),
    )


def shifted_rows(concepts: DataFrame) -> DataFrame:
    """Rejected rows with their reason."""
    return concepts.where(F.col("field_count") != EXPECTED_FIELDS).select(
        "row_seq",
        F.concat(
            F.lit("line has "), F.col("field_count").cast("string"),
            F.lit(f" fields, expected {EXPECTED_FIELDS} (unquoted comma)"),
        ).alias("reason"),
    )


def write_concept_outbox(plan: DataFrame, out_dir: str) -> None:
    ready = plan.where(F.col("status") == "ready")
    write_outbox(request_rows(ready, "concept_rows", F.col("row_seq"), F.col("body")), out_dir)


def answers(concepts: DataFrame) -> DataFrame:
    pieces = F.filter(F.transform(F.split("answers", ";"), lambda a: strip(a)), lambda a: a != "")
    ok = concepts.where(F.col("field_count") == EXPECTED_FIELDS)
    return ok.select(
        "row_seq", strip("name").alias("concept_name"), F.posexplode(pieces).alias("pos", "answer")
    ).select(
        "row_seq", (F.col("pos") + 1).cast("int").alias("position"), "concept_name", "answer"
    )


def name_duplicates(concepts: DataFrame) -> DataFrame:
    ok = concepts.where(F.col("field_count") == EXPECTED_FIELDS)
    return (
        ok.groupBy(strip_lower("name").alias("name_key"))
        .agg(F.count("*").alias("rows"), F.array_sort(F.collect_list("row_seq")).alias("row_seqs"))
        .where(F.col("rows") >= 2)
    )


def unknown_answers(concepts: DataFrame) -> DataFrame:
    known = (
        concepts.where(F.col("field_count") == EXPECTED_FIELDS)
        .select(strip_lower("name").alias("answer_key"))
        .distinct()
    )
    used = answers(concepts).groupBy(F.lower("answer").alias("answer_key")).agg(F.count("*").alias("uses"))
    return used.join(known, "answer_key", "left_anti")


def load_order(concepts: DataFrame) -> DataFrame:
    """Concepts in waves: answers and set members come before the concept that lists them.

    Of rows with one name, case and padding aside, the first is the concept.
    Returns row_seq, name_key, wave (0 without known references, null on or
    behind a cycle of references) and unknown_references (listed names that are
    no concept; they delay nothing).
    """
    key = strip_lower("name")
    ok = concepts.where((F.col("field_count") == EXPECTED_FIELDS) & (key != ""))
    first = cut(ok.groupBy(key.alias("name_key")).agg(
        F.min_by(F.struct("row_seq", "answers", "set_members"), "row_seq").alias("c")
    ).select("name_key", "c.*"))
    pieces = F.split(F.concat_ws(";", "answers", "set_members"), ";")
    listed = first.select("name_key", F.explode(F.array_distinct(F.transform(pieces, strip_lower))).alias("reference")).where("reference != ''")
    known = first.select(F.col("name_key").alias("reference"))
    unknown = listed.join(known, "reference", "left_anti").groupBy("name_key").agg(
        F.array_sort(F.collect_list("reference")).alias("unknown_references")
    )
    needs = listed.join(known, "reference", "left_semi").select(F.col("name_key").alias("node"), F.col("reference").alias("needed"))
    waves = load_waves(needs).withColumn("waits", F.lit(True))
    return first.join(waves, F.col("name_key") == F.col("node"), "left").join(unknown, "name_key", "left").select(
        "row_seq", "name_key", F.when(F.col("waits"), F.col("wave")).otherwise(0).alias("wave"),
        F.coalesce("unknown_references", F.array().cast("array<string>")).alias("unknown_references"),
    )


def answer_requests(concepts: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests that attach answers and set members to concepts the target has created.

    Names are looked up without case and padding among created concepts, the
    first row of a name winning. ``body`` lists the ids found, in listed order;
    ``missing`` has the names that are no created concept yet.
    """
    created = outcomes(responses).where("resource = 'concept_rows' and created_uuid is not null").select(
        F.substring_index("request_key", ":", -1).alias("key"), F.col("created_uuid").alias("concept_uuid")
    )
    made = cut(concepts.where(F.col("field_count") == EXPECTED_FIELDS).join(created, F.col("row_seq").cast("string") == F.col("key")).select(
        "row_seq", "concept_uuid", strip_lower("name").alias("name_key"), "answers", "set_members"
    ))
    ids = made.groupBy(F.col("name_key").alias("piece")).agg(F.min_by("concept_uuid", "row_seq").alias("uuid"))
    pieces = lambda c: F.array_distinct(F.filter(F.transform(F.split(c, ";"), strip_lower), lambda x: x != ""))
    listed = made.select("row_seq", "concept_uuid", F.posexplode(pieces("answers")).alias("at", "piece"), F.lit(True).alias("answer")).union(
        made.select("row_seq", "concept_uuid", F.posexplode(pieces("set_members")), F.lit(False))
    ).join(ids, "piece", "left")

    def found(which: Column) -> Column:
        places = F.array_sort(F.collect_list(F.when(which & F.col("uuid").isNotNull(), F.struct("at", "uuid"))))
        return F.when(F.size(places) > 0, places["uuid"])

    lists = listed.groupBy("row_seq", "concept_uuid").agg(
        found(F.col("answer")).alias("answers"), found(~F.col("answer")).alias("setMembers"),
        F.array_sort(F.collect_set(F.when(F.col("uuid").isNull(), F.col("piece")))).alias("missing"),
    )
    return lists.select("row_seq", "concept_uuid", F.to_json(F.struct("answers", "setMembers")).alias("body"), "missing")


def write_answer_outbox(requests: DataFrame, outbox_dir: str, wave: int = 0) -> None:
    """Write the requests that miss nothing; the others wait for their concepts."""
    complete = requests.where(F.size("missing") == 0)
    write_outbox(request_rows(complete, "concept_answers", F.col("row_seq"), F.col("body"), wave), outbox_dir)


def concept_answer_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that attach answers and set members to created concepts."""
    return answer_requests(read_table(spark, source_dir, "concept_rows"), read_table(spark, source_dir, "api_responses"))


def unordered(order: DataFrame) -> DataFrame:
    """Concepts that no order can load, with the reason."""
    return order.where("wave is null").select(
        "row_seq", "name_key", F.lit("listed names lead back to themselves").alias("reason")
    )


def concept_load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order concepts for import, references first; see ``unordered`` for those without a wave."""
    return load_order(read_table(spark, source_dir, "concept_rows"))


def concept_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept creation request per row; shifted rows rejected."""
    return concept_requests(read_table(spark, source_dir, "concept_rows"))


def concept_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per concept and listed answer."""
    return answers(read_table(spark, source_dir, "concept_rows"))


def concept_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept names repeated ignoring case and padding."""
    return name_duplicates(read_table(spark, source_dir, "concept_rows"))


def answers_without_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed answers that are not concepts of the dictionary."""
    return unknown_answers(read_table(spark, source_dir, "concept_rows"))


# --- reference SQL (DuckDB) ---------------------------------------------------

CONCEPT_MIGRATION_SQL = f"""
SELECT row_seq, CASE WHEN field_count = 10 THEN 'ready' ELSE 'rejected' END AS status,
  CASE WHEN field_count = 10 THEN json_object(
    'names', json_array(json_object('name', {q.strip('name')}, 'locale', 'en', 'conceptNameType', 'FULLY_SPECIFIED')),
    'descriptions', json_array(json_object('description', {q.strip('description')}, 'locale', 'en')),
    'datatype', {q.strip('datatype')}, 'conceptClass', {q.strip('concept_class')})::VARCHAR END AS body
FROM concept_rows
"""

_ANSWERS = f"""a AS (
  SELECT row_seq, CAST(row_number() OVER (PARTITION BY row_seq ORDER BY i) AS INTEGER) AS position,
         {q.strip('name')} AS concept_name, p AS answer
  FROM (SELECT row_seq, name, i, {q.strip('string_split(answers, \';\')[i]')} AS p
        FROM (SELECT *, generate_subscripts(string_split(answers, ';'), 1) AS i FROM concept_rows WHERE field_count = 10))
  WHERE p <> ''
)"""

CONCEPT_ANSWERS_SQL = f"WITH {_ANSWERS} SELECT row_seq, position, concept_name, answer FROM a"

CONCEPT_DUPLICATES_SQL = f"""
SELECT lower({q.strip('name')}) AS name_key, count(*) AS rows, list_sort(list(row_seq)) AS row_seqs
FROM concept_rows WHERE field_count = 10 GROUP BY 1 HAVING count(*) >= 2
"""

ANSWERS_WITHOUT_CONCEPT_SQL = f"""WITH {_ANSWERS}
SELECT lower(answer) AS answer_key, count(*) AS uses FROM a
WHERE lower(answer) NOT IN (SELECT lower({q.strip('name')}) FROM concept_rows WHERE field_count = 10)
GROUP BY 1
"""


def concept_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept rows rejected because an unquoted comma shifted their fields."""
    return shifted_rows(read_table(spark, source_dir, "concept_rows"))


CONCEPT_REJECTS_SQL = """
SELECT row_seq, 'line has ' || field_count || ' fields, expected 10 (unquoted comma)' AS reason
FROM concept_rows WHERE field_count <> 10
"""
