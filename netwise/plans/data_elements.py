"""Data-element catalogue from exported metadata documents.

Each document carries a list of element definitions; exploding it with its
position keeps "the later definition wins" decidable. The merge keeps the
newest definition per element id and can be applied to a stored catalogue
table without ever replacing a row with an older export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.sources.tables import matching_paths, read_table

# Value types the target system accepts.
VALUE_TYPES = [
    "TEXT", "LONG_TEXT", "LETTER", "PHONE_NUMBER", "EMAIL", "BOOLEAN", "TRUE_ONLY", "DATE",
    "DATETIME", "TIME", "NUMBER", "UNIT_INTERVAL", "PERCENTAGE", "INTEGER", "INTEGER_POSITIVE",
    "INTEGER_NEGATIVE", "INTEGER_ZERO_OR_POSITIVE", "TRACKER_ASSOCIATE", "USERNAME", "COORDINATE",
    "ORGANISATION_UNIT", "AGE", "URL", "FILE_RESOURCE", "IMAGE",
]


def elements(docs: DataFrame) -> DataFrame:
    """One row per list entry: doc_uid, position (1-based), exported_at and the element ``e``."""
    return docs.select(
        "doc_uid", "exported_at", F.posexplode("data_elements").alias("pos", "e")
    ).select("doc_uid", (F.col("pos") + 1).cast("int").alias("position"), "exported_at", "e")


def catalogue(docs: DataFrame) -> DataFrame:
    return elements(docs).select(
        "doc_uid", "position", "exported_at",
        F.col("e.id").alias("id"), F.col("e.name").alias("name"),
        F.col("e.shortName").alias("short_name"), F.col("e.valueType").alias("value_type"),
        F.col("e.domainType").alias("domain_type"), F.col("e.aggregationType").alias("aggregation_type"),
        F.col("e.zeroIsSignificant").alias("zero_is_significant"),
        F.col("e.categoryCombo.id").alias("category_combo_id"),
    )


def definitions(catalogue_rows: DataFrame) -> DataFrame:
    """Newest definition per element id: latest exported_at, then doc_uid, then position."""
    rows = catalogue_rows.where(F.col("id").isNotNull())
    latest = F.max_by(
        F.struct("name", "value_type", "aggregation_type", "category_combo_id", "doc_uid", "exported_at"),
        F.struct("exported_at", "doc_uid", "position"),
    )
    return rows.groupBy("id").agg(latest.alias("d"), F.count("*").alias("versions")).select(
        "id", "d.name", "d.value_type", "d.aggregation_type", "d.category_combo_id",
        "d.doc_uid", "d.exported_at", "versions",
    )


def current_definitions(docs: DataFrame) -> DataFrame:
    return definitions(catalogue(docs))


def merge_catalogue(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Merge documents into the catalogue at ``table_dir``, which holds one row per element id.

    A row is replaced only by a newer definition. Each merge writes the whole
    catalogue as its next version, which counts once it is complete: after a
    stop the previous one holds, and a rerun takes a fresh number. Every row
    keeps how often each document lists the element: merging a document again
    changes nothing.
    """
    place = F.struct("exported_at", "doc_uid", "position")
    value = F.struct("name", "value_type", "aggregation_type", "category_combo_id", "doc_uid", "exported_at")
    rows = catalogue(docs).where(F.col("id").isNotNull()).groupBy("id", "doc_uid").agg(
        F.max(place).alias("place"), F.max_by(value, place).alias("current"), F.count("*").alias("listed")
    ).select("id", "place", "current", F.struct(F.col("doc_uid").alias("doc"), "listed").alias("in_doc"))
    number = lambda name: int(name.split("=")[1])
    complete = [number(done.getParent().getName()) for done in matching_paths(spark, f"{table_dir}/version=*/_SUCCESS")]
    version = 1 + max((number(v.getName()) for v in matching_paths(spark, f"{table_dir}/version=*")), default=-1)
    if complete:
        old = spark.read.parquet(f"{table_dir}/version={max(complete)}")
        rows = rows.union(old.select("id", "place", "current", F.explode("in_docs")))
    merged = rows.groupBy("id").agg(
        F.max("place").alias("place"), F.max_by("current", "place").alias("current"), F.collect_set("in_doc").alias("in_docs")
    )
    path = f"{table_dir}/version={version}"
    merged.write.parquet(path)
    total = F.aggregate("in_docs", F.lit(0).cast("bigint"), lambda n, d: n + d["listed"])
    return spark.read.parquet(path).select("id", "current.*", total.alias("versions"))


def issues(docs: DataFrame) -> DataFrame:
    e = elements(docs)
    codes = F.array(
        F.when(F.col("e.valueType").isNull() | ~F.col("e.valueType").isin(VALUE_TYPES), F.lit("value_type")),
        F.when(F.col("e.categoryCombo").isNull() | F.col("e.categoryCombo.id").isNull(), F.lit("category_combo")),
        F.when(
            F.col("e.name").isNull() | (F.regexp_replace("e.name", r"(?U)^\s+|\s+$", "") == ""), F.lit("name")
        ),
        F.when(F.col("e.zeroIsSignificant").isNull(), F.lit("zero_flag")),
    )
    found = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return e.select("doc_uid", "position", F.col("e.id").alias("id"), found.alias("issues")).where(
        F.size("issues") > 0
    )


def instance_updates(docs: DataFrame) -> DataFrame:
    """Elements that each instance lacks or holds in another than the current definition.

    An id whose current definition would fail import is left out (see
    ``issues``). Returns target_instance, id, action ("create" or "update") and
    body, the whole current definition with its null fields.
    """
    place = F.struct("exported_at", "doc_uid", "position")
    origin = docs.select("doc_uid", "source_instance")
    own = elements(docs).where("e.id is not null").join(origin, "doc_uid").groupBy("source_instance", F.col("e.id").alias("id")).agg(
        F.max_by(F.struct("doc_uid", "position", "e"), place).alias("own"), F.max(place).alias("place")
    )
    current = own.groupBy("id").agg(F.max_by("own", "place").alias("current"))
    faulty = issues(docs).select(F.col("doc_uid").alias("bad_doc"), F.col("position").alias("bad_position"))
    sound = current.join(
        faulty, (F.col("current.doc_uid") == F.col("bad_doc")) & (F.col("current.position") == F.col("bad_position")), "left_anti"
    )
    body = lambda c: F.to_json(c, {"ignoreNullFields": "false"})
    held = own.select("source_instance", "id", "own").join(sound, "id").groupBy("id").agg(
        F.first("current").alias("current"), F.collect_set("source_instance").alias("holders"),
        F.collect_set(F.when(body(F.col("own.e")) == body(F.col("current.e")), F.col("source_instance"))).alias("up_to_date"),
    )
    names = docs.agg(F.collect_set("source_instance").alias("instances"))  # one row
    return held.crossJoin(F.broadcast(names)).select(
        F.explode(F.array_except("instances", "up_to_date")).alias("target_instance"), "id", "holders", body(F.col("current.e")).alias("body")
    ).select(
        "target_instance", "id",
        F.when(F.array_contains("holders", F.col("target_instance")), "update").otherwise("create").alias("action"), "body",
    )


def write_import_documents(updates: DataFrame, out_dir: str) -> None:
    """Write one import document per instance, its definitions listed under ``dataElements``."""
    listed = F.concat(F.lit('{"dataElements":['), F.array_join(F.array_sort(F.collect_list("body")), ","), F.lit("]}"))
    updates.groupBy("target_instance").agg(listed.alias("value")).write.mode("overwrite").partitionBy("target_instance").text(out_dir)


def data_element_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements to create or update in each instance, with their current definitions."""
    return instance_updates(read_table(spark, source_dir, "data_element_docs"))


def data_element_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data element of every exported document."""
    return catalogue(read_table(spark, source_dir, "data_element_docs"))


def data_element_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest definition of each data element."""
    return current_definitions(read_table(spark, source_dir, "data_element_docs"))


def data_element_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data elements that would fail import, with issue codes."""
    return issues(read_table(spark, source_dir, "data_element_docs"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_E = """e AS (
  SELECT doc_uid, exported_at, CAST(i AS INTEGER) AS position, data_elements[i] AS e
  FROM (SELECT *, generate_subscripts(data_elements, 1) AS i FROM data_element_docs)
)"""

DATA_ELEMENT_CATALOGUE_SQL = f"""WITH {_E}
SELECT doc_uid, position, exported_at, e.id, e.name, e.shortName AS short_name, e.valueType AS value_type,
       e.domainType AS domain_type, e.aggregationType AS aggregation_type,
       e.zeroIsSignificant AS zero_is_significant, e.categoryCombo.id AS category_combo_id
FROM e
"""

DATA_ELEMENT_MERGE_SQL = f"""WITH {_E}
SELECT e.id AS id,
  (list(e.name ORDER BY exported_at DESC, doc_uid DESC, position DESC))[1] AS name,
  (list(e.valueType ORDER BY exported_at DESC, doc_uid DESC, position DESC))[1] AS value_type,
  (list(e.aggregationType ORDER BY exported_at DESC, doc_uid DESC, position DESC))[1] AS aggregation_type,
  (list(e.categoryCombo.id ORDER BY exported_at DESC, doc_uid DESC, position DESC))[1] AS category_combo_id,
  (list(doc_uid ORDER BY exported_at DESC, doc_uid DESC, position DESC))[1] AS doc_uid,
  max(exported_at) AS exported_at, count(*) AS versions
FROM e WHERE e.id IS NOT NULL GROUP BY e.id
"""

_VT = ", ".join(f"'{v}'" for v in VALUE_TYPES)

DATA_ELEMENT_CHECKS_SQL = f"""WITH {_E}, c AS (
  SELECT doc_uid, position, e.id AS id, list_sort(list_filter([
    CASE WHEN e.valueType IS NULL OR e.valueType NOT IN ({_VT}) THEN 'value_type' END,
    CASE WHEN e.categoryCombo IS NULL OR e.categoryCombo.id IS NULL THEN 'category_combo' END,
    CASE WHEN e.name IS NULL OR regexp_replace(e.name, '^[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+|[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+$', '', 'g') = '' THEN 'name' END,
    CASE WHEN e.zeroIsSignificant IS NULL THEN 'zero_flag' END], lambda x: x IS NOT NULL)) AS issues
  FROM e
)
SELECT * FROM c WHERE len(issues) > 0
"""

DATA_ELEMENT_SYNC_SQL = """WITH e AS (
  SELECT doc_uid, source_instance, exported_at, i AS position, data_elements[i] AS e
  FROM (SELECT *, generate_subscripts(data_elements, 1) AS i FROM data_element_docs)
), c AS (
  SELECT e.id AS id, arg_max(e, (exported_at, doc_uid, position)) AS e
  FROM e WHERE e.id IS NOT NULL GROUP BY e.id
), o AS (
  SELECT source_instance, e.id AS id, arg_max(e, (exported_at, doc_uid, position)) AS e
  FROM e WHERE e.id IS NOT NULL GROUP BY ALL
)
SELECT i.source_instance AS target_instance, c.id, CASE WHEN o.id IS NULL THEN 'create' ELSE 'update' END AS action,
  to_json(c.e)::VARCHAR AS body
FROM c CROSS JOIN (SELECT DISTINCT source_instance FROM data_element_docs) i
LEFT JOIN o ON o.id = c.id AND o.source_instance = i.source_instance
WHERE (o.id IS NULL OR o.e IS DISTINCT FROM c.e)
  AND c.e.valueType IN (%s) AND c.e.categoryCombo.id IS NOT NULL
  AND trim(c.e.name) <> '' AND c.e.zeroIsSignificant IS NOT NULL
""" % ", ".join(f"'{t}'" for t in VALUE_TYPES)
