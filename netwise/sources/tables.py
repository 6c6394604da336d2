"""Readers for the campaign tables and for raw exports.

Every reader declares its schema, so text stays text and a changed export
fails at the scan instead of producing silently different numbers.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import ArrayType, StructType

from netwise.functions.counts import NA_TOKENS
from netwise.sources.csv_records import csv_fields, csv_records
from netwise.sources.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet file or folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a campaign table with its declared schema.

    Raises ``ValueError`` naming every declared column the files lack.
    """
    path = table_path(source_dir, name)
    found = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [f.name for f in TABLES[name].fields if f.name.lower() not in found]
    if missing:
        raise ValueError(f"{name} lacks columns: {', '.join(missing)}")
    return spark.read.schema(TABLES[name]).parquet(path)


def shuffle_tasks(table: DataFrame) -> int:
    """Number of tasks for a shuffle of whole rows of ``table``, a table as read from files.

    It is eight for each task that reads the files. So a task's share, and the
    memory it takes, stay the same however large the table is.
    """
    return 8 * max(1, table.rdd.getNumPartitions())


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Lineage cuts, streaming checkpoints and job-owned tables go here. The
    folder comes from ``spark.checkpoint.dir``; only a local-mode session
    without one gets a private temporary folder, which is then registered as
    its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="netwise-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/netwise/{purpose}-{uuid.uuid4().hex}"


# Header texts of the household export, mapped to column names.
HOUSEHOLD_HEADERS = {
    "Organisation unit name": "org_unit_name",
    "Created by": "created_by",
    "Household head name": "head_name",
    "Household head identifier": "head_id",
    "Household System ID": "household_id",
    "Village Name": "village",
    "ITN-HH-Registration - Number of household members": "members",
    "LLIN-HR - Total Number of LLINs allocated or required (both households and schools)": "reported_nets",
    "ITN-HH-Registration - Registration type": "registration_type",
}

# Header texts of a concept dictionary export, mapped to column names.
CONCEPT_HEADERS = {
    "Concept Id": "concept_id", "Name": "name", "Description": "description", "Synonyms": "synonyms",
    "Answers": "answers", "Set Members": "set_members", "Class": "concept_class", "Datatype": "datatype",
    "Changed By": "changed_by", "Creator": "creator",
}


def _rename_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({h: c for h, c in headers.items() if h in df.columns})


def read_household_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read household export CSV files (header row, all text) into our columns.

    Every value is read as text (sizes are parsed later by rule), line
    breaks in quotes included; known header texts are renamed to column names
    and unknown columns are kept. A field that is exactly a token for a missing
    value (``NA_TOKENS``) is null. ``row_seq`` is the line's position over all
    files by name, and ``event_uid`` names that line where the files carry no
    event id.
    """
    header, records = csv_records(spark, path, shared_dir(spark, "csv-lines"))
    names = [HOUSEHOLD_HEADERS.get(h, h) for h in header]
    fields = records.select("file_name", "row_seq", csv_fields("record", len(names)).alias("f"))
    values = {n: F.col(f"f.c{i}") for i, n in enumerate(names) if n not in ("export_file", "row_seq")}
    event = {} if "event_uid" in values else {"event_uid": F.concat_ws(":", "file_name", "row_seq")}
    return fields.select(
        *[F.when(~v.isin(NA_TOKENS), v).alias(n) for n, v in values.items()],
        F.col("file_name").alias("export_file"), "row_seq", *[v.alias(n) for n, v in event.items()],
    )


def read_concept_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a concept dictionary CSV (UTF-8, header row) keeping ragged lines visible.

    Each row also gets ``field_count`` (fields of its source record); a count
    other than the header's means an unquoted comma shifted the later fields,
    and the concept job rejects such rows. Blank cells stay "" and "N/A" is a
    value. Absent columns are added as null. Quoted fields may hold commas
    and line breaks. ``row_seq`` is the position in the file.
    """
    header, records = csv_records(spark, path, shared_dir(spark, "csv-lines"))
    names = [CONCEPT_HEADERS.get(h.strip(), h.strip()) for h in header]
    commas = F.regexp_replace(F.regexp_replace("record", '"[^"]*"', ""), "[^,]", "")
    out = records.select("row_seq", csv_fields("record", len(names)).alias("f"), (F.length(commas) + 1).cast("int").alias("field_count")).select(
        "row_seq", *[F.coalesce(F.col(f"f.c{i}"), F.lit("")).alias(n) for i, n in enumerate(names)], "field_count"
    )
    return out.withColumns({c: F.lit(None).cast("string") for c in CONCEPT_HEADERS.values() if c not in out.columns})


# Header texts of the two roster layouts, mapped to column names.
ROSTER_HEADERS = {
    "staff_roster": {
        "User Full Name": "full_name", "orgUnitName": "org_unit_name", "userRole": "user_role",
        "userGroup": "user_group", "Email": "email", "Phone Number": "phone_number",
    },
    "roster_levels": {
        "firstName": "first_name", "surname": "surname", "Level 1": "level_1", "Level 2": "level_2",
        "Level 3": "level_3", "Level 4": "level_4", "Level 5": "level_5", "email": "email",
        "phoneNumber": "phone_number", "userRoleID": "user_role_id", "userGroupID": "user_group_name",
    },
}


def read_roster(spark: SparkSession, path: str, layout: str = "staff_roster", district: str | None = None) -> DataFrame:
    """Read a roster export (CSV with a header row, or Parquet) in one of two layouts.

    Header texts are renamed to column names at the boundary (the layouts
    differ only in case for some names, which would otherwise clash), every
    value is text, ``row_seq`` is the line order and ``district`` is a
    column (a roster file per district gets it from the argument).
    """
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        header, records = csv_records(spark, path, shared_dir(spark, "csv-lines"))
        fields = records.select("row_seq", csv_fields("record", len(header)).alias("f"))
        df = fields.select(*[F.col(f"f.c{i}").alias(h) for i, h in enumerate(header) if h != "row_seq"], "row_seq")
    df = _rename_headers(df, ROSTER_HEADERS[layout])
    wanted = [f.name for f in TABLES[layout].fields if f.name not in ("row_seq", "district")]
    cols = [F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c) for c in wanted]
    if "row_seq" in df.columns:
        seq = F.col("row_seq").cast("bigint")
    else:
        seq = F.monotonically_increasing_id()
    extra = []
    if layout == "staff_roster":
        extra = [F.coalesce(F.col("district") if "district" in df.columns else F.lit(None), F.lit(district)).cast("string").alias("district")]
    return df.select(seq.alias("row_seq"), *extra, *cols)


def latest_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> str:
    """Path of the newest file in ``folder`` matching ``pattern``.

    Only the listing is read (no file content). Ties on modification time go
    to the greatest path. Raises ``FileNotFoundError`` when nothing matches.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "modificationTime")
    )
    row = listing.orderBy(F.desc("modificationTime"), F.desc("path")).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no {pattern} file in {folder}")
    return row["path"]


def read_envelope(spark: SparkSession, path: str, key: str, element_schema: StructType) -> DataFrame:
    """Unwrap a JSON export ``{key: [ ... ]}`` into one row per element.

    ``row_seq`` is the element's position in the list, so order-dependent
    rules keep working after the unwrap.
    """
    schema = StructType().add(key, ArrayType(element_schema))
    wrapped = spark.read.option("multiLine", True).schema(schema).json(path)
    return wrapped.select(F.posexplode(key).alias("row_seq", "item")).select(
        F.col("row_seq").cast("bigint"), "item.*"
    )


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Hadoop paths of the files and folders that match a glob pattern, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [f.getPath() for f in found or []]


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the listing
        return df
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
