"""Helpers shared by the corpus operators: tables, row keys, lineage cuts, components."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.sources.tables import shared_dir, table_path

# ASCII white space separates words and is what normalisation removes.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``source_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(source_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage so that a lost executor costs only the tasks it ran, and
    gives the next plan the true size of the data. Shuffle files that only
    served the write are deleted at its end.
    """
    path = shared_dir(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out.saved_at = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` wrote, once nothing that is still to run reads them."""
    for table in tables:
        jvm = table.sparkSession._jvm
        folder = jvm.org.apache.hadoop.fs.Path(table.saved_at)
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def free_memory() -> None:
    """Give the system back what this process has freed but holds for reuse."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc have none
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """For functions over the batches of a task: free memory after each batch that they give and at their end.

    Python workers wait for later tasks, and what they hold meanwhile is
    missing to the other work of their executor.
    """
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        for batch in task(batches):
            yield batch
            del batch
            free_memory()
        free_memory()

    return run


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that drop or repeat documents: give back every column as it was, whatever its name.

    The operator sees doc_id, text, source and the whole row as one column, so
    no name of the user's meets one of its own.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        used = [c for c in ("doc_id", "text", "source") if c in docs.columns]
        return operator(docs.select(*used, F.struct("*").alias("whole_row")), *args, **kwargs).select("whole_row.*")

    return run


def adds_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that add columns to documents: give back the user's other columns as they were.

    The operator sees doc_id, text and the others under numbered names. A
    column of the user's that is named like a result is replaced by it.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        inner = {c: c if c in ("doc_id", "text") else f"given_{i}" for i, c in enumerate(docs.columns)}
        out = operator(docs.select(*[docs[f"`{c.replace('`', '``')}`"].alias(name) for c, name in inner.items()]), *args, **kwargs)
        results = [c for c in out.columns if c not in inner.values()]
        kept = [c for c, name in inner.items() if name in out.columns and c.lower() not in results]
        return out.select(*[F.col(inner[c]).alias(c) for c in kept], *results)

    return run


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_mark(column: str = "text") -> Column:
    """Tells apart different texts that share one document id."""
    return F.xxhash64(text_or_empty(column))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has comparable columns ``a`` and ``b``. Returns ``node`` and
    ``component`` (the smallest node reachable), one row per node that has an
    edge to another node. Alternates large-star and small-star steps, which
    need about log(n) passes; each is an aggregation by node and a join back,
    so a node with very many links is never gathered in one task.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct()
        links, old = saved(small, "links"), links
        discard(old)
        now = tuple(links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("bigint"))).first())
        if now == before:
            break
        before = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(links.select("v", "v").distinct())


def narrow(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint where it has few enough rows for one, else as it is."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def match_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` joined to ``keys`` (columns key_id, key_mark, ...) on id and text."""
    marked = docs.withColumn("_mark", row_mark())
    on = marked["doc_id"].eqNullSafe(keys["key_id"]) & (marked["_mark"] == keys["key_mark"])
    return marked.join(narrow(keys), on, how).drop("_mark")
