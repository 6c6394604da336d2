"""Exact deduplication by most-significant-digit radix partitioning.

Documents are split into groups by successive runs of bytes of their text
without white space. A group stays open while it has more than one document
and bytes left to compare; it is then split again by its next run. Whoever
is still together when the text has ended is equal, byte for byte, so no
digest decides equality. Runs grow from one level to the next, which keeps
the number of levels small for very long texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import any_columns, match_rows, read, row_mark, saved, text_or_empty

SPACE_CHARS = " \t\n\x0b\x0c\r"
FIRST_RUN, SECOND_RUN, GROWTH = 32, 4096, 16


def duplicate_groups(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    ``docs`` has doc_id and text; null text counts as empty, and empty texts
    equal each other. Returns one row per document: doc_id, text_mark (tells
    apart different texts under one id), keep_id, group_size, kept, n_rows
    and the columns named in ``carry``. The longest original text of a group
    stays, then the smallest doc_id. A row that repeats another in id and
    text is the same document: n_rows counts its rows.
    """
    body = F.encode(F.translate(text_or_empty(), SPACE_CHARS, ""), "UTF-8")
    base = saved(
        docs.select(
            "doc_id", row_mark().alias("text_mark"), F.length(text_or_empty()).alias("chars"),
            F.octet_length(body).alias("size"), F.substring(body, 1, FIRST_RUN).alias("run"), *carry,
        ).groupBy("doc_id", "text_mark").agg(
            F.count("*").alias("n_rows"), *[F.first(c).alias(c) for c in ("chars", "size", "run", *carry)]
        ),
        "dedup-base",
    )
    # First digit: the length, then the first bytes. Equal texts agree in both.
    label = F.min(F.struct("doc_id", "text_mark")).alias("group")
    shared = base.groupBy("size", "run").agg(F.count("*").alias("n"), label).where("n > 1").drop("n")
    first = saved(base.join(shared, ["size", "run"]).select(
        F.col("doc_id").alias("key_id"), F.col("text_mark").alias("key_mark"), "size", "group"
    ), "dedup-level")
    ended = [first.where(F.col("size") <= FIRST_RUN).select("key_id", "key_mark", "group")]
    start, width = FIRST_RUN + 1, SECOND_RUN
    longer = first.where(F.col("size") > FIRST_RUN)
    level = match_rows(docs.select("doc_id", "text"), longer, "inner").select(
        "key_id", "key_mark", "size", "group", F.substring(body, start, 2**31 - 1).alias("rest")
    )
    while True:
        level = level.select(
            "key_id", "key_mark", "size", "group", F.substring("rest", 1, width).alias("run"),
            F.substring(F.col("rest"), width + 1, 2**31 - 1).alias("rest"),
        )
        level = saved(level, "dedup-level")
        split = level.groupBy("group", "run").agg(
            F.count("*").alias("n"), F.min(F.struct("key_id", "key_mark")).alias("next")
        ).where("n > 1")
        level = saved(level.join(split, ["group", "run"]).select(
            "key_id", "key_mark", "size", F.col("next").alias("group"), "rest"
        ), "dedup-level")
        start += width
        width *= GROWTH
        ended.append(level.where(F.col("size") < start).select("key_id", "key_mark", "group"))
        level = level.where(F.col("size") >= start)
        if level.isEmpty():
            break
    # Labels are structs of different field names by level; positions agree.
    members = reduce(DataFrame.union, ended).distinct()
    keys = (base["doc_id"].eqNullSafe(F.col("key_id"))) & (base["text_mark"] == F.col("key_mark"))
    members = saved(base.select("doc_id", "text_mark", "chars").join(members, keys).select("doc_id", "text_mark", "chars", "group"), "dedup-members")
    best = members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.min_by(F.struct("doc_id", "text_mark"), F.struct(-F.col("chars"), "doc_id", "text_mark")).alias("keep"),
    ).where("group_size > 1")
    found = members.join(best, "group").select(
        F.col("doc_id").alias("key_id"), F.col("text_mark").alias("key_mark"), "group_size", "keep"
    )
    own = F.struct("doc_id", "text_mark")
    return base.join(found, keys, "left").select(
        "doc_id", "text_mark",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("keep").isNull() | F.col("keep").eqNullSafe(own)).alias("kept"), "n_rows", *carry,
    )


@any_columns
def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    groups = saved(duplicate_groups(docs), "dedup-groups")
    named = groups.select(F.col("doc_id").alias("key_id"), F.col("text_mark").alias("key_mark"), "kept", "n_rows")
    gone = saved(named.where("not kept or n_rows > 1"), "dedup-gone")
    single = match_rows(docs, gone, "left_anti")
    repeated = gone.where("kept")
    if repeated.isEmpty():
        return single
    once = match_rows(docs, repeated, "left_semi").withColumn("_mark", row_mark()).dropDuplicates(["doc_id", "_mark"])
    return single.union(once.select(*single.columns))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.translate(text_or_empty(), SPACE_CHARS, "").cast("binary"), 256)
    out = duplicate_groups(docs.withColumn("text_sha256", digest), carry=("text_sha256",))
    return out.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
