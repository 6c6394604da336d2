"""Username allocation by name ladders.

A ladder is a list of fixed rungs, optionally followed by a numbered rung
``base + N`` (N the smallest free integer from 1). Two allocation modes:

* snapshot: every row checks only the existing registry, so namesakes may
  receive the same name. Pure joins, no Python.
* in order: rows are taken by ``row_seq`` and a name given to an earlier
  row is taken for later ones. Every row asks for its next free rung, the
  smallest ``row_seq`` gets it and the others move on, until nobody is turned
  away. A name only ever passes to an earlier row, so a refusal is final and
  the result is the one of taking rows in turn. Rows left without a rung are
  ranked within their base, and the rank gives the free number. No step
  gathers the namesakes of one surname in a task.

  Names that end in a digit can equal another row's numbered name. Only the
  people who could meet such a name (connected by shared stems, a stem being
  a name without trailing digits) are walked in order, one group at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netwise.operators.hierarchy import cut

BLOCK = 1 << 16  # values of a running total that one task adds up
ENDS_IN_DIGIT = "base rlike '[0-9]$'"


def name_key(name: Column) -> Column:
    """Block key of a candidate name: the name without trailing digits."""
    return F.regexp_replace(name, "[0-9]+$", "")


def ladder_from_tokens(tokens: Column) -> tuple[Column, Column]:
    """The roster ladder: (fixed rungs, numbered base) from lower-cased tokens.

    Three tokens a b z: a0+z, a0+b0+z, a+b+z, then a+b+z+N. Otherwise:
    a0+z, a+z, then a+z+N (one token is both a and z). No tokens: null.
    """
    n = F.size(tokens)
    a = F.try_element_at(tokens, F.lit(1))
    z = F.try_element_at(tokens, F.lit(-1))
    a0 = F.substring(a, 1, 1)
    three = n == 3
    b = F.try_element_at(tokens, F.lit(2))
    b0 = F.substring(b, 1, 1)
    fixed = F.when(n == 0, F.lit(None)).when(
        three, F.array(F.concat(a0, z), F.concat(a0, b0, z), F.concat(a, b, z))
    ).otherwise(F.array(F.concat(a0, z), F.concat(a, z)))
    base = F.when(n == 0, F.lit(None)).when(three, F.concat(a, b, z)).otherwise(F.concat(a, z))
    return fixed, base


def _numbered_taken(bases: DataFrame, registry_names: DataFrame) -> DataFrame:
    """Per base, the set of N with ``base + N`` in the registry.

    Every registry name is split at each point after which only digits
    without a leading zero remain, so the match is an equi-join on the prefix.
    """
    r = registry_names.select(F.col("username").alias("r")).distinct()
    tail = F.regexp_extract("r", "[0-9]+$", 0)
    splits = r.select(
        "r",
        F.explode(F.sequence(F.lit(0), F.greatest(F.length(tail) - 1, F.lit(-1)))).alias("i"),
        tail.alias("tail"),
    ).where(F.length("tail") > 0)
    suffix = F.substring("tail", F.col("i") + 1, F.length("tail"))
    pieces = splits.select(
        F.expr("substring(r, 1, length(r) - length(tail) + i)").alias("prefix"),
        suffix.alias("suffix"),
    ).where(~F.col("suffix").startswith("0"))
    taken = pieces.select("prefix", F.col("suffix").try_cast("bigint").alias("n")).where(F.col("n").isNotNull())
    return bases.join(taken, bases["base"] == taken["prefix"]).groupBy("base").agg(
        F.collect_set("n").alias("taken_n")
    )


def allocate_snapshot(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """First free rung per row against the registry only.

    ``rows``: row_seq, fixed (array<string>), base (string).
    ``registry``: username. Output: row_seq, username.
    """
    names = registry.select(F.col("username").alias("taken")).distinct()
    rungs = rows.select("row_seq", F.posexplode("fixed").alias("pos", "rung"))
    free = rungs.join(names, rungs["rung"] == names["taken"], "left_anti")
    first_free = free.groupBy("row_seq").agg(F.min_by("rung", "pos").alias("fixed_free"))
    bases = rows.where(F.col("base").isNotNull()).select("base").distinct()
    taken = _numbered_taken(bases, registry)
    smallest = F.array_min(
        F.array_except(
            F.sequence(F.lit(1).cast("bigint"), (F.size(F.coalesce("taken_n", F.array().cast("array<bigint>"))) + 1).cast("bigint")),
            F.coalesce("taken_n", F.array().cast("array<bigint>")),
        )
    )
    return (
        rows.join(first_free, "row_seq", "left")
        .join(taken, "base", "left")
        .select(
            "row_seq",
            F.when(F.col("base").isNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce("fixed_free", F.concat("base", smallest.cast("string"))))
            .alias("username"),
        )
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """Block id per row: connected groups of candidate-name keys."""
    keyed = rows.where(F.col("base").isNotNull()).select(
        "row_seq",
        F.array_distinct(
            F.transform(F.concat("fixed", F.array("base")), lambda n: name_key(n))
        ).alias("keys"),
    )
    edges = keyed.select(F.try_element_at("keys", F.lit(1)).alias("a"), F.explode("keys").alias("b")).distinct()
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    label = cut(both.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "key"))
    while True:
        hop = both.join(label.withColumnRenamed("key", "b"), "b").groupBy("a").agg(
            F.min("label").alias("l2")
        )
        nxt = cut(
            label.join(hop, label["key"] == hop["a"], "left").select(
                "key", F.least("label", F.coalesce("l2", "label")).alias("label")
            )
        )
        changed = nxt.join(label.withColumnRenamed("label", "old"), "key").where(
            F.col("label") != F.col("old")
        )
        if changed.isEmpty():
            break
        label = nxt
    return keyed, label


def _walk(unchecked_last: bool):
    def walk(key, roster: pd.DataFrame, registry: pd.DataFrame) -> pd.DataFrame:
        taken = set(registry["username"].tolist())
        pointer: dict[str, int] = {}
        out_seq, out_name = [], []
        for seq, fixed, base in roster.sort_values("row_seq")[["row_seq", "fixed", "base"]].itertuples(index=False):
            name = None
            for rung in fixed:
                if rung not in taken:
                    name = rung
                    break
            if name is None:
                if unchecked_last:
                    name = f"{base}1"
                else:
                    n = pointer.get(base, 1)
                    while f"{base}{n}" in taken:
                        n += 1
                    pointer[base] = n
                    name = f"{base}{n}"
            taken.add(name)
            out_seq.append(seq)
            out_name.append(name)
        return pd.DataFrame({"row_seq": out_seq, "username": out_name})

    return walk


def running_total(df: DataFrame) -> DataFrame:
    """Add total: the sum of ``amount`` over rows of the same ``base`` up to and including this row's ``at``.

    Sums are taken within blocks of ``at`` and carried over from earlier
    blocks, so a base with very many rows is spread over many tasks.
    """
    df = df.withColumn("block", F.floor(F.col("at") / BLOCK))
    earlier = Window.partitionBy("base").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy("base", "block").agg(F.sum("amount").alias("amount")).select(
        "base", "block", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("carried")
    )
    within = F.sum("amount").over(Window.partitionBy("base", "block").orderBy("at"))
    return df.withColumn("within", within).join(carried, ["base", "block"]).withColumn(
        "total", F.col("within") + F.col("carried")
    ).drop("block", "within", "carried")


def _free_numbers(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Per row (row_seq, base) the name ``base + N``: the n-th row of a base gets its n-th free number.

    No base ends in a digit, so a registry name is a base and a number in one way only.
    """
    number = F.regexp_extract("username", "[1-9][0-9]*$", 0)
    taken = registry.select(name_key(F.col("username")).alias("base"), "username", number.try_cast("bigint").alias("at")).where(
        F.col("at").isNotNull() & (F.concat("base", F.col("at").cast("string")) == F.col("username"))
    ).distinct().join(rows.select("base").distinct(), "base", "left_semi")
    # A taken number counts for all ranks above the number of free ones below it.
    below = running_total(taken.select("base", "at", F.lit(1).alias("amount"))).groupBy(
        "base", (F.col("at") - F.col("total") + 1).alias("at")
    ).agg(F.count("*").alias("amount")).withColumn("row_seq", F.lit(None).cast("bigint"))
    ranked = running_total(rows.select("base", F.col("row_seq").alias("at"), F.lit(1).alias("amount")))
    ranks = ranked.select("base", F.col("total").alias("at"), F.lit(0).cast("bigint").alias("amount"), F.col("at").alias("row_seq"))
    return running_total(ranks.unionByName(below)).where("row_seq is not null").select(
        "row_seq", F.concat("base", (F.col("at") + F.col("total")).cast("string")).alias("username")
    )


def _in_rounds(rows: DataFrame, registry: DataFrame, unchecked_last: bool) -> DataFrame:
    """Names in order for rows of which no name without a number ends in a digit."""
    names = registry.select(F.col("username").alias("rung")).distinct()
    open_rungs = cut(rows.select("row_seq", F.posexplode("fixed").alias("pos", "rung")).join(names, "rung", "left_anti"))
    while True:
        asked = open_rungs.groupBy("row_seq").agg(F.min_by("rung", "pos").alias("rung"))
        holders = cut(asked.groupBy("rung").agg(F.min("row_seq").alias("holder"), F.count("*").alias("n")))
        if holders.where("n > 1").isEmpty():
            break
        open_rungs = cut(open_rungs.join(holders, "rung", "left").where("holder is null or holder >= row_seq").select("row_seq", "pos", "rung"))
    given = holders.select(F.col("holder").alias("row_seq"), F.col("rung").alias("username"))
    rest = rows.join(given, "row_seq", "left_anti").select("row_seq", "base")
    if unchecked_last:
        return given.union(rest.select("row_seq", F.concat("base", F.lit("1"))))
    return given.union(_free_numbers(rest, registry))


def _walked(rows: DataFrame, registry: DataFrame, unchecked_last: bool) -> tuple[DataFrame, DataFrame]:
    """Names of the rows that could meet a name ending in a digit, and the rows that could not."""
    keyed, label = _blocks(rows)
    blocked = keyed.join(
        label.withColumnRenamed("key", "k0"), F.try_element_at("keys", F.lit(1)) == F.col("k0")
    ).select("row_seq", F.col("label").alias("block"))
    roster = cut(rows.join(blocked, "row_seq").select("block", "row_seq", "fixed", "base"))
    mixed = roster.where(ENDS_IN_DIGIT).select("block").distinct()
    # Registry names whose key belongs to no block can never collide.
    reg = registry.select("username").distinct().withColumn("key", name_key(F.col("username")))
    reg = reg.join(label, "key").select(F.col("label").alias("block"), "username")
    named = (
        roster.join(mixed, "block", "left_semi").groupBy("block")
        .cogroup(reg.join(mixed, "block", "left_semi").groupBy("block"))
        .applyInPandas(_walk(unchecked_last), "row_seq long, username string")
    )
    return named, roster.join(mixed, "block", "left_anti").drop("block")


def allocate_in_order(rows: DataFrame, registry: DataFrame, unchecked_last: bool = False) -> DataFrame:
    """Usernames given in ``row_seq`` order, each row seeing the names of earlier rows.

    ``rows``: row_seq (no value twice), fixed, base (null base: no name). With
    ``unchecked_last`` the numbered rung is ``base + "1"`` given without a
    check (the exact-name flow); otherwise it is the smallest free N.
    Output: row_seq, username.
    """
    out = rows.where(F.col("base").isNull()).select("row_seq", F.lit(None).cast("string").alias("username"))
    plain = rows.where(F.col("base").isNotNull())
    if not plain.where(ENDS_IN_DIGIT).isEmpty():
        named, plain = _walked(plain, registry, unchecked_last)
        out = out.unionByName(named)
    return out.unionByName(_in_rounds(plain, registry, unchecked_last))
