"""Organisation-hierarchy operators on an edge table ``(uid, parent_uid)``.

The export lists units with a ``parent`` struct. A unit's parent is the unit
whose uid equals ``parent.id``; a parent id missing from the export means no
parent. Traversals are iterative joins, one shuffle per level, with the
lineage cut after each level (``checkpoint`` into the cluster's checkpoint
folder) so a deep tree neither grows the plan nor loses all progress when an
executor dies. Loops stop when a level produces no rows, and a cycle guard
keeps every loop finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netwise.sources.tables import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark, "checkpoints")


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_units(org_units: DataFrame) -> DataFrame:
    """Each uid once, from its listing with the greatest ``row_seq``.

    Columns: uid, row_seq, name, code, level, parent_id, parent_name.
    """
    listing = F.struct(
        "row_seq", "name", "code", "level",
        F.col("parent.id").alias("parent_id"), F.col("parent.name").alias("parent_name"),
    )
    return (
        org_units.groupBy("uid")
        .agg(F.max_by(listing, "row_seq").alias("u"))
        .select("uid", "u.*")
    )


def with_parent(units: DataFrame) -> DataFrame:
    """Add ``parent_uid``: ``parent_id`` when that unit exists, else null."""
    known = units.select(F.col("uid").alias("_pid"))
    joined = units.join(known, units["parent_id"] == known["_pid"], "left")
    return joined.withColumn("parent_uid", F.col("_pid")).drop("_pid")


def ancestry(units: DataFrame) -> DataFrame:
    """Depth, root and id path of every unit reachable from a root.

    Roots are units without a (known) parent. Units on or below a parent
    cycle are never reached and are absent from the result. Columns: uid,
    depth, root_uid, path.
    """
    edges = cut(with_parent(units).select("uid", "parent_uid"))
    level = edges.where(F.col("parent_uid").isNull()).select(
        "uid",
        F.lit(0).alias("depth"),
        F.col("uid").alias("root_uid"),
        F.array("uid").alias("path"),
    )
    level = cut(level)
    levels = [level]
    children = edges.where(F.col("parent_uid").isNotNull())
    while True:
        nxt = level.alias("p").join(children.alias("c"), F.col("c.parent_uid") == F.col("p.uid")).select(
            F.col("c.uid").alias("uid"),
            (F.col("p.depth") + 1).alias("depth"),
            F.col("p.root_uid").alias("root_uid"),
            F.concat(F.col("p.path"), F.array(F.col("c.uid"))).alias("path"),
        )
        nxt = cut(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def cycle_members(units: DataFrame) -> DataFrame:
    """Units on a parent cycle: uid, cycle_id (smallest uid on it), cycle_length.

    Units not reachable from a root are on or below a cycle. Repeatedly
    removing those of them that have no child left among them leaves exactly
    the cycles; a pointer-doubling pass then finds each cycle's smallest uid.
    """
    edges = with_parent(units).select("uid", "parent_uid")
    reached = ancestry(units).select("uid")
    rest = cut(edges.join(reached, "uid", "left_anti"))
    while True:
        has_child = rest.select(F.col("parent_uid").alias("uid")).where(F.col("uid").isNotNull()).distinct()
        kept = cut(rest.join(has_child, "uid", "left_semi"))
        if kept.count() == rest.count():
            break
        rest = kept
    # Every unit left has exactly one parent, also left: disjoint cycles.
    state = rest.select("uid", F.col("parent_uid").alias("hop"), F.col("uid").alias("low"))
    state = cut(state)
    n = state.count()
    span = 1
    while span < max(n, 1):
        other = state.select(
            F.col("uid").alias("o_uid"), F.col("hop").alias("o_hop"), F.col("low").alias("o_low")
        )
        state = cut(
            state.join(other, state["hop"] == other["o_uid"]).select(
                "uid", F.col("o_hop").alias("hop"), F.least("low", "o_low").alias("low")
            )
        )
        span *= 2
    sizes = state.groupBy("low").agg(F.count("*").cast("int").alias("cycle_length"))
    return state.join(sizes, "low").select(
        "uid", F.col("low").alias("cycle_id"), "cycle_length"
    )


def nearest_ancestor_at_level(units: DataFrame, level: int) -> DataFrame:
    """For each unit, its nearest ancestor (itself excluded) at ``level``.

    Pointer doubling: after round k every unit has looked at 2**k ancestors,
    so about log2(number of units) rounds cover any chain, cycles included.
    Columns: uid, ancestor_uid (null when there is none).
    """
    u = with_parent(units).select("uid", "parent_uid", "level")
    lv = u.select(F.col("uid").alias("a_uid"), F.col("level").alias("a_level"))
    # found: the answer within the looked-at span; hop: first ancestor beyond it.
    first = u.join(lv, u["parent_uid"] == lv["a_uid"], "left").select(
        "uid",
        F.when(F.col("a_level") == level, F.col("parent_uid")).alias("found"),
        F.when(F.col("a_level") == level, F.lit(None).cast("string"))
        .otherwise(F.col("parent_uid"))
        .alias("hop"),
    )
    state = cut(first)
    n = state.count()
    span = 1
    while span < max(n, 1):
        active = state.where(F.col("found").isNull() & F.col("hop").isNotNull())
        if active.isEmpty():
            break
        other = state.select(
            F.col("uid").alias("o_uid"), F.col("found").alias("o_found"), F.col("hop").alias("o_hop")
        )
        joined = state.join(other, state["hop"] == other["o_uid"], "left")
        open_ = F.col("found").isNull() & F.col("hop").isNotNull()
        state = cut(
            joined.select(
                "uid",
                F.when(open_, F.col("o_found")).otherwise(F.col("found")).alias("found"),
                F.when(open_ & F.col("o_found").isNull(), F.col("o_hop")).alias("hop"),
            )
        )
        span *= 2
    return state.select("uid", F.col("found").alias("ancestor_uid"))


def descendants_at_level(units: DataFrame, roots: DataFrame, level: int = 5) -> DataFrame:
    """Units at ``level`` below each root, not descending below them.

    ``roots`` has columns ``root_key`` and ``root_uid``. From a root every
    child is visited; a child at ``level`` is emitted and not descended, any
    other child (null level too) is descended. A unit is visited at most once
    per root: along parent links the only way back is through the root, so
    the root is never re-entered. Columns: root_key, uid.
    """
    u = with_parent(units).select("uid", "parent_uid", "level")
    children = cut(u.where(F.col("parent_uid").isNotNull()))
    frontier = cut(roots.select("root_key", "root_uid", F.col("root_uid").alias("uid")))
    found = []
    while True:
        step = frontier.alias("f").join(
            children.alias("c"), F.col("c.parent_uid") == F.col("f.uid")
        ).where(F.col("c.uid") != F.col("f.root_uid")).select(
            "f.root_key", "f.root_uid", F.col("c.uid").alias("uid"), F.col("c.level").alias("level")
        )
        step = cut(step)
        if step.isEmpty():
            break
        found.append(step.where(F.col("level") == level).select("root_key", "uid"))
        frontier = step.where(F.col("level").isNull() | (F.col("level") != level)).select(
            "root_key", "root_uid", "uid"
        )
    if not found:
        return roots.sparkSession.createDataFrame([], "root_key string, uid string")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def reading_order(units: DataFrame) -> DataFrame:
    """Place of every unit in a depth-first walk: uid, position (from 1), last.

    A unit comes directly before everything below it, so "at or below X" is the
    range from X's position to its ``last``. Roots, and children of one parent,
    go by row_seq, then uid. Units on or below a parent cycle are absent. A
    unit comes after its ancestors and the subtrees of their earlier siblings,
    so its place is a sum over its path, without a walk.
    """
    paths = cut(ancestry(units).select("uid", "path"))
    steps = paths.select("uid", F.explode("path").alias("above"))
    sizes = steps.groupBy("above").agg(F.count("*").alias("size"))
    siblings = Window.partitionBy("parent_uid").orderBy("row_seq", "uid").rowsBetween(Window.unboundedPreceding, -1)
    before = cut(with_parent(units).select("uid", "parent_uid", "row_seq").join(sizes, F.col("uid") == F.col("above")).select(
        "above", "size", (F.coalesce(F.sum("size").over(siblings), F.lit(0)) + 1).alias("steps")
    ))
    place = steps.join(before, "above").groupBy("uid").agg(F.sum("steps").alias("position"))
    return place.join(before, F.col("uid") == F.col("above")).select(
        "uid", "position", (F.col("position") + F.col("size") - 1).alias("last")
    )


def scopes(units: DataFrame) -> DataFrame:
    """Every unit with itself and each unit that its parent chain reaches: uid, above.

    On and below a parent cycle the chain ends where it comes back to a unit.
    """
    reached = cut(ancestry(units).select("uid", "path"))
    parents = cut(with_parent(units).join(reached, "uid", "left_anti").select(F.col("uid").alias("child"), "parent_uid"))
    level = parents.select(F.col("child").alias("uid"), F.col("child").alias("above"))
    seen = cut(level)
    while not level.isEmpty():
        above = level.join(parents, F.col("above") == F.col("child")).select("uid", F.col("parent_uid").alias("above"))
        level = cut(above.join(seen, ["uid", "above"], "left_anti"))
        seen = cut(seen.union(level))
    return reached.select("uid", F.explode("path").alias("above")).union(seen)
