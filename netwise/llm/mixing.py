"""Mix document sources to target weights by entropy balancing.

Every document gets a rate (expected copies) as close to 1 as the targets
allow, closeness being relative entropy. Two moments are balanced for each
source: the words taken equal the source's target, and the number of
documents changes by the same factor, so that the mix keeps each source's
mix of short and long texts. The solution has the form
``rate = exp(a + b * size / mean size)``, and Newton's method finds ``a`` and
``b`` from sums over all documents. With these two moments ``b`` is 0: all
documents of a source get the same rate. Rates are then rounded to whole copies.

All work is joins, aggregates and windows of Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netwise.llm.common import any_columns, WORD, narrow, read, row_mark, saved, text_or_empty

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCKS = 65536
FILLERS = 3
LONG = 1024  # a document with more than this part of its source's words is long


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size).

    Sources in code-point order (null last) weigh ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight. With sources ordered by the
    level at which they reach their cap, the shared level follows from
    running sums.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    ranked = sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    open_level = first["level"]
    return level.withColumn("target", F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "source_docs", "target"
    )


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = 60) -> DataFrame:
    """Solve the dual: per source the tilt (a, b) with which rates meet both moments.

    Each Newton step is one aggregation over the documents, held as counts by
    source and size. Stops when every moment is met to one part in 10^9.
    """
    cells = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-cells")
    goal = targets.where("target > 0").select(
        "source", (F.col("source_size") / F.col("source_docs")).alias("mean"),
        (F.col("target") / F.col("source_size")).alias("factor"), "source_docs",
    )
    tilt = saved(goal.withColumns({"a": F.lit(0.0), "b": F.lit(0.0), "off": F.lit(1.0)}), "mixing-tilt")
    for _ in range(steps):
        x = F.col("size") / F.col("mean")
        r = F.col("n") * F.exp(F.col("a") + F.col("b") * x)
        sums = cells.alias("c").join(tilt.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).groupBy("t.source").agg(
            *[F.first(c).alias(c) for c in ("mean", "factor", "source_docs", "a", "b")],
            F.sum("n").alias("docs"), F.sum(F.col("n") * x).alias("words"),
            F.sum(r).alias("r0"), F.sum(r * x).alias("r1"), F.sum(r * x * x).alias("r2"),
        )
        g0, g1 = F.col("r0") - F.col("factor") * F.col("docs"), F.col("r1") - F.col("factor") * F.col("words")
        det = F.col("r0") * F.col("r2") - F.col("r1") * F.col("r1")
        flat = det <= 1e-9 * F.col("r0") * F.col("r2")
        da = F.when(flat, g1 / F.col("r1")).otherwise((F.col("r2") * g0 - F.col("r1") * g1) / det)
        db = F.when(flat, F.lit(0.0)).otherwise((F.col("r0") * g1 - F.col("r1") * g0) / det)
        tilt = saved(sums.select(
            "source", "mean", "factor", "source_docs", (F.col("a") - da).alias("a"), (F.col("b") - db).alias("b"),
            (F.abs(g1) / (F.col("factor") * F.col("words")) + F.abs(g0) / (F.col("factor") * F.col("docs"))).alias("off"),
        ), "mixing-tilt")
        if (tilt.agg(F.max("off")).first()[0] or 0) < 1e-9:
            break
    return tilt.select("source", "mean", "a", "b")


def _rate(most: int) -> Column:
    """A document's rate; whole numbers are freed of rounding noise so that no copy is added to them."""
    rate = F.least(F.lit(float(most)), F.col("scale") * F.exp(F.col("a") + F.col("b") * F.col("size") / F.col("mean")))
    return F.when(F.abs(rate - F.round(rate)) < 1e-6, F.round(rate)).otherwise(rate)


def _rank(luck: str) -> Column:
    """Place in the order in which documents get one more copy; null where the rate is whole."""
    return F.col(luck) / F.nullif(F.col("rate") - F.floor("rate"), F.lit(0.0))


def _block(rank: Column) -> Column:
    return F.floor(rank / (rank + 1) * BLOCKS)


def _place_long(rated: DataFrame, most: int) -> DataFrame:
    """Copies of the long documents, and what they leave to the others of their source.

    ``rated`` has source, source_size, target, size, luck and rate. Returns
    per source left (words still to take), scale (by which the rates of the
    other documents change to take them) and placed (luck, rate and copies
    of each long document). The longest go first. Each gets its rate rounded down or
    up, by chance and by what the ones before it took too much or too little,
    but not so that the rest could no longer make up for it.
    """
    long = F.col("size") * LONG > F.col("source_size")
    same = rated.where(long).groupBy("source", "luck").agg(F.sum("size").cast("double").alias("words"), F.max("rate").alias("rate"))
    longest = same.groupBy(F.col("source").alias("_source")).agg(
        F.sort_array(F.collect_list(F.struct("words", "luck", "rate")), asc=False).alias("docs"), F.sum("words").alias("long_words")
    )  # fewer than LONG of a source
    others = rated.groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.when(long, 0).otherwise(F.col("size"))).alias("words"),
        F.sum(F.when(long, 0.0).otherwise(F.col("size") * F.col("rate"))).alias("wanted"),
    )

    def place(state: Column, doc: Column) -> Column:
        words, low = doc["words"], F.floor(doc["rate"])
        rest = state["rest"] - words

        def off(left: Column) -> Column:
            return F.greatest(low * rest - left, left - F.ceil(doc["rate"]) * rest - most * F.col("words"), F.lit(0.0))

        down = state["left"] - low * words
        off_down, off_up = off(down), off(down - words)
        owed = state["owed"] + (doc["rate"] - low) * words
        up = (doc["rate"] > low) & F.when(off_up == off_down, owed >= doc["luck"] * words).otherwise(off_up < off_down)
        more = F.when(up, words).otherwise(0.0)
        return F.struct(
            (down - more).alias("left"), rest.alias("rest"), (owed - more).alias("owed"),
            F.array_append(state["placed"], F.struct(doc["luck"].alias("luck"), doc["rate"].alias("rate"), (low + up.cast("int")).cast("int").alias("copies"))).alias("placed"),
        )

    start = F.struct(
        F.col("target").cast("double").alias("left"), F.col("long_words").alias("rest"), F.lit(0.0).alias("owed"),
        F.array().cast("array<struct<luck:double,rate:double,copies:int>>").alias("placed"),
    )
    done = others.join(longest, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "done", F.when(F.col("docs").isNotNull(), F.aggregate("docs", start, place))
    )
    left = F.greatest(F.lit(0.0), F.coalesce("done.left", "target"))
    return done.select(
        "source", left.alias("left"), F.when(F.col("docs").isNotNull() & (F.col("wanted") > 0), left / F.col("wanted")).otherwise(1.0).alias("scale"),
        "done.placed",
    )


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add to ``docs`` what the mix takes of each document.

    ``docs`` has doc_id, text and source. Adds size (words), source_size,
    target (of the source), rate, copies and taken (copies times size).
    Long documents are decided first, and the rates of the others adapt to
    what is left. The whole part of a rate is taken outright. What then lacks
    to the target is filled with one more copy each of documents in the order
    of a fixed random number over the rate's fraction, until one does not fit;
    up to three more fill the gap, which is less than that one short document.
    The cut-off in that order is found from sums over blocks, so no source is
    ever sorted as a whole.

    Null texts and empty ones have size 0 and are taken in 0 copies. A null
    source counts as a source of its own. Repeated rows get equal results.
    """
    sized = docs.select(
        "*", word_count().alias("_size"),
        ((F.xxhash64(F.col("doc_id"), row_mark(), F.lit(17)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)).alias("_luck"),
    )
    sizes = saved(sized.select("source", F.col("_size").alias("size"), F.col("_luck").alias("luck")), "mixing-sizes")
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.greatest(F.lit(1), F.count_if(F.col("size") > 0)).alias("source_docs")
    )
    targets = saved(source_targets(by_source, weights, most), "mixing-targets")
    tilt = balance(sizes, targets, most)
    plan = saved(targets.alias("g").join(tilt.alias("t"), F.col("g.source").eqNullSafe(F.col("t.source")), "left").select(
        "g.*", "t.mean", "t.a", "t.b", F.lit(1.0).alias("scale")
    ), "mixing-plan")

    rate = F.when((F.col("size") > 0) & F.col("a").isNotNull(), _rate(most)).otherwise(0.0)
    first = saved(_place_long(sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).select(
        "p.source", "source_size", "target", "size", "luck", rate.alias("rate")
    ), most), "mixing-long")
    placed = first.select(F.col("source").alias("_long_source"), F.explode("placed").alias("_placed"))
    plan = saved(plan.drop("scale").alias("p").join(first.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source"))).select(
        "p.*", "f.left", "f.scale"
    ), "mixing-plan")
    long = F.col("size") * LONG > F.col("source_size")
    rated = sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).where(~long).select(
        "p.source", "size", "luck", F.col("left").alias("target"), rate.alias("rate")
    ).withColumn("rank", _rank("luck")).withColumn("block", _block(F.col("rank")))
    blocks = saved(rated.groupBy("source", "target", "block").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.floor("rate")).alias("sure")
    ), "mixing-blocks")
    per_source = Window.partitionBy("source")
    lack = F.col("target") - F.sum("sure").over(per_source)
    running = F.sum("words").over(per_source.orderBy("block"))
    edges = blocks.withColumn("lack", lack).where("block is not null").withColumn("upto", running)
    # The first block that would overshoot is filled document by document.
    edge = edges.where("upto > lack").groupBy("source").agg(
        F.min("block").alias("edge"), F.min_by(F.col("lack") - F.col("upto") + F.col("words"), "block").alias("room")
    )
    inside = rated.alias("r").join(edge.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.block") == F.col("e.edge"))).select(
        "r.source", "r.rank", "r.size", "e.edge", "e.room"
    ).withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    cut = saved(inside.groupBy("source", "edge", "room").agg(
        F.max(F.when(F.col("upto") <= F.col("room"), F.col("rank"))).alias("last"),
        (F.col("room") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))), F.lit(0))).alias("gap"),
    ), "mixing-cut")
    # Documents not yet chosen, each time the largest that fits, fill the gap.
    beyond = (F.col("r.block") > F.col("c.edge")) | ((F.col("r.block") == F.col("c.edge")) & (F.col("r.rank") > F.coalesce(F.col("c.last"), F.lit(-1.0))))
    cut = cut.withColumn("fillers", F.array().cast("array<double>"))
    for _ in range(FILLERS):
        filler = rated.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))).where(
            beyond & (F.col("r.size") <= F.col("c.gap")) & ~F.array_contains("c.fillers", F.col("r.luck"))
        ).groupBy("r.source").agg(F.max(F.struct("r.size", "r.luck")).alias("best"))
        cut = saved(cut.alias("c").join(filler.alias("f"), F.col("c.source").eqNullSafe(F.col("f.source")), "left").select(
            "c.source", "edge", "room", "last", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.when(F.col("best").isNull(), F.col("fillers")).otherwise(F.array_append("fillers", F.col("best.luck"))).alias("fillers"),
        ), "mixing-cut")
    plan = saved(plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("p.source").alias("_source"), "source_size", "target", "mean", "a", "b", "scale", "edge", "last", "fillers"
    ), "mixing-plan")

    out = sized.drop(*[c for c in ("size", "source_size", "target", "rate", "copies", "taken", "mean", "a", "b", "scale", "edge", "last", "fillers") if c in docs.columns])
    out = out.withColumnsRenamed({"_size": "size"}).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    out = out.join(narrow(placed), (F.col("_luck") == F.col("_placed.luck")) & F.col("source").eqNullSafe(F.col("_long_source")), "left")
    rank = _rank("_luck")
    block = _block(rank)
    # Without an edge every document with a fraction is wanted.
    chosen = F.col("edge").isNull() | (block < F.col("edge")) | ((block == F.col("edge")) & (rank <= F.col("last"))) | F.array_contains("fillers", F.col("_luck"))
    more = F.when((F.col("rate") > F.floor("rate")) & F.coalesce(chosen, F.lit(False)), 1).otherwise(0)
    return (
        out.withColumn("rate", F.coalesce("_placed.rate", rate)).withColumn("copies", F.coalesce("_placed.copies", (F.floor("rate") + more).cast("int")))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_luck", "_long_source", "_placed", "mean", "a", "b", "scale", "edge", "last", "fillers")
    )


@any_columns
def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: every row of ``docs`` repeated as often as the mix takes it."""
    names = docs.columns
    return copies(docs, weights, most).where("copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    ).select(*names)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the mix takes of every document, by the default weights."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "source")
    return copies(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")
