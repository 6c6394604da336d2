"""Remove long passages that occur more than once, with a run-length index.

Anchors bring repeats together: of the short strings in every window of
``length`` bytes the one with the smallest hash is the window's anchor, so
equal windows have equal anchors. Text around anchors that occur once is
settled; an anchor whose whole surroundings recur is repeated throughout.
What remains, surroundings that agree in part, is indexed: a Burrows-Wheeler
transform is built over them and kept as the ends of its runs, each with its
text position and the length it shares with its neighbour. Streaming through
the text, that length falls by one a byte until the next run end, which
gives every position's longest match elsewhere; long ones are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from netwise.llm.common import adds_columns, narrow, read, row_mark, saved, text_or_empty
from netwise.llm.words import MIX, VALUES

LENGTH = 200
ANCHOR = 32  # bytes hashed for an anchor; a power of two
INDEX_ROWS = 4000  # surroundings indexed together


def anchors(body: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, first window and number of windows of each.

    Windows that share an anchor are consecutive; ties go to the leftmost.
    """
    h, step = VALUES[body], 1
    while step < ANCHOR:
        h = (h[:-step] ^ (h[:-step] >> np.uint64(31))) * MIX + h[step:]
        step *= 2
    h = (h ^ (h >> np.uint64(32))) * MIX
    # Smallest hash of every window, by doubling the span looked at.
    best, span, need = h, 1, length - ANCHOR + 1
    at = np.arange(len(h))
    while span < need:
        shift = min(span, need - span)
        later = best[shift:] < best[:-shift]
        at = np.where(later, at[shift:], at[:-shift])
        best = np.where(later, best[shift:], best[:-shift])
        span += shift
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return h[at[first]], first, np.diff(np.append(first, len(at)))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """Every anchor with a digest of all text its windows cover."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"]):
                raw = text.encode()
                if len(raw) < length:
                    continue
                h, first, n = anchors(np.frombuffer(raw, np.uint8), length)
                digest = [xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), (first + n + length - 1).tolist())]
                out.append(pd.DataFrame({
                    "doc_id": doc_id, "mark": mark, "anchor": h.view(np.int64), "around": np.array(digest, np.uint64).view(np.int64),
                    "first": first, "n": n,
                }))
            if out:
                yield pd.concat(out).astype({"doc_id": "Int64"})

    return docs.mapInPandas(run, "doc_id bigint, mark bigint, anchor bigint, around bigint, first bigint, n int")


def suffix_order(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of texts in order, with the joined text and each place's distance to its text's end.

    Each text ends in a mark of its own, smaller than any byte. Ranks by 2k
    bytes follow from ranks by k bytes; only suffixes still tied are sorted.
    """
    size = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    flat = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
    ends = np.cumsum(size) - 1
    left = np.repeat(ends, size) - np.arange(len(flat))
    rank = flat.astype(np.int64) + len(parts)
    rank[ends] = np.arange(len(parts))
    order, reach = np.argsort(rank, kind="stable"), 1
    heads = np.concatenate(([True], rank[order][1:] != rank[order][:-1]))
    while True:
        where = np.flatnonzero(heads)
        group = np.repeat(where, np.diff(np.append(where, len(order))))
        rank[order] = group
        tied = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        if not len(tied):
            return order, flat, left
        some = order[tied]
        key = (group[tied] << 32) | rank[np.minimum(some + reach, len(rank) - 1)]
        turn = np.argsort(key, kind="stable")
        order[tied], key = some[turn], key[turn]
        heads[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        reach *= 2


def run_ends(order: np.ndarray, flat: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run-length index: per side of a run, each end's text position and the length shared with its neighbour there."""
    before = np.where(order > 0, flat[order - 1], 0)
    before[left[order - 1] == 0] = 0
    edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    a, b = order[edge], order[edge - 1]
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([flat, np.zeros(8, np.uint8)]), 8)
    most, same = np.minimum(left[a], left[b]), np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        x, y = words[a[open_] + same[open_]], words[b[open_] + same[open_]]
        equal = np.where((x == y).all(1), 8, (x != y).argmax(1))
        same[open_] += equal
        open_ = open_[(equal == 8) & (same[open_] < most[open_])]
    return np.stack([a, b]), np.minimum(same, most)


def longest_matches(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each place's longest match anywhere else in the texts, and its distance to its text's end."""
    order, flat, left = suffix_order(parts)
    sides, shared = run_ends(order, flat, left)
    place, best = np.arange(len(flat)), np.zeros(len(flat), np.int64)
    for at in sides:  # matches with the neighbour before, then after, in the order of suffixes
        length = np.zeros(len(flat), np.int64)
        known = np.zeros(len(flat), np.int64)
        length[at], known[at] = shared, at
        last = np.maximum.accumulate(known)
        best = np.maximum(best, length[last] - (place - last))
    return best, left


def _index(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated windows among surroundings (around, piece): runs of them as around, skip, n."""
    best, left = longest_matches(rows["piece"].tolist())
    long = np.concatenate(([False], (best >= length) & (left >= length), [False]))
    start, stop = np.flatnonzero(long[1:-1] & ~long[:-2]), np.flatnonzero(long[1:-1] & ~long[2:]) + 1
    ends = np.flatnonzero(left == 0)
    part = np.searchsorted(ends, start)
    base = np.concatenate(([0], ends + 1))[part]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[part], "around": rows["around"].to_numpy()[part], "skip": start - base, "n": stop - start})


def _window_digests(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    out = []
    for anchor, around, piece in zip(rows["anchor"], rows["around"], rows["piece"]):
        n = len(piece) - length + 1
        out.append(pd.DataFrame({"anchor": anchor, "around": around, "skip": range(n), "window": [
            xxh3_64_intdigest(piece[i : i + length]) - 2**63 for i in range(n)
        ]}))
    return pd.concat(out)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Bytes of documents (doc_id, text) that lie in a string of ``length`` bytes found elsewhere too.

    Returns one row per document with such bytes: key_id, key_mark (see
    ``row_mark``), spans and gaps, both arrays of (start, stop) in UTF-8
    bytes, the gaps being what is left. Texts shorter than ``length`` have no
    spans. A repeated row is a copy of the first, so both are spans entirely.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_mark().alias("mark"), text_or_empty().alias("text"))
    rows = saved(_anchor_rows(docs, length), "repeats-anchors")
    around = rows.groupBy("anchor", "around").agg(F.count("*").alias("k"), F.min(F.struct("doc_id", "mark", "first", "n")).alias("one"))
    around = saved(around, "repeats-around")
    by_anchor = around.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("k").alias("least"))
    # Surroundings that differ under one anchor are indexed, one copy of each.
    open_ = around.join(by_anchor.where("kinds > 1 and least = 1"), "anchor")
    places = saved(open_.select("anchor", "around", "kinds", "one.*"), "repeats-open")
    wanted = places.select("doc_id", "mark").distinct().withColumnsRenamed({"doc_id": "d", "mark": "m"})
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("mark") == F.col("m"))
    texts = docs.join(narrow(wanted), same, "left_semi").dropDuplicates(["doc_id", "mark"])
    pieces = saved(
        texts.withColumnsRenamed({"doc_id": "d", "mark": "m"}).join(places, same).select(
            "anchor", "around", "kinds",
            F.substring(F.encode("text", "UTF-8"), (F.col("first") + 1).cast("int"), F.col("n") + length - 1).alias("piece"),
        ), "repeats-pieces",
    )
    buckets = max(1, pieces.count() // INDEX_ROWS)
    # An anchor with very many surroundings is cut into blocks; see below.
    wide = F.col("kinds") > INDEX_ROWS
    block = F.when(wide, F.pmod(F.xxhash64("around"), F.ceil(F.col("kinds") / INDEX_ROWS))).otherwise(-1)
    bucket = F.when(wide, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    found = pieces.withColumn("bucket", bucket).withColumn("block", block).groupBy("bucket", "block").applyInPandas(
        lambda cell: _index(cell, length), "anchor bigint, around bigint, skip bigint, n bigint"
    )
    cut = pieces.where(wide)
    if not cut.isEmpty():
        # Windows that recur only in another block of their anchor meet by digest.
        windows = saved(cut.mapInPandas(
            lambda batches: (_window_digests(b, length) for b in batches if len(b)), "anchor bigint, around bigint, skip bigint, window bigint"
        ), "repeats-windows")
        again = windows.groupBy("anchor", "window").agg(F.count("*").alias("k")).where("k > 1").drop("k")
        found = found.union(windows.join(again, ["anchor", "window"]).select("anchor", "around", "skip", F.lit(1).cast("bigint")))
    partly = saved(found, "repeats-found")
    whole = around.where("k > 1").select("anchor", "around")
    in_part = rows.join(partly.withColumnRenamed("n", "k"), ["anchor", "around"]).select(
        "doc_id", "mark", (F.col("first") + F.col("skip")).alias("start"), (F.col("first") + F.col("skip") + F.col("k") + length - 1).alias("stop")
    )
    in_full = rows.join(whole, ["anchor", "around"]).select(
        "doc_id", "mark", F.col("first").alias("start"), (F.col("first") + F.col("n") + length - 1).alias("stop")
    )
    listed = in_full.union(in_part).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("all"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, gaps = [], []
            for items in batch["all"]:
                own, free, stop = [], [], 0
                for a, b in sorted((x["start"], x["stop"]) for x in items):
                    if own and a <= stop:
                        own[-1]["stop"] = stop = max(stop, b)
                        continue
                    free.append({"start": stop, "stop": a})
                    own.append({"start": a, "stop": b})
                    stop = b
                spans.append(own)
                gaps.append([*free, {"start": stop, "stop": 2**31 - 1}])
            yield pd.DataFrame({"key_id": batch["doc_id"].astype("Int64"), "key_mark": batch["mark"], "spans": spans, "gaps": gaps})

    span = "array<struct<start: bigint, stop: bigint>>"
    return listed.mapInPandas(merge, f"key_id bigint, key_mark bigint, spans {span}, gaps {span}")


@adds_columns
def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add to documents: body (UTF-8 bytes), spans (repeated bytes) and rest (the bytes left); see ``repeated_spans``.

    Other columns come back as they were; one named like a result is replaced.
    """
    found = saved(repeated_spans(docs, length), "repeats-spans")
    marked = docs.withColumns({"_mark": row_mark(), "body": F.encode(text_or_empty(), "UTF-8")})
    joined = marked.join(narrow(found), F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("_mark") == F.col("key_mark")), "left")
    def cut(g):
        stop = F.least(g["stop"], F.octet_length("body"))
        return F.substring(F.col("body"), (g["start"] + 1).cast("int"), (stop - g["start"]).cast("int"))

    rest = F.aggregate(F.transform("gaps", cut), F.lit(b""), lambda a, x: F.concat(a, x))
    return joined.withColumn("rest", F.coalesce(rest, "body")).drop("_mark", "key_id", "key_mark", "gaps")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that recur, and a digest of what stays."""
    size = F.octet_length("body").cast("bigint")
    return remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("rest")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"),
    )
