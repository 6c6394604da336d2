"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; a vector passes it if it lies in the
cap around it. Directions are structured: a code splits the space into two
halves at random, each half has a small random set of codewords, and every
combination of one codeword per half is a filter. A vector's best filters are
found from its scores in both halves without trying all combinations. Vectors
that share a filter meet and are verified by their cosine in double precision.

The filters of one code resemble each other, so a pair that shares none of
them is not rare. Codes are independent, whatever the vectors look like, since
each turns the space anew; there are as many as keep missed pairs rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import components, narrow, read, saved

COSINE = 0.9
CAP_ROWS = 400  # vectors expected to pass a filter
SHARED = 3  # filters of one code that two vectors at the threshold share on average
MISSED = 1e-6  # share of pairs at the threshold that may share no filter of any code
TRIALS = 2000  # random pairs on which a code's misses are measured
LEAST_SIZE = 8  # shorter vectors count as padded with zeros, which changes no cosine
BLOCK = 1024


@dataclass
class Filters:
    """Codes, each with the codewords of both halves, and the least score with which a vector passes."""

    least: float
    codes: list[tuple[np.ndarray, np.ndarray]]


def _caps(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Angles, the share of the sphere at each, and the share of the cap up to it."""
    angle = np.linspace(0, math.pi, 200_001)
    at = np.sin(angle) ** (size - 2)
    at /= at.sum()
    return angle, at, np.cumsum(at) - at / 2


def plan_filters(rows: int, size: int, cosine: float = COSINE, cap_rows: int = CAP_ROWS) -> Filters:
    """Filters for ``rows`` vectors of ``size`` numbers: codes are added until few enough pairs are missed."""
    full = max(size, LEAST_SIZE)
    angle, at, cap = _caps(full)
    # A cap is no narrower than the threshold, or hardly any filter would hold both vectors of a pair.
    share = max(min(0.05, cap_rows / max(rows, 1)), float(np.interp(math.acos(cosine), angle, cap)))
    widest = float(np.interp(share, cap, angle))
    least, apart = math.cos(widest), math.sqrt(1 - cosine**2)
    # Share of directions passed by both of two vectors at the threshold.
    x, at = angle[angle < widest], at[angle < widest]
    other = np.clip((least - cosine * np.cos(x)) / np.maximum(apart * np.sin(x), 1e-12), -1, 1)
    both = float(np.sum(at * np.interp(np.arccos(other), angle, _caps(full - 1)[2])))
    words = math.ceil(math.sqrt(SHARED / both))

    rng = np.random.default_rng(full)
    one, two = rng.standard_normal((2, TRIALS, full))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(1, keepdims=True) * one
    two = cosine * one + apart * two / np.linalg.norm(two, axis=1, keepdims=True)
    found, missed = Filters(least, []), 1.0
    while missed > MISSED:
        code = _code(rng, full, words)
        hits = [row * words**2 + f for row, f in (passed(v, Filters(least, [code])) for v in (one, two))]
        missed *= 1 - len(np.unique(np.intersect1d(*hits) // words**2)) / (TRIALS + 1)
        found.codes.append(tuple(half[:, :size] for half in code))
    return found


def _code(rng: np.random.Generator, size: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Random codewords in two random halves of the space; a pair of them has length 1."""
    turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
    out = []
    for part in np.array_split(turned, 2):
        c = rng.standard_normal((words, len(part)))
        out.append((c / np.linalg.norm(c, axis=1, keepdims=True) * math.sqrt(len(part) / size) @ part).astype(np.float32))
    return tuple(out)


def passed(unit: np.ndarray, filters: Filters, before: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
    """List-decode unit vectors: (row, filter) of every filter below ``before`` whose cap holds the row."""
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k, (first, second) in enumerate(filters.codes):
        words = len(first)
        if k * words**2 >= before:
            break
        a, b = unit @ first.T, unit @ second.T
        order = np.argsort(-b, axis=1)
        ranked = np.take_along_axis(b, order, 1)
        # With each first codeword, a run of the best second ones passes.
        row, w = np.nonzero(a >= filters.least - ranked[:, :1])
        for place in range(words):
            on = a[row, w] >= filters.least - ranked[row, place]
            row, w = row[on], w[on]
            if not len(row):
                break
            rows.append(row)
            found.append((k * words + w) * words + order[row, place])
    row, f = np.concatenate(rows), np.concatenate(found)
    return row[f < before], f[f < before]


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _meet(left: pd.DataFrame, right: pd.DataFrame, same: bool, cosine: float, filters: Filters) -> pd.DataFrame:
    """Links between two blocks of one filter, as counts per vector and edges that keep them connected.

    A pair is counted under the first filter it shares only.
    """
    here = int(left["filter"].iloc[0])
    x, y = _units(left["vector"]), _units(right["vector"])
    i, j = np.nonzero(x @ y.T >= cosine - 1e-12)
    if same:
        i, j = i[i < j], j[i < j]
    exact = np.einsum("kd,kd->k", x[i], y[j]) >= cosine
    i, j = i[exact], j[exact]
    if not len(i):
        return pd.DataFrame(columns=["id", "n", "root"])

    (some, p), (others, q) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
    (row_x, f_x), (row_y, f_y) = passed(x[some], filters, here), passed(y[others], filters, here)
    common = np.intersect1d(f_x, f_y)

    def flags(row: np.ndarray, f: np.ndarray, n: int) -> np.ndarray:
        out, known = np.zeros((n, len(common)), bool), np.isin(f, common)
        out[row[known], np.searchsorted(common, f[known])] = True
        return np.packbits(out, axis=1)

    fx, fy = flags(row_x, f_x, len(some)), flags(row_y, f_y, len(others))
    new = np.concatenate([
        ~(fx[p[k : k + 20000]] & fy[q[k : k + 20000]]).any(1) for k in range(0, len(i), 20000)
    ])
    i, j = i[new], j[new]
    a, b = left["id"].to_numpy()[i], right["id"].to_numpy()[j]
    counted = pd.DataFrame({
        "id": np.concatenate([a, b]), "n": np.concatenate([right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]])
    }).groupby("id", as_index=False)["n"].sum()
    root = {v: v for v in counted["id"]}
    edges = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)

    def top(v: int) -> int:
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for u, v in edges.tolist():
        u, v = top(u), top(v)
        root[max(u, v)] = min(u, v)
    return counted.assign(root=[top(v) for v in counted["id"]])


def link_vectors(vectors: DataFrame, cosine: float = COSINE, cap_rows: int = CAP_ROWS) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns one row per vec_id: n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links, itself included) and
    kept (whether it is that one). No link is below the threshold; a pair at it
    is missed only if it shares no filter of any code, one in a million.
    Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, and only vectors of one length are compared. Rows that
    share a vec_id are one vector each but get one row, with their links
    summed. Equal vectors are compared once and counted by their number.
    """
    values = F.col("embedding").cast("array<double>")
    wide = F.lit(float("inf"))
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < wide)) & F.exists(values, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(sound, values).alias("vector"))
    same = saved(rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    ), "vectors-distinct")
    sizes = same.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()  # one row per length
    plans = vectors.sparkSession.sparkContext.broadcast({r["size"]: plan_filters(r["n"], r["size"], cosine, cap_rows) for r in sizes if r["n"] > 1})

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len()):
                if size not in plans.value:
                    continue
                for k in range(0, len(part), 2000):
                    some = part.iloc[k : k + 2000]
                    row, f = passed(_units(some["vector"]), plans.value[size])
                    yield pd.DataFrame({"id": some["id"].to_numpy()[row], "size": size, "filter": f})

    caps = saved(same.select("id", "vector").mapInPandas(spread, "id bigint, size int, filter bigint"), "vectors-caps")
    # A filter with many vectors is cut into blocks, and every two blocks meet in a task of their own.
    blocks = caps.groupBy("size", "filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("k")).where("k > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = caps.join(narrow(blocks), ["size", "filter"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("id", "size", "filter", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        i, j = cell["i"].iloc[0], cell["j"].iloc[0]
        left, right = cell[cell["own"] == i], cell[cell["own"] == j]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["id", "n", "root"])
        return _meet(left, right, i == j, cosine, plans.value[cell["size"].iloc[0]])

    met = saved(placed.join(same, "id").groupBy("size", "filter", "i", "j").applyInPandas(meet, "id bigint, n bigint, root bigint"), "vectors-links")
    found = components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = met.groupBy("id").agg(F.sum("n").alias("n"))
    classes = saved(same.join(counted, "id", "left").join(found, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    ), "vectors-classes")
    out = rows.join(classes, "vector", "left").groupBy("vec_id").agg(
        F.coalesce(F.sum("n_links"), F.lit(0)).alias("n_links"),
        F.coalesce(F.min("component_id"), F.col("vec_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return link_vectors(read(spark, source_dir, "embeddings").select("vec_id", "embedding"))
