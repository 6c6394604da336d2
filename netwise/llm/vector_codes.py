"""Compress vectors to short codes: one codebook entry for each part of a vector.

Finding a part's nearest entry is exact, but rarely looks at all entries.
Parts are dropped into the cells of a coarse grid. For a cell met for the
first time, the smallest and largest difference between two entries'
distances across its box tell which entries can be nearest to any point of
it; the others are dominated. The rest of the list is remembered with the
cell, and only its entries are compared with the parts that fall there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import read, saved

SCALE = 1024
LARGEST = 1 << 24  # scaled components are held within this, so that squared distances fit 64 bits
PARTS, ENTRIES, ROUNDS = 4, 256, 4
CELL = 256  # side of a grid cell, in scaled units
MOST_CELLS = 20_000  # cells remembered within a task
PORTION = 1 << 22  # numbers compared at once


class Grid:
    """The entries that can be nearest to a point, by the point's cell, for one codebook."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, np.ndarray] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry (the lowest of equals) and the squared distance."""
        cells = np.ascontiguousarray(points // CELL)
        keys, first, cell = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        names = [k.tobytes() for k in keys]
        if len(self.known) > MOST_CELLS:
            self.known.clear()
        new = [i for i, name in enumerate(names) if name not in self.known]
        step = max(1, PORTION // self.entries.size)
        for i in range(0, len(new), step):
            part = new[i : i + step]
            self.known.update(zip([names[j] for j in part], self._undominated(cells[first[part]] * CELL)))
        lists = [self.known[name] for name in names]
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        best, least = np.empty((2, len(points)), np.int64)
        order = np.argsort(cell, kind="stable")
        load = np.cumsum(size[cell[order]]) * points.shape[1] // PORTION
        for run in np.split(order, np.flatnonzero(np.diff(load)) + 1):
            tried = np.concatenate([lists[c] for c in cell[run]])
            count = size[cell[run]]
            start = np.cumsum(count) - count
            far = ((np.repeat(points[run], count, axis=0) - self.entries[tried]) ** 2).sum(1)
            least[run] = np.minimum.reduceat(far, start)
            best[run] = np.minimum.reduceat(np.where(far == np.repeat(least[run], count), tried, ENTRIES), start)
        return best, least

    def _undominated(self, low: np.ndarray) -> list[np.ndarray]:
        """For boxes with these lower corners, the entries that no single other entry beats everywhere."""
        e = self.entries
        high = low + CELL - 1
        reach = np.maximum(np.abs(low[:, None] - e), np.abs(high[:, None] - e))
        rival = e[(reach**2).sum(2).argmin(1)]  # the entry whose largest distance is smallest
        # |x-e|^2 - |x-r|^2 is linear in x, so each component's minimum is at a side of the box.
        slope = 2 * (rival[:, None] - e)
        least = np.minimum(slope * low[:, None], slope * high[:, None]).sum(2) + (e**2).sum(1) - (rival**2).sum(1)[:, None]
        return [np.flatnonzero(row) for row in least <= 0]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def _scaled(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite components, as whole numbers (column v), and the width of v."""
    x = F.col(vector).cast("array<double>")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * SCALE)))
    kept = vectors.where(x.isNotNull() & F.forall(x, finite))
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-max(longest, 1) // PARTS) * PARTS
    padded: Column = F.slice(F.concat(F.transform(x, whole), F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width)
    return kept.withColumn("v", padded), width


def _assign(rows: DataFrame, books: np.ndarray, schema: str, emit) -> DataFrame:
    """Run ``emit`` over batches with the nearest entries (parts x rows) and their distances."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(b) for b in shared.value]
        width = shared.value.shape[2]
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"), width * PARTS)
                parts = [v[:, p * width : (p + 1) * width] for p in range(PARTS)]
                found = [g.nearest(np.ascontiguousarray(part)) for g, part in zip(grids, parts)]
                yield emit(batch, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found]))

    return rows.mapInArrow(run, schema)


def _sums(batch: pa.RecordBatch, parts: list[np.ndarray], entry: np.ndarray, _far: np.ndarray) -> pa.RecordBatch:
    """Per part, entry and place the sum of a batch's components; place -1 counts the rows."""
    out = []
    for p, (values, own) in enumerate(zip(parts, entry)):
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        table = np.concatenate([np.diff([*first, len(own)])[:, None], np.add.reduceat(values[order], first)], 1)
        place = np.arange(-1, values.shape[1])
        out.append((np.repeat(p * ENTRIES + used, len(place)), np.tile(place, len(used)), table.ravel()))
    slot, place, total = map(np.concatenate, zip(*out))
    return pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(place, pa.int32()), pa.array(total, pa.int64())], ["slot", "place", "total"])


def _codes(batch: pa.RecordBatch, _parts: list[np.ndarray], entry: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
    raw = entry.astype(np.uint8).T.tobytes().hex()
    code = [raw[i : i + 2 * PARTS] for i in range(0, len(raw), 2 * PARTS)]
    return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(code), pa.array(far.sum(0), pa.int64())], ["id", "label", "code", "error"])


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks they refer to (part, entry, place).

    Components are scaled by ``SCALE`` and rounded down. A codebook starts
    with the parts of the first ``ENTRIES`` vectors by id and takes the mean of
    its parts, rounded down, in ``ROUNDS`` rounds over all vectors; entries that
    are nearest to no part stay.

    Returns one row per vector: id, label, code (two hex digits a part) and
    error (squared distance to the entries). Vectors that are null or hold
    null or non-finite components are left out. Shorter vectors than the
    longest are filled up with zeros. Repeated ids are coded row by row; an
    empty table gives no rows and empty codebooks. Other columns are not read.
    """
    rows, width = _scaled(vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("x")), "x")
    rows = saved(rows.select("id", "label", "v"), "vector-parts")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).select("v").collect()
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS if first else 0):
        sums = _assign(rows, books, "slot int, place int, total long", _sums)
        table = np.zeros((PARTS * ENTRIES, width // PARTS + 1), np.int64)
        for r in sums.groupBy("slot", "place").agg(F.sum("total").alias("total")).collect():  # as large as the codebooks
            table[r["slot"], r["place"] + 1] = r["total"]
        table = table.reshape(PARTS, ENTRIES, -1)[:, : len(first)]
        used = table[..., 0] > 0
        books[used] = table[used][:, 1:] // table[used][:, :1]
    types = dict(rows.dtypes)
    return _assign(rows, books, f"id {types['id']}, label {types['label']}, code string, error long", _codes), books


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    coded, books = compress(read(spark, source_dir, "embeddings"))
    coded = saved(coded, "vector-codes")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
