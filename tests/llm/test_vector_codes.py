"""Vector codes against plain k-means over whole numbers, odd vectors included."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from netwise.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, v int"


def plain(vectors: np.ndarray, parts: int = 4, rounds: int = 4) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole, codes, error, books = np.floor(vectors * 1024).astype(np.int64), [], 0, []
    for v in np.split(whole, parts, axis=1):
        book = v[:256].copy()
        for step in range(rounds + 1):
            far = ((v[:, None] - book) ** 2).sum(2)
            own = far.argmin(1)
            for k in set(own.tolist()) if step < rounds else ():
                book[k] = v[own == k].sum(0) // (own == k).sum()
        codes.append(own)
        error = error + far.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.stack(codes, 1).tolist()], error, np.stack(books)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (20, 8))
    out = (centres[rng.integers(0, 20, 700)] + rng.normal(0, 0.05, (700, 8))).astype(np.float32)
    out[300:340] = out[0]  # copies, hence ties
    out[350] = 1900.5  # far from all others
    return out


def test_codes_equal_plain_search(spark, vectors, tmp_path):
    odd = [(9001, None, 1), (9002, [], 1), (9003, [float("nan")] * 8, 1), (9004, [float("inf")] + [0.0] * 7, 1), (9005, [0.1] * 7 + [None], None)]
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "mine", 3) for r in [*rows[350:], *odd[:1], *odd[2:], *rows[:350]]], SCHEMA)
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(vector_codes.vector_codes(spark, str(tmp_path)).collect())
    codes, error, books = plain(vectors)
    assert [r["vec_id"] for r in got] == list(range(700))
    assert [r["code"] for r in got] == codes
    assert [r["error"] for r in got] == error.tolist()
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    assert [r["label_error"] for r in got] == [int(error[label == k].sum()) for k in label]
    assert {r["codebooks_sha256"] for r in got} == {sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_few_short_and_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, [0.5], 1, "", 0), (None, [0.25, 0.5, 1.0], 1, "", 0)], SCHEMA))
    assert {(r["id"], r["code"], r["error"]) for r in coded.collect()} == {(1, "00000000", 0), (None, "01010100", 0)}
    assert books.tolist() == [[[512], [256]], [[0], [512]], [[0], [1024]], [[0], [0]]]
    coded, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_remembered_cells_keep_every_nearest_entry():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-400, 400, (256, 4)), rng.integers(-700, 700, (5000, 4))
    grid = vector_codes.Grid(entries)
    far = ((points[:, None] - entries) ** 2).sum(2)
    for _ in range(2):  # the second time from memory
        own, least = grid.nearest(points)
        assert (own == far.argmin(1)).all() and (least == far.min(1)).all()
    assert np.mean([len(c) for c in grid.known.values()]) < 128
