"""Tasks give back the memory that they worked with."""

import os
from collections.abc import Iterator

import numpy as np

from netwise.llm.common import frees_memory


def own_mb() -> float:
    with open("/proc/self/statm") as f:
        _, resident, shared, *_ = map(int, f.read().split())
    return (resident - shared) * os.sysconf("SC_PAGE_SIZE") / 1e6


def one_in_a_hundred(sizes: Iterator[int]) -> Iterator[list[np.ndarray]]:
    """Rows of 16 KB each; those that stay lie between many that do not."""
    for size in sizes:
        rows = [np.ones(2_000) for _ in range(size)]
        yield rows[::100]


def test_memory_between_rows_that_stay_is_given_back():
    before = own_mb()
    kept = list(frees_memory(one_in_a_hundred)(iter([10_000])))
    assert [len(rows) for rows in kept] == [100]
    assert own_mb() - before < 40
