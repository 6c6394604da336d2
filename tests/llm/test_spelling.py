"""Spelling variants against comparing all pairs of words, and word counts against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from netwise.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> set[tuple]:
    """(word, n, n_near, form, form_n, root) by comparing every pair."""
    form, links = {}, {}
    for w, n in counts.items():
        found = [v for v in counts if near(v, w)]
        links[w] = len(found)
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, n, links[w], form.get(w), counts.get(form.get(w)), root))
    return out


@pytest.mark.parametrize("crowded", [False, True])
def test_variants_equal_all_pairs(spark, monkeypatch, crowded):
    if crowded:  # halves shared by more words than an index takes
        monkeypatch.setattr(spelling, "BLOCK_WORDS", 25)
        monkeypatch.setattr(spelling, "SHARD_WORDS", 150)
    rng = random.Random(crowded)
    words = {"".join(rng.choice("abcç") for _ in range(rng.randint(2, 7))) for _ in range(400)} | {"a" * n for n in range(2, 12)}
    words |= {"a" * 300, "a" * 299 + "b"}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words)}
    rows = [*counts.items(), (None, 3), ("x", 5), ("ab", 7)]
    counts["ab"] = counts.get("ab", 0) + 7
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == plain(counts)


def test_documents_to_variants(spark, tmp_path):
    rng = random.Random(2)
    stems = ["Strasse", "straßen", "éléphant", "elephant", "ELEPHANTS", "short", "naïveté"]
    docs = [(i, " ".join(rng.choices(stems, k=rng.randrange(60))) + "_1x") for i in range(120)]
    docs += [(None, "elephants elephants"), (500, None), (501, ""), (501, "123 !?"), (502, "straßen" * 2000)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    got = spelling.spelling_variants(spark, str(tmp_path))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == plain(counts)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
