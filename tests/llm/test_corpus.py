"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from netwise.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    language_model,
    licenses,
    mixing,
    near_vectors,
    repeats,
)

# Made-up words of two languages.
ENGLISH = "the house and river with a green tree stands there while children walk home from school".split()
GERMAN = "das haus und der fluss mit einem baum steht dort während kinder nach hause gehen schön".split()
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", ",", str(rng.randrange(40))]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(4)
    texts = [(prose(rng, w, rng.randrange(1, 200)), lang) for _ in range(40) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    base, passage = prose(rng, ENGLISH, 120), prose(rng, GERMAN, 60)
    texts += [(base, "en")] * 6 + [(base.replace(" ", "\n"), "en"), (base.replace(" ", "  "), "en"), (base + " last", "en")]
    near = base.split()
    for _ in range(30):
        some = list(near)
        some[rng.randrange(len(some))] = "changed"
        some[rng.randrange(len(some))] = "edited"
        texts.append((" ".join(some), None))
    texts += [(passage + prose(rng, GERMAN, 50), "de") for _ in range(5)]
    texts += [(None, "en"), (None, None), ("", "en"), (" \n", "de"), ("12 34 !", None), (prose(rng, ENGLISH, 8000), "en"), ("same", "en"), ("sa me", "en")]
    out = [(i, t, lang, rng.choice(["a", "a", "a", "b", None]), len(t or "")) for i, (t, lang) in enumerate(texts)]
    return out + [out[0], (None, "no id", "en", "b", 5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With a row repeated whole, a row without id and columns that operators use as names too."""
    return spark.createDataFrame(rows, COLUMNS).withColumns({"size": F.lit(1), "ids": F.lit("x"), "score": F.lit("y"), "n": F.lit(2)})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def groups_of(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_exact_duplicates(docs, rows, empty):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(docs).collect()}
    same = defaultdict(list)
    for i, text, *_ in set(rows):
        same["".join((text or "").translate({ord(c): None for c in exact_dedup.SPACE_CHARS}))].append((-len(text or ""), i))
    want = set()
    for members in same.values():
        keep = min(members)[1] if len(members) > 1 else members[0][1]
        want |= {(i, keep, len(members), i == keep) for _, i in members}
    assert got == want
    assert exact_dedup.drop_duplicates(docs).count() == len(same)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_exact_duplicates_compare_every_byte(spark):
    """Texts of one length that differ only far from their start."""
    long = "x" * 70_000
    texts = [long + "a", long + "b", long + "a", "y" * 40 + "1", "y" * 40 + "2"]
    got = exact_dedup.duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["doc_id"], r["keep_id"]) for r in got.collect()} == {(0, 0), (1, 1), (2, 0), (3, 3), (4, 4)}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 16))
    close = np.repeat(base[:5], 30, axis=0) + 0.08 * rng.standard_normal((150, 16))
    vectors = [v.tolist() for v in np.concatenate([base, close, base[:3], 2 * base[:2]])]
    vectors += [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.link_vectors(table).collect()}
    unit = np.array(vectors[:-6], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hit = unit @ unit.T >= 0.9
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(hit)) if a < b]
    low = groups_of(links, range(len(vectors)))
    count = Counter(x for pair in links for x in pair)
    assert got == {i: (count[i], low[i]) for i in range(len(vectors))}
    assert near_vectors.link_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_share_a_filter():
    """Most of a vector's length is in its first half."""
    rng = np.random.default_rng(3)
    one, two = rng.standard_normal((2, 3000, 64)) * np.where(np.arange(64) < 32, 1, 0.23)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(1, keepdims=True) * one
    two = 0.901 * one + np.sqrt(1 - 0.901**2) * two / np.linalg.norm(two, axis=1, keepdims=True)
    for rows in (20_000, 1_000_000, 10_000_000):
        filters = near_vectors.plan_filters(rows, 64)
        (i, f), (j, g) = near_vectors.passed(one, filters), near_vectors.passed(two, filters)
        assert len(np.unique(np.intersect1d(i << 32 | f, j << 32 | g) >> 32)) == 3000


def test_short_vectors_link(spark):
    unit = np.stack([np.cos(np.arange(40)), np.sin(np.arange(40))], 1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.link_vectors(table).collect()}
    assert got == dict(enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist()))


def test_repeats(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_ROWS", 12)
    body, rest = F.col("body"), F.col("rest")
    got = Counter((r[0], bytes(r[1])) for r in repeats.remove_repeats(docs).select("doc_id", rest, body).collect())
    raw, seen = [(i, (t or "").encode()) for i, t, *_ in rows], Counter()
    for _, b in raw:
        seen.update(b[k:k + 200] for k in range(len(b) - 199))
    want = Counter()
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        want[i, bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_language_model(docs, rows, empty):
    table = docs.drop("score")
    got = language_model.score_texts(table, table.where("doc_id % 5 != 0")).collect()
    assert len(got) == len(rows)
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t, *_ in rows}
    train = Counter(w for i, _, *_ in rows if i is not None and i % 5 for w in tokens[i])
    total, held = sum(train.values()), [r for r in got if r["doc_id"] is not None and r["doc_id"] % 5 == 0]
    for r in got:
        words = tokens[r["doc_id"]]
        base = sum(np.log10((train[w] + 0.1) / (total + 0.1 * (len(train) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in train for w in words), total)
        assert r["score"] < 0
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_texts(empty, empty).count() == 0
    assert language_model.score_texts(table.limit(2), empty).count() == 2


def test_language_id(docs, rows, empty):
    field = language_id.learn(docs.where("doc_id % 3 != 0"))
    got = {r["doc_id"]: r for r in language_id.identify(docs, field).collect()}
    right = [got[i]["lang_pred"] == lang for i, t, lang, *_ in rows if i is not None and i % 3 == 0 and lang and len((t or "").split()) > 2]
    assert np.mean(right) > 0.95
    for i, text, *_ in rows:
        lettered = any(c.isalpha() for c in text or "")
        assert (got[i]["lang_pred"] != "und") == lettered and 0 <= got[i]["score"] <= 1
    assert language_id.learn(empty) is None
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}


def test_texts_without_any_label_are_kept(spark):
    table = spark.createDataFrame([(1, "a text", None), (2, "été", None), (3, "12 !", None), (4, None, None), (5, "", None)], "doc_id long, text string, lang string")
    assert {tuple(r) for r in language_id.keep_identified(table).collect()} == {(1, "a text", None), (2, "été", None)}


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    evidence, moves, size = rng.standard_normal((5, 2)), rng.standard_normal((2, 2)), np.array([3, 2])
    got, _ = language_id.marginals(evidence, moves, size)
    for start, n in ((0, 3), (3, 2)):
        total = np.zeros((n, 2))
        for path in np.ndindex(*(2,) * n):
            weight = np.exp(sum(evidence[start + t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for t, y in enumerate(path):
                total[t, y] += weight
        assert np.allclose(got[start:start + n], total / total.sum(1, keepdims=True))


def test_bpe_round_trip(docs, rows, empty):
    ranks = bpe.rank_file()
    table = bpe.Tokenizer(ranks)
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=table.ranks, special_tokens={})
    odd = ["", " \n\t a  b\r\n", "don't²½ ١٢\x1c\x85 x", "🎉🎉 日本語", "q" * 500]
    assert [np.frombuffer(b, "<u4").tolist() for b in table.encode(odd)] == [plain.encode_ordinary(t) for t in odd]
    got = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select("doc_id", "ids", "decoded").collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(texts[r["doc_id"]])
    assert bpe.encode_texts(empty, ranks).count() == 0


def test_mixing(docs, rows, empty):
    got = mixing.copies(docs).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    per_source = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert per_source["target"].sum() == pytest.approx(per_source["size"].sum())
    assert (abs(per_source["taken"] - per_source["target"]) <= 0.03 * per_source["target"] + 5).all()
    again = mixing.copies(docs).toPandas()
    assert sorted(zip(got["doc_id"].fillna(-1), got["taken"])) == sorted(zip(again["doc_id"].fillna(-1), again["taken"]))
    assert mixing.copies(empty).count() == 0


def test_sources_with_a_long_document_reach_their_targets(spark):
    """In each source one document holds three tenths of the words, and 1500 short ones the rest."""
    rows = [(1501 * k + i, "w " * (6000 if i == 0 else 5 + i % 9), f"s{k:02}") for k in range(24) for i in range(1501)]
    got = mixing.copies(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)).toPandas()
    per_source = got.groupby("source").agg(target=("target", "max"), taken=("taken", "sum"))
    assert (abs(per_source["taken"] - per_source["target"]) <= 13).all() and (got["taken"] <= 3 * got["size"]).all()
    assert got[got["size"] == 6000]["copies"].nunique() > 1


def test_targets_are_capped_and_reshared(spark):
    sources = spark.createDataFrame([("a", 1000, 1), ("b", 10, 1), ("c", 100, 1), (None, 0, 1)], "source string, source_size long, source_docs long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == {"a": pytest.approx(780), "b": 30, "c": 300, None: 0}


def test_licenses(spark, docs, empty):
    mit = "Copyright (c) 2020 A. Name\n\n" + licenses.TEXTS["MIT"].upper().replace(". ", ".\n")
    texts = [mit, "some prose\nReleased under the MIT licence!\nmore", "the MIT license is mentioned here", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = licenses.known_licenses(spark)
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan_licenses(table, known).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}
    assert licenses.scan_licenses(empty, known).count() == 0


def test_license_files_as_published(spark):
    """Debian keeps the longer texts; the names and years of the short ones are made up."""
    isc = licenses.TEXTS["ISC"].replace("above copyright", "above\ncopyright").replace("copies. ", "copies.\n\n")
    texts = [("MIT", "MIT License\n\nCopyright (c) 2020 A. Name\n\n" + licenses.TEXTS["MIT"]), ("ISC", "ISC License\n\nCopyright 2021 B. Name\n\n" + isc)]
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    folder = Path("/usr/share/common-licenses")
    texts += [(spdx, (folder / name).read_text()) for name, spdx in files.items() if (folder / name).exists()]
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate([*texts, (None, header)])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(table, licenses.known_licenses(spark)).collect()}
    assert [got[i]["license"] for i in range(len(texts))] == [spdx for spdx, _ in texts]
    assert got[len(texts)]["notices"] == ["Apache-2.0"]


def test_chat_examples_read_back(spark):
    """Made-up turns that quote the template's own control strings."""
    rows = [
        (1, 0, "system", "be brief"), (1, 1, "user", "<|end|> \\<|turn|>\\\\"), (1, 2, "assistant", "<|body|>\\"), (1, 3, "user", None),
        (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (2, 0, "user", "alone"), (3, None, None, None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.chat_examples(table).orderBy("conv_id", "example").collect()
    assert [(r["conv_id"], r["n_turns"], r["last"]) for r in examples] == [(1, 3, False), (1, 5, False), (1, 6, True), (2, 2, True), (3, 1, True)]
    first = examples[0]
    assert first["text"][first["loss_start"] - 1:][:first["loss_length"]] == "<\\|body|>\\\\"
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        mine = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        turns = "".join(f"{role}\n{text}\n" for role, text in mine)
        loss = "".join(text for role, text in mine if role == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_pipeline(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.where("not round_trip").count() == 0 and out.count() > 0


def test_number_signs_are_no_letters(spark):
    field = language_id.fit(pd.DataFrame({"words": [ENGLISH, GERMAN], "lang": ["en", "de"]}))
    assert language_id.label_texts(field, ["½ ²", "the house ½"])[0] == ["und", "en"]


def test_counting_tokens_takes_little_memory():
    texts = ["some words of a text " * 100] * 4000
    tracemalloc.start()
    words, n = language_model.distinct_tokens(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(words), n.sum()) == (6, 4000 * 501)
    assert peak < 8 * sum(map(len, texts))


def test_meeting_many_new_words_takes_little_memory():
    field = language_id.Field(["de", "en"], np.ones((language_id.BUCKETS, 2), np.float32), np.zeros((2, 2), np.float32))
    words = {f"word{i:08d}" for i in range(50_000)}
    tracemalloc.start()
    field.meet(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert field.table.shape == (50_000, 2) and len(field.number) == 50_000
    assert peak < 40_000_000


def test_a_tokenizer_keeps_no_database_between_tasks():
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([*(bytes([b]) for b in range(256)), b"ab", b"abc"]))
    table = bpe.Tokenizer(ranks)
    ids = table.encode(["abcab abd"])
    table.forget()
    assert table.db is None and not table.known
    assert table.encode(["abcab abd"]) == ids and table.decode(ids) == [b"abcab abd"]
