"""Language identification with a linear-chain conditional random field.

The field labels every word of a text, so text that switches language is
read as it is written. A word's evidence comes from its affixes and
character n-grams (n-grams that touch a word's edge are affixes) and from
the word itself (a learned lexicon); learned transitions say how likely the
language changes between words. Forward-backward gives each word's
probabilities, and a document takes the language with the largest mean
probability over its words that have letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field as attribute
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from netwise.llm.common import frees_memory, read, row_mark, text_or_empty

UNKNOWN = "und"
BUCKETS = 1 << 17
GRAMS = (1, 2, 3, 4, 5)
SLICE_CHARS = 1_000_000
# The field is fitted on this many runs of words at most, each cut from a
# labelled text chosen by a hash of its id.
SAMPLE_TEXTS, SAMPLE_RUNS, RUN_WORDS = 4000, 12000, 50


MOST_KNOWN = 300_000  # words whose evidence is remembered within a task
NEW_WORDS = 5_000  # words whose features are held at once, at some hundred bytes for each letter


@dataclass
class Field:
    """Weights of a fitted field: labels, per feature and label, and per pair of neighbouring labels.

    ``number`` and ``table`` hold the evidence of words already met, and
    whether they have a letter, so that a task computes it once.
    """

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray
    number: dict[str, int] = attribute(default_factory=dict)
    table: np.ndarray | None = None
    lettered: np.ndarray | None = None

    def forget(self) -> None:
        self.number, self.table, self.lettered = {}, None, None

    def meet(self, words: set[str]) -> None:
        if len(self.number) > MOST_KNOWN:
            self.forget()
        new = list(words.difference(self.number))
        if not new:
            return
        parts = (new[i : i + NEW_WORDS] for i in range(0, len(new), NEW_WORDS))
        rows = np.concatenate([_evidence(self.weights, *word_features([w.encode() for w in part])) for part in parts])
        letters = np.fromiter((any(map(str.isalpha, w)) for w in new), bool, len(new))
        old = len(self.number)
        self.number.update(zip(new, range(old, old + len(new))))
        self.table = rows if old == 0 else np.concatenate([self.table, rows])
        self.lettered = letters if old == 0 else np.concatenate([self.lettered, letters])


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, concatenated, with the number of each word's features."""
    marked = [b"<" + w + b">" for w in words]
    size = np.fromiter(map(len, marked), np.int64, len(marked))
    flat = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    left = np.repeat(np.cumsum(size), size) - np.arange(size.sum())  # bytes from here to the word's end
    feats = np.full((len(flat), len(GRAMS)), -1, np.int64)
    code = np.zeros(len(flat), np.uint64)
    for k, n in enumerate(GRAMS):
        code[: len(flat) - n + 1] |= flat[n - 1 :] << np.uint64(8 * (n - 1))
        mixed = (code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        feats[:, k] = np.where(left >= n, (mixed >> np.uint64(47)).astype(np.int64), -1)
    feats[np.cumsum(size) - 1, 0] = [xxh3_64_intdigest(w) % BUCKETS for w in words]  # the lexicon feature
    good = feats >= 0
    return feats[good], np.add.reduceat(good.sum(1), np.cumsum(size) - size)


def _evidence(weights: np.ndarray, feats: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[feats], np.cumsum(count) - count) / np.sqrt(count)[:, None]


def marginals(evidence: np.ndarray, moves: np.ndarray, size: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``evidence`` holds the words of sequences one after the other, whose
    lengths are ``size`` in descending order. Returns each word's label
    probabilities and, when learning, the expected moves between labels.
    """
    start = np.cumsum(size) - size
    open_at = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), side="right")
    likely = np.exp(evidence - evidence.max(1, keepdims=True))
    move = np.exp(moves - moves.max())
    ahead = np.empty_like(likely)
    a = np.full((len(size), likely.shape[1]), 1.0, likely.dtype)
    for t, k in enumerate(open_at):
        at = start[:k] + t
        a = likely[at] * (a[:k] @ move if t else a[:k])
        a /= a.sum(1, keepdims=True)
        ahead[at] = a
    out, moved = np.empty_like(likely), np.zeros_like(move)
    b = np.ones((0, likely.shape[1]), likely.dtype)
    for t in range(len(open_at) - 1, -1, -1):
        k = open_at[t]
        at = start[:k] + t
        if len(b) < k:
            b = np.concatenate([b, np.ones((k - len(b), b.shape[1]), b.dtype)])
        p = ahead[at] * b
        out[at] = p / p.sum(1, keepdims=True)
        if t:
            next_b = likely[at] * b
            b = next_b @ move.T
            if learning:
                before = ahead[at - 1]
                moved += move * ((before / (before * b).sum(1, keepdims=True)).T @ next_b)
            b /= b.sum(1, keepdims=True)
    return out, moved


def fit(runs: pd.DataFrame, seed: int = 7, rounds: int = 3, batch: int = 64, rate: float = 0.3) -> Field | None:
    """Fit the field to runs of words (words, lang) by gradient steps on the likelihood.

    Runs of different languages are chained in pairs, so that the field sees
    texts that switch language. Returns None without any run.
    """
    if runs.empty:
        return None
    labels = sorted(runs["lang"].unique())
    rng = np.random.default_rng(seed)
    words = [[w.encode() for w in row] for row in runs["words"]]
    gold = runs["lang"].map(labels.index).to_numpy()
    field = Field(labels, np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels),) * 2, np.float32))
    seen, seen_moves = np.full_like(field.weights, 1e-6), np.full_like(field.moves, 1e-6)
    for _ in range(rounds):
        order = rng.permutation(len(words))
        for first in range(0, len(order), 2 * batch):
            part = order[first : first + 2 * batch]
            chains = sorted((list(p) for p in np.array_split(part, -(-len(part) // 2))), key=lambda c: -sum(len(words[i]) for i in c))
            flat = [w for c in chains for i in c for w in words[i]]
            true = np.concatenate([np.full(len(words[i]), gold[i]) for c in chains for i in c])
            size = np.array([sum(len(words[i]) for i in c) for c in chains])
            feats, count = word_features(flat)
            given, moved = marginals(_evidence(field.weights, feats, count), field.moves, size, learning=True)
            miss = -given
            miss[np.arange(len(true)), true] += 1
            miss /= np.sqrt(count)[:, None]
            inner = np.ones(len(true), bool)
            inner[np.cumsum(size) - size] = False
            at = np.flatnonzero(inner)
            np.add.at(moved := -moved, (true[at - 1], true[at]), 1)
            spread = np.repeat(miss, count, axis=0)
            slope = np.stack([np.bincount(feats, spread[:, k], BUCKETS) for k in range(len(labels))], 1).astype(np.float32) / len(chains)
            moved = moved / len(chains) - 0.01 * field.moves
            seen += slope**2
            seen_moves += moved**2
            field.weights += rate * slope / np.sqrt(seen)
            field.moves += rate * moved / np.sqrt(seen_moves)
    return field


def learn(labelled: DataFrame) -> Field | None:
    """Fit a field to documents (doc_id, text, lang); see the sample's bounds above."""
    texts = labelled.where("lang is not null and text is not null").select(
        F.xxhash64("doc_id").alias("turn"), row_mark().alias("mark"), "text", F.col("lang").cast("string").alias("lang")
    )
    # Chosen by hashes alone, so that only texts of the sample are moved.
    chosen = texts.select("turn", "mark").distinct().orderBy("turn", "mark").limit(SAMPLE_TEXTS)
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ")
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("w") - 1) / RUN_WORDS)), lambda i: F.slice("w", i.cast("int") * RUN_WORDS + 1, F.lit(RUN_WORDS))
    )
    runs = (
        texts.join(F.broadcast(chosen), ["turn", "mark"], "left_semi")
        .groupBy("turn", "mark").agg(F.min("text").alias("text"), F.min("lang").alias("lang"))
        .select("lang", words.alias("w"))
        .select("lang", F.explode(cut).alias("words")).where(F.array_join("words", "") != "")
    )
    return fit(runs.orderBy(F.xxhash64("words"), "lang").limit(SAMPLE_RUNS).toPandas())


def label_texts(field: Field, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language and mean probability of each text."""
    lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
    rows = [(i, ws) for i, ws in enumerate(t.lower().split() for t in texts) if ws]
    rows.sort(key=lambda r: -len(r[1]))
    if not rows:
        return lang, score
    field.meet(set().union(*(ws for _, ws in rows)))
    size = np.array([len(ws) for _, ws in rows])
    flat = np.fromiter(map(field.number.__getitem__, chain.from_iterable(ws for _, ws in rows)), np.int64, size.sum())
    given, _ = marginals(field.table[flat], field.moves, size)
    counts = field.lettered[flat]
    start = np.cumsum(size) - size
    total = np.add.reduceat(given * counts[:, None], start, dtype=np.float64)
    n = np.add.reduceat(counts, start, dtype=np.int64)
    for (i, _), row, k in zip(rows, total, n):
        if k:
            best = int(row.argmax())
            lang[i], score[i] = field.labels[best], min(1.0, float(row[best] / k))
    return lang, score


def identify(docs: DataFrame, field: Field | None, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents.

    Null texts and texts without a letter get ``und`` and 0, as does every
    text when nothing was learned. Existing columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if field is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(field)

    @frees_memory
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch[text].str.len().fillna(0).cumsum() // SLICE_CHARS
            for _, part in batch.groupby(size, sort=False):
                lang, score = label_texts(model.value, part[text].fillna("").tolist())
                yield part.assign(lang_pred=lang, score=score)
        model.value.forget()

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInPandas(run, StructType([*docs.schema.fields, *added]))


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are in no language; a missing lang is filled with the one found.

    When no labelled text teaches a language, only texts without a letter are
    dropped, and a missing lang stays null.
    """
    field = learn(docs.select("doc_id", "text", "lang"))
    if field is None:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    found = identify(docs, field).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    field = learn(docs.where(~held_out(5)))
    return identify(docs.select("doc_id", text_or_empty().alias("text")), field).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )
