"""Score texts by a hashed maximum-entropy language model.

A word's probability is factored by classes: the softmax of its class group
given the words before it, that of its class within the group, and the
word's share of its class in the training counts. Both softmaxes weigh
hashed features of the context: the last word, the last two, words further
back on their own (skips), and their classes. Workers take gradient steps on
their own documents and their weights are averaged, round by round.

A word's class follows from its ending, so words never seen have one too.
Each class holds one further outcome for all its unseen words, which makes
the model a proper distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import adds_columns, read, saved, text_or_empty
from netwise.llm.language_id import held_out
from netwise.llm.words import MIX, slices, word_hashes

END, START = np.uint64(0x1F << 8), np.uint64(0x2F << 8)  # ids of a text's end, a token, and of what precedes it
SIDE = 16  # classes are SIDE groups of SIDE
ROWS = 1 << 15  # hashed features
FREQUENT = 1 << 17  # words whose counts every worker holds; those of others are joined
SMOOTH = 0.1
ROUNDS = 2
STEP_TOKENS = 32768
SHARD_TOKENS = 3_000_000
RATE = 0.5


@dataclass
class Model:
    """Weights per level, feature and outcome, and the log share of each class as where to start."""

    weights: np.ndarray
    group_prior: np.ndarray
    class_prior: np.ndarray


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts, each closed by END; each token's place in its text; texts' lengths."""
    h, count = word_hashes(texts, endings=True)
    size = count + 1
    ids = np.insert(h, np.cumsum(count), END)
    return ids, np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size), size


def context(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashed features of the words before each token, one row for each kind of feature."""
    before = [np.where(place >= k, np.roll(ids, k), START) for k in (1, 2, 3)]
    kind = [b & np.uint64(255) for b in before]
    raw = (before[0], before[0] * MIX + before[1], before[1], (kind[0] << np.uint64(8)) | kind[1], kind[2])
    return np.stack([((r + np.uint64(k + 1)) * MIX >> np.uint64(49)).astype(np.int64) for k, r in enumerate(raw)])


def _levels(model: Model, ids: np.ndarray, feats: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For both levels: the features, each token's outcome and the probabilities of all outcomes."""
    kind = (ids & np.uint64(255)).astype(np.int64)
    group, inner = kind // SIDE, kind % SIDE
    # Within a group fewer features do: the last word, the last two, and their classes.
    closer = (feats[[0, 1, 3]] + group * 2053 + 977) & (ROWS - 1)
    for level, (at, true, prior) in enumerate(((feats, group, model.group_prior), (closer, inner, model.class_prior.take(group, axis=0)))):
        z = prior + model.weights[level].take(at[0], axis=0)
        for rows in at[1:]:
            z += model.weights[level].take(rows, axis=0)
        z = np.exp(np.minimum(z, 80, out=z), out=z)
        z /= (z @ np.ones(SIDE, np.float32))[:, None]
        yield level, at, true, z


def train(model: Model, seen: np.ndarray, ids: np.ndarray, feats: np.ndarray) -> None:
    """One gradient step for every run of tokens, scaled by what each weight has seen."""
    for k in range(0, len(ids), STEP_TOKENS):
        part = slice(k, k + STEP_TOKENS)
        for level, at, true, p in _levels(model, ids[part], feats[:, part]):
            p = -p
            p[np.arange(len(true)), true] += 1
            flat = at.ravel()
            for c, miss in enumerate(np.ascontiguousarray(p.T)):
                slope = np.bincount(flat, np.tile(miss, len(at)), ROWS).astype(np.float32)
                seen[level, :, c] += slope * slope
                model.weights[level, :, c] += RATE * slope / np.sqrt(seen[level, :, c] + 1.0)


def class_scores(model: Model, ids: np.ndarray, feats: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's class."""
    out = np.zeros(len(ids))
    for k in range(0, len(ids), STEP_TOKENS):
        part = slice(k, k + STEP_TOKENS)
        for _, _, true, p in _levels(model, ids[part], feats[:, part]):
            out[part] += np.log10(np.maximum(p[np.arange(len(true)), true], 1e-30))
    return out


def distinct_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the distinct tokens of some texts, and how often each occurs.

    Hashing takes many bytes per character, so it works on few texts at a time.
    """
    return np.unique(np.concatenate([tokens(part)[0] for part in slices(texts)]), return_counts=True)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the documents: word (its id), n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist(), 16_000_000):
                word, n = distinct_tokens(part)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, mass: np.ndarray, total: int) -> Model:
    """Train on all ``docs``; ``mass`` is the smoothed count of each class, ``total`` the number of tokens."""
    table = mass.reshape(SIDE, SIDE)
    model = Model(
        np.zeros((2, ROWS, SIDE), np.float32), np.log(table.sum(1) / table.sum()).astype(np.float32),
        np.log(table / table.sum(1, keepdims=True)).astype(np.float32),
    )
    pieces = 32
    for turn in range(ROUNDS):
        given = docs.sparkSession.sparkContext.broadcast(model)

        def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = Model(given.value.weights.copy(), given.value.group_prior, given.value.class_prior)
            seen, n = np.zeros_like(own.weights), 0
            for batch in batches:
                for part in slices(batch["text"].tolist()):
                    ids, place, _ = tokens(part)
                    train(own, seen, ids, context(ids, place))
                    n += len(ids)
            if n:
                for i, part in enumerate(np.array_split(own.weights.ravel(), pieces)):
                    yield pd.DataFrame({"piece": [i], "n": [n], "weights": [part.tobytes()]})

        def mean(piece: pd.DataFrame) -> pd.DataFrame:
            out = sum(np.frombuffer(w, np.float32) * np.float32(n / piece["n"].sum()) for w, n in zip(piece["weights"], piece["n"]))
            return pd.DataFrame({"piece": piece["piece"][:1], "weights": [out.astype(np.float32).tobytes()]})

        # Documents of this round, in as many shards as keep each one busy.
        turn_docs = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(ROUNDS)) == turn).select("text")
        parts = turn_docs.coalesce(max(1, total // SHARD_TOKENS)).mapInPandas(steps, "piece int, n bigint, weights binary")
        rows = parts.groupBy("piece").applyInPandas(mean, "piece int, weights binary").collect()  # the model's fixed size
        if rows:
            weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(rows, key=lambda r: r["piece"])])
            model = Model(weights.reshape(model.weights.shape), model.group_prior, model.class_prior)
    return model


@adds_columns
def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score documents (doc_id, text) by a model learned from ``training`` (the same columns).

    Adds n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability by smoothed counts
    alone) and score (by the model). Null texts are empty and hold only their
    end. Without training documents every token is unknown. Repeated rows are
    scored alike. Other columns come back as they were; one named like a
    result is replaced.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("text", text_or_empty())
    training = training.select("doc_id", text_or_empty().alias("text"))
    counts = saved(word_counts(training), "lm-counts")
    by_class = counts.groupBy(F.col("word").bitwiseAND(F.lit(255)).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = sum(r["n"] for r in by_class), sum(r["v"] for r in by_class)
    mass = np.full(SIDE * SIDE, SMOOTH)
    for r in by_class:
        mass[r["kind"]] += r["n"] + SMOOTH * r["v"]
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((fit(training, mass, total), top["word"].to_numpy(), top["n"].to_numpy(), np.log10(mass)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, words, n, log_mass = shared.value
        log_n = np.log10(np.append(n, 0) + SMOOTH)
        words = np.append(words, np.iinfo(np.int64).max)
        for batch in batches:
            done = 0
            for part in slices(batch["text"].tolist()):
                ids, place, size = tokens(part)
                start = np.cumsum(size) - size
                word = ids.view(np.int64)
                at = np.minimum(np.searchsorted(words, word), len(words) - 1)
                known = (words[at] == word) & (at < len(n))
                gain = class_scores(model, ids, context(ids, place)) - log_mass[(ids & np.uint64(255)).astype(np.int64)]
                cut = np.cumsum(np.add.reduceat(~known, start, dtype=np.int64))[:-1]
                yield batch.iloc[done : done + len(part)].drop(columns="text").assign(
                    n_tokens=size, n_known=np.add.reduceat(known, start, dtype=np.int64),
                    counted=np.add.reduceat(np.where(known, log_n[at], 0.0), start), gain=np.add.reduceat(gain, start),
                    rare=np.split(word[~known], cut),
                )
                done += len(part)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"),
                        "n_tokens bigint, n_known bigint, counted double, gain double, rare array<bigint>"])
    scored = saved(docs.mapInPandas(score, schema).withColumn("row", F.monotonically_increasing_id()), "lm-scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more"), F.count("n").alias("found")
    )
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *[c for c in docs.columns if c != "text"], "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(float(np.log10(total + SMOOTH * (distinct + 1))))).alias("base_score"),
        (counted + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document by a model learned from nine tenths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(10))
    return score_texts(docs, docs.where("not held_out"))
