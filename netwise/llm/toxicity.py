"""Score texts for toxicity with a linear classifier over character n-grams.

An n-gram counts as present or absent in a text. Each is scaled by its naive
Bayes log-count ratio: how much more often toxic texts hold it than clean
ones. Logistic regression then weighs the scaled features. N-grams that are
hardly more frequent in toxic texts, or that few texts hold, are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netwise.llm.common import read, text_or_empty

GRAMS = (3, 4, 5)
LEAST_RATIO, LEAST_TEXTS = 1.0, 3  # of an n-gram's log-count ratio, and of the labelled texts that hold it
SLOTS_LOG2 = 18
SLOTS = 1 << SLOTS_LOG2
PIECE_CHARS = 1_000_000  # characters hashed at a time; a longer text is read in overlapping pieces
TOXIC = 0.7
# The classifier is fitted on labelled texts in the order of a hash of their
# id, up to this many texts and characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 5000, 20_000_000


@dataclass
class Classifier:
    """A weight for every slot of hashed n-grams, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        mark = np.zeros(SLOTS, bool)
        total = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = present(text, mark)
            if len(found):
                total[i] = self.weights[found].sum(dtype=np.float64) / np.sqrt(len(found))
        return _logistic(total + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def present(text: str, mark: np.ndarray) -> np.ndarray:
    """Sorted slots of the n-grams in ``text``, in lower case with single spaces between words.

    ``mark`` is a table of ``SLOTS`` false values, which is left as it was.
    """
    text = f" {' '.join(text.lower().split())} "
    for first in range(0, len(text), PIECE_CHARS):
        piece = text[first : first + PIECE_CHARS + GRAMS[-1] - 1]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        code = np.zeros(len(chars), np.uint64)
        for n in range(1, min(GRAMS[-1], len(chars)) + 1):
            code = code[: len(chars) - n + 1] * np.uint64(1_000_003) + chars[n - 1 :]
            if n in GRAMS:
                mark[((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS_LOG2)] = True
    found = np.flatnonzero(mark)
    mark[found] = False
    return found


def fit(texts: list[str], toxic: np.ndarray, seed: int = 7, rounds: int = 10, batch: int = 32) -> Classifier:
    """Fit a classifier to texts and their labels (1 for toxic).

    Weights are learned from three quarters of the texts; the rest says how
    sure the classifier may be of texts it has not seen. Both classes weigh
    the same in total. With labels of one class only, or none, every text
    scores the share of toxic labels.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Classifier(np.zeros(SLOTS, np.float32), np.inf if share else -np.inf)
    mark = np.zeros(SLOTS, bool)
    slots = [present(t, mark).astype(np.int32) for t in texts]
    kept = np.zeros(len(texts), bool)
    for y in (0, 1):
        kept[np.flatnonzero(toxic == y)[3::4]] = True
    held = np.ones((2, SLOTS))  # one text of each class is taken to hold everything
    for i in np.flatnonzero(~kept):
        held[int(toxic[i]), slots[i]] += 1
    ratio = np.log(held[1] / (toxic.sum() + 1)) - np.log(held[0] / ((1 - toxic).sum() + 1))
    ratio[(ratio < LEAST_RATIO) | (held.sum(0) < LEAST_TEXTS + 2)] = 0
    worth = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    weights, bias = np.zeros(SLOTS), 0.0
    steep, steep_bias = np.full(SLOTS, 1e-8), 1e-8
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(np.flatnonzero(~kept))
        for part in np.array_split(order, -(-len(order) // batch)):
            size = np.array([len(slots[i]) for i in part])
            at, owner = np.concatenate([slots[i] for i in part]), np.repeat(np.arange(len(part)), size)
            value = ratio[at] / np.sqrt(size)[owner]
            miss = _logistic(np.bincount(owner, value * weights[at], len(part)) + bias) - toxic[part]
            miss *= worth[part] / len(part)
            slope = np.bincount(at, value * miss[owner], SLOTS)
            steep += slope**2
            weights -= slope / np.sqrt(steep)
            steep_bias += miss.sum() ** 2
            bias -= miss.sum() / np.sqrt(steep_bias)
    weights *= ratio
    if toxic[kept].any():
        unseen = np.array([weights[slots[i]].sum() / np.sqrt(max(1, len(slots[i]))) for i in np.flatnonzero(kept)]) + bias
        slope, shift = calibrate(unseen, toxic[kept])
        weights, bias = weights * slope, bias * slope + shift
    return Classifier(weights.astype(np.float32), bias)


def calibrate(score: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log odds of being toxic, both classes weighing the same.

    Labels are softened by one text of the other kind, so that classes which
    scores tell apart fully still give finite odds.
    """
    count = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    aim = np.where(toxic == 1, (count[1] + 1) / (count[1] + 2), 1 / (count[0] + 2))
    worth = 0.5 / count[toxic.astype(int)]
    x = np.stack([score, np.ones(len(score))])
    line = np.array([1.0, 0.0])
    for _ in range(100):
        p = _logistic(line @ x)
        bend = (x * (worth * np.maximum(p * (1 - p), 1e-3))) @ x.T + 1e-9 * np.eye(2)
        line = line - np.linalg.solve(bend, x @ (worth * (p - aim)))
    return float(line[0]), float(line[1])


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Null labels and null texts teach nothing; a document with both labels is
    toxic. See the bounds of the sample above; the texts are read whole.
    """
    turn = F.xxhash64("doc_id")
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(turn, "doc_id").limit(SAMPLE_TEXTS)
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("size", F.length("text"))
    # At most SAMPLE_TEXTS ids are in this window, and only texts within the bound leave it.
    so_far = F.sum("size").over(Window.orderBy(turn, "doc_id", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0))
    small = sample.where(F.col("size") <= SAMPLE_CHARS // 10).withColumn("so_far", so_far)
    rows = small.where(F.col("so_far") <= SAMPLE_CHARS).select("text", "toxic").collect()
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], float))


def score_texts(docs: DataFrame, model: Classifier, text: str = "text", into: str = "score") -> DataFrame:
    """Add each text's probability of being toxic, from 0 to 1.

    Null, empty and blank texts hold no n-grams of letters and score by the
    classifier's bias. All other columns stay as they are; an existing column
    named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(into, score(text_or_empty(text)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    labels = read(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_texts(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
