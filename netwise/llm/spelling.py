"""Group spelling variants: words that differ by one character, found with FM-indexes.

One edit leaves one half of a word intact. So a search scheme of two searches
finds every near word: match the first half exactly and extend to the right,
or match the second half and extend to the left, with one error in the other
half. For the second search words are read backwards, so that both are the
same walk through an index. No search turns round, which is why the two
directions need no common intervals.

Words that share a half meet in one shard. An index over the shard's words,
each ended by a delimiter, finds near words by intervals of suffix ranks:
the work for a word does not depend on how many words share its half.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import read, saved

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST, FEWEST = 7, 2
FORM_RATIO = 10
DROP_ONE_IN = 31
SHARD_WORDS = 60_000  # words indexed by one task
BLOCK_WORDS = 20_000  # a half shared by more words is spread over several indexes
PORTION = 20_000  # words searched at once


class Words:
    """The characters of many words, one after the other."""

    def __init__(self, words: list[str]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)

    def at(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The character at a place of each word, 0 past its end."""
        inside = place < self.size[word]
        out = np.zeros(len(word), np.int64)
        out[inside] = self.flat[(self.start[word] + place)[inside]]
        return out


class Index:
    """FM-index of words in groups.

    The text holds each word as a delimiter (0), its characters from last to
    first, and a mark of its group. Matches grow to the left, so from a
    group's marks they read its words from the first character on. A match is
    an interval of suffix ranks.
    """

    def __init__(self, words: Words, group: np.ndarray, groups: int):
        """``group`` is each word's group number, ascending and below ``groups``."""
        self.letters, flat = np.unique(words.flat, return_inverse=True)
        self.marks = len(self.letters) + 1  # ranks after all letters
        span = words.size + 2
        end = np.cumsum(span) - 1
        text = np.zeros(span.sum(), np.int64)
        owner = np.repeat(np.arange(len(span)), words.size)
        text[end[owner] - 1 - (np.arange(len(flat)) - words.start[owner])] = flat + 1
        text[end] = self.marks
        # Suffixes up to the word's mark are sorted by doubling; marks rank by word, hence by group.
        rank = text.copy()
        rank[end] += np.arange(len(end))
        left = np.repeat(end, span) - np.arange(len(text))
        reach = 1
        while reach < span.max():
            ahead = np.zeros(len(text), np.int64)
            ahead[:-reach] = np.where(left[:-reach] >= reach, rank[reach:] + 1, 0)
            key = rank * (rank.max() + 2) + ahead
            _, rank = np.unique(key, return_inverse=True)
            reach *= 2
        self.suffix = np.argsort(rank)
        self.before = np.where(text[self.suffix] == 0, self.marks, text[self.suffix - 1])
        self.places = np.sort(self.before * len(text) + np.arange(len(text)))
        self.word_end, self.total = end, len(text)
        self.edges = self.total - len(end) + np.searchsorted(group, np.arange(groups + 1))

    def codes(self, chars: np.ndarray) -> np.ndarray:
        """Numbers of characters in this index: 0 for the delimiter, -1 for one that no word holds."""
        at = np.minimum(np.searchsorted(self.letters, chars), len(self.letters) - 1)
        return np.where(chars == 0, 0, np.where(self.letters[at] == chars, at + 1, -1))

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches extended by one character each."""
        key = np.maximum(code, 0) * self.total
        low, high = np.searchsorted(self.places, key + low), np.searchsorted(self.places, key + high)
        return low, np.where(code < 0, low, high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that can extend each match: (match, code) pairs."""
        size, all_codes = high - low, np.arange(1, self.marks)
        few = np.flatnonzero(size <= len(all_codes))
        match = np.repeat(few, size[few])
        row = np.arange(len(match)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[match]
        pairs = np.unique(match * self.marks + self.before[row] % self.marks)
        many = np.flatnonzero(size > len(all_codes))
        match, code = np.divmod(pairs, self.marks)
        seen = code > 0
        return np.concatenate([match[seen], np.repeat(many, len(all_codes))]), np.concatenate([code[seen], np.tile(all_codes, len(many))])

    def near(self, words: Words, group: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched word, indexed word) of one group that differ by one edit after the first ``half`` characters."""
        word, place = np.arange(len(group)), np.zeros(len(group), np.int64)
        low, high = self.edges[group], self.edges[group + 1]
        exact: list[tuple[np.ndarray, ...]] = []  # (word, place, low, high) with the one error behind them
        while len(word):
            char = words.at(word, place)
            code = self.codes(char)
            free = np.flatnonzero(place >= half[word])
            match, other = self.choices(low[free], high[free])
            match = free[match]
            differs = other != code[match]
            match, other = match[differs], other[differs]
            to_low, to_high = self.extend(other, low[match], high[match])
            some = to_low < to_high
            match, to_low, to_high = match[some], to_low[some], to_high[some]
            exact.append((word[match], place[match], to_low, to_high))  # a character too many
            inner = char[match] > 0
            exact.append((word[match][inner], place[match][inner] + 1, to_low[inner], to_high[inner]))  # another character
            # A character too few; of a run of equal ones, the last is the one that is missing.
            gone = free[(char[free] > 0) & (words.at(word[free], place[free] + 1) != char[free])]
            exact.append((word[gone], place[gone] + 1, low[gone], high[gone]))
            low, high = self.extend(code, low, high)
            on = (low < high) & (char > 0)
            word, place, low, high = word[on], place[on] + 1, low[on], high[on]
        word, place, low, high = map(np.concatenate, zip(*exact))
        found = []
        while len(word):
            char = words.at(word, place)
            low, high = self.extend(self.codes(char), low, high)
            on = low < high
            done = on & (char == 0)
            # A whole word, delimiters included, is in its group once.
            found.append((word[done], np.searchsorted(self.word_end, self.suffix[low[done]])))
            on &= char > 0
            word, place, low, high = word[on], place[on] + 1, low[on], high[on]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


def _same_ends(a: Words, x: np.ndarray, b: Words, y: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether the words x of a and y of b have the same last ``count`` characters."""
    same = b.size[y] >= count
    for k in range(int(count.max(initial=0))):
        on = np.flatnonzero(same & (count > k))
        same[on] = a.flat[a.start[x[on]] + a.size[x[on]] - 1 - k] == b.flat[b.start[y[on]] + b.size[y[on]] - 1 - k]
    return same


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a shard, how many near words are listed there, and the most frequent of them."""
    shard = shard.assign(group=shard.groupby(["back", "half", "block"], sort=False).ngroup())
    shard["read"] = [w[::-1] if back else w for w, back in zip(shard["word"], shard["back"])]
    # Of words in one group, the first is the best form.
    listed = shard[shard["listed"]].sort_values(["group", "n", "word"], ascending=[True, False, True])
    asking = shard[shard["asks"]]
    out = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})]
    if listed.empty:
        return out[0]
    words = Words(listed["read"].tolist())
    index = Index(words, listed["group"].to_numpy(), shard["group"].max() + 1)
    for first in range(0, len(asking), PORTION):
        part = asking.iloc[first : first + PORTION]
        mine, half = Words(part["read"].tolist()), part["half"].str.len().to_numpy()
        x, y = index.near(mine, part["group"].to_numpy(), half)
        # The search from the front finds those that share the front half too.
        back = np.flatnonzero(part["back"].to_numpy()[x])
        new = np.ones(len(x), bool)
        new[back] = ~_same_ends(mine, x[back], words, y[back], (mine.size - half)[x[back]])
        order = np.lexsort([y[new], x[new]])
        asked, at, count = np.unique(x[new][order], return_index=True, return_counts=True)
        form = listed.iloc[y[new][order[at]]]
        out.append(pd.DataFrame({
            "word": part["word"].to_numpy()[asked], "n_near": count, "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy(),
        }))
    return pd.concat(out)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Words with at least one near word: word, n_near, and the most frequent near word (form, form_n).

    ``vocabulary`` has distinct words of two characters or more, and their
    counts n. Near words differ by one inserted, deleted or replaced
    character; of equally frequent ones the first in code-point order counts.
    """
    size = F.length("word")
    # How many characters the search for a word of this size matches exactly.
    exact = lambda n: F.when(F.col("back"), F.ceil(n / 2)).otherwise(F.floor(n / 2)).cast("int")
    halves = vocabulary.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "length", F.explode(F.array_distinct(F.array(exact(size - 1), exact(size), exact(size + 1))))
    ).select(
        "word", "n", "back", (F.col("length") == exact(size)).alias("asks"),
        F.when(F.col("back"), F.expr("reverse(right(word, length))")).otherwise(F.expr("left(word, length)")).alias("half"),
    )
    halves = saved(halves, "spelling-halves")
    crowded = halves.groupBy("back", "half").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    home = F.pmod(F.xxhash64("word"), blocks).cast("int")
    rows = halves.join(crowded, ["back", "half"], "left").withColumn("home", home).withColumn(
        "block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("home")))
    ).withColumn("listed", F.col("block") == F.col("home")).drop("blocks", "home")
    shards = max(1, halves.count() // SHARD_WORDS)
    shard = F.pmod(F.xxhash64("back", "half", "block"), F.lit(shards)).alias("shard")
    found = rows.groupBy(shard).applyInPandas(_search, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms ends, for every word that has one: word, root.

    Each form is at least ``FORM_RATIO`` times as frequent, so chains are
    short and have no loop; every pass doubles the steps taken.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        ways = further.select("word", "root")
        if further.where("moved").isEmpty():
            return ways


def variants(vocabulary: DataFrame) -> DataFrame:
    """Words with their preferred spelling: word, n, n_near, form, form_n and root.

    ``vocabulary`` has words and counts (word, n). A word's form is its most
    frequent near word, if that is at least ``FORM_RATIO`` times as frequent;
    its root is where the forms lead. Rows that repeat a word count together;
    null words and words of one character are left out.
    """
    vocabulary = saved(
        vocabulary.where(F.length("word") > 1).groupBy("word").agg(F.sum("n").alias("n")), "spelling-words"
    )
    near = near_words(vocabulary)
    good = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = saved(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(good, F.col("form")).alias("form"), F.when(good, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) and how often they occur, with typing errors put in.

    Words are runs of Latin letters, A-Z in lower case. To have known errors
    to find, one in ``DROP_ONE_IN`` pairs of document and word loses a
    character, chosen by a checksum. Only words of ``SHORTEST`` characters
    that occur ``FEWEST`` times are returned. Null texts have no words.
    """
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    runs = runs.select(lower.alias("run"), F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), lower).cast("binary")).alias("h"))
    cut = F.expr("concat(left(run, cast(h % length(run) as int)), substring(run, cast(h % length(run) as int) + 2))")
    words = runs.select(F.when(F.col("h") % DROP_ONE_IN == 0, cut).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every frequent word of the documents with its near words and preferred spelling."""
    return variants(word_counts(read(spark, source_dir, "documents").select("doc_id", "text"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
