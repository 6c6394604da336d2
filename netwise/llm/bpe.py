"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

Every piece of text starts as one row per byte. A recursive query joins
neighbouring tokens to the merge table and contracts each piece's leftmost
pair of lowest rank until none is left. A piece is encoded once and then
looked up, since texts repeat most of their words. Decoding joins token ids
to their bytes and concatenates them in order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from netwise.llm.common import frees_memory, read, text_or_empty

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No piece crosses from text into white space, so a word with the one space
# before it splits by itself as it does in its text. White space is Unicode's.
BLANK = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
SLICE_ROWS = 2_000  # rows worked on and given back at once
SLICE_CHARS = 500_000  # text encoded by one query
SLICE_TOKENS = 150_000  # tokens decoded by one query
MOST_KNOWN = 600_000  # units remembered within a task

# Key of a merge: left id, then right id. A pair's rank is the id it merges to;
# ties of one rank in a piece go to the leftmost position. A row's spot is its
# piece, then its position, so that one sort serves all pieces.
CONTRACT = """
with recursive step as (
  select spot, id, false as done from start
  union all
  (with rows as (
     select spot, id, lead(spot) over w as after, lead(id) over w as next, lag(spot) over w as before
     from step where not done window w as (order by spot)),
   pairs as (
     select r.spot, r.id, r.before, r.spot >> 32 as piece, (m.id::bigint << 32) | (r.spot & 4294967295) as choice
     from rows r left join merges m
     on m.pair = case when r.after >> 32 = r.spot >> 32 then (r.id::bigint << 20) | r.next end),
   best as (select piece, min(choice) as choice from pairs group by piece)
   select p.spot, case when (b.choice & 4294967295) = (p.spot & 4294967295) then (b.choice >> 32)::int else p.id end,
          b.choice is null
   from pairs p join best b using (piece)
   where b.choice is null or p.before is null or p.before <> ((p.piece << 32) | (b.choice & 4294967295)))
)
select spot >> 32 as piece, id from step where done order by spot
"""
JOIN_BYTES = """
select text, unhex(string_agg(v.hex, '' order by t.pos)) as body
from tokens t join vocabulary v using (id) group by text order by text
"""


class Tokenizer:
    """Encodes and decodes lists of texts by a table of ranks."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines() or [])}
        pairs = [
            ((self.ranks[t[:i]] << 20) | self.ranks[t[i:]], r)
            for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        self.merges = pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "id": pa.array([r for _, r in pairs], pa.int32())})
        self.vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]})
        self.db: duckdb.DuckDBPyConnection | None = None
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory of what was encoded and of the database, which the next query opens again."""
        self.known = {}
        if self.db is not None:
            self.db.close()
            self.db = None

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        """Result of a query that reads ``rows`` under a name, beside the merges and the vocabulary."""
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
            for kept, table in (("merges", self.merges), ("vocabulary", self.vocabulary)):
                self.db.register("source", table)
                self.db.execute(f"create table {kept} as select * from source")
                self.db.unregister("source")
        self.db.register(name, rows)
        out = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return out

    def _contract(self, pieces: list[str]) -> None:
        """Encode pieces not yet known."""
        raw = [p.encode() for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        start = np.cumsum(size) - size
        table = pa.table({
            "spot": (np.repeat(np.arange(len(raw)), size) << 32) | (np.arange(size.sum()) - np.repeat(start, size)),
            "id": self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)],
        })
        out = self._query(CONTRACT, "start", table)
        ids = out["id"].to_numpy().astype("<u4")
        cut = np.flatnonzero(np.diff(out["piece"].to_numpy())) + 1
        body, edges = ids.tobytes(), [0, *(cut * 4).tolist(), len(ids) * 4]
        self.known.update(zip(pieces, (body[a:b] for a, b in zip(edges, edges[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        known, ranks = self.known, self.ranks
        units = [UNIT.findall(t) for t in texts]
        new = set().union(*units).difference(known)
        parts = {u: self.split.findall(u) for u in new}
        open_pieces = []
        for piece in set().union(*parts.values()).difference(known):
            rank = ranks.get(piece.encode())
            if rank is None:
                open_pieces.append(piece)
            else:
                known[piece] = rank.to_bytes(4, "little")
        if open_pieces:
            self._contract(open_pieces)
        for unit, pieces in parts.items():
            if len(pieces) > 1:
                known[unit] = b"".join([known[p] for p in pieces])
        return [b"".join([known[u] for u in row]) for row in units]

    def decode(self, rows: list[bytes]) -> list[bytes]:
        """Bytes of each text from its token ids."""
        size = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        start = np.cumsum(size) - size
        table = pa.table({
            "text": np.repeat(np.arange(len(rows)), size),
            "pos": np.arange(size.sum()) - np.repeat(start, size),
            "id": np.frombuffer(b"".join(rows), "<u4").astype(np.int32),
        })
        found = self._query(JOIN_BYTES, "tokens", table)
        out = [b""] * len(rows)
        for i, body in zip(found["text"].to_pylist(), found["body"].to_pylist()):
            out[i] = body
        return out


@lru_cache(maxsize=2)
def tokenizer(rank_lines: bytes) -> Tokenizer:
    """One per worker process, which keeps the merge table for later tasks."""
    return Tokenizer(rank_lines)


def rank_file(path: str | None = None) -> bytes:
    """Content of a rank file: ``path``, or the default one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def _sliced(items: list, most: int) -> Iterator[list]:
    """Runs of items whose lengths sum to about ``most``; a longer item is a run of its own."""
    run, size = [], 0
    for item in items:
        if run and size + len(item) > most:
            yield run
            run, size = [], 0
        run.append(item)
        size += len(item)
    if run:
        yield run


ENCODE, DECODE = ("encode", SLICE_CHARS), ("decode", 4 * SLICE_TOKENS)


def _add_columns(df: DataFrame, steps: list[tuple[str, str, tuple[str, int]]], ranks: bytes) -> DataFrame:
    """Add binary columns in one pass; a step is (source, into, what to do), and may read what one before it made."""
    df = df.drop(*[into for _, into, _ in steps])
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @frees_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer(shared.value)
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            for source, into, (action, most) in steps:
                values = batch.column(source).to_pylist()
                done = [out for part in _sliced(values, most) for out in getattr(table, action)(part)]
                batch = pa.RecordBatch.from_arrays([*batch.columns, pa.array(done, pa.binary())], [*batch.schema.names, into])
            yield batch
        table.forget()

    return df.mapInArrow(add, StructType([*df.schema.fields, *[StructField(into, BinaryType()) for _, into, _ in steps]]))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column, as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file. Null and empty texts have no
    tokens (empty ids). An existing column named ``into`` is replaced.
    """
    return _add_columns(docs.withColumn(text, text_or_empty(text)), [(text, into, ENCODE)], ranks)


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null ids give none."""
    return _add_columns(df.withColumn(ids, F.coalesce(F.col(ids), F.lit(b""))), [(ids, into, DECODE)], ranks)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ids and decoded to documents, as the two functions above do one after the other, in one worker."""
    filled = docs.withColumn("text", text_or_empty())
    return _add_columns(filled, [("text", "ids", ENCODE), ("ids", "decoded", DECODE)], ranks)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    decoded = encode_and_decode(read(spark, source_dir, "documents").select("doc_id", "text"), rank_file())
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
