"""Packing tokenized documents into training sequences of fixed length, best fit decreasing.

Pieces are taken longest first; each goes to the open sequence with the least
room that still holds it, found in a segment tree over remaining capacities.
Pieces of one length are interchangeable, so the placement is worked out from
the number of pieces per length (at most ``capacity`` numbers) and says, for
runs of equal pieces, which sequences take them. The pieces themselves never
leave the executors: each looks up its place by its length and its rank among
the pieces of that length. The result is the one that placing them one by one
would give.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import keep, once_per_worker

CAPACITY = 2048
VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 400_000  # words whose tokens a worker keeps

# how the byte-level vocabulary cuts a text before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class _Words(dict):
    """Tokens of words with the white space before them, as little-endian 32-bit ids.

    The vocabulary never merges across the start of such a word, so a text's
    tokens are those of its words, one after the other.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        vocabulary = model["model"]["vocab"]
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in model["added_tokens"]}
        self.apart = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if all(c in shown for c in token)}
        for token in self.added:  # found in the text before it is split into words
            ranks.pop(token.encode(), None)
        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return tokens


def token_ids(text: str | None, vocabulary: str) -> bytes:
    """The ids of a whole text, 4 bytes each."""
    words = once_per_worker(f"tokens of {vocabulary}", lambda: _Words(vocabulary))
    parts = words.apart.split(text or "") if words.apart else [text or ""]
    return b"".join(words.added[part] if i % 2 else b"".join(map(words.__getitem__, _WORDS.findall(part)))
                    for i, part in enumerate(parts))


def _pieces(vocabulary: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(token_ids(text.as_py(), vocabulary) + bytes(4))
                tokens = len(ids) // 4
                end, start, piece = (tokens - 1) % capacity + 1, 0, 0
                while start < tokens:
                    part = ids[4 * start:4 * end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(part), bytes(part) if with_ids else None))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
           with_ids: bool = False) -> DataFrame:
    """Documents as token pieces: (doc_id, piece, start, length, ids_crc32, ids).

    Every document ends with id 0; a null or empty text is that id alone. Only
    documents longer than ``capacity`` are cut, the first piece being the
    shorter one. ``ids`` (little-endian 32-bit) is null unless asked for.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    return rows.mapInArrow(_pieces(vocabulary, capacity, with_ids),
                           "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint, ids binary")


class _Rooms:
    """Open sequences by remaining capacity, with a segment tree over the capacities in use."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.width
        self.used[at] = bool(self.runs[room])
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity in use that holds ``length``."""
        at = length + self.width
        while not self.used[at]:
            while at & 1:  # a right child: go on from the parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.width


def placement(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best fit decreasing puts ``counts[length]`` pieces of each length.

    One row per run of equal pieces: length, rank of its first piece, pieces
    per sequence, first sequence, offset in it.
    """
    rooms, plan, sequences = _Rooms(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, n = sequences, -(-left // each)
                sequences += n
            else:
                each = room // length
                first, n = rooms.take(room)
            plan.append((length, rank, each, first, capacity - room))
            full = min(n, left // each)
            rest = min(left - full * each, each) if full < n else 0
            rooms.add(room - each * length, first, full)
            if rest:
                rooms.add(room - rest * length, first + full, 1)
            rooms.add(room, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = plan[:, 0]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            low, high = np.searchsorted(lengths, length), np.searchsorted(lengths, length, side="right")
            while (wide := high - low > 1).any():  # the last run of that length that starts at or before the rank
                middle = (low + high) // 2
                after = plan[middle, 1] > rank
                high, low = np.where(wide & after, middle, high), np.where(wide & ~after, middle, low)
            _, start, each, first, offset = plan[low].T
            place = rank - start
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(first + place // each), pa.array(offset + place % each * length)],
                [*names, "sequence_id", "offset"])
    return run


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``pieces``: as few sequences as best fit decreasing finds.

    Offsets in a sequence leave no gap. Rows of lengths outside 1 to
    ``capacity`` do not occur in ``pieces``.
    """
    width = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * width)))
    shares = keep(parts.groupBy("length", "share").agg(F.count("*").alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = parts.withColumn("own", F.row_number().over(own)).join(shares, ["length", "share"])
    ranked = ranked.select(*(c for c in parts.columns if c != "share"), (F.col("before") + F.col("own") - 1).alias("rank"))
    fields = ", ".join(f"`{n}` {t}" for n, t in ranked.dtypes if n != "rank")
    return ranked.mapInArrow(_place(placement(counts, capacity)), f"{fields}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, from pieces made with their ids."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))


def pack_table(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack ``docs``; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(keep(pieces(docs, vocabulary, capacity).drop("ids"), "pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2,048 tokens."""
    return pack_table(spark.read.parquet(f"{data_dir}/documents.parquet"))
