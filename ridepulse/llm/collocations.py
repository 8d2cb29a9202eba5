"""Phrases whose words occur together far more often than apart.

Phrases are counted length by length. A phrase of ``k + 1`` words can only be
frequent if both phrases of ``k`` words in it are, so each pass over the texts
counts just those. Within a task:

- the ``RANKED`` most frequent phrases of ``k`` words, and the most frequent words,
  are numbered by rank. A phrase made of two numbered parts falls into a square
  tile of (rank, rank) cells; busy tiles are dense arrays filled by counting
  addresses directly;
- all others are counted as coordinates, by sorting their fingerprints.

Frequent phrases are then ranked again and take the place of the words in the
next pass. Which phrases were frequent is sent to the tasks as a bitmap of fixed
size. Like any hashed filter it lets some others through, which costs work but
changes nothing: every phrase is summed up by its text afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import keep
from .words import EXACT, hash_words, mix, ngram_hashes

LONGEST = 4
LEAST = 30  # occurrences of a candidate
ABSORBED = 80  # per cent of a phrase's occurrences that, inside one longer phrase, make it redundant
SCALE = 2_000_000
TOP = 2000

RANKED = 2048
TILE = 1024  # ranks along each side of a tile
BUSY = 16  # a tile is dense from one entry in so many cells
FILTER_BITS = 27
BLOCK = 4 << 20  # bytes of text counted at a time
SLICE = 1 << 20  # bytes fingerprinted at a time

_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BREAKS = _STOPS.copy()
_BREAKS[[9, 32]] = True
_WORD = re.compile(rb"[^ \t.,;:!?\n-\r]+")
_COUNTS = "lang string, phrase string, n bigint"


def _slices(text: bytes, size: int) -> Iterator[bytes]:
    """A long text in parts between words, each starting with the ``size - 1`` words before it.

    So every phrase of ``size`` words lies in exactly one part.
    """
    at, goal = 0, SLICE
    while len(text) - at > goal:
        words = [m.span() for m in _WORD.finditer(text, at, at + goal)][:-1]  # the last may be cut
        if len(words) < size:
            goal *= 2
            continue
        yield text[at:words[-1][1]]
        at, goal = (words[1 - size][0] if size > 1 else words[-1][1]), SLICE
    yield text[at:]


class _Block:
    """Words of some texts in order: where they stand, their fingerprints, pieces and languages."""

    def __init__(self, texts: list[tuple[int, bytes]], seeds: np.ndarray):
        parts, base, piece, group, size = [], 0, 0, [], 0
        for i, (lang, text) in enumerate(texts):
            group.append((lang, text))
            size += len(text) + 1
            if size >= SLICE or i == len(texts) - 1:
                data = np.frombuffer(b"\n".join(t for _, t in group) + b"\n", np.uint8)
                starts, keys = hash_words(data, _BREAKS, EXACT)
                gaps = np.diff(_BREAKS[data].view(np.int8), prepend=1)
                ends = np.flatnonzero(gaps == 1)
                stops = np.cumsum(_STOPS[data])
                owner = np.searchsorted(np.cumsum([len(t) + 1 for _, t in group]), starts, side="right")
                langs = np.array([lang for lang, _ in group])[owner]
                parts.append((starts + base, ends + base, mix(keys + seeds[langs]), stops[starts] + piece, langs))
                base, piece, group, size = base + len(data), piece + int(stops[-1]) + 1, [], 0
        self.data = b"\n".join(t for _, t in texts) + b"\n"
        self.starts, self.ends, self.keys, self.pieces, self.langs = (np.concatenate(p) for p in zip(*parts))

    def phrase(self, i: int, size: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i + size - 1]].split()).decode()


def _blocks(batches: Iterator[pa.RecordBatch], size: int, langs: dict[str, int]) -> Iterator[_Block]:
    """The texts of a task, lower-cased, in blocks of bounded size; ``langs`` numbers the languages met."""
    held, held_size = [], 0

    def block() -> _Block:
        return _Block(held, np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64))

    for batch in batches:
        for lang, text in ((lang.as_py(), text.as_py()) for lang, text in zip(batch.column(0), batch.column(1))):
            number = langs.setdefault(lang, len(langs))
            for part in _slices((text or "").encode().lower(), size):
                held.append((number, part))
                held_size += len(part)
                if held_size >= BLOCK:
                    yield block()
                    held, held_size = [], 0
    if held:
        yield block()


def _rows(langs: list[str], phrases: list[str | None], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())],
                                      ["lang", "phrase", "n"])


def _sorted_counts(block: _Block, at: np.ndarray, size: int, names: list[str]) -> pa.RecordBatch:
    """Occurrences per distinct phrase of ``size`` words that starts at one of the words ``at``."""
    _, first, counts = np.unique(ngram_hashes(block.keys, size)[at], return_index=True, return_counts=True)
    first = at[first]
    return _rows([names[k] for k in block.langs[first]], [block.phrase(i, size) for i in first.tolist()], counts.tolist())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words as the null phrase."""
    langs: dict[str, int] = {}
    for block in _blocks(batches, 1, langs):
        names = list(langs)
        yield _sorted_counts(block, np.arange(len(block.keys)), 1, names)
        total = np.bincount(block.langs, minlength=len(names)).tolist()
        yield _rows(names, [None] * len(names), total)


class _Ranks:
    """Numbers the most frequent phrases; any other has the number -1."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


class _Tiles:
    """Dense counts of phrases made of two ranked parts, kept for a whole task."""

    def __init__(self) -> None:
        self.counts: dict[int, np.ndarray] = {}
        self.left: dict[int, tuple[str, str]] = {}
        self.right: dict[int, str] = {}

    def add(self, block: _Block, at: np.ndarray, size: int, left: np.ndarray, right: np.ndarray, names: list[str]) -> np.ndarray:
        """Count the phrases of busy tiles; returns which of ``at`` were counted."""
        across = RANKED // TILE
        tiles = np.where((left >= 0) & (right >= 0), left // TILE * across + right // TILE, -1)
        sizes = np.bincount(tiles + 1, minlength=across * across + 1)[1:]
        done = np.zeros(len(at), bool)
        for tile in np.flatnonzero(sizes).tolist():
            if tile in self.counts or sizes[tile] * BUSY >= TILE * TILE:
                mine = tiles == tile
                cells = np.bincount(left[mine] % TILE * TILE + right[mine] % TILE, minlength=TILE * TILE)
                self.counts[tile] = self.counts[tile] + cells if tile in self.counts else cells
                done |= mine
        for ranks, known, text in ((left, self.left, lambda i: (names[block.langs[i]], block.phrase(i, size - 1))),
                                   (right, self.right, lambda i: block.phrase(i + size - 1, 1))):
            place = np.full(RANKED, -1)
            place[ranks[done]] = at[done]
            for rank in np.flatnonzero(place >= 0).tolist():
                if rank not in known:
                    known[rank] = text(int(place[rank]))
        return done

    def rows(self) -> Iterator[pa.RecordBatch]:
        for tile, counts in self.counts.items():
            used = np.flatnonzero(counts)
            left, right = used // TILE + tile // (RANKED // TILE) * TILE, used % TILE + tile % (RANKED // TILE) * TILE
            parts = [self.left[i] for i in left.tolist()]
            phrases = [f"{text} {self.right[j]}" for (_, text), j in zip(parts, right.tolist())]
            yield _rows([lang for lang, _ in parts], phrases, counts[used].tolist())


def _count_phrases(size: int, frequent, shorter, words):
    """Counts phrases of ``size`` words whose two parts of one word less pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, shorter_ranks, word_ranks = frequent.value, _Ranks(shorter.value), _Ranks(words.value)
        langs: dict[str, int] = {}
        tiles = _Tiles()
        for block in _blocks(batches, size, langs):
            if len(block.keys) < size:
                continue
            parts = ngram_hashes(block.keys, size - 1) if size > 2 else block.keys
            slot = parts >> np.uint64(64 - FILTER_BITS)
            known = passes[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
            together = block.pieces[size - 1:] == block.pieces[:len(block.pieces) - size + 1]
            at = np.flatnonzero(known[:-1] & known[1:] & together)
            names = list(langs)
            done = tiles.add(block, at, size, shorter_ranks(parts[at]), word_ranks(block.keys[at + size - 1]), names)
            yield _sorted_counts(block, at[~done], size, names)
        yield from tiles.rows()

    return run


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the fingerprint that the counting passes give a phrase."""
    for batch in batches:
        if batch.num_rows:
            langs: dict[str, int] = {}
            numbers = [langs.setdefault(lang, len(langs)) for lang in batch.column(0).to_pylist()]
            texts = [text.encode() for text in batch.column(1).to_pylist()]
            block = _Block(list(zip(numbers, texts)), np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64))
            size = len(texts[0].split(b" "))  # all phrases of a table have the same length
            keys = block.keys if size == 1 else ngram_hashes(block.keys, size)[::size]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2)], ["key", "n"])


def _share(frequent: DataFrame):
    """Broadcasts of the filter and the ranking of a table of frequent phrases, both of bounded size."""
    context = frequent.sparkSession.sparkContext
    keyed = frequent.select("lang", "phrase", "n").mapInArrow(_with_key, "key bigint, n bigint")
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    used = keyed.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    passes = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    passes[used.column("word").to_numpy()] = used.column("bits").to_numpy().view(np.uint64)
    top = keyed.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toArrow().column("key").to_numpy()
    return context.broadcast(passes), context.broadcast(top.view(np.uint64))


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of 1 to ``longest`` words, (lang, phrase, n, size), and all words per language, (lang, words)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    enough = f"n >= {least} or phrase is null"

    def total(counts: DataFrame, size: int) -> DataFrame:
        summed = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(enough)
        return keep(summed.withColumn("size", F.lit(size)), f"phrases-{size}")

    found = total(texts.mapInArrow(_count_words, _COUNTS), 1)
    words = found.where("phrase is null").select("lang", F.col("n").alias("words"))
    frequent = found = found.where("phrase is not null")
    passes, ranks = _share(frequent)
    word_ranks = ranks
    for size in range(2, longest + 1):
        frequent = total(texts.mapInArrow(_count_phrases(size, passes, ranks, word_ranks), _COUNTS), size)
        found = found.unionByName(frequent)
        if size < longest:
            passes, ranks = _share(frequent)
    return found, words


def _part(words: str, count: str) -> F.Column:
    return F.expr(f"substring_index({words}, ' ', {count})")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; phrases
    lie within such a piece. ``a`` counts a phrase, ``l`` and ``r`` its two parts at
    the cut with the lowest score, ``floor(2000000 * a / (l + r))``, and ``n`` all words
    of the language. Phrases that mostly occur inside one longer phrase are
    left out. Ties go to the more frequent phrase, then to the smaller text.
    A null ``lang`` counts as ``und``, a null text as empty; repeated rows count
    each time; other columns are ignored.
    """
    counts, words = phrase_counts(docs, least)
    found = counts.where("size > 1").withColumnRenamed("n", "a")

    # phrases inside longer ones, with the most frequent of these
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(0, size - k), "
                   "i -> array_join(slice(split(phrase, ' '), i + 1, k), ' '))))")
    longer = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    wide = "cast({} as decimal(19, 0))".format
    absorbed = F.expr(f"100 * {wide('around')} >= {ABSORBED} * {wide('a')}")
    found = found.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    cuts = found.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("head", _part("phrase", "k")).withColumn("tail", _part("phrase", "k - size"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"(cast({SCALE} as decimal(10, 0)) * {wide('a')}) div ({wide('l')} + {wide('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)  # no task ranks a whole language
    best = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return best.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the collocations of the ``documents`` per language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
