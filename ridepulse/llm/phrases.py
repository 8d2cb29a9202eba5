"""Removing passages that already stand in an earlier document.

A passage is ``window`` consecutive words. Three passes over the documents,
which are shuffled only once, into shards of bounded size:

1. Candidates: each window is represented by the smallest fingerprint among its
   runs of ``SEED`` words. Neighbouring windows mostly share it, so only about
   a fifth as many fingerprints are compared across the corpus. Windows whose
   fingerprint occurs in one document only cannot recur.
2. Confirmation: the remaining windows are compared in full, by a 64-bit
   fingerprint, which gives the smallest ``doc_id`` that holds each.
3. Removal: each shard compiles the recurring passages that its documents hold
   into an Aho-Corasick automaton, and runs all of its documents through it to
   locate every occurrence. Occurrences are compared word for word.

The automaton reads a word as one of ``2 ** SYMBOL_BITS`` letters, which keeps its nodes
narrow; passages that share all letters share a node and are told apart by
their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import EXACT, ngram_hashes, word_hashes

WINDOW = 13
SEED = 5
SYMBOL_BITS = 5
SHARD_BYTES = 4 << 20  # text per shard; bounds the memory of a task and the size of its automaton
_LAST = np.iinfo(np.int64).max  # stands for a missing id, which comes after all others


class _Passages:
    """All windows of the documents of a table, with the document each starts in."""

    def __init__(self, docs: pa.Table | pa.RecordBatch, window: int):
        text = docs.column("text")
        self.words, self.bounds = word_hashes(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text, EXACT)
        owner = np.repeat(np.arange(docs.num_rows), np.diff(self.bounds))
        self.places = np.flatnonzero(owner[:max(0, len(owner) - window + 1)] == owner[window - 1:])
        self.rows = owner[self.places]
        self.docs = docs.column("doc_id").fill_null(_LAST).to_numpy()[self.rows]
        runs = ngram_hashes(self.words, min(SEED, window))
        n = max(0, len(owner) - window + 1)
        seeds = runs[:n].copy()
        for k in range(1, window - min(SEED, window) + 1):
            np.minimum(seeds, runs[k:k + n], out=seeds)
        self.seeds = seeds[self.places]


def _per_key(keys: np.ndarray, docs: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key (of a group) occurs first, its smallest document and whether it has others."""
    order = np.lexsort((docs, keys) if groups is None else (docs, keys, groups))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    if groups is not None:
        new[1:] |= groups[order][1:] != groups[order][:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    return order[first], docs[order[first]], docs[order[first]] < docs[order[last]]


def _seeds(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Passages(batch, window)
            changed = np.ones(len(found.seeds), bool)
            changed[1:] = (found.seeds[1:] != found.seeds[:-1]) | (found.rows[1:] != found.rows[:-1])
            seeds, shards = found.seeds[changed], batch.column("shard").to_numpy()[found.rows[changed]]
            at, low, others = _per_key(seeds, found.docs[changed], shards)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (seeds[at].view(np.int64), low, others)],
                                             ["seed", "low", "others"])

    return run


def _confirm(window: int):
    def run(docs: pa.Table, seeds: pa.Table) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # places count words in this order
        found = _Passages(docs, window)
        known = np.isin(found.seeds.view(np.int64), seeds.column("seed").to_numpy())
        places = found.places[known]
        windows = ngram_hashes(found.words, window)[places].view(np.int64)
        at, low, others = _per_key(windows, found.docs[known])
        return pa.table({"passage": windows[at], "place": places[at], "low": low, "others": others})

    return run


def _remove(window: int):
    def run(docs: pa.Table, passages: pa.Table) -> pa.Table:
        import ahocorasick

        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        hashes, bounds = word_hashes(docs.column("text").combine_chunks(), EXACT)
        letters = (hashes >> np.uint64(64 - SYMBOL_BITS)).astype(np.uint8).tobytes().decode("latin-1")
        words = [word for text in docs.column("text").to_pylist() for word in (text or "").encode().split()]
        automaton = ahocorasick.Automaton()
        for place, first in zip(passages.column("place").to_pylist(), passages.column("first").to_pylist()):
            key = letters[place:place + window]
            known = automaton.get(key, None)
            if known is None:
                automaton.add_word(key, [(place, first)])
            else:
                known.append((place, first))
        automaton.make_automaton()
        kept, removed, whole = [], [], b"\0" * window
        for doc, begin, end in zip(docs.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            keep = bytearray(b"\1") * (end - begin)
            if len(automaton) and end - begin >= window:
                for last, known in automaton.iter(letters[begin:end]):
                    at = begin + last - window + 1
                    for place, first in known:
                        if (doc is None or first < doc) and words[at:at + window] == words[place:place + window]:
                            keep[at - begin:at - begin + window] = whole
            kept.append(b" ".join(compress(words[begin:end], keep)).decode())
            removed.append(keep.count(0))
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": np.diff(bounds), "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(kept, pa.string())})

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row: its text without passages of earlier documents.

    A word goes if it is in a window of ``window`` words that also starts in a
    document with a smaller id; windows are judged on the texts as given. The
    words that stay are joined by one space. Words are runs of characters
    other than ASCII white space and compare exactly. A null or empty text has
    no words. Rows of one id do not take words from each other; a null id comes
    after all others. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def shard(doc: Column) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(size // shard_bytes + 1)).alias("shard")

    # one shuffle of the texts, read by all three passes; what they report needs only a document to tell its shard
    sharded = texts.select("doc_id", "text", shard(F.coalesce("doc_id", F.lit(_LAST)))).repartition("shard")

    seeds = sharded.mapInArrow(_seeds(window), "seed bigint, low bigint, others boolean")
    same = Window.partitionBy("seed")
    recurs = F.max("others").over(same) | (F.min("low").over(same) < F.max("low").over(same))
    seeds = seeds.withColumn("recurs", recurs).where("recurs").select(shard(F.col("low")), "seed")

    passages = sharded.groupBy("shard").cogroup(seeds.groupBy("shard")).applyInArrow(
        _confirm(window), "passage bigint, place bigint, low bigint, others boolean")
    passages = passages.withColumn("first", F.min("low").over(Window.partitionBy("passage")))
    passages = passages.where("others or low > first").select(shard(F.col("low")), "place", "first")

    return sharded.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(
        _remove(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the ``documents`` of passages that earlier ones hold, with a digest of what is left."""
    cleared = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleared.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
