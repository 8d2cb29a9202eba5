"""Near-duplicate texts: an exact Jaccard join over word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Links are found by prefix filtering under several
global orders of the shingles, and only pairs that pass every order are
compared in full:

1. by fingerprint. Of a set of ``n`` shingles only the first ``n - ceil(t n) +
   e(n)`` take part, where ``e(n)`` is a tenth of ``n``: two linked documents
   share at least ``e(t n)`` of them. A document that shares fewer with all
   others together has no link.
2. by number of documents that have the shingle, rarest first. Within those
   prefixes linked documents also share one of the rarest, so only these make
   candidates. Passages that many documents quote come last and drop out.
3. by fingerprint, descending. Candidates must share one of the largest too.

Copies of one text (equal sets) are a single member of the join. Documents with
a common rare shingle are not paired with each other: each is compared with one
pivot, so a large group of near copies costs as many comparisons as it has
members. Only groups that these links leave in several components are then
compared across components: small ones pair by pair, large ones in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import block_pairs
from .components import components
from .storage import discard, in_parts, keep, new_folder
from .words import shingle_sets

WORDS = 5
PERCENT = 75  # least similarity
EXTRA = 10  # percent of a set by which its first prefix is longer
BLOCK = 512  # documents compared at a time
SMALL = 32  # documents with a common rare shingle that are compared pair by pair


def _sure(n, percent):
    """Shingles that a set of ``n`` has in common with any linked set, at least."""
    return -(-n * percent // 100)


def _extra(n):
    return np.maximum(1, -(-n * EXTRA // 100))


def _sketches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for part in in_parts([batch]):
                sets = shingle_sets(part.column(1), words)
                n = np.array([len(s) for s in sets], np.int64)
                ends = np.minimum(n, n - _sure(n, percent) + _extra(n))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                prefixes = []
                for s, end, digest in zip(sets, ends, digests):  # copies in one batch: one of them is enough
                    prefixes.append(None if digest in seen or not len(s) else s[:end].view(np.int64))
                    seen.add(digest)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(digests, pa.binary()),
                     pa.array(prefixes, pa.list_(pa.int64()))], ["doc", "n", "digest", "prefix"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])
    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def _linked(percent: int):
    """Keep the pairs whose sets share a large fingerprint and are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keeps = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                tail = _common(a[_sure(len(a), percent) - 1:], b[_sure(len(b), percent) - 1:])
                same = _common(a, b) if tail else 0
                keeps.append(100 * same >= percent * (len(a) + len(b) - same))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keeps, pa.bool_()))
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    found = np.zeros((len(left), len(right)), np.float32)
    tokens = [np.concatenate(s) for s in (left, right)]
    owners = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    common = np.intersect1d(np.unique(tokens[0]), np.unique(tokens[1]), assume_unique=True)
    places = []
    for t in tokens:
        at = np.minimum(np.searchsorted(common, t), max(0, len(common) - 1))
        places.append(np.where(common[at] == t, at, -1) if len(common) else np.full(len(t), -1))
    for start in range(0, len(common), width):
        sides = []
        for s, place, owner in zip((left, right), places, owners):
            here = (place >= start) & (place < start + width)
            side = np.zeros((len(s), width), np.float32)
            side[owner[here], place[here] - start] = 1
            sides.append(side)
        found += sides[0] @ sides[1].T
    return found


def _across(percent: int):
    """Links of one pair of blocks, enough of them to connect all that belongs together."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["side", "doc"])
        left, right = group[group.side == 0], group[group.side == group.side.max()]
        sets = [[np.frombuffer(x, np.uint64) for x in side.shingles] for side in (left, right)]
        if not sets[0] or not sets[1]:
            return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
        same = overlaps(*sets)
        union = np.array([len(s) for s in sets[0]])[:, None] + np.array([len(s) for s in sets[1]])[None, :] - same
        i, j = np.nonzero(100 * same >= percent * union)
        ids, others = left.doc.to_numpy()[i], right.doc.to_numpy()[j]
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        kept = []
        for a, b in zip(ids.tolist(), others.tolist()):
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                kept.append((a, b))
        return pd.DataFrame(kept, columns=["a", "b"]).astype("int64")
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A null or empty text has no shingles and no links; a text of
    fewer than ``words`` words has one shingle, its whole sequence. Repeated
    rows are copies of each other and each returned. A null id links with
    nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    folder = new_folder(docs.sparkSession, "sketches")  # the largest table made here; it goes as soon as it has served
    sketches = keep(texts.mapInArrow(_sketches(words, percent), "doc bigint, n bigint, digest binary, prefix array<bigint>"),
                    "sketches", folder)
    alone = keep(sketches.where("n = 0 or doc is null").select("doc", "n", F.col("doc").alias("component")), "alone")

    # equal sets: one class, known by its smallest document
    sized = sketches.where("n > 0 and doc is not null")
    classes = sized.groupBy("digest").agg(F.min("doc").alias("class"))
    members = keep(sized.select("doc", "n", "digest").join(classes, "digest").select("doc", "n", "class"), "classes")

    # first order: the prefix shingles that several documents share, with the number of documents
    held = sized.select("doc", F.explode("prefix").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    postings = held.join(shared, "shingle")

    # second order: of these, each document's rarest
    extra = lambda n: F.greatest(F.lit(1), F.ceil(n * EXTRA / 100))
    need = extra(F.ceil(F.col("n") * percent / 100))
    ranked = postings.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("s"))
    ranked = ranked.join(members.distinct(), "doc").where(F.size("s") >= need)
    rare = F.explode(F.slice("s", F.lit(1), (F.size("s") - need + 1).cast("int"))).alias("s")
    rare = ranked.select("class", "n", rare).select(F.col("class").alias("doc"), "n", "s.shingle")
    rare = keep(rare.distinct(), "rare")  # a class may have been seen in several tasks
    discard(docs.sparkSession, folder)

    # every document against the pivot of each of its rare shingles
    pivot = F.min(F.struct(F.xxhash64("doc").alias("rank"), "doc", "n")).alias("pivot")
    pivots = rare.groupBy("shingle").agg(pivot, F.count("*").alias("docs")).where("docs > 1")
    met = rare.join(pivots, "shingle").select("doc", "n", F.col("pivot.doc").alias("pivot"), F.col("pivot.n").alias("m"))
    alike = f"doc <> pivot and 100 * least(n, m) >= {percent} * greatest(n, m)"
    pairs = keep(met.where(alike).select("doc", "pivot").distinct(), "pairs")
    wanted = rare.join(pivots.select("shingle"), "shingle").select("doc").distinct()
    sets = keep(texts.join(wanted, "doc", "left_semi").mapInArrow(_sets(words), "doc bigint, shingles binary").distinct(), "sets")

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets, "doc").withColumnRenamed("shingles", "x")
        both = both.join(sets.select(F.col("doc").alias("pivot"), F.col("shingles").alias("y")), "pivot")
        return keep(both.select("doc", "pivot", "x", "y").mapInArrow(_linked(percent), "a bigint, b bigint"), "near")

    links = compared(pairs)

    # shingles whose documents are still in several components: compare across these
    found = components(links, "a", "b")
    parts = rare.join(found, rare.doc == found.node, "left")
    parts = keep(parts.select("doc", "n", "shingle", F.coalesce("component", "doc").alias("part")), "parts")
    split = parts.groupBy("shingle").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("docs"))
    split = split.where("least < most")
    few = parts.join(split.where(F.col("docs") <= SMALL), "shingle").select("shingle", "doc", "n", "part")
    others = few.select("shingle", F.col("doc").alias("pivot"), F.col("n").alias("m"), F.col("part").alias("other"))
    new = few.join(others, "shingle").where("doc < pivot and part <> other").where(alike).select("doc", "pivot").distinct()
    links = links.unionByName(compared(keep(new, "pairs")))
    many = parts.join(split.where(F.col("docs") > SMALL), "shingle")
    open_parts = keep(many.select("doc", "part", "least").distinct(), "open")
    families = components(open_parts, "part", "least").withColumnRenamed("component", "grp")
    open_docs = open_parts.select("doc", "part").distinct().join(families, F.col("part") == F.col("node"))
    dealt = block_pairs(open_docs.select("grp", "part", F.col("doc").alias("item")), BLOCK, skip_within=True)
    dealt = dealt.join(sets, F.col("item") == F.col("doc")).select("grp", "left", "right", "side", "doc", "shingles")
    more = dealt.groupBy("grp", "left", "right").applyInPandas(_across(percent), "a bigint, b bigint")

    found = components(links.unionByName(more), "a", "b")
    result = members.join(found, F.col("class") == F.col("node"), "left")
    result = result.select("doc", "n", F.coalesce("component", "class").alias("component"))
    return result.unionByName(alone).select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                                            F.col("component").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
