"""What each filter of a chain removes, in every order the filters can be applied.

A document either fails or passes each of the five filters, so every part of
the corpus is described by 2x2x2x2x2 counts. These are all that the audit
needs: one tensor contraction selects, along each filter's axis, the documents
that pass, fail or either, for all steps of all 120 orders at once. Texts are
read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT = 80  # per cent of the words
MAX_CAPITALS = 10  # per cent of the characters
SYMBOLS = re.compile("[#$%&*|]")
CAPITALS = bytes(range(65, 91))

PASS, FAIL, ANY = (1, 0), (0, 1), (1, 1)
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_filters(text: str | None) -> int:
    """The filters that a text fails on its own, as bits: A 1, B 2, C 4, D 8."""
    text = text or ""
    data = text.encode()
    words = data.split()
    return ((len(words) < MIN_WORDS)
            + 2 * (100 * len(set(words)) < MIN_DISTINCT * len(words))
            + 4 * (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS * len(text))
            + 8 * (SYMBOLS.search(text) is not None))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        fails = pa.array([failed_filters(t) for t in texts], pa.int32())
        digests = pa.array([xxhash.xxh3_128_digest((t or "").encode()) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fails, digests],
                                         ["doc_id", "part", "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, docs, good, toxic): documents per part and set of failed filters.

    Filter E fails for a text that a document with a smaller id has as well.
    Copies are counted before they meet, so no task receives a large group of
    them row by row.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = texts.mapInArrow(_judge, "doc_id bigint, part string, fails int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    per_id = judged.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "n")  # a missing id comes last
    copies = per_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(order).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    # without any id in the group, no row has a smaller one to repeat
    own = F.when(smallest.isNull(), F.col("n")).when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(F.lit(0))
    copies = copies.withColumn("originals", own)
    kinds = F.explode(F.array(F.struct("fails", F.col("originals").alias("n")),
                              F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    counts = copies.select("part", "good", "toxic", kinds.alias("k")).groupBy("part", "k.fails")
    n = F.col("k.n")
    return counts.agg(F.sum(n).alias("docs"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def _contract(tensors: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of each tensor over the documents chosen along each filter's axis, one row per choice."""
    by_axis = np.array(choices, np.int64).transpose(1, 0, 2)
    return np.einsum("tabcde,na,nb,nc,nd,ne->nt", tensors, *by_axis)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its at most 32 rows of ``failure_counts``."""
    flat = np.zeros((3, 32), np.int64)
    flat[:, counts["fails"]] = counts[["docs", "good", "toxic"]].to_numpy().T
    tensors = flat.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1)  # the lowest bit is the first axis
    steps = [(order, step) for order in permutations(range(5)) for step in range(5)]

    def choose(own: tuple[int, int], before: tuple[int, int], after: tuple[int, int]) -> list[list[tuple[int, int]]]:
        return [[own if axis == order[step] else before if axis in order[:step] else after for axis in range(5)]
                for order, step in steps]

    removed = _contract(tensors, choose(FAIL, PASS, ANY))
    kept = _contract(tensors, choose(PASS, PASS, ANY))
    failing = _contract(tensors, choose(FAIL, ANY, ANY))
    unique = _contract(tensors, choose(FAIL, PASS, PASS))
    used = np.array([order[step] for order, step in steps])
    total = np.zeros(5, np.int64)
    np.add.at(total, used, removed[:, 0])
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": ["".join(FILTERS[f] for f in order) for order, _ in steps],
        "step": [step + 1 for _, step in steps], "kept": kept[:, 0], "removed": removed[:, 0],
        "redundant": failing[:, 0] - removed[:, 0], "unique_fails": unique[:, 0], "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2], "shapley": total[used],
    })


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``docs`` has ``doc_id``, ``lang`` (the part; null counts as empty) and
    ``text`` (null counts as empty). ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; a document is good or toxic if any of its rows says 1, and
    neither without one. Repeated rows of one id are not copies of each other;
    a null id comes after all others. An empty table has no parts.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_part, AUDIT)


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over the ``documents``."""
    return audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
