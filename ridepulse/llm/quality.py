"""Choosing documents that resemble good text, by importance resampling.

Two generative models describe texts as bags of hashed n-grams (runs of three
bytes, and pairs of words): one is estimated from target texts, one from the
raw corpus. The ratio of the two is a document's importance weight, and a sample
without replacement is drawn by Gumbel top-k: each document's log weight gets
noise from the Gumbel distribution, keyed by its id, and the k highest are taken
(Xie et al., 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import in_parts, keep
from .words import ngram_hashes, word_hashes

EXAMPLES = 10_000  # labelled documents that the target model is estimated from, at most
BUCKETS = 1 << 14  # for each kind of n-gram
SMOOTHING = 1.0
LOST = 0.002  # share of the target texts that may weigh less than the least weight wanted
BINS = 1000  # parts into which a range of keys is cut to find the k-th


def _buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's n-grams, repeated as often as they occur."""
    words, bounds = word_hashes(texts)
    pairs = (ngram_hashes(words, 2) >> np.uint64(50)).astype(np.int64) + BUCKETS
    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.uint32)
        runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435769) >> np.uint32(18)
        yield np.concatenate([runs.astype(np.int64), pairs[bounds[i]:max(bounds[i], bounds[i + 1] - 1)]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket in this task's texts: at most one row per bucket."""
    counts = np.zeros(2 * BUCKETS, np.int64)
    for batch in in_parts(batches):
        for buckets in _buckets(batch.column(0)):
            counts += np.bincount(buckets, minlength=2 * BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def ngram_model(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each bucket, within its kind of n-gram, over all ``texts``."""
    rows = texts.select(text_col).mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.full(2 * BUCKETS, SMOOTHING)
    for row in rows.collect():  # one per bucket
        counts[row["bucket"]] += row["n"]
    kinds = counts.reshape(2, BUCKETS)
    return np.log(kinds / kinds.sum(axis=1, keepdims=True)).ravel()


def log_weights(docs: DataFrame, target: np.ndarray, raw: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, log_weight) for every row; a null or empty text weighs 0."""
    rows = docs.select(F.col(text_col), F.col(id_col).cast("bigint").alias(id_col))
    return rows.mapInArrow(_weigher(target - raw, 0, [1]), f"`{id_col}` bigint, log_weight double")


def _weigher(ratio: np.ndarray, text: int, passed: list[int]):
    """Returns the columns at the places ``passed`` and the log weight of the text in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            weights = [float(ratio[buckets].sum()) for buckets in _buckets(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in passed], pa.array(weights, pa.float64())],
                                             [*[batch.schema.names[i] for i in passed], "log_weight"])

    return run


def _key(seed: int, id_col: str | Column) -> Column:
    """A row's log weight with noise from the Gumbel distribution, drawn by its id."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return F.col("log_weight") - F.log(-F.log(uniform))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Add ``selected``: whether a row is in a sample of ``k`` drawn without replacement by weight.

    The k-th highest key is found by counting keys in ever smaller ranges, so
    no task sorts the rows. Rows that repeat an id and a weight share their key
    and their fate, and may then exceed ``k``.
    """
    keyed = keep(weights.withColumn("key", _key(seed, id_col)), "keys")
    low, high, n = keyed.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= n or k <= 0:
        return keyed.withColumn("selected", F.lit(k > 0))
    above = 0  # keys over the range
    while low < high:
        step = (high - low) / BINS
        if low + step == low:
            break
        part = F.least(F.lit(BINS - 1), F.floor((F.col("key") - low) / step))
        bins = keyed.where(F.col("key").between(low, high)).groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for row in sorted(bins, key=lambda r: -r["part"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if above + row["n"] == k:
            break
    return keyed.withColumn("selected", F.col("key") >= low)


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(``id_col``, log_weight, key, selected) for every row of ``docs``.

    ``target`` holds the texts to resemble. Without ``k`` the sample is as
    large as the number of documents that weigh no less than all but a share
    ``LOST`` of the target texts: it leaves out what is unlike any of them.
    """
    return _draw(docs, target, k, seed, id_col, text_col)[0]


def sample_rows(docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``resample`` selects, with all their columns.

    Rows are weighed once more and compared with the least key in the sample,
    so texts are never joined or shuffled.
    """
    drawn, ratio = _draw(docs, target, k, seed, id_col, text_col)
    least = drawn.where("selected").agg(F.min("key")).first()[0]
    columns, place, ident = docs.columns, docs.columns.index(text_col), docs.columns.index(id_col)
    weighed = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # no name can clash with the weight
    schema = T.StructType([*weighed.schema.fields, T.StructField("log_weight", T.DoubleType())])
    weighed = weighed.mapInArrow(_weigher(ratio, place, list(range(len(columns)))), schema)
    key = _key(seed, F.col(f"c{ident}").cast("bigint"))
    return weighed.where(key >= F.lit(least).cast("double")).drop("log_weight").toDF(*columns)


def _draw(docs: DataFrame, target: DataFrame, k: int | None, seed: int, id_col: str, text_col: str) -> tuple[DataFrame, np.ndarray]:
    """The result of ``resample``, and the log ratio of the two models per bucket."""
    target = keep(target.select(text_col), "target")  # read twice, and often the result of a join
    goal = ngram_model(target, text_col)
    raw = ngram_model(docs, text_col)
    weights = keep(log_weights(docs, goal, raw, id_col, text_col), "weights")
    if k is None:
        known = log_weights(target.withColumn(id_col, F.lit(0)), goal, raw, id_col, text_col)
        least = known.agg(F.percentile_approx("log_weight", LOST, 10_000)).first()[0]
        k = weights.where(F.col("log_weight") >= (float("-inf") if least is None else least)).count()
    return gumbel_top_k(weights, k, seed, id_col), goal - raw


def good_examples(spark: SparkSession, data_dir: str, most: int = EXAMPLES) -> DataFrame:
    """Texts of documents labelled as good: at most ``most``, chosen by a hash of their ids."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return spark.read.parquet(f"{data_dir}/documents.parquet").join(F.broadcast(chosen), "doc_id").select("text")


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh the ``documents`` against those labelled as good and draw the sample."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), good_examples(spark, data_dir))
