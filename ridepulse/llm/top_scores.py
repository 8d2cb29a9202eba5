"""Exact top-k search by inner product, with a three-phase uniform threshold.

The components of every vector are split into a few parts; an item's score is
the sum of its parts' scores. The phases (Cao and Wang, 2004):

1. each part reports its best items per query. Their full scores give a score
   ``t`` that the k-th best item reaches at least.
2. an item can only reach ``t`` if one of its ``m`` parts scores at least
   ``t / m``. That cutoff goes to all blocks of vectors, which collect the items
   that pass it.
3. the remaining parts of these are scored, and the k best are exact.

Vectors are compared in blocks. A task holds a bounded group of query blocks,
blocks of items pass by, and only each query's best entries leave. The work is
the number of queries times the number of items; neither the traffic nor what
one process holds grows like that, and nothing is broadcast but cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .near_vectors import usable
from .storage import keep

K = 10
SCALE = 1024
PARTS = 4
QUERIES = 512  # queries in a block
ITEMS = 2048  # items in a block
HELD = 64  # blocks of queries that a task holds, about

_LEAST = -(2**63)
_FIELDS = "query_id bigint, vec_id bigint, score bigint"


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    return np.floor(scale * np.asarray(vectors.flatten(), np.float64)).reshape(len(vectors), -1)


def _pack(scale: int, rows: int):
    """Blocks of up to ``rows`` vectors of one length as whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                for start in range(0, len(at), rows):
                    part = batch.take(pa.array(at[start:start + rows]))
                    yield pa.RecordBatch.from_pydict({
                        "length": [int(length)], "ids": [part.column(0).to_numpy().astype(np.int64).tobytes()],
                        "vectors": [_whole(part.column(1), scale).tobytes()]})
    return run


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; Python's own numbers where doubles would round."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if most < 2**53:
        return a @ b.T
    whole = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (a, b)]
    return whole[0] @ whole[1].T


def _part_scores(q: np.ndarray, v: np.ndarray, parts: int) -> Iterator[np.ndarray]:
    """The scores of each part of the components; they are all doubles only if their sum is exact as well."""
    whole = product(np.abs(q).max(axis=0, initial=0)[None], np.abs(v).max(axis=0, initial=0)[None])
    exact = whole.dtype != object
    for dims in np.array_split(np.arange(q.shape[1]), parts):
        part = product(q[:, dims], v[:, dims])
        yield part if exact else np.array([[int(s) for s in row] for row in part], object).reshape(part.shape)


def _best(entries: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of (query, id, score) arrays, each query's ``k`` best entries."""
    queries, ids, scores = (np.concatenate(x) for x in zip(*entries))
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    order = order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]
    return tuple(np.concatenate(x)[order] for x in zip(*entries))


def _entries(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    i, j = np.nonzero(chosen)
    return queries[i], ids[j], scores[i, j].astype(np.int64)


def _comparable(scores: np.ndarray) -> np.ndarray:
    """Scores to rank by: doubles where these are exact, otherwise 64-bit whole numbers."""
    return np.clip(scores, _LEAST + 1, -_LEAST - 1).astype(np.int64) if scores.dtype == object else scores


def _top(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Marks each row's ``k`` highest scores among the ``allowed`` ones, ties to smaller ids."""
    if np.count_nonzero(allowed, axis=1).max(initial=0) <= k:
        return allowed
    scores = np.where(allowed, scores, _LEAST if scores.dtype == np.int64 else -np.inf)
    edge = np.partition(scores, -k, axis=1)[:, -k]
    chosen = np.zeros(scores.shape, bool)
    for row in range(len(scores)):
        sure, ties = np.flatnonzero(scores[row] > edge[row]), np.flatnonzero(scores[row] == edge[row])
        chosen[row, sure] = True
        chosen[row, ties[np.argsort(ids[ties], kind="stable")[:k - len(sure)]]] = True
    return chosen & allowed


def _local(queries: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int, parts: int):
    """Phase 1: the best items of each part, with their full scores."""
    others = queries[:, None] != ids[None, :]
    chosen, scores = np.zeros(others.shape, bool), 0
    for part in _part_scores(q, v, parts):
        chosen |= _top(_comparable(part), others, ids, k)
        scores = scores + part
    scores = _comparable(scores)
    return _entries(queries, ids, scores, _top(scores, chosen, ids, k))


def _sufficient(queries: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int, parts: int):
    """Phases 2 and 3: items with a part that reaches the cutoff, scored in full."""
    passed, scores = np.zeros((len(queries), len(ids)), bool), 0
    for part in _part_scores(q, v, parts):
        passed |= part * parts >= (least if part.dtype == object else least.astype(np.float64))
        scores = scores + part
    scores = _comparable(scores)
    passed &= (queries[:, None] != ids[None, :]) & (scores >= least.astype(scores.dtype))
    return _entries(queries, ids, scores, _top(scores, passed, ids, k))


def _pass_by(score: Callable, k: int, parts: int):
    """Holds the blocks of queries of one length, scores the blocks of items that follow, and returns the best entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, held, best = None, [], None
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row] for name in batch.schema.names}
                if values["length"].as_py() != length:
                    if best is not None:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])
                    length, held, best = values["length"].as_py(), [], None
                ids = np.frombuffer(values["ids"].as_py(), np.int64)
                vectors = np.frombuffer(values["vectors"].as_py(), np.float64).reshape(len(ids), -1)
                if values["item"].as_py():
                    found = [score(*block, ids, vectors, k, parts) for block in held]
                    if found:
                        best = _best(found if best is None else [best, *found], k)
                else:
                    least = dict(zip(values["asked"].as_py() or [], values["least"].as_py() or []))
                    held.append((ids, vectors, np.array([least.get(i, _LEAST) for i in ids.tolist()], object)[:, None]))
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])
    return run


def _meet(asked: DataFrame, items: DataFrame, groups: int, score: Callable, k: int, parts: int) -> DataFrame:
    """The best entries found where each group of query blocks meets each share of the item blocks.

    Queries go to all shares and items to all groups, one task for each pair,
    where sorting puts the queries first.
    """
    shares = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a block's number holds its partition in the upper bits and its place there in the lower 33
    turn = F.shiftright("block", 33) + F.col("block").bitwiseAND(2**33 - 1)
    own_group, own_share = F.pmod(F.xxhash64("block"), F.lit(groups)), F.pmod(turn, F.lit(shares))
    visits = asked.select("*", F.lit(False).alias("item"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    visits = visits.withColumn("place", own_group * shares + F.col("share")).drop("share")
    dealt = items.select("*", F.lit(True).alias("item"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt = dealt.withColumn("place", F.col("group") * shares + own_share).drop("group")
    met = visits.unionByName(dealt, allowMissingColumns=True).withColumn("place", F.col("place").cast("int"))
    met = met.repartitionById(groups * shares, "place").sortWithinPartitions("length", "item")
    return _ranked(met.mapInArrow(_pass_by(score, k, parts), _FIELDS), k)


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(queries: DataFrame, items: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K,
               scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best items by inner product.

    Components count as ``floor(scale * x)``. Ties go to the smaller id; an
    item with the query's own id is left out. Vectors that are null, empty or
    hold a null or non-finite component take no part, nor do pairs of
    different lengths. A repeated id counts once, with its smallest vector.
    A score beyond 64 bits counts as the nearest number that fits.
    """
    def packed(table: DataFrame, rows: int, name: str) -> DataFrame:
        good = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        good = good.where(F.col("id").isNotNull() & usable("v") & (F.size("v") > 0)).groupBy("id").agg(F.min("v").alias("v"))
        blocks = good.mapInArrow(_pack(scale, rows), "length bigint, ids binary, vectors binary")
        return keep(blocks.withColumn("block", F.monotonically_increasing_id()), name)

    asked, held = packed(queries, QUERIES, "query-blocks"), packed(items, ITEMS, "item-blocks")
    groups = max(1, -(-asked.count() // HELD))
    none = F.lit(None).cast("array<bigint>")
    first = _meet(asked.withColumns({"asked": none, "least": none}), held, groups, _local, k, parts)
    # fewer than k entries in phase 1 are all there are: then every item is sufficient
    cutoff = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    by_block = asked.select("block", "ids").mapInArrow(_ids, "block bigint, query_id bigint").join(cutoff, "query_id")
    by_block = by_block.groupBy("block").agg(F.collect_list("query_id").alias("asked"), F.collect_list("least").alias("least"))
    best = _meet(asked.join(by_block, "block", "left"), held, groups, _sufficient, k, parts)
    return best.select("query_id", "rank", "vec_id", "score")


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(ids), block), "query_id": ids})


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector of the ``embeddings`` table, against all of it."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_scores(table.where(F.col("vec_id") % 100 == 0), table)
