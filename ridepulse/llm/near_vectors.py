"""Near-duplicate vectors, found by refining a neighbour graph (NN-descent).

Vectors are compared only within their label, by cosine in double precision.
Equal vectors are one member of the search that counts as many. Every member
starts with neighbours from buckets of random hyperplanes; then, round by round,
each member introduces its neighbours (listed by it, or listing it) to each
other, and every list keeps its closest. Rounds go on until few lists change
and an audit against brute force finds enough of the true links.

A list whose entries all pass the threshold may be too short for its member's
links. The members of a component are therefore compared with each other in blocks
of bounded size, and members with such lists search again for their closest
outside their component, until no link joins two components any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import block_pairs
from .components import components
from .storage import keep

THRESHOLD = 0.98
NEIGHBOURS = 8  # length of a list
TABLES = 6  # sets of random hyperplanes for the first lists
ROUNDS = 12  # most rounds of refinement
CHANGED = 0.01  # stop below this share of changed lists
AUDITED = 200  # vectors compared with all others to measure recall
RECALL = 0.95  # least share of the audited links that must be found
BLOCK = 512


def usable(vector: str) -> F.Column:
    """Whether an array column is a vector: not null, all components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose rows have one length."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # huge and tiny values keep their direction
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _introduce(size: int):
    """Members of each group meet; each reports its closest among those of other families."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {"item": [], "other": [], "cos": []}
            for group in batch.column(0):
                members = group.values
                ids = members.field("item").to_numpy()
                ids, first = np.unique(ids, return_index=True)
                if len(ids) < 2:
                    continue
                unit = _matrix(members.field("vector").take(pa.array(first)))
                cos = unit @ unit.T
                family = members.field("family").to_numpy()[first]
                cos[family[:, None] == family] = -2
                best = np.argsort(-cos, axis=1, kind="stable")[:, :min(size, len(ids) - 1)]
                near = np.take_along_axis(cos, best, 1)
                found["item"].append(np.repeat(ids, best.shape[1])[near.ravel() > -2])
                found["other"].append(ids[best][near > -2])
                found["cos"].append(near[near > -2])
            if found["item"]:
                yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in found.items()})
    return run


def _meet(seats: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Lists from groups (``table``, ``item``); large tables are split at random into groups of bounded size."""
    sizes = seats.groupBy("table").agg(F.ceil(F.count("*") / (4 * size)).alias("rooms"))
    room = F.pmod(F.xxhash64("item", "table"), "rooms").alias("room")
    seats = seats.join(sizes, "table").select("table", room, "item").join(vectors.select("item", "family", "vector"), "item")
    groups = seats.groupBy("table", "room").agg(F.collect_list(F.struct("item", "family", "vector")).alias("members"))
    return groups.select("members").mapInArrow(_introduce(size), "item bigint, other bigint, cos double")


def _closest(edges: DataFrame, size: int) -> DataFrame:
    """Each member's ``size`` closest, one row per entry."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cos", "other")), asc=False), 1, size)
    lists = edges.groupBy("item").agg(best.alias("list"))
    return lists.select("item", F.explode("list").alias("e")).select("item", "e.other", "e.cos")


def _buckets(tables: int, seed: int):
    """Seats by the sides of random hyperplanes on which a vector lies, ``planes`` of them per table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, groups, planes = (batch.column(i).to_numpy() for i in range(3))
            lengths = np.diff(batch.column(3).offsets.to_numpy())
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                unit = _matrix(batch.column(3).take(pa.array(rows)))
                for table in range(tables):
                    normals = np.random.default_rng([seed, table]).standard_normal((length, 62))
                    sides = (unit @ normals > 0) & (np.arange(62) < planes[rows, None])
                    code = (sides * (1 << np.arange(62))).sum(axis=1)
                    yield pa.RecordBatch.from_pydict({
                        "grp": groups[rows], "round": np.full(len(rows), seed * tables + table), "code": code,
                        "item": items[rows]})
    return run


def _first_lists(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    counts = vectors.groupBy("grp").agg(F.count("*").alias("n"))
    planes = F.least(F.lit(60), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / (2 * size))))).cast("int").alias("planes")
    seats = vectors.join(counts, "grp").select("item", "grp", planes, "vector").mapInArrow(
        _buckets(TABLES, seed), "grp bigint, round bigint, code bigint, item bigint")
    return _meet(seats.select(F.struct("grp", "round", "code").alias("table"), "item"), vectors, size)


def _count_links(threshold: float):
    """For each member of a pair of blocks, how many vectors of the other block it links with."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group.side == 0], group[group.side == group.side.max()]
        units = [_matrix(pa.array(side.vector.tolist(), pa.list_(pa.float64()))) if len(side) else None
                 for side in (left, right)]
        if units[0] is None or units[1] is None:
            return pd.DataFrame({"item": [], "links": []}).astype("int64")
        near = units[0] @ units[1].T >= threshold
        if group.side.max() == 0:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"item": left.item, "links": near @ left.copies.to_numpy()})
        return pd.DataFrame({"item": np.concatenate([left.item, right.item]),
                             "links": np.concatenate([near @ right.copies.to_numpy(), near.T @ left.copies.to_numpy()])})
    return run


def _true_links(queries: pd.DataFrame, threshold: float):
    """Brute force: links of the few ``queries`` within each batch of vectors."""
    units = {(g, len(v)): [] for g, v in zip(queries.grp, queries.vector)}
    for item, g, v in zip(queries.item, queries.grp, queries.vector):
        units[g, len(v)].append((item, v))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, lengths = batch.column(1).to_numpy(), np.diff(batch.column(3).offsets.to_numpy())
            for (g, length), asked in units.items():
                rows = pa.array(np.flatnonzero((groups == g) & (lengths == length)))
                if len(rows):
                    ids = np.array([i for i, _ in asked])
                    unit = _matrix(pa.array([v for _, v in asked], pa.list_(pa.float64())))
                    near = unit @ _matrix(batch.column(3).take(rows)).T >= threshold
                    near &= ids[:, None] != batch.column(0).take(rows).to_numpy()[None, :]
                    yield pa.RecordBatch.from_pydict(
                        {"item": ids, "links": near @ batch.column(2).take(rows).to_numpy()})
    return run


def _search(vectors: DataFrame, size: int, seed: int, edges: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Each member's ``size`` closest of other families: (item, other, cos).

    Starts from ``edges`` too, if given; members of one family meet those that the others have found through ``known``.
    """
    fresh = _first_lists(vectors, size, seed)
    edges = keep(_closest(fresh if edges is None else fresh.unionByName(edges), size), "lists")
    for _ in range(ROUNDS):
        seats = edges.select(F.col("item").alias("table"), F.col("other").alias("item")).unionByName(
            edges.select(F.col("other").alias("table"), "item")).unionByName(
            edges.select(F.col("item").alias("table"), "item"))
        if known is not None:
            seats = seats.unionByName(known.select(F.col("item").alias("table"), F.col("other").alias("item")))
        better = keep(_closest(_meet(seats.distinct(), vectors, size).unionByName(edges), size), "lists")
        counts = better.select("item", "other", F.lit(1).alias("new")).unionByName(
            edges.select("item", "other", F.lit(-1).alias("new"))).groupBy("item", "other").agg(F.sum("new").alias("new"))
        changed = counts.agg(F.sum(F.when(F.col("new") > 0, 1).otherwise(0)), F.count("*")).first()
        edges = better
        if (changed[0] or 0) <= CHANGED * changed[1]:
            break
    return edges


def _families(vectors: DataFrame, edges: DataFrame, threshold: float, size: int, seed: int) -> DataFrame:
    """(node, component) of every member with a link.

    A link can be missing from the lists only if those of both its ends are full of closer ones.
    """
    near = edges.where(F.col("cos") >= threshold)
    full = near.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= size).select("item")
    full = keep(full.join(vectors.drop("family"), "item"), "full")
    known = near
    while True:
        found = keep(components(near, "item", "other"), "families")
        crowd = full.join(found.select(F.col("node").alias("item"), F.col("component").alias("family")), "item")
        several = crowd.groupBy("grp").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a < b").select("grp")
        crowd = keep(crowd.join(several, "grp"), "crowd")
        if crowd.isEmpty():
            return found
        between = keep(_search(crowd, size, seed, known=known).where(F.col("cos") >= threshold), "between")
        if between.isEmpty():
            return found
        # a component hangs together by its members' links to its smallest
        near = found.select(F.col("node").alias("item"), F.col("component").alias("other")).unionByName(between.select("item", "other"))


def _links(vectors: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """(item, component, links) of every member with a link, given their components."""
    seats = block_pairs(found.select(F.col("component").alias("grp"), F.col("component").alias("part"),
                                     F.col("node").alias("item")), BLOCK)
    seats = seats.join(vectors.select("item", "vector", "copies"), "item")
    counts = seats.groupBy("grp", "left", "right").applyInPandas(_count_links(threshold), "item bigint, links bigint")
    counts = counts.groupBy("item").agg(F.sum("links").alias("links"))
    return keep(found.join(counts, F.col("node") == F.col("item")).select("item", "component", "links"), "links")


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = THRESHOLD, size: int = NEIGHBOURS) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every row of ``table``.

    ``n_links`` counts the other vectors of the same label with a cosine of at
    least ``threshold``; ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the vector that has it. Vectors that are null,
    empty, zero or hold a null or non-finite component, and those without a
    label, link with nothing. Vectors of different lengths never link. Rows
    that repeat an id count as one vector, the smallest; each row is returned.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    single = good.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector")
    single = keep(single.withColumn("grp", F.xxhash64("label", F.size("vector"))), "vectors")
    classes = single.groupBy("grp", "vector").agg(F.min("id").alias("item"), F.count("*").alias("copies"))
    vectors = keep(classes.select("item", F.col("item").alias("family"), "grp", "copies", "vector"), "distinct")
    alike = single.join(classes, ["grp", "vector"]).select("id", "item", "copies")

    # a bounded number of vectors to audit the search with
    asked = vectors.orderBy(F.xxhash64("item")).limit(AUDITED).toPandas()
    truth = vectors.select("item", "grp", "copies", "vector").mapInArrow(
        _true_links(asked, threshold), "item bigint, links bigint").groupBy("item").agg(F.sum("links").alias("true"))
    truth = keep(truth, "truth")

    edges, seed = None, 0
    while True:
        edges = _search(vectors, size, seed, edges)
        links = _links(vectors, _families(vectors, edges, threshold, size, seed), threshold)
        recall = truth.join(links, "item", "left").agg(F.sum(F.least("true", F.coalesce("links", F.lit(0)))), F.sum("true")).first()
        if (recall[0] or 0) >= RECALL * (recall[1] or 0):
            break
        seed, size = seed + 1, 2 * size  # lists as long as the table hold every link

    found = alike.join(links, "item", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "item").alias("component"))
    result = rows.select("id").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
