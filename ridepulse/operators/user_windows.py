"""User code over the rides of a window, in constant memory.

Two forms, both fed with single rides (named tuples of the columns):

- ``each_window`` hands a function the rides of one (window, keys) group as an
  iterator, in a chosen order. Rides stream past in the task that holds the
  group, so its size costs time but no memory.
- ``fold_windows`` takes code in four steps (``Fold``) and never brings the rides
  of a group together: every task folds the rides it has read into one state
  per group, states are merged within shards of a group, then across them.
  This is the form for a window over all keys.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from ..session import ship_with_functions
from .windows import assign_window

ship_with_functions(__name__)

OUTPUT_ROWS = 10_000  # rows of one Arrow batch
OPEN_STATES = 10_000  # groups that a task folds at a time before it passes their states on
STATE, SHARD = "_state", "_shard"


@dataclass(frozen=True)
class Fold:
    """User code that can be merged: the order in which rides and states arrive must not matter.

    States are pickled between tasks and should stay small.
    """

    start: Callable[[], Any]
    update: Callable[[Any, Any], Any]  # (state, ride) -> state
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Iterable[tuple]]


def _windowed(rows: DataFrame, time_ms: str, size_ms: int, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    group = ["window_start", "window_end", *keys]
    rows = assign_window(rows, time_ms, size_ms)
    return rows.select(*group, *[c for c in rows.columns if c not in group]), group


def _together(rows: DataFrame, group: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    return rows.repartition(*group).sortWithinPartitions(*group, *order)


def _tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    ride = None
    for batch in batches:
        ride = ride or namedtuple("Ride", batch.schema.names, rename=True)
        yield from map(ride._make, zip(*[column.to_pylist() for column in batch.columns]))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def _run(rows: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """``fn`` from the tuples of a partition to tuples of ``schema``."""
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _batches(fn(_tuples(batches)), arrow), schema)


def each_window(rows: DataFrame, time_ms: str, size_ms: int, fn: Callable[[Iterator[Any]], Iterable[tuple]], schema: str,
                keys: Sequence[str] = (), order: Sequence[str] = ("msg_id",)) -> DataFrame:
    """The rows that ``fn`` returns for each tumbling window of ``time_ms`` and ``keys``.

    ``fn`` gets the group's rides in ``order`` and may stop reading early.
    ``schema`` names the columns of its tuples; the group's columns are put in
    front of them. Null keys form a group like any other.
    """
    windowed, group = _windowed(rows, time_ms, size_ms, keys)
    out = StructType([windowed.schema[c] for c in group] + StructType.fromDDL(schema).fields)
    width = len(group)

    def per_group(rides: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rides, key=lambda ride: ride[:width]):
            for row in fn(own):
                yield (*key, *row)

    return _run(_together(windowed, group, order), per_group, out)


def fold_windows(rows: DataFrame, time_ms: str, size_ms: int, fold: Fold, schema: str, keys: Sequence[str] = (),
                 shards: int = 16) -> DataFrame:
    """The rows that ``fold`` returns for each tumbling window of ``time_ms`` and ``keys``.

    States of one group are merged in up to ``shards`` tasks before they meet;
    with 1 they meet at once, which suits many small groups.
    """
    windowed, group = _windowed(rows, time_ms, size_ms, keys)
    fields = [windowed.schema[c] for c in group]
    partial = StructType([*fields, StructField(STATE, BinaryType())])
    width = len(group)

    def update(rides: Iterator[tuple]) -> Iterator[tuple]:
        states: dict[tuple, Any] = {}
        for ride in rides:
            key = ride[:width]
            if key not in states and len(states) >= OPEN_STATES:
                yield from ((*k, pickle.dumps(s)) for k, s in states.items())
                states = {}
            states[key] = fold.update(states[key] if key in states else fold.start(), ride)
        yield from ((*k, pickle.dumps(s)) for k, s in states.items())

    def merged(states: Iterator[tuple]) -> Iterator[tuple[tuple, Any]]:
        for key, own in groupby(states, key=lambda row: row[:width]):
            state = pickle.loads(next(own)[width])
            for row in own:
                state = fold.merge(state, pickle.loads(row[width]))
            yield key, state

    states = _run(windowed, update, partial)
    if shards > 1:
        sharded = states.withColumn(SHARD, F.pmod(F.spark_partition_id(), F.lit(shards)))
        sharded = _together(sharded, [SHARD, *group]).drop(SHARD)
        states = _run(sharded, lambda rows: ((*key, pickle.dumps(state)) for key, state in merged(rows)), partial)
    out = StructType(fields + StructType.fromDDL(schema).fields)
    return _run(_together(states, group), lambda rows: ((*key, *row) for key, state in merged(rows) for row in fold.finish(state)), out)
