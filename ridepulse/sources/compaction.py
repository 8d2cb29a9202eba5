"""A keyed table that a stream corrects and that stays fast to read.

Every micro-batch adds a folder of changes below ``changes``. From time to time
all changes so far are folded into one row per key below ``current``. Readers
take the newest finished fold and the changes that came after it, so a fold
takes effect at the moment its success marker appears: until then readers see the
old files, afterwards the new ones, and the same rows either way. A finished
folder is never written again, also not by a micro-batch that is repeated
after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import path_exists, remove_folder

VERSIONS = "versions"


class CorrectedTable:
    """Current rows per ``keys`` below ``path``: those with the largest ``version`` value.

    ``versions`` counts the rows that were written for a key. ``schema`` is
    that of the written rows. Use ``write`` as the ``foreachBatch`` function of
    one stream; it folds after every ``fold_every`` micro-batches. Any number of
    readers may call ``read`` meanwhile, also from other sessions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], version: str, fold_every: int = 10):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.version, self.fold_every = list(keys), version, fold_every
        self._made: dict[str, int] = {}  # folders of this run and the last micro-batch they hold

    def _finished(self, kind: str) -> list[int]:
        folder = f"{self.path}/{kind}"
        if not path_exists(self.spark, folder):
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        names = [s.getPath().getName() for s in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
        return sorted(int(name) for name in names if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"))

    def _add(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{self.path}/{kind}/{batch_id}"
        rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
        self._made[folder] = batch_id

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add the changes of one micro-batch; one that is there already is left as it is."""
        folds = self._finished("current")
        if (folds and batch_id <= folds[-1]) or batch_id in self._finished("changes"):
            return
        self._add(batch, "changes", batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold()

    def fold(self) -> None:
        """Fold all changes so far into few files, and delete this run's files that the fold before had replaced.

        Files that this fold replaces stay until the next one, for readers that have begun with them.
        """
        folds, changes = self._finished("current"), self._finished("changes")
        if not changes or (folds and changes[-1] <= folds[-1]):
            return
        self._add(self.read(), "current", changes[-1])
        if folds:
            for folder in [f for f, last in self._made.items() if last < folds[-1] or f == f"{self.path}/changes/{folds[-1]}"]:
                remove_folder(self.spark, folder)
                del self._made[folder]

    def read(self) -> DataFrame:
        """The current row of every key, with its ``version`` and the number of ``versions``."""
        # changes are listed first: a fold that ends in between holds them all, and they are left out below
        changes, folds = self._finished("changes"), self._finished("current")
        newest = folds[-1] if folds else -1
        later = [f"{self.path}/changes/{n}" for n in changes if n > newest]
        rows = self.spark.createDataFrame([], self.schema)
        if later:
            rows = self.spark.read.schema(self.schema).parquet(*later)
        rows = rows.withColumn(VERSIONS, F.lit(1).cast("bigint"))
        if folds:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/current/{newest}"))
        values = [c for c in rows.columns if c not in (*self.keys, self.version, VERSIONS)]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(self.version, *values)).alias("_latest"), F.sum(VERSIONS).alias(VERSIONS))
        return latest.select(*self.keys, *[F.col(f"_latest.{c}") for c in (*values, self.version)], VERSIONS)
