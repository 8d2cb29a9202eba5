"""A corrected table that is folded while it is written and read."""

import os

from ridepulse.sources.compaction import CorrectedTable

SCHEMA = "zone STRING, rides BIGINT, slice BIGINT"
# made-up corrections: the later slice of a zone replaces the earlier one, also within a micro-batch
BATCHES = [[("a", 5, 0), ("b", 1, 0)], [("a", 4, 1), ("a", 7, 2)], [(None, 1, 3)], [("b", 2, 4)], [], [("a", 1, 6)], [("c", 1, 7)]]


def expected(count):
    rows = {}
    for batch in BATCHES[:count]:
        for zone, rides, at in batch:
            rows[zone] = (zone, rides, at, rows.get(zone, (0,) * 4)[3] + 1)
    return set(rows.values())


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_folds_and_repeated_batches_do_not_change_what_readers_see(spark, tmp_path):
    for fold_every in (1, 2, 100):
        path = str(tmp_path / f"every-{fold_every}")
        table = CorrectedTable(spark, path, SCHEMA, ["zone"], "slice", fold_every)
        assert rows(table.read()) == set()
        for n, batch in enumerate(BATCHES):
            before = table.read()
            table.write(spark.createDataFrame(batch, SCHEMA), n)
            assert rows(before) == expected(n)  # a reader that began before the fold
            assert rows(table.read()) == expected(n + 1)
            table = CorrectedTable(spark, path, SCHEMA, ["zone"], "slice", fold_every) if n == 3 else table  # a restart
            table.write(spark.createDataFrame(batch, SCHEMA), n)
            assert rows(table.read()) == expected(n + 1)


def test_unfinished_folders_are_not_read(spark, tmp_path):
    table = CorrectedTable(spark, str(tmp_path), SCHEMA, ["zone"], "slice", 100)
    for n in (0, 1):
        table.write(spark.createDataFrame(BATCHES[n], SCHEMA), n)
    for folder in ("changes/2", "current/1"):  # what a job leaves that is stopped while it writes
        spark.createDataFrame([("x", 9, 9)], SCHEMA).write.parquet(str(tmp_path / folder))
        os.remove(tmp_path / folder / "_SUCCESS")
    assert rows(table.read()) == expected(2)
    table.fold()
    table.write(spark.createDataFrame(BATCHES[2], SCHEMA), 2)
    assert rows(table.read()) == expected(3)


def test_folds_replace_many_folders_by_few(spark, tmp_path):
    table = CorrectedTable(spark, str(tmp_path), SCHEMA, ["zone"], "slice", 2)
    for n in range(12):
        table.write(spark.createDataFrame([("a", n, n)], SCHEMA), n)
    assert len(os.listdir(tmp_path / "changes")) + len(os.listdir(tmp_path / "current")) <= 6
    assert rows(table.read()) == {("a", 11, 11, 12)}
