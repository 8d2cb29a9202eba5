"""Ranking the drivers of a window whose rows are spread over many tasks."""

from ridepulse.operators.windows import rank_per_window


def test_ranks_follow_totals_then_names(spark):
    # made-up totals: one busy window with many ties, and a window with a single driver
    rows = [(0, 10, f"driver {i * 7919 % 1000:03d}", i % 13 - 3) for i in range(1000)] + [(10, 20, "", 5)]
    totals = spark.createDataFrame(rows, "window_start bigint, window_end bigint, driver string, total_fare bigint")
    ranked = rank_per_window(totals.repartition(7))
    assert ranked.columns == [*totals.columns, "rank"]
    expected = []
    for start in (0, 10):
        ordered = sorted((r for r in rows if r[0] == start), key=lambda r: (-r[3], r[2]))
        expected += [(*r, i) for i, r in enumerate(ordered, 1)]
    assert sorted(map(tuple, ranked.collect())) == sorted(expected)


def test_ranks_over_totals_far_apart(spark):
    # made-up totals on both sides of zero, at the borders of bands and beyond 32 bits
    values = [n * 65_536 + d for n in (-40_000_000, -2, -1, 0, 1, 7, 40_000_000) for d in (-1, 0, 0, 1)]
    rows = [(0, 10, f"driver {i}", value) for i, value in enumerate(values)]
    totals = spark.createDataFrame(rows, "window_start bigint, window_end bigint, driver string, total_fare bigint")
    ordered = sorted(rows, key=lambda r: (-r[3], r[2]))
    assert sorted(map(tuple, rank_per_window(totals).collect())) == sorted((*r, i) for i, r in enumerate(ordered, 1))


def test_drivers_are_not_sorted_per_window_alone(spark):
    totals = spark.createDataFrame([(0, 10, "ann", 1)], "window_start bigint, window_end bigint, driver string, total_fare bigint")
    plan = rank_per_window(totals)._jdf.queryExecution().optimizedPlan().toString()
    (by_name,) = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert "total_fare" in by_name.split("], [")[1]
