"""User code that reads a window's rides one by one, and user code that is merged."""

from ridepulse.operators import user_windows
from ridepulse.operators.user_windows import Fold, each_window, fold_windows

# made-up rides: one hot zone holds most of them, some have no zone
RIDES = [(i, None if i % 50 == 0 else "hot" if i % 4 else f"z{i % 7}", i * 37 % 25_000) for i in range(3_000)]


def rides(spark):
    return spark.createDataFrame(RIDES, "msg_id BIGINT, zone STRING, t BIGINT").repartition(5)


def grouped(by_zone):
    groups = {}
    for msg_id, zone, t in RIDES:
        start = t // 10_000 * 10_000
        groups.setdefault((start, start + 10_000, zone) if by_zone else (start, start + 10_000), []).append((t, msg_id))
    return groups


def test_rides_come_in_order_and_need_not_all_be_read(spark):
    def first_two(own):
        for place, ride in zip(range(2), own):
            yield place, ride.msg_id

    got = each_window(rides(spark), "t", 10_000, first_two, "place INT, msg_id BIGINT", ["zone"], order=["t", "msg_id"])
    assert got.columns == ["window_start", "window_end", "zone", "place", "msg_id"]
    want = {(*key, place, ride[1]) for key, own in grouped(True).items() for place, ride in enumerate(sorted(own)[:2])}
    assert {tuple(r) for r in got.collect()} == want


def test_a_busy_group_is_read_as_a_stream():
    # the function sees its first ride before the second batch of the group has been asked for
    import pyarrow as pa
    asked = []

    def batches():
        for i in range(3):
            asked.append(i)
            yield pa.RecordBatch.from_pydict({"zone": ["hot"] * 2, "t": [i, i]})

    next(user_windows._tuples(batches()))
    assert asked == [0]


def test_folds_merge_to_the_same_rows_for_any_number_of_shards(spark):
    spread = Fold(start=lambda: None,
                  update=lambda s, ride: (min(s[0], ride.t), max(s[1], ride.t), s[2] + 1) if s else (ride.t, ride.t, 1),
                  merge=lambda a, b: (min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2]),
                  finish=lambda s: [s])
    for keys in ([], ["zone"]):
        want = {(*key, min(own)[0], max(own)[0], len(own)) for key, own in grouped(bool(keys)).items()}
        for shards in (1, 3):
            got = fold_windows(rides(spark), "t", 10_000, spread, "low BIGINT, high BIGINT, rides BIGINT", keys, shards)
            assert {tuple(r) for r in got.collect()} == want


def test_fold_may_return_no_row_and_empty_tables_give_none(spark):
    silent = Fold(start=int, update=lambda n, ride: n + 1, merge=lambda a, b: a + b, finish=lambda n: [])
    assert fold_windows(rides(spark), "t", 10_000, silent, "n BIGINT").count() == 0
    assert each_window(rides(spark).limit(0), "t", 10_000, lambda own: [(1,)], "n BIGINT").count() == 0
