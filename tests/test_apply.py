"""User window code in its sharded two-step form against its single-step form."""

import pandas as pd

from ridepulse.operators.apply import apply_window

SCHEMA = "window_start BIGINT, window_end BIGINT, zone STRING, rides BIGINT, spread BIGINT"
SHARD_SCHEMA = "window_start BIGINT, window_end BIGINT, zone STRING, rides BIGINT, lo BIGINT, hi BIGINT"


def test_sharded_form_equals_single_step(spark):
    # functions are defined here so that they travel to the Python workers by value

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame([{"window_start": first.window_start, "window_end": first.window_end,
                              "zone": first.zone, "rides": len(rows), "spread": int(rows.t.max() - rows.t.min())}])

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame([{"window_start": first.window_start, "window_end": first.window_end,
                              "zone": first.zone, "rides": len(rows), "lo": int(rows.t.min()),
                              "hi": int(rows.t.max())}])

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        first = parts.iloc[0]
        return pd.DataFrame([{"window_start": first.window_start, "window_end": first.window_end,
                              "zone": first.zone, "rides": int(parts.rides.sum()),
                              "spread": int(parts.hi.max() - parts.lo.min())}])

    # made-up rows: one hot zone holds most of them
    data = [(i, "hot" if i % 4 else f"z{i % 7}", (i * 37) % 25_000) for i in range(2_000)]
    df = spark.createDataFrame(data, "msg_id BIGINT, zone STRING, t BIGINT")
    one = apply_window(df, "t", 10_000, whole, SCHEMA, ["zone"])
    two = apply_window(df, "t", 10_000, combine, SCHEMA, ["zone"], partial=shard, partial_schema=SHARD_SCHEMA,
                       shards=5)
    assert sorted(one.collect()) == sorted(two.collect())
    assert sum(r.rides for r in one.collect()) == 2_000


def test_many_groups_per_call_equals_one_group_per_call(spark):
    def per_group(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"window_start": rows.window_start.iloc[:1], "window_end": rows.window_end.iloc[:1],
                             "zone": rows.zone.iloc[:1], "rides": [len(rows)], "spread": [int(rows.t.max() - rows.t.min())]})

    def vectorized(rows: pd.DataFrame) -> pd.DataFrame:
        out = rows.groupby(["window_start", "window_end", "zone"], sort=False).agg(
            rides=("t", "size"), lo=("t", "min"), hi=("t", "max")).reset_index()
        out["spread"] = out["hi"] - out["lo"]
        return out[["window_start", "window_end", "zone", "rides", "spread"]]

    # made-up rows over many small groups
    data = [(i, f"z{i % 23}", (i * 7919) % 90_000) for i in range(3_000)]
    df = spark.createDataFrame(data, "msg_id BIGINT, zone STRING, t BIGINT")
    one = apply_window(df, "t", 10_000, per_group, SCHEMA, ["zone"])
    many = apply_window(df, "t", 10_000, vectorized, SCHEMA, ["zone"], many_groups=True, key_buckets=3)
    assert sorted(one.collect()) == sorted(many.collect())
