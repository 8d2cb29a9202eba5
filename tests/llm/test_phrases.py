"""Passages of earlier documents are removed exactly as by comparing all windows one by one."""

import random

from ridepulse.llm.phrases import remove_repeats


def brute_force(docs, window):
    first, words = {}, [(i, (t or "").encode().split()) for i, t in docs]
    order = [(float("inf") if i is None else i) for i, _ in docs]
    for i, (_, w) in zip(order, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, (doc, w) in zip(order, words):
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        out.append((doc, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=str)


def test_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice(["a", "B", "b", "é x", "word", "1"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    docs = [(i, rng.choice(base) + rng.choice([" ", "\n\t", " "]) + rng.choice(base)) for i in range(150)]
    docs += [(7, docs[3][1]), (7, docs[3][1]), (None, docs[5][1]), (None, docs[5][1]), (None, None), (200, None), (201, ""),
             (202, " \n "), (203, docs[0][1] + " long" * 30_000), (204, "long " * 20_000)]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, shard int, seed int")
    for window, shard in ((13, 1 << 30), (13, 5_000), (4, 20_000)):
        got = sorted(map(tuple, remove_repeats(table, window, shard_bytes=shard).collect()), key=str)
        assert got == brute_force(docs, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
