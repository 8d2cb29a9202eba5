"""The Jaccard join against brute force, on small invented texts in any order."""

import random
import re

from ridepulse.llm import near_text


def brute_force(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(i, len(sets[i]), group[i]) for i in sets}


def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0], None, "", " \n ", "one", "ONE", "é è", "É è"]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


def test_groups_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, component string")
    found = near_text.near_duplicates(docs.repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_text, "SMALL", 2)
    monkeypatch.setattr(near_text, "BLOCK", 3)
    rows = texts()
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None)]


def test_empty_table(spark):
    assert near_text.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
