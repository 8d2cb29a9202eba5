"""The audit's counts equal applying the filters one after the other."""

import random
import re
from itertools import permutations

from ridepulse.llm.filter_audit import audit


def fails(docs, i):
    doc, _, text = docs[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same = [d for d, _, t in docs if (t or "") == text and d is not None and (doc is None or d < doc)]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(same)}


def test_equals_filtering_step_by_step(spark):
    rng = random.Random(5)
    texts = [None, "", "A", "é " * 120, " ".join(map(str, range(150))), " ".join(map(str, range(150))) + " #",
             " ".join(f"W{i}" for i in range(110)), "same words", "AB cd | " * 50]
    docs = [(i, rng.choice(["en", "fr", None, ""]), rng.choice(texts)) for i in range(120)]
    docs += [(3, "en", docs[3][2]), (3, "en", docs[3][2]), (None, "fr", "A"), (None, "fr", "only"), (None, "en", "only")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, lang string, text string, good int, n int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit(table, marks).collect()}

    want, failed = {}, [fails(docs, i) for i in range(len(docs))]
    for part in {d[1] or "" for d in docs}:
        rows = [i for i, d in enumerate(docs) if (d[1] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                out = [i for i in left if failed[i][f]]
                gone, left = set(rows) - set(left), [i for i in left if not failed[i][f]]
                marked = [labels.get(docs[i][0], (0, 0)) for i in out]
                total[f] += len(out)
                want[part, "".join(order), step] = [
                    len(left), len(out), sum(failed[i][f] for i in gone), sum(failed[i][f] and sum(failed[i].values()) == 1 for i in rows),
                    sum(q == 1 for q, _ in marked), sum(t == 1 for _, t in marked), f]
        for (p, *_), row in want.items():
            if p == part:
                row[-1] = total[row[-1]]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
