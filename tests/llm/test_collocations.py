"""Collocations equal those found by counting all phrases in memory."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ridepulse.llm import collocations as c


def brute_force(docs, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        held = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:i + k] for p, b in held.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * b >= 80 * counts[p[i:i + k]]}
        rows = []
        for p, a in held.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_counting_in_memory(spark, monkeypatch, small):
    if small:  # several blocks and slices, dense tiles
        for name, value in {"BLOCK": 3000, "SLICE": 300, "RANKED": 16, "TILE": 4, "BUSY": 1000}.items():
            monkeypatch.setattr(c, name, value)
    rng = random.Random(4)
    words = ["New", "york", "the", "a", "é", "É", "#x", "\x01", "of", "city"] + [f"w{i}" for i in range(30)]
    texts = []
    for _ in range(300):
        chosen = rng.choices(words, [12, 1, 9, 9, 3, 3, 2, 2, 5, 5] + [1] * 30, k=rng.randint(0, 80))
        texts.append("".join(w + ("  York city" if w == "New" else "") + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for w in chosen))
    docs = [(rng.choice(["en", "en", "fr", None]), t) for t in texts]
    docs += [("en", None), ("de", ""), ("en", "long run " * 2000), ("fr", "x" * 3000), ("fr", "x" * 3000), ("en", "\x85same  row. " * 9)]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "lang string, text string, n int, phrase string")
    got = sorted(map(tuple, c.collocations(table, 5, 50).collect()))
    assert got == brute_force(docs, 5, 50)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
