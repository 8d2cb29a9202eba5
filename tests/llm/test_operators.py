"""Each operation against brute force, an exact round trip or held-out labels, on small made-up rows."""

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from ridepulse.llm import archives, licences, merges, near_vectors, packing, personal_data, quality, top_scores, toxicity
from ridepulse.llm.storage import new_folder

ODD = ["", None, " \n ", "a  b ▁c\n d  ", "é😀 ﬁ\x00x", "word " * 5000, "x" * 3000, "same", "same",
       "a <|endoftext|>b<|endoftext|><|endoftext"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_is_gapless_and_tokens_are_exact(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(packing.VOCABULARY))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, length int")
    rows = packing.pack_table(docs, capacity=64).collect()
    for doc, text in enumerate(ODD):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 64 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_placement_equals_placing_one_by_one():
    rng = random.Random(1)
    for _ in range(30):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(1, 200))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 50) - size)
        plan = packing.placement({s: sizes.count(s) for s in set(sizes)}, 50)
        used = set()
        for i, (length, rank, each, first, _) in enumerate(plan):
            last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else sizes.count(length)
            used.update(first + (q - rank) // each for q in range(rank, last))
        assert len(used) == len(rooms)


def test_archives_round_trip_and_damage_is_seen(spark):
    pages = [(5, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (1, "u", None), (2, "u", ""), (9, "u", "z" * 300_000)]
    made = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_folder(spark, "warc"))
    read = {r["page_id"]: r for r in archives.read_archives(made, with_payload=True).collect()}
    assert {i: r["refers_to"] for i, r in read.items()} == {5: 3, 3: None, 1: None, 2: 1, 9: None}
    assert all(r["payload_bytes"] == len((h or "").encode()) for i, _, h in pages for r in [read[i]])
    assert read[9]["payload"] == b"z" * 300_000
    whole = zlib.compress(archives.record(1, None, b"payload", None), 6, 31)
    assert [r["page_id"] for r in archives.records(io.BytesIO(whole * 2))] == [1, 1]
    broken = zlib.compress(archives.record(1, None, b"payload", None).replace(b"payload\r\n", b"pAyload\r\n"), 6, 31)
    for damaged in (whole[:-20], broken):
        with pytest.raises(archives.BrokenArchive):
            list(archives.records(io.BytesIO(damaged)))


def test_personal_data_spans_equal_the_plain_patterns(spark):
    # addresses and numbers made up for the test
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1 000.001.255.0255", "\x01a@b.co é😀 q@r.st +1 (456) 555-2186",
             "4111-1111 1111 1111", "+1+12345678901", None, "", "a" * 20_000, "a@b.co " * 1200]
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda v: v == "4111-1111 1111 1111"),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in personal_data.find(docs).collect():
        found = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(plain)
                       for m in re.finditer(p, texts[row["doc_id"]] or "") if ok(m[0]))
        listed = ",".join(f"{plain[k][0]}:{a}:{b}" for a, k, b in found)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}
    assert masked[2] == "\x01[EMAIL] é😀 [EMAIL] [PHONE]" and masked[5] is None and masked[7] == texts[7]


def test_short_addresses_and_capitals_are_found(spark):
    # addresses made up for the test
    texts = ["Use DNS 8.8.8.8 or 1.1.1.1.", "CONTACT JANE (AT) EXAMPLE (DOT) COM"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["n_ip"] for r in personal_data.find(docs).collect()} == {0: 2, 1: 0}
    assert {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}[0] == "Use DNS [IP] or [IP]."
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.candidates(docs).collect()}
    assert kinds == {0: [1, 1], 1: [0]}


def test_merges_decode_and_equal_the_library_without_dropout():
    import sentencepiece

    path = tokenizer(merges.MODEL)
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), ["The quick brown foxes' résumé, 1234", *ODD]
    exact = merges.encode(texts, merges.Pieces(path, 0, 0.0))
    for ids, text in zip(exact, texts):
        if "▁" not in (text or ""):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "")
    varied = [merges.encode(texts, merges.Pieces(path, seed, 0.3)) for seed in (1, 1, 2)]
    assert varied[0] == varied[1] != varied[2]
    pieces = merges.Pieces(path, 1, 0.3)
    assert [merges.decode(i, pieces) for i in varied[0]] == [t or "" for t in texts]


def test_one_word_gets_several_segmentations_under_one_seed():
    pieces = merges.Pieces(tokenizer(merges.MODEL), 1, 0.1)
    texts = ["something"] * 300 + ["something " * 300]
    found = merges.encode(texts, pieces)
    assert len(set(found[:300])) > 3 and found[-1] != found[0] * 300
    plain = merges.encode(["something"], merges.Pieces(tokenizer(merges.MODEL), 1, 0.0))[0]
    assert 0.2 < found[:300].count(plain) / 300 < 0.8
    # neither the order of the texts nor what was encoded before matters
    again = merges.encode(texts[::-1], merges.Pieces(tokenizer(merges.MODEL), 1, 0.1), list(range(301))[::-1])
    assert again[::-1] == found


def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.02 * (i // 40) * rng.standard_normal(16)).tolist(), i % 40 % 3) for i in range(160)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_vectors_link_as_in_brute_force(spark):
    rows, table = vectors(spark)
    good = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if v and g is not None and np.isfinite(v).all() and any(v)]
    true = {i: sum(g == h and j != i and u @ v >= 0.98 for j, v, h in good) for i, u, g in good}
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) and {i: r["n_links"] for i, r in found.items()} == {i: true.get(i, 0) for i, *_ in rows}


def test_links_between_dense_groups_are_found(spark):
    rng = np.random.default_rng(0)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, np.tan(np.arccos(0.985))
    rows = [(i, (centres[i % 2] + 0.001 * rng.standard_normal(16)).tolist(), 0) for i in range(40)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(39, 0)}


def test_top_scores_equal_brute_force(spark):
    rows, table = vectors(spark)
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v, _ in rows if v and np.isfinite(v).all()}
    found = top_scores.top_scores(table.where("vec_id % 50 = 0"), table, k=7).collect()
    want = {(q, n + 1, i, -s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7])}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == want


def broadcast_columns(plan):
    """The types of what each broadcast in a physical plan sends."""
    inner = plan.executedPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else None
    children = [inner] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    own = [plan.schema().simpleString()] if plan.nodeName() == "BroadcastExchange" else []
    return own + [x for child in children for x in broadcast_columns(child)]


def test_top_scores_broadcast_no_vectors_and_do_not_depend_on_groups(spark, monkeypatch):
    _, table = vectors(spark)
    queries = table.where("vec_id % 5 = 0")
    whole = top_scores.top_scores(queries, table, k=3)
    assert not [x for x in broadcast_columns(whole._jdf.queryExecution().executedPlan()) if "binary" in x]
    for name, size in (("QUERIES", 2), ("ITEMS", 5), ("HELD", 3)):
        monkeypatch.setattr(top_scores, name, size)
    assert sorted(top_scores.top_scores(queries, table, k=3).collect()) == sorted(whole.collect())


def test_scores_beyond_exact_doubles_rank_as_whole_numbers(spark):
    # made-up vectors; with scale 1 the scores of items 1 to 4 differ by one, above 2**53
    big = 2.0**53
    rows = [(0, [1.0, 1.0, 0.0, 1.0]), (1, [big, 1.0, 0.0, 0.0]), (2, [big, 0.0, 5.0, 0.0]), (3, [big, 1.0, 0.0, 1.0]),
            (4, [big, 0.0, 0.0, -1.0]), (5, [1.0, 0.0, 0.0, 0.0]), (6, [2.0**70, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_scores.top_scores(table.where("vec_id = 0"), table, k=4, scale=1).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [
        (1, 6, 2**63 - 1), (2, 3, 2**53 + 2), (3, 1, 2**53 + 1), (4, 2, 2**53)]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.score_toxicity(spark, folder).where("held_out")
    seen = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in seen}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.03 * n[0, 0]


def test_insults_with_inserted_signs_stay_alike():
    marks = toxicity.Landmarks(["idiot"])
    like = [marks.values(t)[0] for t in (b"you idiot", b"you idi.ot", b"you idiiot", b"a sunny day")]
    assert like[0] > 0.9 and min(like[1:3]) > 5 * like[3]


def test_sample_size_and_licences(spark):
    weights = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "doc_id long, log_weight double")
    for k in (0, 1, 123, 500, 900):
        assert quality.gumbel_top_k(weights, k).where("selected").count() == min(k, 500)
    docs = spark.createDataFrame([(0, "x y.\nreleased under the  MIT license"), (1, None), (2, "the MIT campus")], "doc_id long, text string")
    assert {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in licences.find_licences(docs).collect()} == {0: ["MIT"], 1: [], 2: []}


def test_notices_in_other_words_and_of_other_licences_are_found(spark):
    texts = {"Some text. Distributed under the MIT License.": ["MIT"], "Distributed under the MIT License. More text follows here.": ["MIT"],
             "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
             "x " + licences.TEMPLATES["CC-BY-SA-4.0"] + " All rights reserved.": ["CC-BY-SA-4.0", "All-rights-reserved"],
             "This is free and unencumbered software released into the public domain": ["Unlicense-text"]}
    texts |= {f"a b. {template} c d": [name] for name, template in licences.TEMPLATES.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in licences.find_licences(docs).collect()}
    assert found == dict(enumerate(texts.values()))
