"""Filters that carry all columns agree with the scores they are based on; the pipeline's stages keep what they should."""

import os

import pytest

from ridepulse.llm import quality, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    known = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "lang score", "text", "n_chars log_weight")
    # rows made up for the test: missing and repeated ids, empty and long texts
    odd = [(None, "x", None, 1), (None, "x", "you worthless idiot " * 20, 1), (7, "x", "", 1), (7, "x", "Plain words.", 1),
           (900_001, None, "long text " * 50_000, 1)]
    return known.unionByName(spark.createDataFrame(odd, known.schema))


def rows(df):
    return sorted(map(str, df.collect()))


def test_rows_below_a_toxicity_score(spark, folder, docs):
    model = toxicity.train_on_tables(spark, folder)
    kept = model.below(docs, toxicity.THRESHOLD)
    assert kept.schema == docs.schema
    scores = [(r["doc_id"], r["score"] < toxicity.THRESHOLD) for r in model.score(docs).collect()]
    want = [str(row) for row, (doc, low) in zip(docs.collect(), scores) if low and row["doc_id"] == doc]
    assert rows(kept) == sorted(want) and len(want) < docs.count()


def test_rows_of_the_quality_sample(spark, folder, docs):
    target = quality.good_examples(spark, folder)
    drawn = quality.resample(docs, target, seed=3)
    kept = quality.sample_rows(docs, target, seed=3)
    assert kept.schema == docs.schema
    assert sorted(str(r[0]) for r in kept.select("doc_id").collect()) == sorted(
        str(r[0]) for r in drawn.where("selected").select("doc_id").collect())
    assert quality.sample_rows(docs.limit(0), target).collect() == []
    assert quality.good_examples(spark, folder, 5).count() == 5


def test_copies_go_and_missing_ids_stay(spark, folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    text = "one two three four five six seven eight nine ten eleven twelve"
    table = spark.createDataFrame([(2, text), (1, text), (3, text + " end"), (None, text), (None, text), (4, "other words"), (4, None)],
                                  "doc_id long, text string")
    left = pipeline.drop_copies(spark, table, folder).collect()
    assert sorted(str(r["doc_id"]) for r in left) == ["1", "4", "4", "None", "None"]
