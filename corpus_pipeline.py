"""Prepares a corpus for training: filters, de-duplicates, masks and packs the ``documents`` table.

Each stage works on all documents that the one before it kept and hands them on
with their columns; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.llm import near_text, packing, personal_data, quality, toxicity
from ridepulse.llm.storage import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the toxicity model gives at least its threshold."""
    return toxicity.train_on_tables(spark, sf_dir).below(docs, toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that a resampling towards good examples leaves out."""
    return quality.sample_rows(docs, quality.good_examples(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Documents without an id are in no group and all stay. Rows that share an id
    cannot be told apart: they stay or go together.
    """
    copies = keep(near_text.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
