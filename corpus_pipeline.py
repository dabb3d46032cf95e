"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before
it kept. ``run`` writes every stage's result to the shared work folder and reads
it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import packing, personal_data, quality, shingle_join, toxicity
from tablekit.llm.frames import load, prepare, written
from tablekit.llm.tokens import tokenizer_file
from tablekit.operators.joins import bounded_broadcast


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it scores empty and null texts too. Repeated rows are judged alike."""
    model = quality.quality_model(docs, load(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.GOOD_SCORE)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject. Empty and null texts hold no offence and stay."""
    model = toxicity.toxicity_model(docs, load(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC_SCORE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents without words, null texts included, and rows without an id are near
    copies of nothing and stay. Rows that share an id are one document: all stay or go.
    """
    prepare(spark)
    found = shingle_join.similar_documents(docs)
    copies = found.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind. Null texts stay null."""
    prepare(spark)
    return personal_data.redacted(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences.

    An empty or null text is packed as its end-of-text id alone. No documents give no rows.
    """
    prepare(spark)
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packing plan."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
