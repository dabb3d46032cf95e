"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on, at most (about: rows are
# chosen by the hash of their id).
SAMPLE_ROWS = 20_000


def id_remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: ``crc32`` of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, usable: Column, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``text`` and ``target`` (0 or 1) of about ``rows`` labelled documents, or of all if fewer.

    ``usable`` is a condition on ``doc_id`` that keeps rows out of the sample.
    Rows without an id or a label are left out. The chosen ids are few by
    construction, so they are sent to the documents.
    """
    known = labels.select("doc_id", F.col(target).cast("int").alias("target")).dropna().where(usable)
    known = known.groupBy("doc_id").agg(F.max("target").alias("target"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "target")
