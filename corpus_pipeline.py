"""Turn raw documents into packed training sequences.

Each stage works on the documents that the one before it kept, read back from the table it wrote:
toxic texts go, then all but one of identical and of nearly identical texts, then sources and
languages are sampled to their shares, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.llm.batches import documents
from citeflow.llm.exact_dedup import drop_exact_duplicates
from citeflow.llm.mixing import sample_mixture
from citeflow.llm.packing import pack_documents
from citeflow.llm.simhash import drop_near_duplicates
from citeflow.llm.toxicity import document_labels, drop_toxic
from citeflow.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, document_labels(spark, sf_dir))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, words=3, distance=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sample_mixture(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_exact_duplicates),
    ("near_duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the packed pieces with their token ids."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
