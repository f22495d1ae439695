"""From crawled documents to packed training sequences, in five stages.

Each stage takes what the one before kept and hands its result on as Parquet.
``STAGES`` lists them in order; ``run`` applies them to an input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleyard.llm.lines import deduplicated_documents
from saleyard.llm.mixing import mixed_documents
from saleyard.llm.neardup import distinct_documents
from saleyard.llm.packing import packed_documents
from saleyard.llm.quality import keep_good_documents
from saleyard.llm.text import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds; every document stays, if only with an empty text."""
    return deduplicated_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources come near their weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of a fixed length."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
