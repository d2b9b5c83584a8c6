"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: texts of poor quality go first by
a trained classifier, then by learned rules, then all but one document of each
group of near duplicates; what remains is packed. Every stage's result is
written as Parquet and read again, so a lost executor never repeats the stages
before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from subledger.llm.near_duplicates import drop_near_duplicates
from subledger.llm.packing import pack_documents
from subledger.llm.quality_model import fit_quality_model, keep_good
from subledger.llm.quality_rules import fit_rules, keep_by_rules
from subledger.llm.tables import read_table
from subledger.session import checkpoint_root


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the folder's labels, predicts to be good."""
    model = fit_quality_model(read_table(spark, sf_dir, "documents"),
                              read_table(spark, sf_dir, "labels"))
    return keep_good(docs, model)


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no rule, learned from the folder's labels, rejects."""
    rules = fit_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return keep_by_rules(docs, rules)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the lowest id, of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", drop_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{k}")
    return docs
