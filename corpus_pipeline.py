"""Turn raw documents into packed training sequences.

Documents of unclear language go first, so that later stages see less; then one of each group
of near copies stays, documents spoiled by benchmark passages go, personal identifiers are
masked, and what is left is tokenized and packed. Every stage reads what the one before it
wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postfold.llm import decontamination, identifiers, language_id, near_copies, packing
from postfold.workspace import Workspace


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identifiers.mask_identifiers(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_clear_language),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("identifiers", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``; returns the packed pieces."""
    work = Workspace.new(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.stage(stage(spark, docs, sf_dir), name)
    return docs
