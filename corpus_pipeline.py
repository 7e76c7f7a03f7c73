"""From raw documents to packed training sequences.

Each stage reads what the one before kept, as Parquet in the shared folder that
``spark.checkpoint.dir`` names: texts that the quality classifier rejects go,
repeated lines are cut, one document of each group of near duplicates stays,
repeated passages are cut, and what is left is packed into sequences. Documents
that a cut leaves without words, such as exact copies, go when the next stage
reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.llm import line_dedup, near_dedup, packing, quality_classifier, substring_dedup
from scoutlens.session import scratch_path


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike(r"\S"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.remove_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_each(_with_words(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return substring_dedup.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.with_digests(packing.pack_documents(_with_words(docs)))


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
