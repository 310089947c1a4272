"""Clean a document corpus for model training, in stages that each write their result.

A document passes five stages: quality rules, removal of near duplicates, removal of
repeated passages, removal of benchmark leaks, and tokenisation. Each stage reads what
the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import byte_bpe, decontamination, quality, repeats, simhash
from marketlens.session import checkpoint_root, run_scoped_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counted rules and are mostly content."""
    model = quality.train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge_quality(docs, model).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return repeats.drop_repeats(docs, length=200)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return docs.withColumn("ids", byte_bpe.encode("text", byte_bpe.read_ranks(spark)))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Every stage's result is written as Parquet to a new folder under the shared checkpoint
    folder and read again, so a lost executor costs at most the stage at work.
    """
    folder = run_scoped_dir(spark, checkpoint_root(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
