"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, secrets are masked, and what is left is mixed to the sources' weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontamination, mixing, secret_scan, similar_sets, toxicity
from eventflow.llm.storage import stored
from eventflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on ``labels``, lets pass."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group with alike word shingles."""
    return similar_sets.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of ten words of a ``benchmark`` item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The passages that the mix takes, in shuffled shards."""
    return mixing.mixed_passages(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next starts."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
