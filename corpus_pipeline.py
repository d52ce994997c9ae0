"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, root), ``docs`` being what the stage before kept,
and returns a DataFrame; ``run`` writes each result to the cluster's shared work
folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import bpe, lines, mixture, simhash, toxicity
from txrisk.llm.frames import saved


def recounted(docs: DataFrame) -> DataFrame:
    """Documents with their character counts as the texts now are."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic against the labelled ones."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that stand on many sources."""
    return recounted(lines.remove_boilerplate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or cut each source to its target and put the documents in training order."""
    return recounted(mixture.mixed(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents to token ids."""
    return bpe.bpe_tokens(docs).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
