"""Corpus jobs over a folder of tables: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import alignment, bpe, exact, lines, mixture, pii, repeats, secrets, simhash, topk, toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return pii.personal_data_digest(_documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group equal up to white space."""
    return exact.exact_groups_digest(_documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates_digest(_documents(spark, root))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return bpe.bpe_tokens(_documents(spark, root), values=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_k_of_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, and its training position."""
    return mixture.mixture_digest(_documents(spark, root))


def boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand on many sources."""
    return lines.boilerplate_digest(_documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples."""
    return toxicity.toxicity_digest(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secrets_digest(_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that stand elsewhere too."""
    return repeats.without_repeats(_documents(spark, root)).drop("spans")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return alignment.alignment_digest(_documents(spark, root))
