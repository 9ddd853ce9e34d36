"""Jobs over a folder of corpus tables: each reads whole tables and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_search, fingerprints, language, licenses, near_duplicates, packing, permutation_index, secrets, sharding, toxicity
from tillroll.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's lower-case word tokens and of what they decode to."""
    return bpe.token_digests(_table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json"))


def largest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest exact inner products for every fiftieth embedding."""
    return exact_search.top_products(_table(spark, source_dir, "embeddings"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements in the documents."""
    return licenses.find_licenses(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = language.identify_languages(documents, documents.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    return toxicity.judge_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, access keys and the like in the documents."""
    return secrets.secret_digests(_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the twenty nearest others of every twentieth embedding."""
    return permutation_index.nearest_vectors(_table(spark, source_dir, "embeddings"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards with equally many documents that keep equal texts together."""
    return sharding.shard_documents(_table(spark, source_dir, "documents"))


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return fingerprints.fingerprint_groups(_table(spark, source_dir, "documents"))
