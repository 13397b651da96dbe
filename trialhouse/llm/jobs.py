"""Jobs over a corpus: each is a function of (spark, source_dir) that returns a DataFrame.

``source_dir`` holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm import credentials, decontamination, jaccard_join, language, language_model, minhash_join, privacy, repeated_passages, token_automaton, toxicity, vector_search


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> bytes:
    """SURROGATE_KEY if set, so that runs agree; else a new random key."""
    return os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    return repeated_passages.repeated_passage_report(read(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of every document under links between near copies."""
    return jaccard_join.link_similar(read(spark, source_dir, "documents"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies of every document, and which one of each to keep."""
    return minhash_join.near_copies(read(spark, source_dir, "documents"))


def document_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    return language_model.score_documents(read(spark, source_dir, "documents"))


def toxic_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, source_dir, "documents")
    return toxicity.grade_severity(docs, toxicity.learn_severity(docs, read(spark, source_dir, "labels")))


def personal_data_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with consistent surrogates in place of personal data."""
    return privacy.surrogate_texts(read(spark, source_dir, "documents"), surrogate_key())


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_automaton.token_digests(read(spark, source_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    return language.languages_of_documents(read(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.top_inner_products(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def exposed_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, tokens, keys and linked credential parts in every document."""
    return credentials.credential_report(read(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test questions and answers that occur in the documents."""
    return decontamination.contamination_report(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
