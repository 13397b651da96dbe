"""Preparing a text corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, source_dir), where ``docs`` is what the stage before
it kept, and returns the next documents; the last one returns their tokens.
``run`` applies them to ``source_dir/documents.parquet``, writing each result to the
shared checkpoint folder, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm import decontamination, jaccard_join, jobs, language, privacy, token_automaton
from trialhouse.sources.storage import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts in none of the corpus' languages, such as texts without letters. Without any label all stay."""
    return language.keep_identified(docs, language.learn_languages(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, that with the smallest doc_id.

    Rows are compared by number, whatever their doc_id: repeated rows leave one, different
    texts under one doc_id all stay, and a row without doc_id stays if no row with one is
    in its group. Texts without words are in no group and stay. The numbers are written
    first, as they could change if they were computed again.
    """
    path = f"{new_work_dir(spark, 'numbered')}/rows"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path, compression="zstd")
    rows = spark.read.parquet(path)
    linked = jaccard_join.link_similar(rows.selectExpr("row doc_id", "document.text")).selectExpr("doc_id row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = linked.join(rows.selectExpr("row", "document.doc_id"), "row").groupBy("component_id").agg(first)
    return rows.join(kept, "row", "left_semi").select("document.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontamination.keep_uncontaminated(docs, jobs.read(spark, source_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data."""
    return privacy.rewrite_rows(docs, jobs.surrogate_key())


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of the text that they decode to."""
    path = jobs.tokenizer_path()
    decoded = token_automaton.decode_ids(token_automaton.encode_texts(docs, path), path)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", keep_uncontaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
