"""Corpus pipeline: five stages, each a function ``(spark, docs, base) -> DataFrame``.

Every stage is written as Parquet and read again as the input of the next one. All but the last
return the columns of the table ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import jobs, language_id, secret_scan, sentence_pieces, simhash, template_match
from weft.session import work_dir
from weft.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents with a letter in their text, and set ``lang`` to the predicted one.

    Profiles are learned from the documents with a declared language. If there are none, ``lang``
    stays as it is.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", language_id.detect_language(F.col("text"), profiles)["lang"])
    return found.where(F.col("lang") != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    return template_match.drop_contaminated(docs, jobs.benchmark_items(spark, base))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep all documents, with secrets in their texts replaced by a label."""
    found = secret_scan.scan_versions(docs, jobs.new_ledger(spark))
    masked = found.withColumn("text", secret_scan.mask(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document: ``doc_id, tokens, n_tokens``."""
    tokens = sentence_pieces.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return tokens.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the table ``documents`` of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    folder = f"{work_dir(spark, 'corpus-pipeline')}/{uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
