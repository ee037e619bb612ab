"""Turns the raw documents into token sequences for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the corpus tables.  ``run`` writes
every stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetyloom.llm import byte_bpe, decontamination, language_id, near_duplicates, personal_data
from safetyloom.llm.columns import materialise, read_corpus, sample_by_key
from safetyloom.llm.jobs import LANGUAGE_SAMPLE


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language better than the others."""
    labelled = docs.filter("lang IS NOT NULL").select("doc_id", "text", "lang")
    model = language_id.fit(sample_by_key(labelled, "doc_id", LANGUAGE_SAMPLE), language_id.vocabulary_file(),
                            most_documents=LANGUAGE_SAMPLE)
    return language_id.identify(docs, model).filter(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= 0.5)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose three-word fingerprints differ in two bits at most."""
    return near_duplicates.keep_one_of_each(docs, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card numbers and phone numbers in the texts."""
    return personal_data.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the byte-level BPE tokens of each text, packed as 32-bit integers, and their number."""
    return byte_bpe.encode_column(docs, byte_bpe.rank_file()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
