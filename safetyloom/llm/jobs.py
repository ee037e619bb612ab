"""Ready corpus jobs over the tables ``documents``, ``labels`` and ``benchmark`` under a folder.

Each takes ``(spark, root)`` and returns one row per document, or per finding.
Learned jobs hold out a fixed share of documents, chosen by a checksum of the
id, so that their accuracy can be measured on texts they have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetyloom.llm import (byte_bpe, decontamination, language_id, lattice_lm, line_cleaning, near_duplicates,
                            passage_quality, personal_data, repeated_lines, token_counts, token_store)
from safetyloom.llm.columns import id_bucket, new_run_dir, read_corpus, sample_by_key

#: Most labelled documents that the language model and the quality scorer learn from.
LANGUAGE_SAMPLE, QUALITY_SAMPLE = 2_000, 3_000


def _held_out(buckets: int, held: int) -> Column:
    return F.coalesce(id_bucket(F.col("doc_id"), buckets) == held, F.lit(False))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_corpus(spark, root, "documents")
    learned = documents.filter(~_held_out(4, 2) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    model = language_id.fit(sample_by_key(learned, "doc_id", LANGUAGE_SAMPLE), language_id.vocabulary_file(),
                            most_documents=LANGUAGE_SAMPLE)
    return language_id.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def check_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based quality counts of every document and whether its text survives line cleaning."""
    cleaned = line_cleaning.clean_lines(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def predict_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality score of every document, from two thirds of the labels."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    labels = read_corpus(spark, root, "labels").filter(~_held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = sample_by_key(labels.filter("label IS NOT NULL"), "doc_id", QUALITY_SAMPLE)
    scorer = passage_quality.fit(documents.join(F.broadcast(chosen), "doc_id"), most_documents=QUALITY_SAMPLE)
    return passage_quality.score_quality(documents, scorer).select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    scored = lattice_lm.score_texts(read_corpus(spark, root, "documents"), ~_held_out(7, 2), language_id.vocabulary_file())
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_test_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, whole or in reordered parts, with the items."""
    return decontamination.find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def list_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"), with_text=False)
    counts = [F.size(F.filter("strict_spans", lambda s: s["kind"] == F.lit(number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("strict_spans")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE tokens of every document and what they decode to, as checksums."""
    ranks = byte_bpe.rank_file()
    encoded = byte_bpe.encode_column(read_corpus(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_column(encoded, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counted = token_counts.count_tokens(read_corpus(spark, root, "documents").select("doc_id", "text"),
                                        token_counts.tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    return near_duplicates.group_near_duplicates(read_corpus(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents to a compressed store and describe what is read back from it."""
    path = new_run_dir(spark, "token_store")
    token_store.write_store(read_corpus(spark, root, "documents"), token_counts.tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them ten documents or more share, and a checksum of the text without those."""
    cleaned = repeated_lines.drop_shared_lines(read_corpus(spark, root, "documents").select("doc_id", "text"), most_documents=9)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
