"""Learned operators: held-out accuracy, and exact sums on small cases."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from safetyloom.llm import jobs, language_id, lattice, lattice_lm, passage_quality
from tests.llm.texts import documents, odd_texts


def test_forward_sums_every_segmentation():
    vocabulary = lattice.load_vocabulary(language_id.vocabulary_file())
    log_probs = vocabulary.prior()[:, None]

    def chance(piece):
        at = np.flatnonzero(vocabulary.hashes == lattice._hash(np.array([[ord(c) for c in piece]], np.uint32))[0])
        return math.exp(log_probs[at[0], 0]) if len(at) else (math.exp(log_probs[-1, 0]) if len(piece) == 1 else 0.0)

    def total(rest):
        return sum(chance(rest[:k]) * total(rest[k:]) for k in range(1, len(rest) + 1)) if rest else 1.0

    words = ["a", "there", "qzxé", "日本語"]
    found = lattice.word_log_probs(vocabulary, log_probs, words)[:, 0]
    assert np.allclose(found, [math.log(total(lattice.WORD_START + w)) for w in words])


def test_long_words_are_summed_whole(monkeypatch):
    vocabulary = lattice.load_vocabulary(language_id.vocabulary_file())
    log_probs, words = vocabulary.prior()[:, None], ["donaudampfschifffahrtsgesellschaft" * 30, "日本語の文章" * 70, "there", "x" * 256]
    found = lattice.word_log_probs(vocabulary, log_probs, words)
    used = lattice.expected_counts(vocabulary, log_probs, words, np.ones((len(words), 1)))
    monkeypatch.setattr(lattice, "STRETCH", 10_000)
    assert np.allclose(found, lattice.word_log_probs(vocabulary, log_probs, words), rtol=1e-12)
    assert np.allclose(used, lattice.expected_counts(vocabulary, log_probs, words, np.ones((len(words), 1))))


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    row = jobs.predict_languages(spark, sf001).filter("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert row[0] > 0.97


def test_texts_without_letters_are_undetermined(spark):
    labelled = documents(spark, ["the river and the bank", "der fluss und das ufer"]).withColumn(
        "lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    model = language_id.fit(labelled, language_id.vocabulary_file())
    names = [r["lang_pred"] for r in language_id.identify(documents(spark, [None, "", "12 !", "der fluss", "the bank"]), model)
             .orderBy("doc_id").collect()]
    assert names == ["und", "und", "und", "de", "en"]


def test_quality_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.predict_quality(spark, sf001).filter("held_out").join(truth, "doc_id").select("quality", "score").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_gradient_of_the_attention_network():
    x, first = passage_quality.passages(["some text " * 90, None, "other words"])
    labels = np.array([1.0, 0.0, 1.0])
    scorer = passage_quality.AttentionScorer.fresh(x.shape[1], 4, 3, seed=1)
    scorer.weights = {k: v.astype(np.float64) for k, v in scorer.weights.items()}
    slopes = scorer.gradient(x, first, labels)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := scorer.forward(x, first)["score"], 1 - s)))
    for name, weight in scorer.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        weight[at] += 1e-5
        up = loss()
        weight[at] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, slopes[name][at], rtol=1e-3)
        weight[at] += 1e-5


def test_word_scores_equal_plain_counts(spark):
    texts = odd_texts(300)
    tokens = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    rows = lattice_lm.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, language_id.vocabulary_file(), block_bytes=500).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
        assert r["score"] < 0


def test_long_texts_are_learned_from(spark):
    # Made-up texts of over 100,000 characters.
    english, german = "the river and the bank of the old mill " * 4000, "der fluss und das ufer der alten mühle " * 4000
    labelled = documents(spark, [english, german]).withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    model = language_id.fit(labelled, language_id.vocabulary_file())
    found = language_id.identify(documents(spark, ["das ufer", "the mill", "½ ²"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["de", "en", "und"]
    rated = documents(spark, [english, german] * 20).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    scores = passage_quality.fit(rated, epochs=40).score([english, german])
    assert scores[0] < 0.5 < scores[1]
