"""Document quality by attention over passages, learned from document labels alone.

A document is a bag of passages.  Each passage is encoded from the characters
it is made of; gated attention weighs the passages, and the weighted mean is
scored.  Only documents carry labels, so the network learns by itself which
passages speak for or against a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import schema_with
from safetyloom.llm.pieces import byte_balanced, with_columns

#: Bytes of a passage, and buckets for its pairs of neighbouring bytes.
PASSAGE_BYTES = 512
BUCKETS = 512
_PAIR = 0x9E3779B1


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Passage features of all texts and the first passage of each text; an empty text is one empty passage.

    Features are the square roots of the shares of hashed byte pairs in the
    passage, and its length.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    count = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(count)[:-1]))
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    within = np.arange(len(joined)) - np.repeat(np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    passage = np.repeat(first, sizes) + within // PASSAGE_BYTES
    code = ((joined[:-1] << 8 | joined[1:]) * np.uint32(_PAIR)) >> np.uint32(23)
    inside = passage[1:] == passage[:-1]
    total = int(count.sum())
    found = np.bincount(passage[:-1][inside] * BUCKETS + code[inside], minlength=total * BUCKETS).reshape(total, BUCKETS)
    length = found.sum(axis=1, keepdims=True)
    shares = np.sqrt(found / np.maximum(length, 1)).astype(np.float32)
    return np.hstack([shares, length.astype(np.float32) / PASSAGE_BYTES]), first


@dataclass
class AttentionScorer:
    """Weights of the network: encoder, the two sides of the gate, attention, and the output."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(inputs: int, hidden: int, attention: int, seed: int) -> AttentionScorer:
        draw = np.random.default_rng(seed).normal
        shape = {"encode": (inputs, hidden), "shift": (hidden,), "look": (hidden, attention), "gate": (hidden, attention),
                 "attend": (attention,), "out": (hidden,), "bias": (1,)}
        return AttentionScorer({k: (draw(size=s) / np.sqrt(s[0]) if k not in ("shift", "bias") else np.zeros(s)).astype(np.float32)
                                for k, s in shape.items()})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags that begin at the passages ``first``, with the steps on the way."""
        w = self.weights
        bag = np.zeros(len(x), np.int64)
        bag[first[1:]] = 1
        bag = np.cumsum(bag)
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (look * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, first)[bag])
        share = energy / np.add.reduceat(energy, first)[bag]
        pooled = np.add.reduceat(h * share[:, None], first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["bias"], -30, 30)))
        return {"bag": bag, "h": h, "look": look, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the bags."""
        w, s = self.weights, self.forward(x, first)
        error = (s["score"] - labels) / len(labels)
        d_pooled = (error[:, None] * w["out"])[s["bag"]]
        d_share = (d_pooled * s["h"]).sum(axis=1)
        d_energy = s["share"] * (d_share - np.add.reduceat(s["share"] * d_share, first)[s["bag"]])
        d_look = d_energy[:, None] * w["attend"] * s["gate"] * (1 - s["look"] ** 2)
        d_gate = d_energy[:, None] * w["attend"] * s["look"] * s["gate"] * (1 - s["gate"])
        d_h = d_pooled * s["share"][:, None] + d_look @ w["look"].T + d_gate @ w["gate"].T
        d_in = d_h * (1 - s["h"] ** 2)
        return {"encode": x.T @ d_in, "shift": d_in.sum(axis=0), "look": s["h"].T @ d_look, "gate": s["h"].T @ d_gate,
                "attend": (s["look"] * s["gate"]).T @ d_energy, "out": s["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text, whole texts of any length."""
        out = []
        for start, end in byte_balanced(texts, 1_000_000):
            x, first = passages(texts[start:end])
            out.append(self.forward(x, first)["score"])
        return np.concatenate(out) if out else np.empty(0)


def _excerpt(text: Column, longest: int) -> Column:
    """``text``, or passages of it chosen by hash if it is longer than ``longest`` characters."""
    starts = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / PASSAGE_BYTES)), lambda i: F.struct(F.xxhash64(i).alias("hash"), i.alias("at")))
    chosen = F.slice(F.array_sort(starts), 1, longest // PASSAGE_BYTES)
    return F.when(F.length(text) <= longest, text).otherwise(F.array_join(F.transform(
        chosen, lambda passage: F.substring(text, (passage["at"] * PASSAGE_BYTES + 1).cast("int"), F.lit(PASSAGE_BYTES))), ""))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", most_documents: int = 3_000,
        longest: int = 50_000, epochs: int = 12, seed: int = 11) -> AttentionScorer:
    """Train on at most ``most_documents`` labelled texts, those of lowest hash.

    A text of more than ``longest`` characters takes part with as many, in passages from all over it.

    Rows without a label are ignored; a null text counts as empty.  Without any row the scorer is untrained.
    """
    sample = (labelled.filter(F.col(label).isNotNull()).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(most_documents).withColumn("text", _excerpt(F.col("text"), longest)).toPandas())
    scorer = AttentionScorer.fresh(BUCKETS + 1, 24, 12, seed)
    if sample.empty:
        return scorer
    x, first = passages(list(sample["text"]))
    ends, labels = np.append(first[1:], len(x)), sample["label"].to_numpy(np.float32)
    order, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in scorer.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in scorer.weights.items()}
    for _ in range(epochs):
        shuffled = order.permutation(len(labels))
        for k in range(0, len(labels), 32):
            chosen, step = shuffled[k:k + 32], step + 1
            rows = np.concatenate([np.arange(first[d], ends[d]) for d in chosen])
            sizes = ends[chosen] - first[chosen]
            slopes = scorer.gradient(x[rows], np.concatenate(([0], np.cumsum(sizes)[:-1])), labels[chosen])
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.999 * spread[name] + 0.001 * slope ** 2
                scorer.weights[name] -= (0.01 * (mean[name] / (1 - 0.9 ** step))
                                         / (np.sqrt(spread[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return scorer


def score_quality(documents: DataFrame, scorer: AttentionScorer, text: str = "text") -> DataFrame:
    """``documents`` with ``quality_score``, the probability of label 1; null and empty texts get a score too.

    A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch[text].to_pylist())
            yield with_columns(batch, quality_score=pa.array(scores, pa.float64()))

    return documents.mapInArrow(run, schema_with(documents, quality_score="double"))
