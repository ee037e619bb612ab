"""Language-model scores of whole texts: a unigram model of word pieces that sums over all segmentations.

The vocabulary and its ranks exist already; the corpus gives the probability
of each piece by one expectation step over its counted words.  Next to that
score stands a plain one from smoothed word counts.

Both need a value for every distinct word of the corpus, a table that grows
with it and fits no single machine.  Documents are therefore packed into
blocks of a few megabytes, each with the list of its distinct words, and every
block receives the values of just these words through one join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.llm import lattice
from safetyloom.llm.columns import materialise
from safetyloom.llm.pieces import byte_balanced

#: Stands for the end of a text among the words, which are never empty.
END = ""
_BLOCK = ("block string, doc_ids array<long>, learned array<boolean>, sizes binary, terms binary, times binary, "
          "words array<string>, counts array<long>")


def _blocks(block_bytes: int):
    """Packs documents into blocks: for each document its distinct words, as places in the block's list, and their counts."""
    def pack(name: str, doc_ids: list, learned: list, texts: list) -> pa.RecordBatch:
        places: dict[bytes, int] = {b"": 0}
        terms, times, sizes = [], [], []
        for text in texts:
            words = (text or "").encode("utf-8").lower().split()
            found = np.array([places.setdefault(w, len(places)) for w in words] + [0], np.uint32)
            term, time = np.unique(found, return_counts=True)
            terms.append(term)
            times.append(time.astype(np.uint32))
            sizes.append(len(term))
        counts = np.zeros(len(places), np.int64)
        for use, term, time in zip(learned, terms, times):
            if use:
                counts[term] += time
        return pa.RecordBatch.from_pydict({
            "block": pa.array([name]), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "learned": pa.array([learned], pa.list_(pa.bool_())), "sizes": pa.array([np.array(sizes, np.uint32).tobytes()]),
            "terms": pa.array([np.concatenate(terms).tobytes()]), "times": pa.array([np.concatenate(times).tobytes()]),
            "words": pa.array([[w.decode("utf-8") for w in places]], pa.list_(pa.string())),
            "counts": pa.array([counts], pa.list_(pa.int64()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            doc_ids, learned, texts = (batch[c].to_pylist() for c in ("doc_id", "learned", "text"))
            for start, end in byte_balanced(texts, block_bytes):
                yield pack(f"{part}-{number}", doc_ids[start:end], learned[start:end], texts[start:end])
                number += 1

    return run


def _piece_log_probs(words: DataFrame, model: bytes, texts: int) -> tuple[np.ndarray, float]:
    """Log probability of each piece and of the end, from the counted ``words``; the end competes with the pieces."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = lattice.load_vocabulary(shared.value)
        total = np.zeros(vocabulary.size + 1)
        for batch in batches:
            total += lattice.expected_counts(vocabulary, vocabulary.prior()[:, None], batch["word"].to_pylist(),
                                             batch["count"].to_numpy()[:, None].astype(float))[:, 0]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used), "uses": pa.array(total[used])})

    used = words.filter((F.col("word") != END) & (F.col("count") > 0)).mapInArrow(run, "piece long, uses double")
    expected = np.zeros(lattice.load_vocabulary(model).size + 1)
    for row in used.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        expected[row["piece"]] = row["uses"]
    ends = texts + 0.1
    pieces = expected.sum() + 0.1 * len(expected)
    return lattice.estimate(expected[:, None]) + np.log(pieces / (pieces + ends)), float(np.log(ends / (pieces + ends)))


def score_texts(documents: DataFrame, learned: Column, model: bytes, doc_id: str = "doc_id", text: str = "text",
                block_bytes: int = 8_000_000) -> DataFrame:
    """Language-model scores of every text, learning from the rows for which ``learned`` holds.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end per text.  Rows: ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens that the learned texts have), ``train_tokens`` (all tokens of the
    learned texts), ``base_score`` (log10 of the smoothed word model) and
    ``score`` (log10 probability under the piece model).  Null and empty texts
    hold the end alone.  ``model`` is a serialised SentencePiece vocabulary.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                            F.col(text).alias("text"))
    blocks = materialise(spark, rows.mapInArrow(_blocks(block_bytes), _BLOCK), "lm_blocks")
    words = (blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("count")))
    words = materialise(spark, words, "lm_words")
    known = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v"),
                      F.coalesce(F.max(F.when(F.col("word") == END, F.col("count"))), F.lit(0)).alias("texts")).first()
    tokens, distinct = known["n"], known["v"]
    pieces, end = _piece_log_probs(words, model, known["texts"])
    shared = spark.sparkContext.broadcast((model, pieces))

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = lattice.load_vocabulary(shared.value[0])
        for batch in batches:
            found = batch["word"].to_pylist()
            values = lattice.word_log_probs(vocabulary, shared.value[1], found)[:, 0]
            values[[i for i, w in enumerate(found) if w == END]] = end
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "count": batch["count"], "log_prob": pa.array(values)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in ("doc_ids", "learned", "sizes", "terms", "times", "values")}
                values = row["values"].values
                place = values.field("at").to_numpy()
                count, log_prob = np.empty(len(place)), np.empty(len(place))
                count[place], log_prob[place] = values.field("count").to_numpy(), values.field("log_prob").to_numpy()
                sizes, terms, times = (np.frombuffer(row[n].as_py(), np.uint32) for n in ("sizes", "terms", "times"))
                first = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
                total = lambda per_word: np.add.reduceat(per_word[terms] * times, first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values, "learned": row["learned"].values,
                    "n_tokens": pa.array(np.add.reduceat(times.astype(np.int64), first)),
                    "n_known": pa.array(total((count > 0).astype(np.int64)).astype(np.int64)),
                    "train_tokens": pa.array(np.full(len(sizes), tokens, np.int64)),
                    "base_score": pa.array(total(np.log10((count + 1) / (tokens + distinct + 1)))),
                    "score": pa.array(total(log_prob / np.log(10)))})

    valued = words.mapInArrow(likelihood, "word string, count long, log_prob double")
    places = blocks.select("block", F.posexplode("words").alias("at", "word"))
    fetched = places.join(valued, "word").groupBy("block").agg(
        F.collect_list(F.struct("at", "count", "log_prob")).alias("values"))
    return blocks.drop("words", "counts").join(fetched, "block").mapInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
