"""A compressed store of token ids that any range of documents can be read from.

Each row of the store is a shard: the ids of consecutive documents, compressed
with a grammar.  Pairs of neighbouring symbols that occur often are replaced
by a new symbol, again and again, and the shard keeps what each new symbol
stands for (its rule) and how many ids it expands to.  The running sum of
those lengths tells which symbols cover a document, so reading one document
expands only these.

Columns of a shard:

* ``part``, ``shard``: order of the shards; documents ascend by id across them
* ``doc_ids``: 64-bit ids of its documents, ``doc_lengths``: their token counts, both packed arrays
* ``vocabulary``: ids below it are tokens, the others are rules
* ``rules``: two symbols for each rule, ``expansions``: ids that each rule expands to
* ``symbols``: the compressed sequence
* ``n_tokens``: ids in the shard
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetyloom.llm.pieces import PieceMemo, byte_balanced

SHARD_SCHEMA = ("part long, shard long, doc_ids binary, doc_lengths binary, vocabulary long, rules binary, "
                "expansions binary, symbols binary, n_tokens long")
_ID = "<i8"
_SYMBOL = "<u4"


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each pair."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def compress(ids: np.ndarray, vocabulary: int, least: int = 8, small_gain: float = 0.03) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs that occur ``least`` times or more by new symbols, again and again, until no such pair is left.

    Returns the symbols and the rules; rule r is symbol ``vocabulary + r``.
    A pass replaces the more frequent half of such pairs together, so that the
    number of passes grows slowly with the number of rules; once passes shorten the
    sequence by less than the share ``small_gain``, it replaces all of them.
    """
    symbols, rules = ids.astype(np.int64), np.empty((0, 2), np.int64)
    before = len(symbols) * 2
    while len(symbols) > 1:
        all_pairs = len(symbols) > before * (1 - small_gain)
        before = len(symbols)
        pairs = (symbols[:-1] << 32) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        by_count = often[np.argsort(-counts[often], kind="stable")]
        chosen = np.sort(ordered[starts[by_count[:len(by_count) if all_pairs else max(64, len(by_count) // 2)]]])
        # A small table of hashes spares most other pairs the search.
        likely = np.zeros(1 << 20, bool)
        likely[_slot(chosen)] = True
        hit = np.flatnonzero(likely[_slot(pairs)])
        at = np.minimum(np.searchsorted(chosen, pairs[hit]), len(chosen) - 1)
        same = chosen[at] == pairs[hit]
        hit, at = hit[same], at[same]
        # Of pairs that overlap in a row, every other one is replaced, from the left.
        run_start = np.concatenate(([True], np.diff(hit) > 1))
        since = np.arange(len(hit)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        hit, at = hit[since % 2 == 0], at[since % 2 == 0]
        replaced = symbols.copy()
        replaced[hit] = vocabulary + len(rules) + at
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols = replaced[keep]
        rules = np.concatenate([rules, np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)])
    return symbols, rules


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """Number of ids that each rule stands for; a rule refers only to tokens and earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    done = np.zeros(len(rules), bool)
    while not done.all():
        inner = rules - vocabulary
        ready = ~done & (((inner < 0) | done[np.maximum(inner, 0)]).all(axis=1))
        lengths[ready] = np.where(inner[ready] < 0, 1, lengths[np.maximum(inner[ready], 0)]).sum(axis=1)
        done |= ready
    return lengths


class Shard:
    """Random access to the ids of one stored shard."""

    def __init__(self, row: dict):
        self.vocabulary = row["vocabulary"]
        self.rules = np.frombuffer(row["rules"], _SYMBOL).astype(np.int64).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], _SYMBOL).astype(np.int64)
        self.doc_ids = np.frombuffer(row["doc_ids"], _ID)
        self.doc_ends = np.cumsum(np.frombuffer(row["doc_lengths"], _ID))
        lengths = np.concatenate((np.frombuffer(row["expansions"], _SYMBOL).astype(np.int64), [1]))
        rule = self.symbols - self.vocabulary
        self.ends = np.cumsum(np.where(rule < 0, 1, lengths[np.where(rule < 0, -1, rule)]))

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to ``end`` of the shard, expanding only the symbols that cover them."""
        if end <= start:
            return np.empty(0, _SYMBOL)
        first, last = np.searchsorted(self.ends, [start, end - 1], side="right")
        part = self.symbols[first:last + 1]
        skipped = start - (int(self.ends[first - 1]) if first else 0)
        while len(part) and (part >= self.vocabulary).any():
            rule = part >= self.vocabulary
            at = np.cumsum(rule + 1) - 1
            wider = np.empty(int(at[-1]) + 1, np.int64)
            wider[at[~rule]] = part[~rule]
            inner = self.rules[part[rule] - self.vocabulary]
            wider[at[rule] - 1], wider[at[rule]] = inner[:, 0], inner[:, 1]
            part = wider
        return part[skipped:skipped + end - start].astype(_SYMBOL)


#: Stands between words that are encoded together; it gives one token of its own.
_MARK = "\x01"


class WordEncoder:
    """Token ids of whole texts by a tokenizer's own library, each distinct word encoded once.

    It takes tokenizers that drop white space, so that a text's tokens are
    those of its words.  New words go to the library many at a time, as one
    text with a mark between them, which costs half of encoding them singly.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.vocabulary = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 1
        mark = self._ids([f" {_MARK} \n"])[0]
        if len(mark) != 1:
            raise ValueError("the tokenizer keeps white space, or has no token for control characters")
        self._mark = mark[0]
        self._memo = PieceMemo(self._encode_words, limit=700_000)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, _SYMBOL) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        alone = [w for w in words if _MARK in w]
        found = {w: ids.tobytes() for w, ids in zip(alone, self._ids(alone))}
        rest = [w for w in words if _MARK not in w]
        for start, end in byte_balanced(rest, 2_000):
            ids = self._ids([f" {_MARK} ".join(rest[start:end])])[0]
            marks = np.flatnonzero(ids == self._mark).tolist()
            packed = ids.tobytes()
            found.update(zip(rest[start:end], [packed[4 * a:4 * b] for a, b in
                                               zip([0, *[m + 1 for m in marks]], [*marks, len(ids)])]))
        return [found[w] for w in words]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for start, end in byte_balanced(texts):
            split = [(t or "").replace("\n", " ").split(" ") for t in texts[start:end]]
            known = self._memo.prepare(w for words in split for w in words)
            for words in split:
                yield np.frombuffer(b"".join([known[w] for w in words]), _SYMBOL)


_encoders: dict[bytes, WordEncoder] = {}


def encoder(definition: bytes) -> WordEncoder:
    """This worker's encoder for a tokenizer definition, made once."""
    key = hashlib.sha256(definition).digest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_store(documents: DataFrame, definition: bytes, path: str, end_id: int, doc_id: str = "doc_id",
                text: str = "text", shard_tokens: int = 1_000_000) -> None:
    """Encode ``documents``, end each with ``end_id`` and write them to ``path`` in ascending order of their ids.

    Documents are range-partitioned by id (and by text, should many rows share
    an id), so every task writes consecutive documents, in shards of about
    ``shard_tokens`` ids.  Null and empty texts hold the end id alone; rows
    without an id come first and are read back without one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def shard_row(number: int, doc_ids: list, pieces: list[np.ndarray], vocabulary: int) -> pa.RecordBatch:
        ids = np.concatenate(pieces)
        symbols, rules = compress(ids, vocabulary)
        missing = np.iinfo(np.int64).min
        row = {"part": TaskContext.get().partitionId(), "shard": number,
               "doc_ids": np.array([missing if d is None else d for d in doc_ids], _ID).tobytes(),
               "doc_lengths": np.array([len(p) for p in pieces], _ID).tobytes(), "vocabulary": vocabulary,
               "rules": rules.astype(_SYMBOL).tobytes(),
               "expansions": expansion_lengths(rules, vocabulary).astype(_SYMBOL).tobytes(),
               "symbols": symbols.astype(_SYMBOL).tobytes(), "n_tokens": len(ids)}
        return pa.RecordBatch.from_pylist([row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number, doc_ids, pieces, held = encoder(shared.value), 0, [], [], 0
        vocabulary = max(coder.vocabulary, end_id + 1)
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), coder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc)
                pieces.append(np.append(ids, np.array([end_id], _SYMBOL)))
                held += len(ids) + 1
                if held >= shard_tokens:
                    yield shard_row(number, doc_ids, pieces, vocabulary)
                    number, doc_ids, pieces, held = number + 1, [], [], 0
        if pieces:
            yield shard_row(number, doc_ids, pieces, vocabulary)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    (rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie).mapInArrow(run, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def _with_starts(shards: DataFrame) -> DataFrame:
    """Shards with ``start``: the ids in all shards before. Sums per part first, so one task sees a row per part only."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    own = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", "n_tokens").select("part", "shard", own.alias("own")).join(before, "part")
    return shards.join(starts.select("part", "shard", (F.col("before") + F.col("own")).alias("start")), ["part", "shard"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (packed, 32 bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = np.iinfo(np.int64).min
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                starts = np.concatenate(([0], shard.doc_ends[:-1])).tolist()
                ids = [shard.read(a, b).tobytes() for a, b in zip(starts, shard.doc_ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.doc_ids, mask=shard.doc_ids == missing),
                    "start": pa.array([row["start"] + s for s in starts], pa.int64()),
                    "token_ids": pa.array(ids, pa.binary())})

    shards = _with_starts(spark.read.schema(SHARD_SCHEMA).parquet(path))
    return shards.mapInArrow(run, "doc_id long, start long, token_ids binary")
