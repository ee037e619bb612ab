"""Byte-level BPE encoding and decoding from a rank file, by replaying merges over all distinct words at once.

A worker gathers the distinct words of a batch, keeps an index from each
possible merge to the places where it applies, and works through the merges
in rank order.  A merge touches only its places and their neighbours, so the
cost follows the number of merges made, not the number of words times ranks.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from safetyloom.llm.columns import schema_with
from safetyloom.llm.pieces import PieceMemo, byte_balanced, independent_pieces, small_batches, with_columns

#: Splits text into words before merging: contractions, letters, digits and other marks with a blank before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> bytes:
    """The multilingual rank file of the tokenizer folder, which ``TOKENIZER_DIR`` names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one rank file: lines of a token in base 64 and its rank, which is its id."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._single = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every pair of neighbouring tokens that merges, and the token it gives.
        self._merged: dict[int, int] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self._merged[left << 32 | right] = rank
        # The same for two bytes, as a table.
        self._merged_bytes = np.array([[self._merged.get(int(a) << 32 | int(b), -1) for b in self._single]
                                       for a in self._single])
        self._token_bytes = pa.array([self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)], pa.large_binary())
        self._words = PieceMemo(self._encode_words, limit=250_000)
        self._pieces = PieceMemo(self._encode_pieces, limit=350_000)

    def _index(self, merges: np.ndarray) -> dict[int, list[int]]:
        """The places of each merge, in ascending order."""
        order = np.argsort(merges, kind="stable")[np.count_nonzero(merges < 0):]
        ranks, starts = np.unique(merges[order], return_index=True)
        ends, places = np.append(starts[1:], len(order)).tolist(), order.tolist()
        return {rank: places[a:b] for rank, a, b in zip(ranks.tolist(), starts.tolist(), ends)}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word after all merges, lowest rank first and leftmost first within a word."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        edges = ends[ends > 0]
        after, before, merges = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1), np.full(len(text), -1)
        merges[:-1] = self._merged_bytes[text[:-1], text[1:]]
        after[edges - 1] = merges[edges - 1] = -1
        before[np.append(0, edges[:-1])[:len(text)]] = -1
        places = self._index(merges)
        token, after, before, merges = self._single[text].tolist(), after.tolist(), before.tolist(), merges.tolist()
        order, merged = list(places), self._merged.get
        heapify(order)
        while order:
            rank = heappop(order)
            # A merge that makes a lower one possible ends this rank's turn in its word.
            waiting, held = [], 0
            for i in sorted(places.pop(rank)):
                if merges[i] != rank:
                    continue
                if i < held:
                    waiting.append(i)
                    continue
                j = after[i]
                token[i], token[j], merges[i], merges[j] = rank, -1, -1, -1
                j = after[i] = after[j]
                h = before[i]
                if j >= 0:
                    before[j] = i
                for left, right in ((h, i), (i, j)):
                    if left < 0 or right < 0:
                        continue
                    new = merges[left] = merged(token[left] << 32 | token[right], -1)
                    if new < 0:
                        continue
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(order, new)
                    if new < rank:
                        held = int(ends[np.searchsorted(ends, i, side="right")])
            if waiting:
                places.setdefault(rank, []).extend(waiting)
                heappush(order, rank)
        token = np.array(token, np.int64)
        left = token >= 0
        cuts = np.append(0, np.cumsum(left))[ends] * 4
        ids = token[left].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found = {w: self.ranks[w].to_bytes(4, "little") for w in words if w in self.ranks}
        rest = [w for w in words if w not in found]
        for start, end in byte_balanced(rest, 300_000):
            found.update(zip(rest[start:end], self.replay(rest[start:end])))
        return [found[w] for w in words]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = regex.compile(SPLIT_PATTERN).findall
        words = [[w.encode("utf-8") for w in split(p)] for p in pieces]
        known = self._words.prepare(w for ws in words for w in ws)
        return [b"".join([known[w] for w in ws]) for ws in words]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        out = []
        for start, end in byte_balanced(texts):
            pieces = [independent_pieces(t) if t else [] for t in texts[start:end]]
            known = self._pieces.prepare(p for ps in pieces for p in ps)
            out += [b"".join([known[p] for p in ps]) for ps in pieces]
        return out

    def decode(self, packed: list[bytes | None]) -> pa.Array:
        """The bytes that each row's token ids stand for, looked up for all rows at once."""
        ends = np.cumsum([0, *[len(ids or b"") // 4 for ids in packed]])
        found = self._token_bytes.take(pa.array(np.frombuffer(b"".join([ids or b"" for ids in packed]), "<u4")))
        _, places, data = found.buffers()
        borders = np.frombuffer(places, np.int64)[ends]
        return pa.Array.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(borders.tobytes()), data]).cast(pa.binary())


_coders: dict[bytes, ByteBpe] = {}


def coder(ranks: bytes) -> ByteBpe:
    """This worker's coder for a rank file, made once."""
    key = hashlib.sha256(ranks).digest()
    if key not in _coders:
        _coders[key] = ByteBpe(ranks)
    return _coders[key]


def encode_column(documents: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids``: the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    No special tokens are added or recognised.  Null and empty texts give an
    empty value.  A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(shared.value).encode
        for batch in batches:
            for part in small_batches(batch, text):
                yield with_columns(part, token_ids=pa.array(encode(part[text].to_pylist()), pa.binary()))

    return documents.mapInArrow(run, schema_with(documents, token_ids="binary"))


def decode_column(encoded: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the UTF-8 bytes that the packed ids stand for; null ids give an empty value."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = coder(shared.value).decode
        for batch in batches:
            yield with_columns(batch, decoded=decode(batch[token_ids].to_pylist()))

    return encoded.mapInArrow(run, schema_with(encoded, decoded="binary"))
