"""Unigram model over a fixed vocabulary of pieces that sums over every way to segment a word.

A word is a lattice: each vocabulary piece that fits between two positions is
an edge.  The forward recursion sums the probability of all paths; with the
backward recursion it gives the expected number of times each piece is used,
from which piece probabilities are estimated.  All words of a batch advance
together, one character at a time, as arrays.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces sorted by hash; ``rank`` is each piece's place in the vocabulary, most frequent first."""

    hashes: np.ndarray
    rank: np.ndarray
    longest: int

    @property
    def size(self) -> int:
        """Number of pieces; the id after the last stands for any character that no piece covers."""
        return len(self.hashes)

    def prior(self) -> np.ndarray:
        """Log probabilities that fall with the rank (Zipf's law), for a vocabulary whose scores are ranks."""
        weight = 1.0 / (self.rank + 10.0)
        weight = np.append(weight, weight.min() * 1e-3)
        return np.log(weight / weight.sum())


def _hash(codes: np.ndarray) -> np.ndarray:
    h = np.zeros(codes.shape[:-1], np.uint64)
    for k in range(codes.shape[-1]):
        h = (h + codes[..., k].astype(np.uint64) + np.uint64(1)) * _BASE
        h ^= h >> np.uint64(29)
    return h


@functools.lru_cache(maxsize=4)
def load_vocabulary(model: bytes) -> PieceVocabulary:
    """Vocabulary of a serialised SentencePiece model, without control and byte pieces and pieces across words."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i) or WORD_START in piece[1:]:
            continue
        pieces.append((piece, -processor.get_score(i)))
    pieces.sort(key=lambda p: p[1])
    hashes = np.empty(len(pieces), np.uint64)
    for i, (piece, _) in enumerate(pieces):
        hashes[i] = _hash(np.array([[ord(c) for c in piece]], np.uint32))[0]
    order = np.argsort(hashes)
    return PieceVocabulary(hashes[order], order.astype(np.float64), max(len(p) for p, _ in pieces))


#: Characters whose edges are held at a time, which bounds the lattice of long words.
STRETCH = 256


def _groups(words: list[str], most_cells: int = 400_000):
    """Words of equal length as arrays of character codes, in groups of bounded size, with their positions."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, bounds):
        n = int(lengths[same[0]]) if len(same) else 0
        step = max(1, most_cells // (n + 1))
        for k in range(0, len(same), step):
            chosen = same[k:k + step]
            text = "".join(WORD_START + words[i] for i in chosen)
            yield chosen, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(chosen), n + 1)


def _edges(vocabulary: PieceVocabulary, codes: np.ndarray):
    """Piece ids by (end position, piece length): an array per edge, -1 where no piece fits."""
    rows, n = codes.shape
    found: dict[tuple[int, int], np.ndarray] = {}
    running = np.zeros((rows, n), np.uint64)
    for length in range(1, min(vocabulary.longest, n) + 1):
        starts = n - length + 1
        running = running[:, :starts]
        running = (running + codes[:, length - 1:].astype(np.uint64) + np.uint64(1)) * _BASE
        running ^= running >> np.uint64(29)
        at = np.minimum(np.searchsorted(vocabulary.hashes, running), vocabulary.size - 1)
        ids = np.where(vocabulary.hashes[at] == running, at, -1)
        if length == 1:
            ids = np.where(ids < 0, vocabulary.size, ids)
        for start in np.flatnonzero((ids >= 0).any(axis=0)):
            found[int(start) + length, length] = ids[:, start]
    return found


def _forward(vocabulary: PieceVocabulary, log_probs: np.ndarray, codes: np.ndarray):
    """Log of the summed probability of all segmentations up to each position, per model (last axis).

    Yields each stretch's edges and its values.  The last values, as many as
    the longest piece has characters, go on to the next stretch, so pieces
    across the border count like any other.
    """
    rows, n = codes.shape
    known = np.zeros((1, rows, log_probs.shape[1]))
    for at in range(0, n, STRETCH):
        back = len(known) - 1
        part = codes[:, at - back:at + STRETCH]
        edges = _edges(vocabulary, part)
        alpha = np.full((part.shape[1] + 1, rows, log_probs.shape[1]), -np.inf)
        alpha[:back + 1] = known
        longest = max((length for _, length in edges), default=0)
        for end in range(back + 1, len(alpha)):
            for length in range(1, min(longest, end) + 1):
                ids = edges.get((end, length))
                if ids is not None:
                    step = alpha[end - length] + log_probs[ids]
                    step[ids < 0] = -np.inf
                    alpha[end] = np.logaddexp(alpha[end], step)
        yield edges, alpha[back + 1:]
        known = alpha[-vocabulary.longest:]


def word_log_probs(vocabulary: PieceVocabulary, log_probs: np.ndarray, words: list[str]) -> np.ndarray:
    """Natural log probability of each word, summed over its segmentations; a column per model in ``log_probs``.

    ``log_probs`` has a row per piece, a last row for uncovered characters, and a column per model.
    """
    out = np.zeros((len(words), log_probs.shape[1]))
    for chosen, codes in _groups(words):
        for _, alpha in _forward(vocabulary, log_probs, codes):
            out[chosen] = alpha[-1]
    return out


def expected_counts(vocabulary: PieceVocabulary, log_probs: np.ndarray, words: list[str],
                    counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece under the model ``log_probs`` (one column); a column per column of ``counts``."""
    out = np.zeros((vocabulary.size + 1, counts.shape[1]))
    for chosen, codes in _groups(words):
        rows, n = codes.shape
        alpha = [np.zeros((1, rows))]
        for edges, values in _forward(vocabulary, log_probs, codes):
            alpha.append(values[..., 0])
        alpha = np.concatenate(alpha)
        beta = np.full((n + 1, rows), -np.inf)
        beta[n] = 0.0
        for at in reversed(range(0, n, STRETCH)):
            if n > STRETCH:
                edges = _edges(vocabulary, codes[:, at:at + STRETCH + vocabulary.longest - 1])
            longest = max((length for _, length in edges), default=0)
            for start in range(min(at + STRETCH, n) - 1, at - 1, -1):
                for length in range(1, min(longest, n - start) + 1):
                    ids = edges.get((start - at + length, length))
                    if ids is None:
                        continue
                    step = log_probs[ids, 0] + beta[start + length]
                    step[ids < 0] = -np.inf
                    beta[start] = np.logaddexp(beta[start], step)
                    used = np.exp(alpha[start] + step - alpha[n])
                    fits = ids >= 0
                    for column in range(counts.shape[1]):
                        out[:, column] += np.bincount(ids[fits], used[fits] * counts[chosen[fits], column], len(out))
    return out


def estimate(expected: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """Log probabilities from expected uses, each piece smoothed by ``smoothing`` uses."""
    smoothed = expected + smoothing
    return np.log(smoothed / smoothed.sum(axis=0))
