"""Text pieces that a tokenizer treats independently of their neighbours, and a bounded memo of their results.

Tokenizers that split text at white space before they merge characters give
the same tokens for a text as for its pieces one after another, as long as a
cut never falls inside a run of white space.  Natural text repeats its words,
so a worker tokenises each distinct piece once and looks the rest up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]


def independent_pieces(text: str) -> list[str]:
    """Cut ``text`` so that its tokens are the tokens of the pieces in order; the pieces joined give the text.

    Cuts fall before single blanks and around single line breaks.  A text that
    holds longer runs of white space is cut only at blanks between two other
    characters.
    """
    if any(f"{c} " in text or f" {c}" in text or f"{c}\n" in text or f"\n{c}" in text for c in _SPACES if c in text):
        return _CUT.split(text)
    pieces: list[str] = []
    for number, line in enumerate(text.split("\n")):
        if number:
            pieces.append("\n")
        first, *others = line.split(" ")
        pieces.append(first)
        pieces += [" " + word for word in others]
    return pieces


class PieceMemo:
    """Results of ``compute`` per distinct piece, kept between batches up to ``limit`` entries.

    When a batch would pass the limit, only the entries which that batch uses
    stay, so memory is bounded by the limit and one batch's distinct pieces.
    """

    def __init__(self, compute: Callable[[list], list], limit: int = 700_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def prepare(self, pieces: Iterable) -> dict:
        """The table of results, which holds every one of ``pieces``."""
        distinct = set(pieces)
        missing = [p for p in distinct if p not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self.known = {p: self.known[p] for p in distinct if p in self.known}
        if missing:
            self.known.update(zip(missing, self.compute(missing)))
        return self.known


def byte_balanced(texts: list, most_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into runs ``[start, end)`` of at most ``most_bytes`` characters; a longer text is a run alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > most_bytes:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def small_batches(batch: pa.RecordBatch, text: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of bounded text, so that a worker holds the results of one slice at a time."""
    for start, end in byte_balanced(batch[text].to_pylist(), most_bytes):
        yield batch.slice(start, end - start)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` followed by ``columns``; those it already has are replaced."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
