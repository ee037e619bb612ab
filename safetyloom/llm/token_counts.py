"""Token counts of whole texts by a tokenizer's own library, without keeping the tokens.

Texts are cut where the tokenizer would cut them anyway, so a very long text
never reaches the library whole; distinct pieces are encoded in batches of
bounded size and only their token counts are kept.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import schema_with
from safetyloom.llm.pieces import PieceMemo, byte_balanced, independent_pieces, with_columns


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer definition from the tokenizer folder, which ``TOKENIZER_DIR`` names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class TokenCounter:
    """Counts tokens with one tokenizer definition that splits at white space before merging."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(definition)
        self._memo = PieceMemo(self._count_pieces)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        counts: list[int] = []
        for start, end in byte_balanced(pieces, 500_000):
            counts += map(len, self.tokenizer.encode_batch_fast(pieces[start:end], add_special_tokens=False))
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; 0 for null and empty ones."""
        out = []
        for start, end in byte_balanced(texts):
            pieces = [independent_pieces(t) if t else [] for t in texts[start:end]]
            known = self._memo.prepare(p for ps in pieces for p in ps)
            out += [sum([known[p] for p in ps]) for ps in pieces]
        return out


_counters: dict[bytes, TokenCounter] = {}


def counter(definition: bytes) -> TokenCounter:
    """This worker's counter for a tokenizer definition, made once."""
    key = hashlib.sha256(definition).digest()
    if key not in _counters:
        _counters[key] = TokenCounter(definition)
    return _counters[key]


def count_tokens(documents: DataFrame, definition: bytes, text: str = "text", limit: int = 1024) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Special strings inside a text count as the tokenizer's definition treats
    them; no begin or end token is added.  Null and empty texts count 0.
    Columns of those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value).count
        for batch in batches:
            yield with_columns(batch, n_tokens=pa.array(count(batch[text].to_pylist()), pa.int64()))

    counted = documents.mapInArrow(run, schema_with(documents, n_tokens="long"))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})
