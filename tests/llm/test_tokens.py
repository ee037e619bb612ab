"""Token operators against the tokenizers' own libraries, and round trips."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from safetyloom.llm import byte_bpe, token_counts, token_store
from safetyloom.llm.pieces import PieceMemo, independent_pieces
from tests.llm.texts import documents, odd_texts


def test_pieces_join_to_the_text():
    assert all("".join(independent_pieces(t)) == t for t in odd_texts(3000) if t)


def test_memo_stays_within_its_limit_plus_one_batch():
    memo = PieceMemo(lambda pieces: [len(p) for p in pieces], limit=10)
    for k in range(20):
        assert memo.prepare([f"{k}-{i}" for i in range(8)])[f"{k}-7"] == len(f"{k}-7")
        assert len(memo.known) <= 18


def test_byte_bpe_equals_the_library_and_decodes(spark):
    ranks = byte_bpe.rank_file()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = odd_texts(2000)
    encoded = byte_bpe.encode_column(documents(spark, texts, token_ids="clash"), ranks)
    rows = byte_bpe.decode_column(encoded, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_counts_equal_the_library(spark):
    definition = token_counts.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_buffer(definition)
    texts = odd_texts(2000)
    for row in token_counts.count_tokens(documents(spark, texts, n_tokens="clash"), definition, limit=5).collect():
        text = texts[row["doc_id"]] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (count, len(text.encode()), count > 5)


def test_store_reads_back_every_document_in_order(spark, scratch_dir):
    definition = token_counts.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_buffer(definition)
    texts = odd_texts(1500)
    path = os.path.join(scratch_dir, "store")
    token_store.write_store(documents(spark, texts), definition, path, end_id=1, shard_tokens=700)
    rows = {r["doc_id"]: r for r in token_store.read_store(spark, path).collect()}
    start = 0
    for doc_id, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert rows[doc_id]["start"] == start
        assert zlib.crc32(bytes(rows[doc_id]["token_ids"])) == zlib.crc32(ids)
        start += len(ids) // 4


def test_grammar_reads_any_range():
    ids = np.random.default_rng(3).integers(0, 12, 20_000)
    symbols, rules = token_store.compress(ids, 12, least=4)
    assert len(symbols) < len(ids) / 2
    pack = lambda values, kind: np.asarray(values).astype(kind).tobytes()
    shard = token_store.Shard({"vocabulary": 12, "rules": pack(rules, "<u4"), "symbols": pack(symbols, "<u4"),
                               "expansions": pack(token_store.expansion_lengths(rules, 12), "<u4"),
                               "doc_ids": pack([0], "<i8"), "doc_lengths": pack([len(ids)], "<i8")})
    for start, end in [(0, 20_000), (0, 1), (19_999, 20_000), (777, 779), (5_000, 12_345), (9, 9)]:
        assert np.array_equal(shard.read(start, end), ids[start:end])


def test_empty_table(spark, scratch_dir):
    none = documents(spark, [])
    path = os.path.join(scratch_dir, "store")
    token_store.write_store(none, token_counts.tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    assert token_store.read_store(spark, path).count() == 0
    assert byte_bpe.encode_column(none, byte_bpe.rank_file()).count() == 0
