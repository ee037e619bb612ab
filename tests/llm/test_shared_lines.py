"""Shared lines against plain Python and SQL, on made-up and odd texts."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from safetyloom.llm import jobs, repeated_lines
from tests.llm.texts import documents, odd_texts

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(texts, most, shortest):
    split = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(BLANKS).translate(LOWER) for line in lines] for lines in split]
    held = Counter(k for ks in keys for k in set(ks) if len(k) >= shortest)
    kept = [[line for line, k in zip(lines, ks) if held[k] <= most] for lines, ks in zip(split, keys)]
    return [("\n".join(k), len(lines), len(lines) - len(k)) for k, lines in zip(kept, split)]


@pytest.mark.parametrize("most, shortest, widespread", [(2, 1, 1000), (2, 1, 1), (1, 3, 0), (9, 1, 1000)])
def test_equals_a_plain_count(spark, monkeypatch, most, shortest, widespread):
    monkeypatch.setattr(repeated_lines, "WIDESPREAD", widespread)
    texts = odd_texts(300) + ["Menu\nÉcole one\n\nmenu ", "MENU\t\nécole one", " menu\nÉCOLE one\nlast\n", "École one"]
    docs = documents(spark, texts, h1="clash", n_lines="old", row="clash")
    cleaned = repeated_lines.drop_shared_lines(docs, most_documents=most, shortest=shortest)
    assert cleaned.columns == ["doc_id", "text", "h1", "row", "n_lines", "n_dropped"]
    found = [(r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned.orderBy("doc_id").collect()]
    assert found == _expected(texts, most, shortest)


def test_repeated_rows_and_null_ids_count_each(spark):
    rows = [(1, "same\none"), (1, "same\none"), (None, "same\ntwo"), (None, None), (2, "two")]
    cleaned = repeated_lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), most_documents=2)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cleaned.collect()) == [(0, ""), (0, "two"), (1, "one"), (1, "one"), (2, "two")]


def test_empty_table(spark):
    assert repeated_lines.drop_shared_lines(documents(spark, [])).collect() == []


def test_a_long_text_takes_linear_time(spark):
    texts = ["\n".join(["menu", "word"] * 200_000), "menu", "menu"]
    cleaned = repeated_lines.drop_shared_lines(documents(spark, texts), most_documents=2).orderBy("doc_id").collect()
    assert cleaned[0]["n_dropped"] == 200_000 and cleaned[0]["text"] == "\n".join(["word"] * 200_000)


def test_corpus_equals_sql(spark, sf001):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
    expected = db.execute(repeated_lines.SHARED_LINES).fetchall()
    assert sorted(map(tuple, jobs.drop_shared_lines(spark, sf001).collect())) == sorted(expected)
