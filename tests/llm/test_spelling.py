"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from safetyloom.llm import spelling_variants
from tests.llm.texts import documents, odd_texts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _expected(words):
    rows = []
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    forms = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), words[forms[w]] if forms[w] else None))
    return sorted(rows)


def _made_up_words(count, seed):
    """Invented words with many near ones: few letters, and copies with one to three slips."""
    draw = random.Random(seed)
    words = {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "ééééé", "ééééè", "Éaaaa"}
    while len(words) < count:
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randint(5, 14)))
        words.add(word)
        for _ in range(3):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "é"]) + word[at + draw.randint(0, 1):]
            words.add(word)
    return {w: draw.choice([3, 4, 8, 16, 900]) for w in words if len(w) >= 5}


@pytest.mark.parametrize("short_list, dictionary", [(20, 50_000), (1, 50_000), (0, 10_000_000), (5, 40)])
def test_equals_all_pairs(spark, monkeypatch, short_list, dictionary):
    monkeypatch.setattr(spelling_variants, "SHORT_LIST", short_list)
    monkeypatch.setattr(spelling_variants, "DICTIONARY", dictionary)
    words = _made_up_words(1200, short_list)
    rows = [(w, n, "clash") for w, n in words.items()] + [(None, 9, "x"), ("aaaaa", 1, "x")]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long, near string"))
    assert sorted(map(tuple, found.collect())) == _expected(words)


def test_chains_end_at_their_last_form(spark):
    words = {"a" * 5 + "b" * i: 3 * 2 ** i for i in range(12)}
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r["root"] for r in found} == {"a" * 5 + "b" * 11}


def test_words_of_texts(spark):
    texts = odd_texts(40) + ["Größe GRÖSSE café-Crème x1y2", "ÀÉ×÷ÿ Łódź"]
    docs = documents(spark, texts, run="clash")
    runs = [r["run"] for r in spelling_variants.letter_runs(docs).filter("doc_id >= 49").collect()]
    assert runs == ["größe", "grÖsse", "café", "crème", "x", "y", "ÀÉ×÷ÿ", "ód"]
    counted = {r["word"]: r["n"] for r in spelling_variants.count_words(spelling_variants.letter_runs(docs)).collect()}
    assert all(len(w) >= 5 and n >= 3 for w, n in counted.items()) and "river" in counted


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling_variants.letter_runs(documents(spark, [])).collect() == []
