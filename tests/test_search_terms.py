"""Nearest stored values against a comparison with every stored value."""

from __future__ import annotations

import os
import random

import pytest

from safetyloom.operators.spelling import resolve_terms
from safetyloom.plans import semantic
from safetyloom.plans.semantic_sql import RESOLVE_SEARCH_TERMS
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(semantic.resolve_search_terms(spark, root), root, RESOLVE_SEARCH_TERMS)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_short_and_repetitive_words(spark, most):
    draw = random.Random(most)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.randint(1, 7)))
    values = sorted({word() for _ in range(40)}) + ["!?", None]
    terms = [word() for _ in range(150)] + ["", "--", None, "a" * 3000, "A b"]
    found = resolve_terms(spark.createDataFrame([(i, "c", t) for i, t in enumerate(terms)] + [(-1, "other", "a")], "term_id long, column_name string, term string"),
                          spark.createDataFrame([("c", v) for v in values], "column_name string, value string"), most)
    rows = {r["term_id"]: (r["value"], r["distance"], r["candidates"]) for r in found.collect()}
    assert rows.pop(-1) == (None, None, 0)
    for i, term in enumerate(terms):
        plain = (term or "").lower().strip("-")
        near = sorted((_distance(plain, v), v) for v in values[:-2]) if 0 < len(plain) < 100 else []
        near = [n for n in near if n[0] <= most and n[0] == near[0][0]]
        assert rows[i] == ((near[0][1], near[0][0], len(near)) if near else (None, None, 0)), term
