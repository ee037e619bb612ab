"""SimHash groups against a comparison of all pairs, and the parts they rest on."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from safetyloom.llm import golay, near_duplicates
from safetyloom.llm.components import connected_components
from tests.llm.texts import EDGE_CASES, documents


def _groups(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_words_two_bits_apart_share_a_golay_key():
    draw = random.Random(1)
    for _ in range(300):
        word = draw.getrandbits(21)
        other = word ^ (1 << draw.randrange(21)) ^ (1 << draw.randrange(21))
        position, keys = golay.fuzzy_keys(np.array([word, other]), 21)
        assert set(keys[position == 0]) & set(keys[position == 1])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 360)] + [(5, 5), (2, 1), (1, 2)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = _groups({n for a, b in edges if a != b for n in (a, b)}, [e for e in edges if e[0] != e[1]])
    assert found == expected


@pytest.mark.parametrize("crowded", [2, 32])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    draw = random.Random(4)
    prints = {0}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in {draw.randrange(64) for _ in range(draw.randint(0, 2))}))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    edges = [(r["a"], r["b"]) for r in near_duplicates.links(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowded).collect()]
    mask = (1 << 64) - 1
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & mask).bit_count() <= 2]
    assert all(((a ^ b) & mask).bit_count() <= 2 for a, b in edges)
    assert _groups(signed, edges) == _groups(signed, near)


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [*EDGE_CASES, base, base + " more", base, "quite another text about rivers and mountains"]
    docs = documents(spark, texts, fingerprint="clash")
    kept = near_duplicates.keep_one_of_each(docs.union(docs.filter("doc_id = 9")))
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert 9 in ids and 11 not in ids and len(texts) - 1 in ids and len(ids) == len(set(ids))
    assert 0 in ids and 1 not in ids and 8 not in ids


def test_texts_that_share_an_id_each_keep_their_group(spark):
    first, second, third = ("the river runs past the old mill", "bridges of stone outlast bridges of wood", "nobody counted the boats that night")
    rows = [(1, first), (7, first), (7, second), (7, third), (7, third), (9, second)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, first), (7, second), (7, third)])
