"""The dataset manifest against a plain tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from safetyloom.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _plain_tree(digests):
    """Root and, for each leaf, the runs of nodes above it with its place in them."""
    paths = [[] for _ in digests]
    spans = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for slot, node in enumerate(run):
                for leaf in spans[node]:
                    paths[leaf].append(([digests[n] for n in run], slot))
        spans = [[leaf for n in run for leaf in spans[n]] for run in runs]
        digests = [_hash(*[digests[n] for n in run]) for run in runs]
    return digests[0], paths


def _expected(rows):
    groups = {}
    for name, key, digest, current in rows:
        groups.setdefault(name, []).append((key is not None, key or 0, digest, current))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _plain_tree([d for _, _, d, _ in sorted(groups[n])]) for n in names}
    root, upper = _plain_tree([trees[n][0] for n in names])
    out = []
    for n, above in zip(names, upper):
        for (known, key, digest, current), path in zip(sorted(groups[n]), trees[n][1]):
            siblings, folded = [], current
            for run, slot in path + above:
                siblings += run[:slot] + run[slot + 1:]
                folded = _hash(*run[:slot], folded, *run[slot + 1:])
            out.append((key if known else None, digest, trees[n][0], root, _hash(*siblings), folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, levels):
    draw, rows = random.Random(3), []
    sizes = {None: 5, "": 1, "hot": 700, "Ä": 17, "b": 16, "B": 257} | {f"s{i}": 1 for i in range(30)}
    for name, size in sizes.items():
        for key in range(size):
            digest = _hash(str(name), str(key))
            rows.append((name, key * 7, digest, digest if draw.random() < 0.7 else _hash(digest)))
    rows += [("hot", None, _hash("x"), _hash("x")), ("hot", 7, rows[6][2], rows[6][2]), rows[7], rows[7]]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id long, digest string, current string").selectExpr("*", "1 as block", "2 as at")
    found = [tuple(r) for r in merkle.verify_rows(table, "source", "doc_id", levels=levels).collect()]
    assert sorted(found, key=repr) == sorted(_expected(rows), key=repr)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "source string, doc_id long, digest string, current string")
    assert merkle.verify_rows(rows, "source", "doc_id").collect() == []


def test_digest_of_a_row_tells_nulls_and_borders_apart(spark):
    rows = [(1, "é", None), (12, "", "x"), (1, "2", "x"), (None, None, None)]
    table = spark.createDataFrame(rows, "a long, b string, c string").select("*", merkle.row_digest("a", "b", "c").alias("d"))
    for a, b, c, digest in table.collect():
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (a, b, c)]
        assert digest == _hash(*fields)
