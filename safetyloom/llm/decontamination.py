"""Finds documents that contain test passages, whole or in reordered parts, by greedy string tiling.

Words shared in a row seed the search.  For each document and test item that
share seeds, the longest common run of words is marked, then the longest among
what is left, and so on; the runs are found by comparing rolling hashes of
windows (Karp-Rabin).  An item counts as leaked when the marked runs cover
enough of it, in whatever order they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: ASCII characters that are neither letters nor digits separate words.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_WORDS_ONLY).split()


def _window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` word ids."""
    h = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for k in range(length if len(h) else 0):
        h = (h + ids[k:k + len(h)].astype(np.uint64)) * _BASE
        h ^= h >> np.uint64(31)
    return h


def _common_run(a: np.ndarray, b: np.ndarray, length: int) -> tuple[int, int] | None:
    """Start of a run of ``length`` ids that both have, the first in ``a``; equal hashes are compared in full."""
    ha, hb = _window_hashes(a, length), _window_hashes(b, length)
    for i in np.flatnonzero(np.isin(ha, hb)).tolist():
        for j in np.flatnonzero(hb == ha[i]).tolist():
            if np.array_equal(a[i:i + length], b[j:j + length]):
                return i, j
    return None


def tile(item: np.ndarray, document: np.ndarray, shortest: int) -> list[int]:
    """Lengths of the tiles that greedy string tiling finds between two sequences of positive word ids.

    Longest first; tiles do not overlap in either sequence and have ``shortest`` words at least.
    """
    item, document, tiles = item.copy(), document.copy(), []
    marker = int(max(item.max(initial=0), document.max(initial=0))) + 1
    longest = min(len(item), len(document))
    while longest >= shortest and (found := _common_run(item, document, shortest)):
        low, high = shortest, longest
        while low < high:
            middle = (low + high + 1) // 2
            at = _common_run(item, document, middle)
            if at:
                low, found = middle, at
            else:
                high = middle - 1
        i, j = found
        tiles.append(low)
        # Marked words become ids that occur nowhere else.
        item[i:i + low] = np.arange(marker, marker + low)
        document[j:j + low] = np.arange(marker + low, marker + 2 * low)
        marker, longest = marker + 2 * low, low
    return tiles


class TestItems:
    """A block of test items with the places of their seeds."""

    def __init__(self, items: list[tuple[int, str]], shortest: int):
        self.shortest, self.items, self.vocabulary = shortest, [], {}
        seeds, owners, offsets = [], [], []
        for item_id, text in items:
            words = words_of(text)
            if len(words) < shortest:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            hashes = _window_hashes(ids, shortest)
            seeds.append(hashes)
            owners.append(np.full(len(hashes), len(self.items)))
            offsets.append(np.arange(len(hashes)))
            self.items.append((item_id, ids))
        self.sizes = np.array([len(ids) for _, ids in self.items])
        joined = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.seeds = joined[order]
        self.owners = np.concatenate(owners)[order] if seeds else np.empty(0, np.int64)
        self.offsets = np.concatenate(offsets)[order] if seeds else np.empty(0, np.int64)

    def leaked_into(self, text: str | None, least_cover: float) -> list[tuple[int, float, int]]:
        """Items covered to ``least_cover`` at least by ``text``: id, covered share and number of tiles."""
        words = words_of(text)
        if len(words) < self.shortest or not self.items:
            return []
        ids = np.array([self.vocabulary.get(w, 0) for w in words], np.int64)
        hashes = _window_hashes(ids, self.shortest)
        first = np.searchsorted(self.seeds, hashes, "left")
        seeded = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == hashes)
        if not len(seeded):
            return []
        # The places of the shared seeds, item by item; an item reads only its own.
        shared, starts = np.unique(hashes[seeded], return_index=True)
        starts = first[seeded[starts]]
        sizes = np.searchsorted(self.seeds, shared, "right") - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = at[np.argsort(self.owners[at], kind="stable")]
        owners, begins, counts = np.unique(self.owners[at], return_index=True, return_counts=True)
        found = []
        # Too few seeds cannot cover enough words, wherever they lie.
        for k in np.flatnonzero(counts * self.shortest >= least_cover * self.sizes[owners]).tolist():
            item_id, item = self.items[owners[k]]
            own = at[begins[k]:begins[k] + counts[k]]
            # Tiles lie within words covered by shared seeds, so too few of those rule the item out.
            reach = np.zeros(len(item) + 1, np.int64)
            np.add.at(reach, self.offsets[own], 1)
            np.add.at(reach, self.offsets[own] + self.shortest, -1)
            if (np.cumsum(reach)[:-1] > 0).sum() < least_cover * len(item):
                continue
            own = np.isin(hashes[seeded], self.seeds[own])
            near = np.zeros(len(ids), bool)
            for step in range(self.shortest):
                near[seeded[own] + step] = True
            # Other words of the document are dropped, with a gap between what was apart.
            gaps = near | np.concatenate(([False], near[:-1]))
            part = np.where(near, ids, 0)[gaps]
            unknown = part == 0
            part[unknown] = len(self.vocabulary) + 1 + np.arange(unknown.sum())
            tiles = tile(item, part, self.shortest)
            if sum(tiles) >= least_cover * len(item):
                found.append((item_id, sum(tiles) / len(item), len(tiles)))
        return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", shortest: int = 5, least_cover: float = 0.5,
               block_items: int = 20_000) -> DataFrame:
    """Rows (``doc_id``, ``item_id``, ``coverage``, ``n_tiles``) for every test item that a document contains.

    Tiles have ``shortest`` words at least and must cover the share
    ``least_cover`` of the item's words.  Items of fewer words than
    ``shortest`` cannot be told from ordinary text and match nothing; null
    texts match nothing.  The test items go to the workers in blocks of
    ``block_items``, each of which is held against all documents, so memory
    stays bounded however large the benchmark is.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, coverage double, n_tiles int"
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.filter(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long").alias("item_id"),
                                                                  F.col(item_text).alias("text"))
    blocks, block = [], []

    def search(held: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(TestItems(held, shortest))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [(doc, *leak) for doc, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                         for leak in shared.value.leaked_into(t, least_cover)]
                columns = list(zip(*leaks)) or [[], [], [], []]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(columns[0], pa.int64()), "item_id": pa.array(columns[1], pa.int64()),
                    "coverage": pa.array(columns[2], pa.float64()), "n_tiles": pa.array(columns[3], pa.int32())})

        return rows.mapInArrow(run, schema)

    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == block_items:
            blocks.append(search(block))
            block = []
    if block or not blocks:
        blocks.append(search(block))
    found = blocks[0]
    for more in blocks[1:]:
        found = found.union(more)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that contain a test item; rows without an id stay. Options as for ``find_leaks``."""
    leaked = find_leaks(documents, benchmark, doc_id, **options).select(F.col("doc_id").alias(doc_id)).distinct()
    return documents.join(leaked, doc_id, "left_anti").select(documents.columns)
