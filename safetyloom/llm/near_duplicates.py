"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's 64-bit fingerprint takes the majority of the bits of its
shingles' hashes, so texts that share most shingles differ in few bits.
Fingerprints within two bits are found without comparing all pairs: 64 bits
are cut into three segments, at most two of which can differ, so one segment
is equal and the next differs in at most two bits, which Golay-code keys
tolerate.  Documents are joined on these keys, verified, and grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import materialise, schema_with
from safetyloom.llm.components import connected_components
from safetyloom.llm.golay import fuzzy_keys

#: Fingerprints that differ in so many bits at most are linked; the keys guarantee no more than that.
MAX_DISTANCE = 2
#: Position and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASH_SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of ``text``: bit b is set when more than half of the shingles' XXH64 hashes have it set.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than ``shingle`` is one shingle; null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    take = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], _HASH_SEED)
                       for i, j in zip(starts[:len(words) - take + 1].tolist(), ends[take - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        block = hashes[k:k + 65_536]
        padded = np.zeros(-(-len(block) // 128) * 128, np.uint64)
        padded[:len(block)] = block
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.reshape(-1, 128, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``doc_id``, ``fingerprint`` as a signed 64-bit integer), one per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t, shingle) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of unsigned fingerprints: positions and keys; two within ``MAX_DISTANCE`` bits share one at least."""
    positions, keys = [], []
    parts = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    for i, exact in enumerate(parts):
        j = (i + 1) % len(SEGMENTS)
        position, fuzzy = fuzzy_keys(parts[j], SEGMENTS[j][1])
        positions.append(position)
        keys.append((exact[position] << 14) | (fuzzy << 2) | i)
    return np.concatenate(positions), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        position, keys = segment_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "fingerprint": pa.array(prints[position])})


def _half_way(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint with itself and each of its one-bit neighbours."""
    flips = np.concatenate(([0], np.uint64(1) << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        around = prints.view(np.uint64)[:, None] ^ flips[None, :]
        yield pa.RecordBatch.from_pydict({"between": pa.array(around.reshape(-1).view(np.int64)),
                                          "fingerprint": pa.array(np.repeat(prints, len(flips)))})


def links(distinct: DataFrame, crowded: int = 32) -> DataFrame:
    """Edges (``a``, ``b``) that connect the same fingerprints as all pairs within ``MAX_DISTANCE`` bits do.

    ``distinct`` has each ``fingerprint`` once.  Keys with up to ``crowded``
    fingerprints compare all of them.  Fingerprints of a more crowded key are
    grouped by the words one bit away instead: those which share such a word
    are all within two bits of each other, so linking each to the smallest
    loses no connection, and no group exceeds 65.
    """
    keyed = materialise(distinct.sparkSession, distinct.mapInArrow(_keyed, "key long, fingerprint long"), "simhash_keys")
    sizes = keyed.groupBy("key").count().filter("count > 1")
    shared = keyed.join(sizes, "key")
    few = shared.filter(F.col("count") <= crowded).groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    left = few.select("all", F.posexplode("all").alias("at", "a"))
    pairs = left.select("a", F.explode(F.filter(
        F.slice("all", F.col("at") + 2, F.size("all")),
        lambda b: F.bit_count(F.col("a").bitwiseXOR(b)) <= MAX_DISTANCE)).alias("b"))
    many = shared.filter(F.col("count") > crowded).select("fingerprint").distinct()
    meeting = many.mapInArrow(_half_way, "between long, fingerprint long").groupBy("between").agg(
        F.collect_list("fingerprint").alias("all")).filter(F.size("all") > 1)
    stars = meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).filter("a != b")
    return pairs.union(stars).distinct()


def _groups(documents: DataFrame, shingle: int, doc_id: str, text: str) -> DataFrame:
    """Rows (``doc_id``, ``fingerprint``, ``component_id``, ``leader``): the last is a fingerprint of the document that names the group."""
    spark = documents.sparkSession
    prints = materialise(spark, fingerprints(documents, shingle, doc_id, text), "simhash")
    distinct = materialise(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    roots = materialise(spark, connected_components(links(distinct.select("fingerprint"))), "simhash_roots")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.min_by("fingerprint", "first_id").alias("leader"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id", "leader")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "leader")


def group_near_duplicates(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Rows (``doc_id``, ``fingerprint``, ``component_id``), one per document.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most ``MAX_DISTANCE`` differing bits, the document itself
    included.  Null and empty texts share the fingerprint 0 and are linked
    like any other.  Rows without an id belong to a group but never name it.
    """
    return _groups(documents, shingle, doc_id, text).drop("leader")


def _with_fingerprint(documents: DataFrame, shingle: int, text: str) -> DataFrame:
    """``documents`` with the column ``_fingerprint``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t, shingle) for t in batch[text].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], names=[*batch.schema.names, "_fingerprint"])

    return documents.mapInArrow(run, schema_with(documents, _fingerprint="long"))


def keep_one_of_each(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, that of the smallest id.

    Different texts that share an id are told apart by their fingerprints, so
    each group keeps its row.  Rows without an id cannot stand for a group and all stay.
    """
    groups = materialise(documents.sparkSession, _groups(documents, shingle, doc_id, text), "near_duplicates")
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    repeated = groups.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select(F.col("doc_id").alias(doc_id))
    kept = documents.join(others, doc_id, "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    leaders = groups.filter("doc_id = component_id AND fingerprint = leader").select(
        F.col("doc_id").alias(doc_id), F.col("fingerprint").alias("_fingerprint"))
    shared = documents.join(repeated, doc_id, "left_semi").select(documents.columns)
    once = (_with_fingerprint(shared, shingle, text).join(leaders, [doc_id, "_fingerprint"], "left_semi")
            .dropDuplicates([doc_id, "_fingerprint"]).select(documents.columns))
    return kept.join(repeated, doc_id, "left_anti").select(documents.columns).union(once)
