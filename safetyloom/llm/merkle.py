"""A tamper-proof manifest of a dataset: a tree of SHA-256 digests over its rows.

The rows of each group are the leaves of a tree in which every 16 neighbours
have one parent; the groups' roots are the leaves of a last tree with one
root for the whole dataset.  While a parent is hashed, the state of the hash
before each of its children is kept.  To see what root a changed row leads to, folding
goes on from that state with the changed digest and the siblings to its right;
those to its left are never hashed again.

Spark deals the leaves out in blocks of neighbours (4,096 by default), each the foot of one subtree, and repeats this with the blocks' roots until one is left per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import materialise

FAN_OUT = 16
_NODES = "group string, at long, total long, digest string"
_PATHS = "group string, at long, runs array<string>, slots array<int>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and the value as text, or ``-`` if it is null."""
    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


class Parent:
    """A node over at most 16 children (hexadecimal digests), with the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children = b"".join(children)
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, changed: bytes) -> bytes:
        """The digest that this node would have with ``changed`` in place of child ``slot``."""
        state = self.before[slot].copy()
        state.update(changed)
        state.update(self.children[64 * (slot + 1):])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """The other children, from left to right."""
        return self.children[:64 * slot] + self.children[64 * (slot + 1):]


class Subtree:
    """The parents over one block of neighbouring nodes.

    ``total`` is the number of nodes that the whole group has at the block's
    foot: it decides how many of ``levels`` there are, so that all blocks of a group end equally high.
    """

    def __init__(self, nodes: pd.DataFrame, levels: int):
        self.levels: list[list[Parent]] = []
        digests, total = [d.encode() for d in nodes["digest"]], int(nodes["total"].iloc[0])
        for _ in range(levels):
            if total <= 1:
                break
            self.levels.append([Parent(digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)])
            digests, total = [p.digest for p in self.levels[-1]], -(-total // FAN_OUT)
        self.root = digests[0]

    def path(self, at: int) -> Iterator[tuple[Parent, int]]:
        """The parents above foot node ``at``, and which child of each leads to it."""
        at %= FAN_OUT ** len(self.levels)
        for level in self.levels:
            at, slot = divmod(at, FAN_OUT)
            yield level[at], slot


def _climb(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The root of one block, as a node of the next step."""
    nodes, block = nodes.sort_values("at"), FAN_OUT ** levels
    return pd.DataFrame({"group": nodes["group"].iloc[:1], "at": nodes["at"].iloc[:1] // block,
                         "total": -(-nodes["total"].iloc[:1] // block), "digest": Subtree(nodes, levels).root.decode()})


def _paths(nodes: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Each node of a block with its path to the root: the children of every parent on the way, and the slots taken."""
    nodes = nodes.sort_values("at")
    tree = Subtree(nodes, levels)
    runs, slots = (list(above[c].iloc[0]) if len(above) else [] for c in ("runs", "slots"))
    steps = [list(tree.path(int(at))) for at in nodes["at"]]
    return pd.DataFrame({"group": nodes["group"], "at": nodes["at"],
                         "runs": [[p.children.decode() for p, _ in step] + runs for step in steps],
                         "slots": [[slot for _, slot in step] + slots for step in steps]})


def _prove(leaves: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Siblings' checksum and folded root of every leaf of a block."""
    leaves = leaves.sort_values("at")
    tree = Subtree(leaves, levels)
    higher = []
    if len(above):
        runs = ([run[i:i + 64].encode() for i in range(0, len(run), 64)] for run in above["runs"].iloc[0])
        higher = [(Parent(run), int(slot)) for run, slot in zip(runs, above["slots"].iloc[0])]
    shared = b"".join(parent.siblings(slot) for parent, slot in higher)
    proofs, roots = [], []
    for at, current in zip(leaves["at"], leaves["current"]):
        proof, folded = sha256(), current.encode()
        for parent, slot in tree.path(int(at)):
            proof.update(parent.siblings(slot))
            folded = parent.fold(slot, folded)
        proof.update(shared)
        for parent, slot in higher:
            folded = parent.fold(slot, folded)
        proofs.append(proof.hexdigest())
        roots.append(folded.decode())
    return pd.DataFrame({"id": leaves["id"], "group": leaves["group"], "digest": leaves["digest"], "proof": proofs, "folded": roots})


def _number(rows: DataFrame, order: list[str], job: str) -> DataFrame:
    """``rows`` with ``at``, their place in ``order`` within their ``group``, and ``total``, the rows of that group.

    Rows are sorted in ranges, so that a group of any size spreads over many
    tasks; a range's places start after what earlier ranges hold of the group.
    """
    placed = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = materialise(rows.sparkSession, placed.withColumn("spot", F.monotonically_increasing_id()), job)
    placed = placed.withColumn("part", F.shiftright("spot", 33))
    ranges = placed.groupBy("group", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    sizes = ranges.select("group", "part", "first", F.expr("sum(n) OVER (PARTITION BY group)").alias("total"), F.expr(
        "coalesce(sum(n) OVER (PARTITION BY group ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("earlier"))
    sizes = sizes.withColumnsRenamed({"group": "g", "part": "p"})
    return placed.join(sizes, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p"))).select(
        *rows.columns, (F.col("spot") - F.col("first") + F.col("earlier")).alias("at"), "total")


def _block(levels: int) -> Column:
    return F.floor(F.col("at") / FAN_OUT ** levels).alias("block")


@dataclass
class Tree:
    """Trees over the leaves of every group: from the foot (``steps[0]``), one step for each height of a block, to
    one node per group (``roots``)."""

    steps: list[DataFrame]
    roots: DataFrame
    levels: int

    @classmethod
    def over(cls, leaves: DataFrame, levels: int) -> Tree:
        steps = [leaves]
        while True:
            nodes = steps[-1].select("group", "at", "total", "digest")
            higher = nodes.groupBy("group", _block(levels)).applyInPandas(lambda frame: _climb(frame, levels), _NODES)
            higher = materialise(leaves.sparkSession, higher, "merkle_nodes")
            if higher.filter("total > 1").isEmpty():
                return cls(steps, higher, levels)
            steps.append(higher)

    def paths(self, above: DataFrame, step: int) -> DataFrame:
        """Paths of the nodes of ``step``, where ``above`` has those of ``roots``."""
        levels = self.levels
        for nodes in reversed(self.steps[step:]):
            below = nodes.select("group", "at", "total", "digest").groupBy("group", _block(levels))
            above = below.cogroup(above.groupBy("group", "at")).applyInPandas(
                lambda foot, top: _paths(foot, top, levels), _PATHS)
        return above


def verify_rows(rows: DataFrame, group: str, order: str, digest: str = "digest", current: str = "current",
                levels: int = 3) -> DataFrame:
    """Checks the present state of every row of a dataset against the root of its manifest.

    ``digest`` is a row's ``row_digest`` when the manifest was made, and
    ``current`` its digest now.  Groups are ordered by their text, null first,
    and their rows by ``order``, null first; rows that tie are ordered by their digests.
    Returns one row for each of ``rows`` with ``order``, ``digest`` and

    * ``subroot``, ``root``: of its group and of the dataset
    * ``proof_sha256``: SHA-256 of its siblings on every level up to the root
    * ``folded_root``: the root that ``current`` leads to with these siblings
    * ``verified``: whether that is the root

    ``levels`` of the tree are built in one task, over 16 to that power of rows at most.
    No rows give an empty result.  Other columns are not returned.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.col(order).alias("id"), F.col(group).cast("string").alias("group"),
                         F.col(digest).alias("digest"), F.col(current).alias("current"))
    # Written first, because sorting in ranges reads its input twice.
    leaves = materialise(spark, leaves, "merkle_leaves")
    groups = Tree.over(_number(leaves, ["id", "digest", "current"], "merkle_leaves"), levels)
    subroots = groups.roots.select(F.lit("all").alias("group"), F.col("group").alias("name"), "digest")
    dataset = Tree.over(_number(subroots, ["name"], "merkle_subroots"), levels)

    top = dataset.roots.select("group", "at", F.array().cast("array<string>").alias("runs"), F.array().cast("array<int>").alias("slots"))
    named = dataset.steps[0].join(dataset.paths(top, 0), ["group", "at"])
    named = named.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), "runs", "slots")
    above = groups.paths(materialise(spark, named, "merkle_paths"), 1)

    schema = leaves.drop("current").schema.add("proof", "string").add("folded", "string")
    proven = groups.steps[0].groupBy("group", _block(levels)).cogroup(above.groupBy("group", "at")).applyInPandas(
        lambda foot, top: _prove(foot, top, levels), schema)
    subroot = groups.roots.select(F.col("group").alias("name"), F.col("digest").alias("subroot"))
    last = dataset.roots.first()
    root = F.lit(last["digest"] if last else None).cast("string")
    return proven.join(subroot, F.col("group").eqNullSafe(F.col("name"))).select(
        F.col("id").alias(order), F.col("digest").alias(digest), "subroot", root.alias("root"), F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
