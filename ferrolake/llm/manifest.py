"""A verifiable manifest of a dataset: a hash tree per language, joined under one root.

Every document becomes a leaf.  Documents are appended in order of their ids in aligned
blocks; a subtree that is still open carries the partial witnesses of its leaves, and each
run of siblings that completes extends them.  The roots of the blocks are appended to the
tree above in the same way, so no task sees more than one block.  A witness and the root are
enough to check one document without the others.

Digests are lower-case hex SHA-256 of the joined inputs.  Eight consecutive nodes (fewer at
the end of a tree) become one node of the next level, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolake.operators.ranking import position_within
from ferrolake.session import stored

FANOUT = 8
#: Levels of a tree that one task call builds: 4096 leaves.
BLOCK_HEIGHT = 4

#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
STEPS_SQL = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of the values, each written as its length in bytes, a colon and the value, or ``-`` for null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and the siblings in its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings in a witness, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class WitnessedTree:
    """Takes digests one after the other and keeps the witness of each up to date."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        #: Per level, the complete subtrees that wait for siblings: digest and first leaf.
        self.waiting: list[list[tuple[str, int]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._wait(0, digest, len(self.witnesses) - 1)

    def _wait(self, level: int, digest: str, first: int) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((digest, first))
        if len(self.waiting[level]) == FANOUT:
            self._join(level)

    def _join(self, level: int) -> None:
        """Make one node of the waiting siblings, and extend the witnesses of all leaves below them."""
        run, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._wait(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self, height: int | None = None) -> str:
        """Join what still waits, up to ``height`` or until one node is left, and return that node."""
        level = 0
        while level < height if height is not None else sum(map(len, self.waiting[level:])) > 1:
            if self.waiting[level]:
                self._join(level)
            level += 1
        return next(digest for nodes in self.waiting for digest, _ in nodes)


def _grown(nodes: pa.Table, height: int) -> tuple[WitnessedTree, int, str]:
    """The tree over a block's sorted nodes, the block's number and its root.

    The first block of a tree ends at its root, which is lower if no block follows; others have the full height.
    """
    tree, block = WitnessedTree(), nodes["position"][0].as_py() // FANOUT ** height
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, block, tree.close(height if block else None)


def _block_root(nodes: pa.Table, height: int) -> pa.Table:
    _, block, root = _grown(nodes.sort_by("position"), height)
    return pa.table({"tree": nodes["tree"][:1], "position": pa.array([block], pa.int64()), "digest": [root]})


def _block_witnesses(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes = nodes.sort_by("position")
    tree, _, _ = _grown(nodes, height)
    higher = [(step["before"], step["after"]) for step in above["witness"][0].as_py()]
    made = {"witness": pa.array([witness + higher for witness in tree.witnesses], STEPS)}
    for name in ("subroot", "root"):
        made[name] = pa.array([above[name][0].as_py()] * len(nodes), pa.string())
    return pa.table(dict(zip(nodes.column_names, nodes.columns, strict=True)) | made)


def _with_witnesses(nodes: DataFrame, height: int, over_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add witness, subroot and root to ``nodes`` (tree, position from 0, digest, ...).

    ``over_roots`` takes the roots of all trees and returns these columns for them.
    """
    block = F.floor(F.col("position") / FANOUT ** height).alias("block")
    roots = stored(nodes.select("tree", "position", "digest").groupBy("tree", block)
                   .applyInArrow(lambda own: _block_root(own, height), "tree string, position bigint, digest string"), "block-roots")
    whole = roots.where("position > 0").isEmpty()
    above = over_roots(roots) if whole else _with_witnesses(roots, height, over_roots)
    schema = f"{', '.join(f'`{c}` {t}' for c, t in nodes.dtypes)}, witness {STEPS_SQL}, subroot string, root string"
    return (nodes.groupBy("tree", block)
            .cogroup(above.select("tree", "position", "witness", "subroot", "root").groupBy("tree", "position"))
            .applyInArrow(lambda own, above: _block_witnesses(own, above, height), schema))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's position within its tree; no task has to hold a tree."""
    parts = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    return position_within(parts, ["tree"], order, F.col("part")).drop("part").withColumn(
        "position", F.col("position") - 1)


def _over_trees(roots: DataFrame, height: int) -> DataFrame:
    """Join the roots of all trees, in order of their names, under one root."""
    top = _numbered(roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name")), ["name"])
    root = F.col("digest").alias("root")
    return _with_witnesses(top, height, lambda last: last.select(
        "tree", "position", F.array().cast(STEPS_SQL).alias("witness"), F.lit("").alias("subroot"), root)).select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("position"), "witness",
        F.col("digest").alias("subroot"), "root")


def build_manifest(docs: DataFrame, block_height: int = BLOCK_HEIGHT, **carried: Column) -> DataFrame:
    """One row per document of ``docs`` (doc_id, source, lang, n_chars, text): doc_id, leaf, subroot, root, witness.

    ``subroot`` is the root of the document's language.  ``witness`` lists the siblings before
    and after the document's node on every level up to the root.  ``carried`` adds columns
    computed from ``docs`` in the same scan; other columns of ``docs`` are ignored.

    A null language is a tree of its own and comes first; a null id comes first in its tree;
    repeated ids follow each other in the order of their digests.  Without documents there
    are no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = stored(docs.select("doc_id", tree.alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"),
                                *[value.alias(name) for name, value in carried.items()]), "leaves")
    numbered = _numbered(leaves, ["doc_id", "digest"])
    return _with_witnesses(numbered, block_height, lambda roots: _over_trees(roots, block_height)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "witness", *carried)


def check_received(docs: DataFrame, received: str = "received_text", block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Check texts that came back from elsewhere against the manifest of the originals.

    ``docs`` holds the original documents and, in the column ``received``, the text to check.
    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the witness), folded_root
    (from the received text and the witness) and verified.  Nulls equal only nulls.
    """
    copy = leaf_digest(*[F.col(received if name == "text" else name) for name in FIELDS])
    checked = build_manifest(docs, block_height, received_leaf=copy).withColumn(
        "folded_root", folded_root(F.col("received_leaf"), F.col("witness")))
    return checked.select("doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
