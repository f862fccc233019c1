"""A signed list of a dataset's records: a hash tree that proves each record and exposes any change.

The tree is cut into aligned blocks of nodes. Blocks are independent, so every level is built, and every
record proved, by many tasks; what a block needs from above is one short path.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from layercake.llm.common import in_order, store, with_outputs

#: Levels of the tree in one block; a block stands on 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 10
NODES = "tree string, size long, at long, digest string"
#: One step up: a node's parent is the digest of ``before``, the node and ``after``.
PATH = "array<struct<before:string,after:string>>"


def record_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each value by its length in bytes, a colon and the value; ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Block:
    """A part of the tree that is never changed: a new version copies one leaf's ancestors and shares the rest."""

    def __init__(self, digests: list[str], size: int, height: int = BLOCK_LEVELS):
        """``digests`` are consecutive nodes of a level with ``size`` nodes. The highest block of a tree
        ends at its root, any other ``height`` levels further up."""
        self.levels = [digests]
        for _ in range(min(height, (size - 1).bit_length())):
            below = self.levels[-1]
            self.levels.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[dict[str, str]]:
        """What stands beside the ancestors of leaf ``at``, from the bottom up."""
        steps = []
        for level in self.levels[:-1]:
            pair = at & ~1
            steps.append({"before": "".join(level[pair:at]), "after": "".join(level[at + 1 : pair + 2])})
            at >>= 1
        return steps


def copied_ancestors(leaf: str, path: list[dict[str, str]]) -> list[str]:
    """The nodes of a new version in which ``leaf`` has another value: its ancestors, up to the new root."""
    nodes = [leaf]
    for step in path:
        nodes.append(_digest(step["before"], nodes[-1], step["after"]))
    return nodes


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of every ``tree`` from 0 (``at``) by ``key`` and ``digest``, and count them (``size``)."""
    sorted_rows = in_order(rows, "tree", "key", "digest")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that a tree touches.
    runs = sorted_rows.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    nth = F.row_number().over(Window.partitionBy("tree", "part").orderBy(F.asc_nulls_first("key"), "digest", "tie")) - 1
    return sorted_rows.withColumn("nth", nth).join(runs, ["tree", "part"]).select(*rows.columns, "size", (F.col("ahead") + F.col("nth")).alias("at"))


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("at", height).alias("block"))


def _block(group: pa.Table, height: int) -> Block:
    return Block(group["digest"].to_pylist(), group["size"][0].as_py(), height)


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves and, block by block, the levels above them up to one node for each tree."""
    def root(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        size, at = group["size"][0].as_py(), group["at"][0].as_py()
        return pa.table({"tree": group["tree"][:1], "size": [-(-size >> height)], "at": [at >> height], "digest": [_block(group, height).root]})

    levels, most = [leaves.select("tree", "size", "at", "digest")], leaves.agg(F.max("size")).first()[0] or 1
    while most > 1 or len(levels) == 1:
        levels.append(store(_blocks(levels[-1], height).applyInArrow(root, NODES)))
        most = -(-most >> height)
    return levels


def _paths(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Extend the paths of the highest nodes (``above``) down to the nodes of the lowest level."""
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def extend(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        block, rest = _block(group, height), above["path"][0].as_py()
        return pa.table({
            "tree": group["tree"], "at": group["at"], "path": pa.array([block.path(i) + rest for i in range(len(group))], steps),
            "subroot": pa.array(above["subroot"].to_pylist() * len(group), pa.string())})

    for nodes in reversed(levels):
        above = store(_blocks(nodes, height).cogroup(above.groupBy("tree", "at")).applyInArrow(extend, f"tree string, at long, path {PATH}, subroot string"))
    return above


def _prove(group: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Check the records of one block, given the path from the block to the root."""
    group = group.sort_by("at")
    block, rest, size = _block(group, height), above["path"][0].as_py(), len(group)
    root = copied_ancestors(block.root, rest)[-1]
    proofs, folded = [], []
    for i, (leaf, found) in enumerate(zip(block.levels[0], group["found"].to_pylist(), strict=True)):
        path = block.path(i) + rest
        proofs.append(_digest(*(s[side] for s in path for side in ("before", "after"))))
        folded.append(root if found == leaf else copied_ancestors(found, path)[-1])
    return pa.table({
        "row": group["row"], "subroot": above["subroot"].to_pylist() * size, "root": [root] * size, "proof_sha256": proofs,
        "folded_root": folded, "verified": [f == root for f in folded]})


def verify_records(records: DataFrame, written: str, found: str, group: str = "lang", order: str = "doc_id",
                   height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree of a dataset's records and check every record against it.

    ``written`` names the column with each record's digest as the manifest has it, ``found`` the one with the
    digest of the record as it is now. Within each ``group`` the records ascend by ``order``. Two
    consecutive nodes become their parent, a last one alone as well, until one is left, the subroot. The
    subroots, by group, become the root in the same way.

    Adds ``subroot``, ``root``, ``proof_sha256`` (digest of all nodes beside the record's ancestors, from the bottom
    up and left to right), ``folded_root`` (the root of the version that holds the record as it is now) and
    ``verified`` (whether that is the manifest's root). A record that did not change shares every node with
    the manifest. A changed one copies its ancestors: those in its own block, then those above it.

    NULL groups and NULL ids come first, repeated ids follow each other by digest, and a NULL digest counts
    as an empty one. The digests stand for texts of any length. An empty table gives an
    empty table, and input columns named like an output are replaced.
    """
    # The letter keeps an empty name apart from none; names sort by their bytes.
    tree = F.coalesce(F.concat(F.lit("v"), F.col(group).cast("string")), F.lit(""))
    digest = lambda name: F.coalesce(name, F.lit(""))
    leaves = store(_placed(records.select(
        tree.alias("tree"), F.col(order).alias("key"), digest(written).alias("digest"), digest(found).alias("found"), F.struct("*").alias("row"))))
    levels = _levels(leaves, height)
    subroots = store(_placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")))
    upper = _levels(subroots, height)
    top = upper[-1].select("tree", "at", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    above = _paths(upper[:-1], top, height).join(subroots.select("at", "key", "digest"), "at").select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"))
    outputs = {"subroot": "string", "root": "string", "proof_sha256": "string", "folded_root": "string", "verified": "boolean"}
    schema = records.select(F.struct("*").alias("row"), *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()]).schema
    paths = _paths(levels[1:-1], above, height).groupBy("tree", "at")
    proved = _blocks(leaves, height).cogroup(paths).applyInArrow(lambda group, above: _prove(group, above, height), schema)
    return with_outputs("row", proved, list(outputs), records)
