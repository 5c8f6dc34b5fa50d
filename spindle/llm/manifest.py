"""A Merkle manifest: one digest for a whole table, and a proof for each row.

Each document is a leaf. The leaves of a source form a tree in which every three
neighbours become their digest until one is left; the digests of all sources form
such a tree again, whose top is the root.

Trees are cut into blocks of 3**7 neighbours. A block needs nothing from outside to
find its own top, so tops are found first, level by level; each then learns the nodes
beside its way to the root. In the end every block of leaves meets the outer nodes it
needs in one task, which makes the proofs and folds received texts up to the root.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.workers import on_cogroups, on_groups
from spindle.session import ensure_checkpoint_dir

RUN = 3
BLOCK = RUN**7
_PATH = "tree string, place long, path array<string>, top string"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def tree_levels(nodes: list[str]) -> list[list[str]]:
    """The nodes, their parents, and so on up to the last level, which has one node."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def _block_levels(block: pd.DataFrame) -> list[list[str]]:
    """Levels of a block. In a tree of several blocks, even a short last one is as high as the others."""
    levels = tree_levels(block["node"].tolist())
    if block["total"].iloc[0] > BLOCK:
        while RUN ** (len(levels) - 1) < BLOCK:
            levels.append([digest(levels[-1])])
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """What stands before and after a node among its run, on each level from its own up."""
    path = []
    for level in levels[:-1]:
        first = at - at % RUN
        path += "".join(level[first:at]), "".join(level[at + 1 : first + RUN])
        at //= RUN
    return path


def _top(block: pd.DataFrame) -> pd.DataFrame:
    own = block.sort_values("place")
    total = -(-int(own["total"].iloc[0]) // BLOCK)
    return pd.DataFrame({"tree": [own["tree"].iloc[0]], "place": [int(own["place"].iloc[0]) // BLOCK], "total": [total], "node": [_block_levels(own)[-1][0]]})


def _paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    own = block.sort_values("place")
    levels, above = _block_levels(own), list(outer["path"].iloc[0])
    return pd.DataFrame({"tree": own["tree"], "place": own["place"], "path": [_beside(levels, i) + above for i in range(len(own))], "top": outer["top"].iloc[0]})


def fold(node: str, path: list[str]) -> str:
    """The top that a node leads to with what stands beside its way up."""
    for before, after in zip(path[::2], path[1::2]):
        node = digest((before, node, after))
    return node


def _proofs(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    own = block.sort_values("place")
    levels, above, root = _block_levels(own), list(outer["path"].iloc[0]), outer["root"].iloc[0]
    paths = [_beside(levels, i) + above for i in range(len(own))]
    folded = [fold(leaf, path) for leaf, path in zip(own["received"], paths)]
    return pd.DataFrame({
        "doc_id": own["doc_id"].astype("Int64"), "leaf": own["node"], "subroot": outer["top"].iloc[0], "root": root,
        "proof_sha256": [digest(path) for path in paths], "folded_root": folded, "verified": [x == root for x in folded],
    })


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree's order, from 0, and the tree's ``total``.

    A range sort spreads a tree of any size over many tasks; places follow from the
    number of nodes that each task has of each tree.
    """
    columns = nodes.columns
    lined = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lined = lined.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}).checkpoint()
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lined.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return lined.join(parts, ["tree", "part"]).select(*columns, (F.col("line") + F.col("shift")).alias("place"), "total")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _tops(nodes: DataFrame) -> DataFrame:
    return _blocks(nodes).applyInPandas(on_groups(_top), "tree string, place long, total long, node string").checkpoint()


def _ways_up(nodes: DataFrame) -> DataFrame:
    """``tree, place, path, top``: what stands beside each node's way to the top of its tree."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))
    outer = _ways_up(_tops(nodes))
    return _blocks(nodes).cogroup(outer.groupBy("tree", "place")).applyInPandas(on_cogroups(_paths), _PATH).checkpoint()


def merkle_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` of every document.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. ``subroot`` is the
    top of the source's tree, whose leaves stand by ``doc_id``; sources stand by code point,
    null first. ``proof_sha256`` covers all nodes beside the way from the leaf to the root.
    ``folded_root`` is where the text in the column ``received`` leads along that way, and
    ``verified`` tells whether that is the root.

    Null and empty texts differ. Rows that repeat a ``doc_id`` are leaves of their own, in the
    order of their digests; those without one come first. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("-"))  # "-" sorts before ":"
    rest = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select(key.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*rest, "text").alias("node"), leaf_digest(*rest, received).alias("received"))
    leaves = _placed(rows, "doc_id", "node", "received")

    ways = _ways_up(_tops(leaves))
    sources = ways.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_key"), F.col("top").alias("node"))
    placed = _placed(sources, "source_key").checkpoint()
    crown = placed.join(_ways_up(placed), ["tree", "place"]).select(F.col("source_key").alias("tree"), F.col("path").alias("above"), F.col("top").alias("root"))
    outer = ways.join(crown, "tree").select("tree", "place", F.concat("path", "above").alias("path"), "top", "root")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(leaves).cogroup(outer.groupBy("tree", "place")).applyInPandas(on_cogroups(_proofs), schema)
