"""Merkle trees over a dataset, with a proof for every row.

The nodes of a tree are numbered so that children come before their parents.
A sweep in that order hands every digest forward to the parent through a
priority queue; a sweep back hands the siblings' digests down to the leaves.
Tasks sweep through blocks of a tree; what leaves a block is a table, sorted
and dealt out by Spark, that the next round of blocks starts from.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattgap.llm.tables import stored
from wattgap.operators.order import numbered_rows, ordered_rows

#: Levels of a tree that one block covers, and the nodes at its foot.
LEVELS = 12
BLOCK = 1 << LEVELS


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a record: of each field its length in bytes, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def sweep_up(nodes: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest on top of ``nodes``, and every inner node as (level, place, digests of its children)."""
    queue, visited = [(1, i // 2, i, node) for i, node in enumerate(nodes)], []
    while queue[0][0] <= levels:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        visited.append((level, place, children))
        heappush(queue, (level + 1, place // 2, place, _digest(children)))
    return queue[0][3], visited


def sweep_down(visited: list[tuple[int, int, list[str]]], above: str) -> list[str]:
    """The proof of every node at the foot of a block, whose top has the proof ``above``."""
    queue = [(-visited[-1][0], 0, above)] if visited else [(0, 0, above)]
    for level, place, children in reversed(visited):
        proof = heappop(queue)[2]
        steps = [f"R{children[1]} ", f"L{children[0]} "] if len(children) == 2 else ["- "]
        for i, step in enumerate(steps):
            heappush(queue, (1 - level, -(2 * place + i), step + proof))
    return [heappop(queue)[2] for _ in range(len(queue))][::-1]


def _levels(size: int) -> int:
    """How many levels a block has: all of a small tree, a fixed number of a large one."""
    return LEVELS if size > BLOCK else (size - 1).bit_length()


def _block(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    block = block.sort_by("place")
    return block, block["digest"].to_pylist(), block["size"][0].as_py()


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes on top of all blocks, with their places and the size of what is left of the tree."""

    def top(block: pa.Table) -> pa.Table:
        block, digests, size = _block(block)
        digest, _ = sweep_up(digests, _levels(size))
        place = block["place"][0].as_py() // BLOCK
        return pa.table({"tree": [block["tree"][0]], "place": [place], "size": [-(-size // BLOCK)], "digest": [digest]})

    blocks = nodes.select("tree", "place", "size", "digest", F.shiftright("place", LEVELS).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(top, "tree string, place long, size long, digest string")


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of every round of blocks; the last has one node for each tree."""
    rounds, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        rounds.append(stored(_tops(rounds[-1]), "tree-tops"))
        size = -(-size // BLOCK)
    return rounds


def _proven(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``proof`` and ``top`` to the first of ``rounds``; ``above`` has those of each tree's top: (tree, place, proof, top)."""

    def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
        proofs, top = [], None
        if block.num_rows:
            block, digests, size = _block(block)
            proofs, top = sweep_down(sweep_up(digests, _levels(size))[1], above["proof"][0].as_py()), above["top"][0].as_py()
        return block.append_column("proof", pa.array(proofs, "string")).append_column("top", pa.array([top] * len(proofs), "string"))

    for nodes in reversed(rounds):
        blocks = nodes.withColumn("block", F.shiftright("place", LEVELS))
        schema = StructType([*blocks.schema.fields, StructField("proof", StringType()), StructField("top", StringType())])
        starts = above.select(F.col("tree").alias("tree"), F.col("place").alias("block"), "proof", "top").groupBy("tree", "block")
        above = blocks.groupBy("tree", "block").cogroup(starts).applyInArrow(hand_down, schema)
    return above


def dataset_manifest(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Prove every row of ``leaves`` part of the dataset: add ``subroot``, ``root`` and ``proof``.

    Each value of the string column ``group`` has a tree over its rows'
    ``digest``, in ascending ``order``; the trees' tops, in order of ``group``,
    have a tree of their own, with ``root`` on top. Two neighbours make a
    parent, and so does a last node without neighbour. ``proof`` is an array
    with one step for each level: ``L`` or ``R`` and the digest of the sibling
    on that side, or ``-`` where there is none; see :func:`proven_root`.

    Null comes first in either order; rows with equal ``order`` go by
    ``digest``. Repeated rows each have their place. Other columns are handed
    on, so leave long texts out; those with the new names are replaced. No
    rows give no rows.
    """
    named = leaves.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # never null, and in the same order
    row = F.struct(*[F.col(f"`{c}`") for c in named.columns])
    keyed = named.select(
        tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.monotonically_increasing_id().alias("id"), row.alias("row")
    )
    trees = _rounds(numbered_rows(ordered_rows(stored(keyed, "leaves"), "tree", ["order", "digest", "id"]), "tree"))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = _rounds(numbered_rows(ordered_rows(tops, "tree", ["group"]), "tree"))
    root = forest[-1].select("tree", "place", F.lit("").alias("proof"), F.col("digest").alias("top"))
    tops = _proven(forest, root).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.concat("digest", "top").alias("top")
    )
    return _proven(trees, tops).select(
        "row.*", F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root"),
        F.array_remove(F.split("proof", " "), "").alias("proof"),
    )


def proven_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("L"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, digest, up)
