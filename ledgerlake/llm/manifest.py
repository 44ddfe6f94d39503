"""A Merkle manifest of a dataset: one digest that vouches for every row.

The rows of each tree, in key order, are leaves.  Every run of eight neighbours becomes one
node until one is left; the trees' roots are joined alike into the dataset's root.  A row's
proof, the siblings on its way up, lets anyone check that row against the root alone.

The trees are cut into superblocks of neighbouring nodes, 512 by default.  Each storey of superblocks is
reduced to the nodes of the next.  On the way back down every superblock's nodes meet the
outer nodes that their proofs need, in one cogrouped step that ends the proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import written

RUN = 8
NODE = "tree string, place long, size long, digest string"
WAY = "tree string, place long, top string, left array<string>, right array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, a null as a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(nodes: list[str], size: int, height: int) -> Iterator[list[str]]:
    """The nodes of a superblock level by level, the last one alone; ``size`` counts the whole tree's."""
    yield nodes
    left = height
    while len(nodes) > 1 if size <= RUN**height else left:
        nodes = [digest("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
        left -= 1
        yield nodes


def _way_up(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The siblings to the left and to the right of the node at ``place`` and of each node above it."""
    way = []
    for nodes in levels[:-1]:
        first = place // RUN * RUN
        way.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + RUN])))
        place //= RUN
    return way


def _sides(ways: list[list[tuple[str, str]]]) -> dict[str, list[list[str]]]:
    return {"left": [[left for left, _ in way] for way in ways], "right": [[right for _, right in way] for way in ways]}


def _fold(node: str, way: list[tuple[str, str]]) -> str:
    for left, right in way:
        node = digest(left + node + right)
    return node


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree and the tree's size, by a distributed sort.

    Only one row for each tree and part of the sort is counted on, never a whole tree.
    """
    part = F.shiftright("at", 33)
    sortable = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(sortable.withColumn("at", F.monotonically_increasing_id()), "manifest-order").withColumn("part", part)
    parts = written(rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows")), "manifest-order")
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _storeys(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, and the nodes above each superblock, until one is left in every tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), int(block["size"].iloc[0])
        *_, (last,) = _levels(block["digest"].tolist(), size, height)
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // RUN**height, "size": -(-size // RUN**height), "digest": last})

    storeys = [nodes]
    while storeys[-1].filter("size > 1").limit(1).count():
        below = storeys[-1].select("tree", "place", "size", "digest", F.expr(f"place div {RUN**height}").alias("block"))
        storeys.append(written(below.groupBy("tree", "block").applyInPandas(top, NODE), "manifest-storey"))
    return storeys


def _exchange(nodes: DataFrame, outer: DataFrame, height: int, finish: Callable, schema: str) -> DataFrame:
    """Bring the nodes of each superblock together with the way up from its top node, and finish every node's proof.

    ``finish`` gets the superblock's rows, the full way up of each, and the outer row.
    """

    def joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = list(_levels(block["digest"].tolist(), int(block["size"].iloc[0]), height))
        beyond = list(zip(above["left"], above["right"], strict=True))
        return finish(block, [_way_up(levels, place) + beyond for place in range(len(block))], above)

    blocks = nodes.withColumn("block", F.expr(f"place div {RUN**height}"))
    above = outer.withColumnRenamed("place", "block")
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(joined, schema)


def _ways_down(storeys: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """The way up from every node of the first storey above the leaves, given that from each tree's last node."""

    def finish(block: pd.DataFrame, ways: list, above: pd.Series) -> pd.DataFrame:
        return block[["tree", "place"]].assign(top=above["top"], **_sides(ways))

    for nodes in reversed(storeys[1:-1]):
        outer = written(_exchange(nodes, outer, height, finish, WAY), "manifest-ways")
    return outer


def prove_rows(rows: DataFrame, key: str, tree: str, original: Column, received: Column, height: int = 3) -> DataFrame:
    """Build the manifest of the ``rows`` and check what was received of each against it.

    ``original`` and ``received`` are digests of each row as it was listed and as it is now;
    a null ``received`` stands for an unchanged row.
    Returned per row: the key, ``leaf``, its tree's ``subroot``, the dataset's ``root``,
    ``proof_sha256`` (the digest of all its siblings, bottom up), ``folded_root`` (the root
    that the received row and the siblings lead to) and ``verified``, whether the two agree.

    A superblock spans ``height`` levels.  That bounds what a task holds, and changes no digest.

    Leaves ascend by key, then by digest, so rows that repeat a key have a defined order.
    Rows without a key come first in their tree, and those without a tree form the first
    tree.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("key"), name.alias("tree"), original.alias("digest"), received.alias("received"))
    leaves = written(leaves.withColumn("received", F.coalesce("received", "digest")), "manifest-leaves")
    # Keys pass through pandas as text, which keeps long integers exact beside nulls.
    places = _numbered(leaves, ["key", "digest", "received"]).withColumn("key", F.col("key").cast("string"))
    storeys = _storeys(written(places, "manifest-places"), height)
    subroots = storeys[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = _storeys(written(_numbered(subroots, ["name"]), "manifest-trees"), height)
    last = trees[-1].first()
    named = lambda found: found.withColumn("key", F.col("key").cast(rows.schema[key].dataType)).withColumnRenamed("key", key)
    result = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if last is None:
        return named(rows.sparkSession.createDataFrame([], result))
    root = last["digest"]

    def of_trees(block: pd.DataFrame, ways: list, above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["name"], "place": 0, "top": block["digest"]}).assign(**_sides(ways))

    def of_rows(block: pd.DataFrame, ways: list, above: pd.Series) -> pd.DataFrame:
        folded = [_fold(node, way) for node, way in zip(block["received"], ways, strict=True)]
        proofs = [digest("".join(left + right for left, right in way)) for way in ways]
        found = block[["key"]].assign(leaf=block["digest"], subroot=above["top"], root=root, proof_sha256=proofs, folded_root=folded)
        return found.assign(verified=found["folded_root"] == root)

    summit = rows.sparkSession.createDataFrame([("", 0, root, [], [])], WAY)
    tops = written(_exchange(trees[0], _ways_down(trees, summit, height), height, of_trees, WAY), "manifest-ways")
    return named(_exchange(storeys[0], _ways_down(storeys, tops, height), height, of_rows, result))
