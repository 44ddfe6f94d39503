"""Links between near-copies among embeddings, found through an inverted multi-index.

Two codebooks, each for one half of the components, span a grid of cells.  Every vector is
filed under its nearest cell, and looks for partners in all cells that are hardly farther:
the two codebooks' entries are walked in order of distance, until so many cells are covered
that a partner at the least cosine would be met with the wanted probability.  Vectors that
meet in a cell are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.graph import connected_components
from ledgerlake.session import written

# The codebooks are fitted on about this many vectors, whatever the size of the table.
SAMPLE = 16_000
# Vectors a cell of the grid should hold, for as long as the codebooks may grow.
CELL_VECTORS = 512
MOST_CODES = 1_024
# The share of partners at the least cosine that the cells visited should hold.
TARGET_RECALL = 0.95
# Cells with more entries are compared in tiles of this many by as many.
TILE = 2_048


def _codebook(points: np.ndarray, codes: int) -> np.ndarray:
    """Ten rounds of k-means from the first points."""
    book = points[:codes].copy()
    for _ in range(10):
        nearest = _distances(points, book).argmin(axis=1)
        members = np.bincount(nearest, minlength=codes)
        order = np.argsort(nearest, kind="stable")
        filled = members > 0
        starts = (np.cumsum(members) - members)[filled]
        book[filled] = np.add.reduceat(points[order], starts, axis=0) / members[filled, None]
    return book


def _distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square over- or underflows.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Grid:
    """The product of two codebooks, and how much farther than the nearest cell a visit goes."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float):
        """Fit the codebooks on the ``sample`` of unit vectors, and the reach on copies of it turned to the least ``cosine``."""
        self.half = sample.shape[1] // 2
        codes = max(1, min(codes, len(sample) // 8))
        self.books = [_codebook(half, codes) for half in (sample[:, : self.half], sample[:, self.half :])]
        turned = np.random.default_rng(0).normal(size=sample.shape)
        turned -= (turned * sample).sum(axis=1, keepdims=True) * sample
        turned = cosine * sample + np.sqrt(1 - cosine**2) * turned / np.maximum(np.linalg.norm(turned, axis=1, keepdims=True), 1e-12)
        self.reach = float(np.quantile(np.minimum(self._excess(sample, turned), self._excess(turned, sample)), TARGET_RECALL))

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For both halves, each codebook entry's distance beyond that of the nearest."""
        far = [_distances(half, book) for half, book in zip((vectors[:, : self.half], vectors[:, self.half :]), self.books, strict=True)]
        return [distances - distances.min(axis=1, keepdims=True) for distances in far]

    def _excess(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How much farther than its own cell the cell of the other vector is from each vector."""
        rows = np.arange(len(vectors))
        return sum(a[rows, b.argmin(axis=1)] for a, b in zip(self._halves(vectors), self._halves(others), strict=True))

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells that each vector visits, as (row, cell), its own cell first."""
        left, right = self._halves(vectors)
        orders = [np.argsort(side, axis=1, kind="stable") for side in (left, right)]
        left, right = (np.take_along_axis(side, order, axis=1) for side, order in zip((left, right), orders, strict=True))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        outer = np.arange(len(vectors))
        for i in range(left.shape[1]):
            outer = outer[left[outer, i] <= self.reach]
            inner = outer
            for j in range(right.shape[1] if len(outer) else 0):
                inner = inner[left[inner, i] + right[inner, j] <= self.reach]
                if not len(inner):
                    break
                found.append((inner, orders[0][inner, i] * right.shape[1] + orders[1][inner, j]))
        rows, cells = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists of the column, all of one length, as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _fit(distinct: DataFrame, cosine: float) -> dict[int, Grid]:
    """A grid for each length of vectors, fitted on a hashed sample of a bounded size."""
    grids = {}
    for length, count in distinct.groupBy(F.size("embedding")).count().collect():
        drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(SAMPLE / count * (1 << 40)) + 1
        sample = distinct.filter((F.size("embedding") == length) & drawn).select("embedding").orderBy(F.xxhash64("embedding")).limit(2 * SAMPLE).collect()
        rows = np.array([row["embedding"] for row in sample] or [[1.0] * length], np.float64)
        grids[length] = Grid(_unit(rows), max(4, min(MOST_CODES, int((count / CELL_VECTORS) ** 0.5))), cosine)
    return grids


ENTRY = "label {label}, length int, cell int, node {node}, copies long, embedding array<{kind}>, cells array<int>"


def _filed(distinct: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """An entry for each vector in each cell that it visits; ``cells`` lists them all, its own first."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for length in np.unique(lengths):
                table = batch.take(pa.array(np.flatnonzero(lengths == length)))
                rows, cells = grids[int(length)].visits(_unit(_matrix(table.column("embedding"))))
                starts = np.searchsorted(rows, np.arange(table.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(cells.astype(np.int32)))
                for first in range(0, len(rows), 10_000):
                    own = rows[first : first + 10_000]
                    entry = table.take(pa.array(own))
                    columns = [entry.column("label"), pa.array(np.full(len(own), length, np.int32)), pa.array(cells[first : first + 10_000].astype(np.int32)), entry.column("node"), entry.column("copies"), entry.column("embedding"), lists.take(pa.array(own))]
                    yield pa.RecordBatch.from_arrays(columns, ["label", "length", "cell", "node", "copies", "embedding", "cells"])

    kinds = dict(distinct.dtypes)
    return distinct.mapInArrow(file, ENTRY.format(label=kinds["label"], node=kinds["node"], kind=kinds["embedding"][6:-1]))


def _tiled(entries: DataFrame) -> DataFrame:
    """Deal the entries of each cell to tiles: ``near`` marks those compared from, ``far`` those compared with.

    A cell with few entries is one tile.  In a crowded one the vectors at home are dealt to
    blocks, all entries to others, and every pair of blocks is a tile.
    """
    key = ["label", "length", "cell"]
    home = F.col("cell") == F.col("cells")[0]
    crowded = entries.groupBy(*key).agg(F.count("*").alias("entries"), F.count_if(home).alias("homes")).filter(f"entries > {TILE}")
    blocks = written(crowded.select(*key, F.ceil(F.col("homes") / TILE).cast("int").alias("rows"), F.ceil(F.col("entries") / TILE).cast("int").alias("columns")), "vector-cells")
    dealt = entries.join(blocks, key, "left").withColumns(
        {"rows": F.greatest(F.coalesce("rows", F.lit(1)), F.lit(1)), "columns": F.coalesce("columns", F.lit(1)), "home": home}
    )
    dealt = dealt.withColumns({"row": F.pmod(F.xxhash64("node"), "rows").cast("int"), "column": F.pmod(F.xxhash64("node", F.lit(1)), "columns").cast("int")})
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(F.col("row").alias("row"), c.alias("column")))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("row"), F.col("column").alias("column")))
    tile = F.explode(F.when(F.col("home"), F.array_union(across, down)).otherwise(down)).alias("tile")
    dealt = dealt.select("*", tile)
    return dealt.select(
        *key, "tile", "node", "copies", "embedding", "cells",
        (F.col("home") & (F.col("tile.row") == F.col("row"))).alias("near"), (F.col("tile.column") == F.col("column")).alias("far"),
    )


def _linked(table: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows whose vectors are linked and that no other tile counts."""
    table = table.combine_chunks()
    column = lambda name: table.column(name).combine_chunks() if table.column(name).num_chunks != 1 else table.column(name).chunk(0)
    vectors = _unit(_matrix(column("embedding")))
    near, far = (np.flatnonzero(np.asarray(column(name).to_numpy(zero_copy_only=False))) for name in ("near", "far"))
    lists, cell = column("cells"), table.column("cell")[0].as_py()
    visited, owner = np.asarray(lists.flatten(), np.int64), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    home = visited[np.searchsorted(owner, np.arange(len(lists)))]
    node = column("node").to_numpy(zero_copy_only=False)
    pairs = []
    for first in range(0, len(near), 512):
        some = near[first : first + 512]
        a, b = np.nonzero(vectors[some] @ vectors[far].T >= cosine)
        pairs.append((some[a], far[b]))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.empty(0, int),) * 2
    # Two vectors at home here meet twice; a guest whose home this vector visits meets it there, too.
    span = int(visited.max()) + 1
    mutual = np.isin(a * span + home[b], owner * span + visited)
    kept = (node[a] != node[b]) & np.where(home[b] == cell, node[a] < node[b], ~mutual | (cell < home[b]))
    return a[kept], b[kept]


def _least_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the first that its links lead to."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for side in (a, b):
            np.minimum.at(least, least[side], low)
            np.minimum.at(least, side, low)
        least = least[least]
        if (before == least).all():
            return least


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Group the ``vectors`` (vec_id, embedding, label) that resemble each other: vec_id, n_links, component_id, kept.

    Vectors of one label are linked at ``cosine`` or more.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` marks that vector.  All links are true ones; a few near the limit may be missed.

    Vectors that are null, empty or zero, that hold null or non-finite components, or that
    have no label or id, link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once and counted each; repeated rows count as equal vectors.
    An id given to several vectors ties their groups together.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    prints = {"h1": F.xxhash64(F.lit(1), "label", "embedding"), "h2": F.xxhash64(F.lit(2), "label", "embedding")}
    distinct = vectors.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    grids = _fit(distinct, cosine)
    kind = dict(vectors.dtypes)["vec_id"]

    def compare(table: pa.Table) -> pa.Table:
        a, b = _linked(table, cosine)
        copies = table.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(copies)) + np.bincount(b, copies[a], len(copies))
        some = np.flatnonzero(links)
        node = table.column("node").combine_chunks()
        return pa.table({"node": node.take(pa.array(some)), "mate": node.take(pa.array(_least_linked(len(copies), a, b)[some])), "links": links[some].astype(np.int64)})

    tiles = _tiled(_filed(distinct, grids)).groupBy("label", "length", "cell", "tile")
    found = written(tiles.applyInArrow(compare, f"node {kind}, mate {kind}, links long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("mate").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    # Only vectors with copies or links need more than their own id.
    known = distinct.join(links, "node", "left").join(groups, "node", "left").filter("copies > 1 or links > 0")
    known = written(known.select(*(p.alias(n) for n, p in prints.items()), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "linked-vectors")
    rows = vectors.select("vec_id", *(F.when(usable, p).alias(n) for n, p in prints.items())).join(known, ["h1", "h2"], "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
