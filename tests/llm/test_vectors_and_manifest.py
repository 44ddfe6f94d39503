"""Embedding links, grid clusters and the dataset manifest against plain-Python versions.

All rows are made up for these tests.  Among them are nulls, empty and very long values,
ties, repeated rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import grid_clusters, manifest, vector_links

VECTORS = "vec_id long, embedding array<float>, label int, node string, copies int, cells string"


def _vectors(count: int, groups: int, size: int, noise: float) -> list[tuple]:
    """Random unit vectors, some of them noisy copies of each other, then the odd ones."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(count):
        if i < groups * size and i % size:
            vector = rows[i - i % size][1] + noise * rng.normal(size=16) / 4
        else:
            vector = rng.normal(size=16)
        rows.append((i, vector / np.linalg.norm(vector), i // size % 3))
    known = [(i, v.astype(np.float32).tolist(), label) for i, v, label in rows]
    odd = [
        (900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [float("nan")] + [1.0] * 15, 1), (905, [float("inf")] * 16, 1),
        (906, known[0][1], None), (None, known[0][1], 0), (907, known[0][1], 0), (907, known[0][1], 0), (908, [1.0, 0.5, 0.0], 0), (909, [1.0, 0.5, 0.1], 0),
        (910, [3e38] * 16, 2), (911, [1e-38] * 16, 2),
    ]
    return known + odd


def _expected_links(rows: list[tuple], cosine: float) -> tuple[Counter, set[tuple[int, int]]]:
    sound = [(i, np.array(v, float), label) for i, v, label in rows if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, pairs = Counter(), set()
    for n, (i, v, label) in enumerate(sound):
        for j, w, other in sound[:n]:
            if label == other and len(v) == len(w) and v / np.linalg.norm(v) @ (w / np.linalg.norm(w)) >= cosine:
                links.update((i, j))
                pairs.add((i, j))
    return links, pairs


@pytest.mark.parametrize("tile", [2_048, 40])
def test_linked_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    rows = _vectors(600, 12, 30, 0.25)
    frame = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], VECTORS).repartition(3)
    got = vector_links.link_vectors(frame, 0.93).collect()
    assert Counter(r["vec_id"] for r in got) == Counter(i for i, _, _ in rows)
    links, pairs = _expected_links(rows, 0.93)
    # Id 907 stands twice, and each of its rows has the other as a partner.
    found = {r["vec_id"]: r["n_links"] for r in got}
    assert found[907] == links[907] // 2 and found[910] == found[911] == 1 and found[908] == 1
    assert all(found[i] == 0 for i in (900, 901, 902, 903, 904, 905, 906, None))
    assert all(found[i] <= links[i] for i in found if i is not None and i != 907)
    assert sum(found.values()) >= 0.98 * (sum(links.values()) - links[907] // 2) > 1_000
    group = {i: i for i in links}
    for _ in range(len(group)):
        before = dict(group)
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    right = [r["component_id"] == group.get(r["vec_id"], r["vec_id"]) for r in got]
    assert np.mean(right) > 0.99 and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_clusters_on_the_grid(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0]), (303, [None] * 6), (304, [float("nan")] * 6), (305, [1e9] + [0.0] * 5), rows[1], (None, rows[2][1])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, cells string, cluster int").repartition(4)
    got = grid_clusters.cluster_vectors(frame, clusters=5, rounds=4, dimensions=6, scale=100)

    sound = [r for r in rows if r[1] and len(r[1]) == 6 and None not in r[1] and np.isfinite(r[1]).all()]
    cells = np.floor(np.array([v for _, v in sound]) * 100).clip(-(2**27), 2**27).astype(np.int64)
    first = sorted((i for i in range(len(sound)) if sound[i][0] is not None), key=lambda i: hashlib.sha256(f"3:{sound[i][0]}".encode()).hexdigest())
    centroids = cells[first[:5]]
    for turn in range(5):
        squares = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if turn < 4:
            centroids = np.array([cells[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any() else centroids[k] for k in range(5)])
    distance = squares.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = Counter((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), names[c]) for (i, _), c, d in zip(sound, cluster, distance, strict=True))
    assert Counter(map(tuple, got.collect())) == want


def test_fewer_vectors_than_clusters(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = grid_clusters.cluster_vectors(frame, dimensions=2).collect()
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found} == {(1, 0, 0), (2, 0, 0)}


def _expected_proofs(leaves: list[tuple]) -> Counter:
    """Build the whole tree from (key, tree, digest, received)."""
    ways: list[list[tuple[str, str]]] = [[] for _ in leaves]

    def reduce(nodes: list[tuple[str, list[int]]]) -> tuple[str, list[int]]:
        while len(nodes) > 1:
            runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
            for run in runs:
                for n, (_, below) in enumerate(run):
                    for leaf in below:
                        ways[leaf].append(("".join(d for d, _ in run[:n]), "".join(d for d, _ in run[n + 1 :])))
            nodes = [(manifest.digest("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
        return nodes[0]

    trees: dict[str | None, list[int]] = {}
    for n, (_, tree, _, _) in enumerate(leaves):
        trees.setdefault(tree, []).append(n)
    order = lambda n: (leaves[n][0] is not None, leaves[n][0] or 0, leaves[n][2])
    tops = [reduce([(leaves[n][2], [n]) for n in sorted(trees[t], key=order)]) for t in sorted(trees, key=lambda t: (t is not None, (t or "").encode()))]
    subroot = {leaf: top for top, below in tops for leaf in below}
    root, _ = reduce(tops)
    proofs = Counter()
    for n, (key, _, leaf, received) in enumerate(leaves):
        node = received
        for left, right in ways[n]:
            node = manifest.digest(left + node + right)
        proofs[key, leaf, subroot[n], root, manifest.digest("".join(a + b for a, b in ways[n])), node, node == root] += 1
    return proofs


@pytest.mark.parametrize("height", [1, 2, 3])
def test_manifest(spark, height):
    rows = [(i, f"text {i}", "é" if i % 3 else "a") for i in range(700)] + [(2**60 + 1, "x" * 500_000, None), (None, None, None), (None, "", ""), (5, "text 5", "b"), (800, "one", "z")]
    rows += [rows[3]] * 2 + [(i, "t", f"tree {i}") for i in range(1_000, 1_020)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, digest string, place int").repartition(5)
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda i, text: manifest.digest(part(i) + part(text))
    altered = lambda i: i is not None and i % 5 == 0
    want = _expected_proofs([(i, lang, leaf(i, t), leaf(i, "other") if altered(i) else leaf(i, t)) for i, t, lang in rows])
    received = F.when(F.col("doc_id") % 5 == 0, manifest.leaf_digest([F.col("doc_id"), F.lit("other")]))
    got = manifest.prove_rows(frame, "doc_id", "lang", manifest.leaf_digest([F.col("doc_id"), F.col("text")]), received, height)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert Counter(map(tuple, got.collect())) == want


def test_manifest_of_one_row(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    row = manifest.prove_rows(frame, "doc_id", "lang", manifest.leaf_digest([F.col("doc_id")]), F.lit(None).cast("string")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == manifest.digest("1:1") and row["verified"]
    assert row["proof_sha256"] == manifest.digest("")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, lang string")
    digest = manifest.leaf_digest([F.col("vec_id")])
    results = [vector_links.link_vectors(none), grid_clusters.cluster_vectors(none), manifest.prove_rows(none, "vec_id", "lang", digest, digest)]
    assert [r.count() for r in results] == [0, 0, 0]
