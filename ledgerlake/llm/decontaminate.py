"""Find documents that hold passages of benchmark items.

Windows as long as an item get a SimHash fingerprint.  Fingerprints are compared by
their eight bytes: two that differ in at most 23 bits agree in all but two bits of at
least one byte, so a table of near bytes finds every item within that radius.  A
weighted Jaccard similarity of the shingles then settles each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import PLAIN_BREAKS, PLAIN_VALUES, mix, releasing, shingle_hashes, text_bytes, word_hashes, word_starts
from ledgerlake.session import written

RADIUS = 23  # bits; fingerprints of sets as similar as 0.8 differ in 10 of 64 bits on average
BLOCK_ITEMS = 5_000  # items compared in one pass over the documents
WINDOWS_AT_ONCE = 4096  # windows of a text whose votes a task holds
MATCH_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_shingles long"

HAS_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"

_BITS = np.arange(64, dtype=np.uint64)
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // 8


def _shingles(data: np.ndarray, width: int) -> np.ndarray:
    return shingle_hashes(word_hashes(data, word_starts(data, PLAIN_BREAKS), PLAIN_VALUES), width)


def _ballots(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the votes on the 64 bits, with a leading row of zeros."""
    signs = (mix(shingles)[:, None] >> _BITS & np.uint64(1)).astype(np.float32) * 2 - 1
    return np.concatenate((np.zeros((1, 64)), np.cumsum(signs * weights[:, None], axis=0, dtype=np.float64)))


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """Eight bytes per row of votes."""
    return np.packbits(votes > 1e-6, axis=1)


@dataclass
class ItemIndex:
    """A block of benchmark items ready for comparison, grouped by their number of shingles, repeats counted."""

    known: np.ndarray  # all shingles of the items and those that several items of the benchmark share, sorted
    own: np.ndarray  # whether an item of this block has the shingle
    weights: np.ndarray  # of the known shingles; those that few items of the benchmark have weigh more
    rarest: float  # weight of a shingle that no item has
    by_size: dict[int, tuple[np.ndarray, np.ndarray, list[np.ndarray]]]  # ids, fingerprints, places in ``known``

    def weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each shingle among the known ones, -1 for others, and its weight."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        at = np.where(self.known[at] == shingles, at, -1)
        return at, np.where(at >= 0, self.weights[at], self.rarest)


@dataclass
class Holders:
    """How many items of the whole benchmark have a shingle; one that isn't listed has one holder at most."""

    items: int
    shared: np.ndarray  # sorted
    counts: np.ndarray


def count_holders(items: DataFrame, width: int) -> Holders:
    """Count the items and the holders of every shingle that more than one item has."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_shingles(text_bytes(text), width)).view(np.int64))], names=["shingle"])

    found = items.select("text").mapInArrow(releasing(shingles), "shingle long").groupBy("shingle").count().filter("count > 1").toArrow()
    shared = found["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shared)
    return Holders(items.count(), shared[order], found["count"].to_numpy()[order])


def build_index(items: list[tuple[int, str]], width: int, holders: Holders) -> ItemIndex:
    """Index items that have at least a word each."""
    texts = [(i, _shingles(np.frombuffer(text.encode(), np.uint8), width)) for i, text in items]
    own = np.unique(np.concatenate([x for _, x in texts]))
    known = np.union1d(own, holders.shared)
    counts = np.ones(len(known))
    counts[np.searchsorted(known, holders.shared)] = holders.counts
    index = ItemIndex(known, np.isin(known, own), 1 + np.log(holders.items / counts), 1 + np.log(holders.items), {})
    groups: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for item, shingles in texts:
        # Windows count a repeated shingle each time, so the item's fingerprint does too.
        at, weights = index.weigh(shingles)
        groups.setdefault(len(shingles), []).append((item, _fingerprints(_ballots(shingles, weights)[-1:])[0], np.unique(at)))
    for size, rows in groups.items():
        index.by_size[size] = (np.array([r[0] for r in rows]), np.stack([r[1] for r in rows]), [r[2] for r in rows])
    return index


def find_items(data: np.ndarray, index: ItemIndex, width: int, similarity: float) -> Iterator[tuple[int, float, int, int]]:
    """Items that a text holds: id, similarity, first word and length of the best window.

    Only windows that hold some shingle of an item are looked at; others have similarity 0.
    """
    shingles = _shingles(data, width)
    if not len(shingles):
        return
    at, weights = index.weigh(shingles)
    hits = (at >= 0) & index.own[at]
    if not hits.any():
        return
    before = np.concatenate(([0], np.cumsum(hits)))
    longest = min(max(index.by_size), len(shingles))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for begin in range(0, len(shingles), WINDOWS_AT_ONCE):
        part = slice(begin, begin + WINDOWS_AT_ONCE + longest)
        if not hits[part].any():
            continue
        votes = _ballots(shingles[part], weights[part])
        for size, (ids, prints, sets) in index.by_size.items():
            length = min(size, len(shingles))
            after = before[begin + length : begin + length + WINDOWS_AT_ONCE]
            some = np.flatnonzero(after > before[begin : begin + len(after)])
            own = _fingerprints(votes[some + length] - votes[some])
            near = np.zeros((len(some), len(ids)), bool)
            for byte in range(8):
                near |= _NEAR[own[:, byte][:, None], prints[:, byte]]
            rows, items = np.nonzero(near)
            close = np.bitwise_count(own[rows] ^ prints[items]).sum(axis=1) <= RADIUS
            for start, item in zip(begin + some[rows[close]], items[close], strict=True):
                _, first = np.unique(shingles[start : start + length], return_index=True)
                window, mass = at[start + first], weights[start + first].sum()
                common = index.weights[np.intersect1d(window[window >= 0], sets[item])].sum()
                value = common / (mass + index.weights[sets[item]].sum() - common)
                if value >= similarity and value > best.get((size, item), (0, 0))[0]:
                    best[size, item] = (value, int(start))
    for (size, item), (value, start) in best.items():
        yield int(index.by_size[size][0][item]), float(value), start, min(size, len(shingles))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Returns doc_id, item_id, similarity, first_word and n_shingles of the best window; a
    document without a match has no row.  Case and punctuation don't count.  Items of fewer
    than ``width`` words match only documents that consist of just these words; null and
    empty texts match nothing.  Items go in blocks of bounded size, each with a pass over
    the documents.  A shingle's weight comes from the whole benchmark, so the blocks don't
    change what is found.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCH_SCHEMA)
    items = written(benchmark.select("item_id", "text").dropna().filter(F.col("text").rlike(HAS_WORD)).distinct(), "benchmark")
    holders = count_holders(items, width)
    items = items.toLocalIterator()
    while block := [row for _, row in zip(range(BLOCK_ITEMS), items)]:
        index = build_index([(r["item_id"], r["text"]) for r in block], width, holders)

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id.as_py(), *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for match in find_items(text_bytes(text), index, width, similarity)
                ]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                names = ["doc_id", "item_id", "similarity", "first_word", "n_shingles"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(releasing(search), MATCH_SCHEMA))
    return found
