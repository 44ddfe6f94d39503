"""Exact self-join of documents by the Jaccard similarity of their word shingles.

A set with too many shingles that no other set has is similar to none, which settles most
of them.  Candidates among the others: the hash range is cut into more parts than two
similar sets can differ in, so similar sets agree in a whole part.  Sets that share a part's
content are joined into groups, which can hold many sets that are not similar.  They are
compared in size-banded tiles by small bitmap signatures, whose differing bits bound the
overlap from above.  Only what remains linked is fetched, and its sorted shingles are
intersected in tiles of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.suffix_dedup import range_bits
from ledgerlake.llm.text_arrays import mix, pack, releasing, shingle_hashes, text_bytes, text_slices, unpack, word_hashes
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import new_work_path, written

MOST_FILTER_BITS = 1 << 27  # texts are filtered with a bitmap of at most this many ids' slots
TILE_SHINGLES = 1_500_000  # a tile's side holds about this many shingles
KEYED_AT_ONCE, DESCRIBED_AT_ONCE = 16 << 20, 4 << 20  # bytes of text whose keys, or sets, a task holds
COUNTS_AT_ONCE = 1 << 20  # sets whose own shingles a task counts before it sends the counts on
FIRST, LAST = np.uint64(0), np.uint64(2**64 - 1)


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(shingle_hashes(word_hashes(data), width))


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, as Spark's signed long."""
    return int(np.add.reduce(mix(shingles ^ np.uint64(0xA0761D6478BD642F))).astype(np.int64)) if len(shingles) else 0


@cache
def _limits(percent: int) -> np.ndarray:
    """Size limits of the partition schemes; linked sets are at most one limit apart."""
    limits = [6]
    while limits[-1] < 1 << 40:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


@cache
def _scheme(band: int, percent: int) -> tuple[np.ndarray, int]:
    """Borders of a band's parts and the number of light parts that need no key.

    Two linked sets of at most ``limit`` shingles differ in at most ``most`` of them, so
    they agree in at least ``spare + 1`` parts.
    """
    limit = int(_limits(percent)[band])
    most = 2 * limit * (100 - percent) // (100 + percent)
    spare = 6 + most // 6
    parts = most + 1 + spare
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64), spare


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked but different sets share at least one.

    A set uses the scheme of its size and, if it can link with sets of the next band, that
    band's scheme too.  Parts with fewer than two shingles, in which unrelated sets often
    agree, get keys only in sets with more of them than a scheme spares; then the sets
    that agree in nothing but such parts meet as well.
    """
    n, limits = len(shingles), _limits(percent)
    if 2 * (n * 100 // percent) * (100 - percent) < 100 + percent:
        return np.empty(0, np.uint64)  # so small that only equal sets link
    band = int(np.searchsorted(limits, n))
    sums = np.concatenate(([FIRST], np.cumsum(mix(shingles + np.uint64(1)))))
    keys = []
    for scheme in (band, band + 1) if n * 100 >= limits[band] * percent else (band,):
        borders, spare = _scheme(scheme, percent)
        cuts = np.concatenate(([0], np.searchsorted(shingles, borders), [n]))
        full = cuts[1:] - cuts[:-1] >= 2
        if (~full).sum() > spare:
            full[:] = True
        part = np.flatnonzero(full).astype(np.uint64)
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]])[full] + mix(part * np.uint64(2048) + np.uint64(scheme))))
    return np.concatenate(keys)


def link_equal_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key.  Gives one entry per key, and the pairs that tie its other owners to that entry's."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
    heads = np.flatnonzero(first)
    lead = owners[heads][np.cumsum(first) - 1] if len(keys) else owners
    other = owners != lead
    return keys[heads], owners[heads], np.unique(np.stack((owners[other], lead[other]), axis=1), axis=0)


def _add_counts(totals: dict[int, np.ndarray], part: int, counts: np.ndarray) -> None:
    short, long = sorted((totals.get(part, counts[:0]), counts), key=len)
    totals[part] = np.append(long[: len(short)] + short, long[len(short) :])


def linkable_sets(docs: DataFrame, width: int, percent: int, bits: int) -> DataFrame:
    """Digests of the sets that may be similar to another one; all that are, and few others.

    Similar sets share ``percent`` of the shingles of each.  So a set is left out when more
    than the rest of its shingles stand in no other set.  Half of the hashes are enough to
    tell for most sets.  They travel packed, one block per batch of texts and key range.
    """
    buckets = max(1, (1 << bits) // 4)
    rows_of = lambda batches: (row for batch in batches for row in zip(*batch.columns, strict=True))
    binary = lambda rows, first, names: pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.int64() if i < first else pa.binary()) for i in range(len(names))], names=names
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, KEYED_AT_ONCE):
            sizes, found = {}, [np.empty(0, np.uint64)]
            for text in batch["text"]:
                shingles = shingle_set(text_bytes(text), width)
                name = set_digest(shingles)
                if len(shingles) and name not in sizes:
                    half = shingles[: np.searchsorted(shingles, np.uint64(1 << 63))]
                    found.append((half << np.uint64(1)) >> np.uint64(32 - bits))
                    sizes[name] = len(shingles), len(half)
            if not sizes:
                continue
            names, (size, halves) = np.array(list(sizes), np.int64), np.array(list(sizes.values()), np.int64).T
            keys, first, times = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            # What several sets of this batch have is sent once, as the property of none of them.
            owners = np.where(times > 1, len(names), np.repeat(np.arange(len(names)), halves)[first]).astype(np.uint32)
            part = set_digest(names.view(np.uint64))
            cuts = [0, *np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32)), len(keys)]
            low = keys.astype(np.uint32)
            rows = [(i, part, pack(np.diff(low[a:b], prepend=np.uint32(0))), pack(owners[a:b]), None) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            rows.append((part % (1 << bits), part, None, None, pack(np.stack((names, size * (100 - percent) // 100)))))
            yield binary(rows, 2, ["key_range", "part", "low", "owners", "sets"])

    def packed(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        rows = []
        for bucket, parts in groupby(sorted(totals, key=lambda part: part % buckets), key=lambda part: part % buckets):
            some = list(parts)
            rows.append((bucket, pack(np.array([(part, len(totals[part])) for part in some])), pack(np.concatenate([totals[part] for part in some])), None))
        return binary(rows, 1, ["bucket", "parts", "counts", "sets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, blocks in groupby(rows_of(batches), key=lambda row: row[0].as_py()):
            parts, keys, owners = [], [np.empty(0, np.uint32)], []
            for _, part, low, owner, sets in blocks:
                if sets.is_valid:
                    number = part.as_py()
                    yield binary([(number % buckets, pack(np.array([(number, 0)])), None, sets.as_py())], 1, ["bucket", "parts", "counts", "sets"])
                else:
                    parts.append(part.as_py())
                    keys.append(np.cumsum(np.frombuffer(unpack(low), np.uint32), dtype=np.uint32))
                    owners.append(np.frombuffer(unpack(owner), np.uint32))
            _, first, times = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            alone = np.zeros(sum(map(len, keys)), bool)
            alone[first[times == 1]] = True
            for part, owner, own in zip(parts, owners, np.split(alone, np.cumsum(list(map(len, owners)))), strict=False):
                _add_counts(totals, part, np.bincount(owner[own]))
            if sum(map(len, totals.values())) >= COUNTS_AT_ONCE:
                yield packed(totals)
                totals = {}
        if totals:
            yield packed(totals)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cells in groupby(rows_of(batches), key=lambda row: row[0].as_py()):
            totals, described = {}, {}
            for _, parts, counts, sets in cells:
                numbers, lengths = np.frombuffer(unpack(parts), np.int64).reshape(-1, 2).T
                if sets.is_valid:
                    described[int(numbers[0])] = np.frombuffer(unpack(sets), np.int64).reshape(2, -1)
                else:
                    for part, own in zip(numbers.tolist(), np.split(np.frombuffer(unpack(counts), np.int64), np.cumsum(lengths)), strict=False):
                        _add_counts(totals, part, own)
            for part, (names, most) in described.items():
                _add_counts(totals, part, np.zeros(len(names), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names[totals[part][: len(names)] <= most])], names=["digest"])

    blocks = docs.select("text").mapInArrow(releasing(gather), "key_range long, part long, low binary, owners binary, sets binary")
    counts = blocks.repartition("key_range").sortWithinPartitions("key_range").mapInArrow(releasing(count), "bucket long, parts binary, counts binary, sets binary")
    return counts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(releasing(judge), "digest long").distinct()


def candidate_pairs(docs: DataFrame, width: int, percent: int, bits: int) -> DataFrame:
    """Pairs (a, b) of set digests that tie together all sets with a common key.

    Keys travel packed, one block per task and key range.  Each task first ties its own
    sets, and sends every key once, so a key that a third of all documents have reaches
    the next stage once per task.
    """
    # A block stands for the upper ``bits`` of its keys, and the next 32 bits are sent.  Keys
    # that agree by chance only add candidates.

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, KEYED_AT_ONCE):
            keys, owners, seen = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], set()
            for text in batch["text"]:
                shingles = shingle_set(text_bytes(text), width)
                name = set_digest(shingles)
                if name not in seen:
                    seen.add(name)
                    keys.append(part_keys(shingles, percent))
                    owners.append(np.full(len(keys[-1]), name))
            once, owner, ties = link_equal_keys(np.concatenate(keys) >> np.uint64(32 - bits), np.concatenate(owners))
            cuts = [0, *np.searchsorted(once, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32)), len(once)]
            rows = [(k, once[i:j].astype(np.uint32).tobytes(), owner[i:j].tobytes(), b"") for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
            rows.append((0, b"", b"", ties.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                names=["key_range", "keys", "owners", "ties"],
            )

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.int64),) * 3]
        for batch in batches:
            for number, keys, owners, ties in zip(*batch.columns, strict=True):
                low = np.frombuffer(keys.as_buffer(), np.uint32).astype(np.int64)
                held.append((low | number.as_py() << 32, *(np.frombuffer(x.as_buffer(), np.int64) for x in (owners, ties))))
        keys, owners, ties = (np.concatenate(x) for x in zip(*held, strict=True))
        _, _, found = link_equal_keys(keys, owners)
        pairs = np.unique(np.concatenate((found, ties.reshape(-1, 2))), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    blocks = docs.select("text").mapInArrow(releasing(gather), "key_range long, keys binary, owners binary, ties binary")
    return blocks.repartition("key_range").mapInArrow(releasing(tie), "a long, b long").distinct()


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap with a bit for each shingle's hash, two to four times as many bits as shingles."""
    marks = np.zeros(max(64, 1 << int(2 * len(shingles)).bit_length()), bool)
    marks[(mix(shingles) & np.uint64(len(marks) - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


class Signatures:
    """The bitmaps of sets in order of size.  Wider ones are folded to compare them with narrower ones."""

    def __init__(self, maps: list[bytes]):
        widths = np.array(list(map(len, maps)))
        self.starts = {int(w): int(np.searchsorted(widths, w)) for w in np.unique(widths)}
        self.widths, self.rows = widths, {(w, w): np.frombuffer(b"".join(m for m in maps if len(m) == w), np.uint64).reshape(-1, w // 8) for w in self.starts}

    def _folded(self, width: int, to: int) -> np.ndarray:
        if (width, to) not in self.rows:
            wide = self._folded(width, 2 * to)
            self.rows[width, to] = wide[:, : to // 8] | wide[:, to // 8 :]
        return self.rows[width, to]

    def apart(self, i: int, others: np.ndarray) -> np.ndarray:
        """In how many bits each of the ``others``, none of them smaller, differs from set ``i``."""
        width = int(self.widths[i])
        own, found = self.rows[width, width][i - self.starts[width]], np.empty(len(others), np.int64)
        for wide in np.unique(self.widths[others]).tolist():
            some = self.widths[others] == wide
            found[some] = np.bitwise_count(self._folded(wide, width)[others[some] - self.starts[wide]] ^ own).sum(axis=1, dtype=np.int64)
        return found


def link_tile(ids: np.ndarray, sides: np.ndarray, sizes: np.ndarray, maps: list[bytes], sets: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the linked documents of a tile; pairs already connected are skipped.

    ``sides``: 0 for a tile within one block, where all pairs count; 1 and 2 for the two
    blocks of a mixed tile, where only pairs across them do.  Without ``sets``, all pairs
    that the signatures don't rule out are linked.
    """
    order = np.lexsort((ids, sizes))
    ids, sides, sizes = ids[order], sides[order], sizes[order]
    marks, group = Signatures([maps[i] for i in order]), np.arange(len(ids))
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        rest = np.arange(i + 1, end)
        rest = rest[(group[rest] != group[i]) & ((sides[rest] != sides[i]) | (sides[i] == 0))]
        # Each differing bit needs a shingle that only one of the sets has.
        total = sizes[rest] + sizes[i]
        for j in rest[(total - marks.apart(i, rest)) * (100 + percent) >= 2 * percent * total]:
            if group[j] == group[i]:
                continue
            if sets is not None:
                one, other = sets[order[i]], sets[order[j]]
                common = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
                if 100 * common < percent * (sizes[i] + sizes[j] - common):
                    continue
            group[group == group[j]] = group[i]
            yield int(ids[i]), int(ids[j])


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Assign each member (rep, n, component) to the tiles that compare it: tile, side.

    Groups are cut into size bands, in which linked sets are at most one band apart, and
    bands into blocks of bounded volume.  A group that fits one block is one tile.
    """
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    placed = members.withColumn("band", band)
    volume = placed.groupBy("component", "band").agg(F.sum("n").alias("volume"))
    whole = volume.groupBy("component").agg(
        F.sum("volume").alias("all"), F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("volume") / TILE_SHINGLES).cast("int")))).alias("blocks")
    )
    joined = placed.join(whole, "component").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")[F.col("band")]))
    small = F.col("all") <= TILE_SHINGLES
    mine = F.struct(F.col("band").alias("band"), F.col("own").cast("int").alias("block"))
    around = F.flatten(
        F.transform(
            F.filter(F.array(*(F.col("band") + d for d in (-1, 0, 1))), lambda b: F.map_contains_key("blocks", b)),
            lambda b: F.transform(F.sequence(F.lit(0), F.element_at("blocks", b) - 1), lambda k: F.struct(b.alias("band"), k.alias("block"))),
        )
    )
    with_other = joined.withColumn("other", F.explode(F.when(small, F.array(mine)).otherwise(around))).withColumn("mine", mine)
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    return with_other.select(
        "rep",
        F.when(small, F.xxhash64("component")).otherwise(F.xxhash64("component", low["band"], low["block"], high["band"], high["block"])).alias("tile"),
        F.when(small | (F.col("mine") == F.col("other")), 0).when(F.col("mine") == low, 1).otherwise(2).alias("side"),
    )


def _each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, given batches in order of tile."""
    held, current = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])) if len(tiles) else []
        for start, end in zip(starts, [*starts[1:], len(tiles)]):
            if held and tiles[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = tiles[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _compared(placed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within the tiles of ``placed`` (tile, side, rep, n, map, and shingles where they decide)."""
    exact = "shingles" in placed.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _each_tile(batches):
            numbers = [tile[name].to_numpy() for name in ("rep", "side", "n")]
            shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]] if exact else None
            links = list(link_tile(*numbers, tile["map"].to_pylist(), shingles, percent))
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    columns = ["tile", "side", "rep", "n", "map", *(["shingles"] if exact else [])]
    return placed.select(columns).repartition("tile").sortWithinPartitions("tile").mapInArrow(releasing(compare), "a long, b long")


def _texts_of(docs: DataFrame, reps: DataFrame) -> DataFrame:
    """The documents (rep, text) that ``reps`` names, and few others: what a later join has to shuffle.

    A bitmap with a slot for each hashed id drops most other texts where they are read.  Its
    size is bounded; with more ids than it has room for it drops less, and loses nothing.
    """
    slots = min(MOST_FILTER_BITS, 1 << max(15, int(16 * reps.count()).bit_length()))
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(slots))
    wanted = reps.select(slot("rep").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((slots // 32768 + 2, 4096), np.uint8)
    for row in wanted.collect():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slot 0 is in bucket 0 at bit 0; slots from 1 on start with bucket 1.
            bucket, place = (np.asarray(batch[name]) for name in ("bucket", "place"))
            found = bits[bucket, place // 8] >> (place % 8).astype(np.uint8) & 1
            yield batch.select(["rep", "text"]).filter(pa.array(found.astype(bool)))

    placed = docs.select(F.col("doc_id").alias("rep"), "text", slot("doc_id").alias("slot")).filter("rep is not null")
    placed = placed.select("rep", "text", F.bitmap_bucket_number("slot").alias("bucket"), F.bitmap_bit_position("slot").alias("place"))
    return placed.mapInArrow(releasing(keep), "rep long, text string")


def verified_links(docs: DataFrame, tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) found in the tiles; they connect exactly the documents that links connect."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, DESCRIBED_AT_ONCE):
            sets = [shingle_set(text_bytes(text), width) for text in batch["text"]]
            columns = [pa.array(map(len, sets), pa.int64()), *(pa.array(cells, pa.binary()) for cells in (map(signature, sets), (s.tobytes() for s in sets)))]
            yield pa.RecordBatch.from_arrays([batch["rep"], batch["spots"], *columns], names=["rep", "spots", "n", "map", "shingles"])

    spots = written(tiles.groupBy("rep").agg(F.collect_set(F.struct("tile", "side")).alias("spots")), "similar-tiles")
    kind = spots.schema["spots"].dataType.simpleString()
    sets = _texts_of(docs, spots).join(spots, "rep").select("rep", "spots", "text")
    placed = sets.mapInArrow(releasing(fetch), f"rep long, spots {kind}, n long, map binary, shingles binary")
    return _compared(placed.select(F.explode("spots").alias("spot"), "rep", "n", "map", "shingles").select("spot.*", "rep", "n", "map", "shingles"), percent)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns for every row: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.  Words lie between ASCII white space and A-Z count as a-z.  A text with
    fewer words than ``width`` is one shingle; one without words, or null, has none and
    links with nothing.  Doc ids must be unique.  Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "jaccard")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, DESCRIBED_AT_ONCE):
            sets = [shingle_set(text_bytes(text), width) for text in batch["text"]]
            columns = [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(set_digest, sets), pa.int64()), pa.array(map(signature, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "digest", "map"])

    docs.select("doc_id", "text").mapInArrow(releasing(describe), "doc_id long, n long, digest long, map binary").write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    groups = sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"))
    groups.write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    bits = range_bits(docs)
    linkable = written(groups.join(linkable_sets(docs, width, percent, bits), "digest").select("rep"), "linkable-sets")
    candidates = connected_components(candidate_pairs(_texts_of(docs, linkable), width, percent, bits))
    members = groups.join(candidates, F.col("digest") == F.col("node")).select("rep", "n", "component")
    tiles = written(_tiles(members, percent), "similar-tiles")
    maps = sets.select(F.col("doc_id").alias("rep"), "n", "map")
    likely = connected_components(_compared(tiles.join(maps, "rep"), percent))
    members = groups.join(likely, F.col("rep") == F.col("node")).select("rep", "n", "component")
    linked = connected_components(verified_links(docs, _tiles(members, percent), width, percent))
    named = groups.join(linked, F.col("rep") == F.col("node"), "left").select("digest", F.coalesce("component", "rep").alias("component_id"))
    named.write.parquet(f"{work}/named")
    return sets.join(spark.read.parquet(f"{work}/named"), "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), F.col("doc_id")).alias("component_id")
    )
