"""Remove passages that an earlier document already has, down to the byte.

A passage counts when at least 50 bytes agree.  Every 50-byte window selects an anchor,
the 20-byte string in it with the least hash, so equal windows select equal anchors.
Windows whose anchor no other document selects are done.  The stretches that remain meet
by anchor, and there their suffixes are sorted.  The nearest suffixes of smaller documents
before and after a suffix in that order give its longest previous factor: the longest
string at that place which a smaller document has too.  Where it reaches 50 bytes, the
passage is a later copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import byte_values, mix, pack, powers, small_batches, text_bytes, text_slices, unpack
from ledgerlake.session import new_work_path

MATCH = 50
GRAM = 20
WINDOW = MATCH - GRAM + 1  # anchors to choose from in a window
CHUNK = 1 << 16  # windows hashed at once
SORTED_AT_ONCE = 1 << 18  # suffixes
GATHERED_AT_ONCE = 16 << 20  # bytes of text whose anchors a task holds
CUT_AT_ONCE = 4 << 20  # bytes of text whose stretches a task holds
RANGE_TEXT = 4 << 20  # bytes of text for each range of keys, whose anchors and stretches a task holds
LEAST_RANGE_TEXT = 1 << 20  # ranges below this size aren't worth a task of their own
MOST_RANGES = 1 << 16
RETURNED_AT_ONCE = 1 << 19  # shared anchors that a task collects before it sends them back

_POWERS, _INVERSES = powers(CHUNK + MATCH), powers(CHUNK + MATCH, pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = byte_values(np.zeros(256, bool), np.arange(256))


def _select(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of each window of at most ``CHUNK``: its place and hash.

    Anchors are picked for small hashes, so these are hashed again: ranges of keys then get
    even shares of them.
    """
    count = len(data) - GRAM + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWERS[: len(data)], out=sums[1:])
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[:count])
    # The place in the low bits makes the leftmost of equal strings the least.
    low = np.uint64(2 * CHUNK - 1)
    least, span = (hashes & ~low) | np.arange(count, dtype=np.uint64), 1
    while 2 * span <= WINDOW:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: count - WINDOW + 1], least[WINDOW - span :])
    place = (least & low).astype(np.int64)
    return place, mix(hashes[place])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the anchor that each 50-byte window of a text selects."""
    if len(data) < MATCH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    parts = []
    for start in range(0, len(data) - MATCH + 1, CHUNK):
        place, found = _select(data[start : start + CHUNK + MATCH - 1])
        parts.append((place + start, found))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def shared_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and owner; mark the entries whose key has several owners.  Gives the order and the marks."""
    order = np.lexsort((owners, keys))
    starts = _changes(keys[order])
    ends = np.append(starts, len(keys))[1:]
    several = owners[order][starts] != owners[order][ends - 1] if len(keys) else np.empty(0, bool)
    return order, np.repeat(several, ends - starts)


def stretches(data: np.ndarray, repeated: np.ndarray, shift: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that select one anchor, of those in ``repeated``: first window, last window, key."""
    place, found = anchors(data)
    keys = (found >> np.uint64(shift)).astype(np.int64)
    open_ = np.isin(keys, repeated)
    starts = _changes(place, open_)
    ends = np.append(starts, len(place))[1:] - 1
    use = open_[starts] if len(place) else starts
    return zip(starts[use].tolist(), ends[use].tolist(), keys[starts[use]].tolist(), strict=True)


def nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """For each value the nearest place before it (``step`` -1) or after it (1) with a smaller value; -1 without one.

    Every place points at its neighbour first.  While what it points at isn't smaller, it
    takes over that place's pointer, since nothing in between is smaller either.
    """
    count = len(values)
    near = np.arange(count) + step
    near[near == count] = -1
    left = np.flatnonzero(near >= 0)
    while len(left := left[values[near[left]] >= values[left]]):
        near[left] = near[near[left]]
        left = left[near[left] >= 0]
    return near


def longest_previous_factors(words: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """How many leading ``words`` each suffix shares with one of a smaller document.

    ``words`` hold the suffixes' text, eight bytes each.  In suffix order no other suffix of
    a smaller document shares more than the nearest one on either side.
    """
    order = np.lexsort((docs, *reversed(words)))
    words, owners, longest = [w[order] for w in words], docs[order], np.zeros(len(docs), np.int8)
    for step in (-1, 1):
        near = nearest_smaller(owners, step)
        own = np.flatnonzero(near >= 0)
        for number, word in enumerate(words, 1):
            own = own[word[own] == word[near[own]]]
            longest[own] = np.maximum(longest[own], number)
    found = np.empty_like(longest)
    found[order] = longest
    return found


def repeated_windows(text: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Mark windows (places in ``text``) whose 50 bytes also begin in a smaller document.

    Many windows are sorted in parts.  Equal ones begin alike, and so fall in one part.
    """
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    eight = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i : i + len(eight)]
    places = (*range(0, MATCH - 8, 8), MATCH - 8)
    parts = -(-len(windows) // SORTED_AT_ONCE)
    part = mix(eight[windows] ^ mix(eight[windows + MATCH - 8])) % np.uint64(max(parts, 1))
    marks = np.zeros(len(windows), bool)
    for number in range(parts):
        some = np.flatnonzero(part == number)
        marks[some] = longest_previous_factors([eight[windows[some] + at] for at in places], docs[some]) == len(places)
    return marks


def _first_owners(pieces: list[bytes], docs: list[int]) -> dict[bytes, int]:
    first: dict[bytes, int] = {}
    for piece, doc in zip(pieces, docs, strict=True):
        if doc < first.get(piece, doc + 1):
            first[piece] = doc
    return first


def settle(pieces: list[bytes], docs: list[int], starts: list[int], keys: list[int]) -> np.ndarray:
    """Runs of windows that repeat a smaller document: rows of doc, first and last window."""
    first = _first_owners(pieces, docs)
    copies = [(doc, start, start + len(piece) - MATCH) for piece, doc, start in zip(pieces, docs, starts, strict=True) if doc > first[piece]]
    found = [np.array(copies, np.int64).reshape(-1, 3)]
    # Only anchors with different stretches are left to sort.
    own = np.array([i for i, (piece, doc) in enumerate(zip(pieces, docs, strict=True)) if doc == first[piece]], np.int64)
    order, several = shared_keys(np.array(keys, np.int64)[own], np.array(docs, np.int64)[own])
    left = own[order][several]
    counts = np.array([len(pieces[i]) - MATCH + 1 for i in left], np.int64)
    group = np.array(keys, np.int64)[left]
    borders = _changes(group)
    slices, begin = [], 0
    for border in [*borders[1:], len(left)]:
        if counts[begin:border].sum() >= SORTED_AT_ONCE or border == len(left):
            slices.append((begin, border))
            begin = border
    for begin, end in slices:
        if begin == end:
            continue
        some, count = left[begin:end], counts[begin:end]
        text = np.frombuffer(b"".join(pieces[i] for i in some), np.uint8)
        offsets = np.cumsum(count + MATCH - 1) - (count + MATCH - 1)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        doc = np.repeat(np.array([docs[i] for i in some]), count)
        window = np.repeat(np.array([starts[i] for i in some]), count) + inside
        marks = repeated_windows(text, np.repeat(offsets, count) + inside, doc)
        doc, window = doc[marks], window[marks]
        run = _changes(doc, window - np.arange(len(window)))
        last = np.append(run, len(window))[1:] - 1 if len(run) else run
        found.append(np.stack((doc[run], window[run], window[last]), axis=1))
    return np.concatenate(found)


def _span_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(3)], names=["doc_id", "first", "last"])


def _by_bucket(held: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """One row for each bucket of documents, with all ``held`` keys and owners that belong there."""
    key, owner = (np.concatenate(column) for column in zip(*held, strict=True))
    bucket = (mix(owner.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    key, owner, bucket = key[order], owner[order], bucket[order]
    starts = _changes(bucket)
    cells = [(pack(owner[i:j]), pack(key[i:j])) for i, j in zip(starts, np.append(starts, len(owner))[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *(pa.array([c[i] for c in cells], pa.binary()) for i in (0, 1))], names=["bucket", "owners", "keys"])


def shared_by_bucket(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Find the keys that several documents have, in blocks that come in order of key range.

    They are collected over many ranges before they are sent to their documents' buckets.
    A row for each range and bucket would make rows with the square of the table's size.
    """
    held, count = [], 0
    blocks_in = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for number, blocks in groupby(blocks_in, key=lambda row: row[0].as_py()):
        keys, owners, marks = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
        for _, low, owner, doc_id, settled in blocks:
            if doc_id.is_valid:
                sent = np.frombuffer(settled.as_buffer(), np.int64)
                held.append((sent, np.full(len(sent), doc_id.as_py())))
                count += len(sent)
            else:
                keys.append(np.frombuffer(low.as_buffer(), np.uint32).astype(np.int64) | number << 32)
                owners.append(np.frombuffer(unpack(owner), np.int64))
                marks.append(np.frombuffer(settled.as_buffer(), bool))
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        key, owner, settled = key[order], np.concatenate(owners)[order], np.concatenate(marks)[order]
        sizes = np.diff(np.append(_changes(key), len(key)))
        back = np.repeat(sizes > 1, sizes) & ~settled
        held.append((key[back], owner[back]))
        count += int(back.sum())
        if count >= RETURNED_AT_ONCE:
            yield _by_bucket(held, buckets)
            held, count = [], 0
    if count:
        yield _by_bucket(held, buckets)


def repeated_anchors(docs: DataFrame, bits: int) -> DataFrame:
    """Anchor keys that several documents have, per document: doc_id, keys (packed).

    Keys travel packed, one block per task and key range.  A task settles keys that several
    of its own documents share and sends each key once, however common it is.  On the way
    back they travel packed by bucket of documents.
    """
    buckets = max(1, (1 << bits) // 4)  # a bucket's keys take less room than a range's keys and text

    def spread(keys: np.ndarray, owners: np.ndarray) -> list[tuple[int, bytes]]:
        order = np.argsort(owners, kind="stable")
        keys, owners = keys[order], owners[order]
        starts = _changes(owners)
        return [(int(owners[i]), keys[i:j].tobytes()) for i, j in zip(starts, np.append(starts, len(owners))[1:], strict=True)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, GATHERED_AT_ONCE):
            keys, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                place, found = anchors(text_bytes(text))
                keys.append(np.unique((found[_changes(place)] >> np.uint64(32 - bits)).astype(np.int64)))
                owners.append(np.full(len(keys[-1]), doc_id.as_py()))
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order, several = shared_keys(key, owner)
            key, owner = key[order], owner[order]
            once = _changes(key)
            cuts = [0, *np.searchsorted(key[once], np.arange(1, 1 << bits) << 32), len(once)]
            rows = []
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    at = once[a:b]
                    # The range gives a key's upper bits.  Keys that are settled here are marked as such.
                    rows.append((i, (key[at] & 0xFFFFFFFF).astype(np.uint32).tobytes(), pack(owner[at]), None, several[at].tobytes()))
            rows += [(doc % (1 << bits), None, None, doc, found) for doc, found in spread(key[several], owner[several])]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["key_range", "low", "owners", "doc_id", "keys"]
            )

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, blocks in groupby(cells, key=lambda row: row[0].as_py()):
            owners, keys = zip(*((np.frombuffer(unpack(o), np.int64), np.frombuffer(unpack(k), np.int64)) for _, o, k in blocks), strict=True)
            rows = spread(np.concatenate(keys), np.concatenate(owners))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["doc_id", "keys"])

    blocks = docs.mapInArrow(gather, "key_range long, low binary, owners binary, doc_id long, keys binary")
    # Sorted by key range, a partition is compared range by range and never held whole.
    shared = blocks.repartition("key_range").sortWithinPartitions("key_range").mapInArrow(lambda rows: shared_by_bucket(rows, buckets), "bucket long, owners binary, keys binary")
    return shared.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(regroup, "doc_id long, keys binary")


def repeated_spans(docs: DataFrame, bits: int) -> DataFrame:
    """Runs of 50-byte windows that begin in a smaller document too: doc_id, first, last."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, CUT_AT_ONCE):
            pieces, owners, starts, keys = [], [], [], []
            for doc_id, text, known in zip(batch["doc_id"], batch["text"], batch["keys"], strict=True):
                data = text_bytes(text)
                raw, doc = data.tobytes(), doc_id.as_py()
                for first, last, key in stretches(data, np.frombuffer(known.as_buffer(), np.int64), 32 - bits):
                    pieces.append(raw[first : last + MATCH])
                    owners.append(doc)
                    starts.append(first)
                    keys.append(key)
            # Of equal stretches only the smallest document's goes on; the others repeat it.
            least = _first_owners(pieces, owners)
            own = np.array([d == least[p] for p, d in zip(pieces, owners, strict=True)], bool)
            done = [(d, s, s + len(p) - MATCH) for p, d, s, o in zip(pieces, owners, starts, own, strict=True) if not o]
            key = np.array(keys, np.int64)
            kept = np.flatnonzero(own)[np.argsort(key[own], kind="stable")]
            number = key[kept] >> 32
            begins = _changes(number)
            # What is settled meets nothing, so any range can take it.  Each task's batches are dealt to all of them.
            rows = [(done[0][0] % (1 << bits), b"", b"", np.array(done, np.int64).tobytes())] if done else []
            for a, b in zip(begins, np.append(begins, len(kept))[1:], strict=True):
                some = kept[a:b]
                facts = np.array([(owners[i], starts[i], len(pieces[i]), keys[i]) for i in some], np.int64)
                rows.append((int(number[a]), pack(b"".join(pieces[i] for i in some)), pack(facts.T), b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                names=["key_range", "pieces", "facts", "done"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, blocks in groupby(rows, key=lambda row: row[0].as_py()):
            pieces, facts = [], [np.empty((4, 0), np.int64)]
            for _, text, fact, done in blocks:
                if len(done.as_buffer()):
                    yield _span_batch(np.frombuffer(done.as_buffer(), np.int64).reshape(-1, 3))
                if len(fact.as_buffer()):
                    raw, columns = unpack(text), np.frombuffer(unpack(fact), np.int64).reshape(4, -1)
                    ends = np.cumsum(columns[2]).tolist()
                    pieces += [raw[a:b] for a, b in zip([0, *ends], ends)]
                    facts.append(columns)
            if pieces:
                docs_, starts, _, keys = np.concatenate(facts, axis=1)
                yield _span_batch(settle(pieces, docs_.tolist(), starts.tolist(), keys.tolist()))

    blocks = docs.join(repeated_anchors(docs, bits), "doc_id").mapInArrow(cut, "key_range long, pieces binary, facts binary, done binary")
    # Here too one range is held at a time.
    return blocks.repartition("key_range").sortWithinPartitions("key_range").mapInArrow(meet, "doc_id long, first long, last long")


def range_bits(texts: DataFrame) -> int:
    """Into how many ranges (2 to this power) to cut the keys.

    There are several for each task of a shuffle, as far as there is text for them, and more
    where there is more text, so what a range holds doesn't grow with the table.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(min(4 * tasks, size // LEAST_RANGE_TEXT), -(-size // RANGE_TEXT), 1)
    return min(ranges - 1, MOST_RANGES - 1).bit_length()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, CUT_AT_ONCE):
        rows = []
        for text, firsts, lasts in zip(batch["text"], batch["firsts"], batch["lasts"], strict=True):
            data = text_bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, firsts.values.to_numpy(), 1)
            np.add.at(edges, lasts.values.to_numpy() + MATCH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((int(gone.sum()), runs, data[~gone].tobytes()))
        removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            names=["doc_id", "removed", "spans", "sha256"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a 50-byte string which also begins in a smaller document.

    Returns per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the bytes that stay.  Matches never cross documents and are judged on
    the whole input.  A null text counts as empty; texts below 50 bytes stay as they are, and
    so do those of rows without a doc_id, which repeat nothing and are repeated by nothing.
    Rows that repeat a doc_id must repeat its text as well, and each has the same result.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "suffix-dedup")
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = every.filter("doc_id is not null")
    spans = repeated_spans(texts, range_bits(texts)).groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    cut = texts.join(spans, "doc_id").mapInArrow(_remove, "doc_id long, removed long, spans long, sha256 string")
    with small_batches(spark):
        cut.write.parquet(f"{work}/cut")
    whole = every.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return whole.join(spark.read.parquet(f"{work}/cut").dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha256", "whole").alias("kept_sha256"),
    )
