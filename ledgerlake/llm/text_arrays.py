"""Words and shingles of a text as hash arrays, computed with numpy over its UTF-8 bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import SparkSession

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
_LONG = 1 << 17  # texts up to this length are hashed with ready-made tables


def powers(n: int, step: int = _STEP) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2**64."""
    factors = np.full(n, step, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = powers(_LONG), powers(_LONG, pow(_STEP, -1, 1 << 64))


def byte_values(spaces: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A random 64-bit value per byte, equal for bytes that ``fold`` maps to one, 0 for white space."""
    values = mix((fold.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP)) | np.uint64(1)
    values[spaces] = 0
    return values


_VALUES = byte_values(_SPACE, _LOWER)
# Tables for words without punctuation, in which ``idiot!`` and ``idiot`` are one word.
_ALNUM = [chr(i).isalnum() for i in range(0x80)] + [True] * 0x80
PLAIN_BREAKS = ~np.array(_ALNUM)
PLAIN_VALUES = byte_values(PLAIN_BREAKS, _LOWER)


def text_bytes(text: pa.Scalar) -> np.ndarray:
    """UTF-8 bytes of an Arrow string; none for null."""
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)


def word_starts(data: np.ndarray, spaces: np.ndarray = _SPACE) -> np.ndarray:
    """Positions where a word begins; words lie between the bytes marked in ``spaces``, by default ASCII white space."""
    gap = spaces[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, starts: np.ndarray | None = None, values: np.ndarray = _VALUES) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    starts = word_starts(data) if starts is None else starts
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(data) <= _LONG:
        return mix(np.add.reduceat(values[data] * _POWERS[: len(data)], starts) * _INVERSES[starts])
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[data[starts[0] :]] * powers(int(lengths.max()))[place], starts - starts[0]))


def stem_hashes(data: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...], values: np.ndarray = _VALUES) -> dict[int, np.ndarray]:
    """A hash of the first bytes of each word, for each of the ``sizes``."""
    padded, total, found = np.append(values[data], np.zeros(max(sizes), np.uint64)), np.zeros(len(starts), np.uint64), {}
    inside = np.ones(len(starts), np.uint64)
    for i in range(max(sizes)):
        value = padded[starts + i] * inside
        inside = (value != 0).astype(np.uint64)
        total = total + value * _POWERS[i]
        if i + 1 in sizes:
            found[i + 1] = mix(total)
    return found


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row; of all words as one when there are fewer, none without words."""
    if len(words) <= width:
        width = len(words)
    if not width:
        return words
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + words[i : i + count]
    return mix(total + np.uint64(width))


def pack(data: np.ndarray | bytes) -> bytes:
    """Compress values for a shuffle more tightly than Spark's own codec does."""
    return zstandard.ZstdCompressor(level=1).compress(data if isinstance(data, bytes) else data.tobytes())


def unpack(cell: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(cell.as_buffer())


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into pieces of about ``size`` bytes of text, at least a row each."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        slot = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        for start, end in zip(starts, np.append(starts, len(slot))[1:], strict=True):
            yield batch.slice(start, end - start)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2000) -> Iterator[None]:
    """Hand texts to Python in batches of at most ``rows`` rows while jobs run inside this block.

    Executors hold every batch twice, in the JVM and in the Python worker, and with whole
    texts Spark's default of 10,000 rows takes a large part of their memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(function: BatchFunction) -> BatchFunction:
    """Let a function for ``mapInArrow`` give its freed memory back to the system when a task ends.

    Spark keeps Python workers for later tasks.  Without this, each idle one holds on to the
    memory of its largest batch, beside the workers that run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run
