"""Documents of an Arrow column as flat byte arrays, and what is counted on them with NumPy.

Texts are handled in slices of half a megabyte, so a task's memory does not depend on how many
documents an Arrow batch holds.  A null text counts as an empty one.  White space is the six ASCII
characters tab, line feed, vertical tab, form feed, carriage return and space; words are the runs
of other bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers, the same on every machine."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


BYTE_VALUES = spread_values(256, 1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # words are hashed with A-Z lower-cased
FACTOR = 0x9E3779B97F4A7C15
INVERSE_FACTOR = pow(FACTOR, -1, 1 << 64)


def powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Powers:
    """Powers of the hash factor and of its inverse, as many as the longest slice so far needs."""

    up = powers(FACTOR, SLICE_BYTES)
    down = powers(INVERSE_FACTOR, SLICE_BYTES)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return powers(FACTOR, n), powers(INVERSE_FACTOR, n)
        return cls.up[:n], cls.down[:n]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets (one more than documents) of a string or binary array."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return flat, at - at[0]


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first document, end document, bytes, offsets) of runs of documents of about ``most`` bytes; a longer text is a run of its own."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    done = 0
    for chunk in chunks:
        data, at = string_buffers(chunk)
        first = 0
        while first < len(chunk):
            end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
            yield done + first, done + end, data[at[first] : at[end]], at[first : end + 1] - at[first]
            first = end
        done += len(chunk)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work on Python strings."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


class Words:
    """Word positions in a slice: start and end bytes, and the first word of each document."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at
        inside = ~IS_SPACE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[at] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[at] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, at)
        self.counts = np.diff(self.first)
        self.inside = inside

    def documents(self) -> np.ndarray:
        """The document of each word, numbered within the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the words with A-Z lower-cased."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit polynomial hashes of byte spans, from one running sum over the slice."""
    up, down = Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; the last ``size`` - 1 words start none."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(FACTOR) + hashes[k : k + n])
    return out


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets; 0 for empty documents."""
    out = np.zeros(len(at) - 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        out[full] = np.add.reduceat(values, at[full], dtype=out.dtype)
    return out


def byte_contexts(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` bytes before it, as an integer, and the new document offsets.

    The byte itself is the integer's highest part, the byte just before it the next, and so on.
    Documents end with the byte FF, which UTF-8 never uses; it also fills contexts before a start.
    """
    n, docs = len(data), len(at) - 1
    stream = np.full(n + docs * (depth + 1) + 8, 255, np.uint8)
    lengths = np.diff(at)
    own = np.arange(n) + np.repeat(8 + np.arange(docs) * (depth + 1), lengths)
    stream[own] = data
    grams = np.ndarray(len(stream) - 7, "<u8", stream.tobytes(), 0, (1,))[1:] >> np.uint64(8 * (7 - depth))
    # grams[i] ends at stream[i + 8]; each document has its bytes, one end, and `depth` fillers that are dropped
    ends = at[1:] + np.arange(docs) * (depth + 1)
    keep = np.ones(len(grams), bool)
    for k in range(1, depth + 1):
        keep[ends + k] = False
    return grams[keep], at + np.arange(docs + 1)


class KeyLookup:
    """Places of 64-bit keys in an array of distinct keys, found by vectorised hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.levels = []
        rest, factor = np.arange(len(keys)), FACTOR
        while len(rest):
            shift = np.uint64(64 - max(8, int(len(rest) * 3).bit_length()))
            slot = (keys[rest] * np.uint64(factor)) >> shift
            table = np.full(1 << (64 - int(shift)), len(keys), np.int32)
            table[slot] = rest
            self.levels.append((np.uint64(factor), shift, table))
            rest = rest[table[slot] != rest]
            factor = (factor * 0xD1342543DE82EF95 + 0x632BE5AB2) % (1 << 64) | 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = None
        for factor, shift, table in self.levels:
            asked = keys if rest is None else keys[rest]
            place = table[(asked * factor) >> shift]
            hit = (self.keys[place] == asked) & (place < len(self.keys) - 1)
            if rest is None:
                out = np.where(hit, place, -1)
                rest = np.flatnonzero(~hit)
            else:
                out[rest[hit]] = place[hit]
                rest = rest[~hit]
            if not len(rest):
                break
        return out


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs or the sum of its weights."""
    if weights is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.diff(np.append(first, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights[:0]
