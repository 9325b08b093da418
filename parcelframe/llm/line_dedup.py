"""Removal of lines that many documents share, with two Bloom filters ahead of the shuffle.

The first filter holds the hashes of lines seen once, the second those seen a second time.  A line
whose hash is not in the second filter occurs once and never leaves its task.  Only suspected repeats
are shuffled, by their text, to count their documents exactly and to choose the one that keeps them.

The filters grow with the number of lines up to a fixed size.  On a corpus with far more lines than bits, more
single lines are shuffled in vain; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.blocks import give_back_memory, tidy
from parcelframe.llm.text_arrays import small_batches

BITS_PER_LINE = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
PROBES = 3
SEGMENTS = 64
MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
STRIPPED = " \t\n\x0b\x0c\r"
SPARK_HASH_SEED = 42


def line_key(line: str, min_characters: int) -> bytes | None:
    """The line stripped and with A-Z lower-cased, or None if it is shorter than ``min_characters``."""
    line = line.strip(STRIPPED)
    return line.encode().lower() if len(line) >= min_characters else None


def long_keys(text: str | None, min_characters: int) -> set[bytes]:
    """The distinct keys of a text's lines."""
    keys = {line_key(line, min_characters) for line in (text or "").split("\n")}
    keys.discard(None)
    return keys


def probes(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits of each hash: the steps of double hashing."""
    start, step = hashes % np.uint64(bits), (hashes >> np.uint64(32)) | np.uint64(1)
    return [(start + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)]


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all bits of each hash are set."""
    out = np.ones(len(hashes), bool)
    for at in probes(hashes, len(bitmap) * 8):
        out &= (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def add(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    for at in probes(hashes, len(bitmap) * 8):
        np.bitwise_or.at(bitmap, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def seen_lines(batches: Iterator[pa.RecordBatch], bits: int, min_characters: int) -> Iterator[pa.RecordBatch]:
    """A task's two filters, in segments; segments without a bit are left out."""
    once, twice = np.zeros((2, bits // 8), np.uint8)
    for batch in small_batches(batches, 2000):
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for text in batch["text"].to_pylist() for key in long_keys(text, min_characters)], np.uint64)
        distinct, n = np.unique(hashes, return_counts=True)
        add(twice, distinct[(n > 1) | holds(once, distinct)])
        add(once, distinct)
    schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    for k, (o, t) in enumerate(zip(np.split(once, SEGMENTS), np.split(twice, SEGMENTS))):
        if o.any():
            yield pa.RecordBatch.from_pylist([{"segment": k, "once": packed(o), "twice": packed(t)}], schema)
    del once, twice
    give_back_memory()


def packed(bitmap: np.ndarray) -> bytes:
    """One task sets few bits of a filter, so its segments are small when compressed."""
    return pa.compress(bitmap, "zstd", asbytes=True)


def merged(segment: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The twice-seen bits over all tasks: set in one task's second filter, or in the first filters of two tasks."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in segment:
        for k, *bitmaps in zip(*batch.columns):
            k = k.as_py()
            o, t = (np.frombuffer(pa.decompress(b.as_buffer(), size, "zstd"), np.uint8) for b in bitmaps)
            if k not in once:
                once[k], twice[k] = o.copy(), t.copy()
                continue
            twice[k] |= t
            twice[k] |= once[k] & o
            once[k] |= o
    schema = pa.schema([("segment", pa.int32()), ("twice", pa.binary())])
    for k in list(once):
        del once[k]
        yield pa.RecordBatch.from_pylist([{"segment": k, "twice": packed(twice.pop(k))}], schema)
    give_back_memory()


def repeated_line_filter(docs: DataFrame, bits: int, min_characters: int) -> np.ndarray:
    """The filter of lines seen at least twice: ``bits`` / 8 bytes, whatever the corpus holds."""
    parts = docs.select("text").mapInArrow(lambda batches: seen_lines(batches, bits, min_characters), "segment int, once binary, twice binary")
    size = bits // 8 // SEGMENTS
    rows = parts.repartition("segment").mapInArrow(lambda batches: merged(batches, size), "segment int, twice binary").collect()
    twice = np.zeros((SEGMENTS, size), np.uint8)
    for row in rows:
        twice[row["segment"]] = np.frombuffer(pa.decompress(row["twice"], size, "zstd"), np.uint8)
    return twice.ravel()


def filter_bits(docs: DataFrame) -> int:
    """Bits for a filter over all lines: a power of two."""
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    return min(MOST_BITS, max(LEAST_BITS, 1 << int(lines * BITS_PER_LINE).bit_length()))


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS, bits: int | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents share, except in one of them.

    Lines are compared stripped of white space and with A-Z lower-cased; those under
    ``min_characters`` always stay.  The document with the largest ``doc_id`` keeps all its copies of a
    shared line.  The column ``text`` gets the remaining lines; ``n_lines`` (before) and ``n_dropped``
    are added, replacing columns of these names.  A null text has one empty line and stays null.  Each
    row counts as a document; among rows of equal or null ids all those that tie for the largest keep the line.
    """
    twice = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, bits or filter_bits(docs), min_characters))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = long_keys(text, min_characters)
                ids += [doc_id] * len(own)
                keys += own
            likely = pa.array(holds(twice.value, np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["doc_id"].type).filter(likely), pa.array(keys, pa.binary()).filter(likely)], ["doc_id", "line"])
        give_back_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(suspects, f"doc_id {id_type}, line binary")
    shared = found.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper")).filter(F.col("documents") >= min_documents)
    lost = (
        found.join(shared, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id").agg(F.collect_set(F.xxhash64("line")).alias("lost lines"))
    )

    @F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))
    def without(texts: pa.Array, lost_lines: pa.Array) -> pa.Array:
        return tidy(remaining_lines)(texts, lost_lines, min_characters)

    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    joined = docs.select(*others).alias("d").join(lost.withColumnRenamed("doc_id", "losing doc_id"), F.col("doc_id").eqNullSafe(F.col("losing doc_id")), "left")
    kept = joined.withColumn("remaining lines", without("text", "lost lines"))
    return kept.select(*[F.col("remaining lines.text").alias(c) if c == "text" else F.col(c) for c in others], "remaining lines.n_lines", "remaining lines.n_dropped")


def remaining_lines(texts: pa.Array, lost_lines: pa.Array, min_characters: int) -> pa.Array:
    """Texts without the lines whose hashes are listed beside them, with line counts before and lost."""
    kept, n_lines, n_dropped = [], [], []
    for text, lost in zip((t.as_py() for t in texts), (h.as_py() for h in lost_lines)):
        n = (text or "").count("\n") + 1
        if lost:
            hashes, lines = {h % (1 << 64) for h in lost}, []
            for line in text.split("\n"):
                key = line_key(line, min_characters)
                if key is None or xxhash.xxh64_intdigest(key, SPARK_HASH_SEED) not in hashes:
                    lines.append(line)
            text = "\n".join(lines)
            n_dropped.append(n - len(lines))
        else:
            n_dropped.append(0)
        kept.append(text)
        n_lines.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])
