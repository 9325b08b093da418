"""Removal of passages that repeat across documents, by content-defined chunks.

A chunk ends where a gear rolling hash is the least within a sliding window, so equal passages are cut
alike wherever they stand, an insertion shifts no later boundary, and no chunk within a text is longer than a window.  A chunk is identified by the
digest of its bytes and those of the chunk after it, so chunks that other documents hold apart from each other make no
passage.  Blocks of documents send each distinct pair once; they get back those that a document with a
smaller id holds too, and cut out runs of them that reach the least length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelframe.llm.blocks import give_back_memory, with_blocks
from parcelframe.llm.text_arrays import FACTOR, KeyLookup, Words, mix, slices, span_hashes, spread_values

GEAR = (spread_values(256, 3) >> np.uint64(32)).astype(np.uint32)
CHUNK_VALUES = spread_values(256, 4)
GEAR_BYTES = 16
#: Chunks have half a window on average.
WINDOW_BYTES = 64
#: Whole chunks cover a passage but for its ends, about 60 bytes and never more than two windows and a hash: 20 words in them
#: stand for a passage of some 30, and 50 words of ordinary length always hold them.
MIN_WORDS = 20
PASSAGES = "passages array<struct<start: long, end: long, n_words: long, first_doc_id: long>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte, over the ``GEAR_BYTES`` bytes that end there: sums of spans doubled step by step."""
    hashes, span = GEAR[data], 1
    while span < GEAR_BYTES:
        hashes[span:] += hashes[:-span] << np.uint32(span)
        span *= 2
    return hashes


def least_in_window(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places where a hash is the least of some window within a document, the last of equal ones."""
    n = len(hashes)
    least, span = hashes.astype(np.uint64) << np.uint64(32) | np.arange(n, 0, -1, dtype=np.uint64), 1
    while span < WINDOW_BYTES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    first, end = at[:-1] + GEAR_BYTES - 1, at[1:] - WINDOW_BYTES + 1  # hashes before the first reach into the document before
    steps = np.zeros(n + 1, np.int8)
    steps[first[first < end]] += 1
    steps[end[first < end]] -= 1
    places = n - (least[np.cumsum(steps, dtype=np.int8)[: len(least)] > 0] & np.uint64(2**32 - 1)).astype(np.int64)
    return places[np.append(True, places[1:] != places[:-1])[: len(places)]]


def chunks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every chunk, and a digest of it and the next one of its document; each document starts one."""
    starts = np.union1d(least_in_window(gear_hashes(data), at) + 1, at[:-1])
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    document, digest = np.searchsorted(at, starts, "right") - 1, span_hashes(data, starts, ends, CHUNK_VALUES)
    following = np.append(np.where(document[1:] == document[:-1], digest[1:], np.uint64(0)), np.uint64(0))[: len(digest)]
    return starts, ends, document, mix(digest * np.uint64(FACTOR) + following)


def block_chunks(block: pa.Table) -> pa.Table:
    """The distinct pairs of chunks of a block, with the smallest and largest ids of their documents."""
    ids = block["place"].to_numpy()
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, _, data, at in slices(block["text"]):
        _, _, document, digest = chunks(data, at)
        parts.append((digest, ids[first + document]))
    digest, holder = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(digest, kind="stable")
    digest, holder = digest[order], holder[order]
    first = np.flatnonzero(np.append(True, digest[1:] != digest[:-1])) if len(digest) else order
    least, most = (f.reduceat(holder, first) if len(first) else holder for f in (np.minimum, np.maximum))
    return pa.table({"block": np.full(len(first), block["block"][0].as_py(), np.int32), "chunk": digest[first].view(np.int64), "least": least, "most": most})


def cut_block(block: pa.Table, repeated: pa.Table, columns: list[str], min_words: int) -> pa.Table:
    """A block's documents without the passages that documents with smaller ids hold."""
    ids = block["place"].to_numpy() if block.num_rows else np.zeros(0, np.int64)
    lookup = KeyLookup(repeated["chunk"].to_numpy().view(np.uint64))
    holder = np.append(repeated["least"].to_numpy(), np.iinfo(np.int64).max)
    texts, passages = [], []
    for first_row, end_row, data, at in slices(block["text"]):
        starts, ends, document, digest = chunks(data, at)
        earlier = holder[lookup.find(digest)]
        again = earlier < ids[first_row + document]
        edge = np.append(True, (again[1:] != again[:-1]) | (document[1:] != document[:-1])) if len(again) else again
        run = np.flatnonzero(edge)
        last = np.append(run[1:], len(again)) - 1
        run, last = run[again[run]], last[again[run]]
        last = last + (np.append(document, -1)[last + 1] == document[last])  # the second chunk of the last pair
        word_starts = Words(data, at).starts
        n_words = np.searchsorted(word_starts, ends[last]) - np.searchsorted(word_starts, starts[run])
        long = n_words >= min_words
        run, last, n_words = run[long], last[long], n_words[long]
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        found: list[list[dict]] = [[] for _ in range(end_row - first_row)]
        for r, e, n in zip(run.tolist(), last.tolist(), n_words.tolist()):
            base = characters[at[document[r]]]
            found[document[r]].append({"start": int(characters[starts[r]] - base), "end": int(characters[ends[e]] - base), "n_words": n, "first_doc_id": int(earlier[r])})
        passages += found
        for text, cuts in zip(block["text"].slice(first_row, end_row - first_row).to_pylist(), found):
            for cut in reversed(cuts):
                text = text[: cut["start"]] + text[cut["end"] :]
            texts.append(text)
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "end", "n_words", "first_doc_id")]))
    return pa.table({c: block[c] for c in columns} | {"text": pa.array(texts, pa.string()), "passages": pa.array(passages, kind)})


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with passages removed from ``text`` that a document with a smaller ``doc_id`` holds too.

    ``passages`` lists what was removed: start and end in characters of the old text, words, and the smallest id
    among the documents that hold its first two chunks.  ``doc_id`` must be an integer; rows with a null id count as last, and rows
    of equal ids take nothing from each other.  Null texts stay null.  Repeats within one document stay.
    Columns named ``passages``, ``block`` or ``place`` are replaced or lost.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "passages", "block", "place")]
    last = F.lit(2**63 - 2)
    docs = with_blocks(docs.select(*kept, "text")).withColumn("place", F.coalesce(F.col("doc_id").cast("long"), last))

    def chunks_of(block: pa.Table) -> pa.Table:
        chunk_table = block_chunks(block)
        give_back_memory()
        return chunk_table

    def cut(block: pa.Table, known: pa.Table) -> pa.Table:
        remaining = cut_block(block, known, kept, min_words)
        give_back_memory()
        return remaining

    found = docs.select("block", "place", "text").groupBy("block").applyInArrow(chunks_of, "block int, chunk long, least long, most long")
    everywhere = F.min("least").over(Window.partitionBy("chunk"))
    repeated = found.withColumn("least", everywhere).filter("least < most").select("block", "chunk", "least")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), "text string", PASSAGES])
    return docs.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(cut, schema)
