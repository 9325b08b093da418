"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut: full pieces at the end, the rest in front.  Pieces are
dealt evenly to groups, and each group is packed by itself: best fit in order of falling length first,
then a swap-based local search over the bins that are not full.  From the emptiest bins, the search moves a
piece to a fuller one, exchanges one for one, two for one or one for two, whenever that increases
the sum of the squared fills, until bins are empty.  A group ends near the fewest sequences possible,
so the loss does not grow with the corpus.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.blocks import spread_over

CAPACITY = 1024
END_ID = 2
GROUP_DOCUMENTS = 20_000
CACHED_WORDS = 250_000
SLICE_DOCUMENTS = 500
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BESIDE_SPACE = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}] | [\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"
PIECES = "piece int, start long, length long, ids binary"


class WordTokens(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of the space-separated parts of texts.

    The tokenizer splits before each space that stands between other characters, so a text's ids are those of its
    parts in a row.  Parts are encoded once and kept; texts with runs of white space are encoded whole.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANK_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.after_space = np.zeros(max(ranks.values()) + 1, bool)
        self.after_space[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def learn(self, parts: set[str]) -> None:
        new = [p for p in parts if p not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(parts)
        if new:
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(new)), "<u4")
            starts = np.flatnonzero(self.after_space[ids]) * 4
            data = ids.tobytes()
            self.update(zip(new, (data[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(data)]))))

    def encode_texts(self, texts: list[str], whole: list[bool]) -> Iterator[bytes]:
        parts = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        self.learn({p for text in parts for p in text[1:]})
        for text, own, w in zip(texts, parts, whole):
            yield self.encode(text) if w else self.encode(own[0]) + b"".join(map(self.__getitem__, own[1:]))


def tokenize_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token pieces of every document: its columns but ``text``, and ``piece``, ``start``, ``length``, ``ids``.

    A document is the ids of its text (null: empty) and ``end_id``.  ``ids`` holds little-endian unsigned 32-bit
    integers.  Columns of these names are replaced.  ``tokenizer_dir`` must be readable on every executor.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "piece", "start", "length", "ids")]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer_dir)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(first, SLICE_DOCUMENTS)
                texts = pc.fill_null(part["text"], "")
                whole = pc.match_substring_regex(texts, rf"^ | $|{SPACE_BESIDE_SPACE}").to_pylist()
                rows, pieces = [], []
                for row, ids in enumerate(words.encode_texts(texts.to_pylist(), whole)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for k, (a, b) in enumerate(itertools.pairwise(cuts)):
                        rows.append(row)
                        pieces.append((k, a, b - a, ids[4 * a : 4 * b]))
                columns = [pa.array(x, t) for x, t in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(rows)) for c in kept), *columns], [*kept, "piece", "start", "length", "ids"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept, "text").mapInArrow(cut, ", ".join([*fields, PIECES]))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes where it leaves the least room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    open_rooms = 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                open_rooms &= ~(1 << free)
        else:
            free, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        room[free - length].append(at)
        open_rooms |= 1 << (free - length)
    return bins


def best_exchange(source: list[int], target: list[int], lengths: list[int], free: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """Pieces to swap so that ``target`` gains the most, at most ``free``: a move, one for one, two for one or one for two."""
    ones, pairs = [(p,) for p in source], list(itertools.combinations(source, 2))
    back = [(p,) for p in target]
    gains = itertools.chain(
        itertools.product(ones, [(), *back, *itertools.combinations(target, 2)]),
        itertools.product(pairs, back),
    )
    best, found = 0, None
    for give, take in gains:
        gain = sum(lengths[p] for p in give) - sum(lengths[p] for p in take)
        if best < gain <= free:
            best, found = gain, (give, take)
    return found


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges that each increase the sum of the squared fills."""
    fill = [sum(lengths[p] for p in b) for b in bins]
    fewest = -(-sum(fill) // capacity)
    under = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=fill.__getitem__)
    n_bins, source = len(bins), 0
    while n_bins > fewest and source < len(under):
        s, moved = under[source], False
        for t in reversed(under[source + 1 :]):
            swap = fill[t] < capacity and fill[t] >= fill[s] and best_exchange(bins[s], bins[t], lengths, capacity - fill[t])
            if swap:
                give, take = swap
                gain = sum(lengths[p] for p in give) - sum(lengths[p] for p in take)
                bins[s] = [p for p in bins[s] if p not in give] + list(take)
                bins[t] = [p for p in bins[t] if p not in take] + list(give)
                fill[s], fill[t], moved = fill[s] - gain, fill[t] + gain, True
                if not fill[s]:
                    break
        if not fill[s]:
            n_bins -= 1
        if not moved or not fill[s]:
            source += 1
    return [b for b in bins if b]


def pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """One group's pieces with ``sequence_id`` and ``offset``."""
    lengths = pieces["length"].to_pylist()
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    base = pieces["packing group"][0].as_py() << 32
    for k, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for piece in members:
            sequence[piece], offset[piece] = base + k, at
            at += lengths[piece]
    return pieces.drop_columns(["packing group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, n_documents: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each goes to (``sequence_id``) and its place there (``offset``, gapless from 0).

    Any table with a column ``length`` of 1 to ``capacity`` will do; ``n_documents`` sets how many groups
    are packed side by side.  Columns of the two names are replaced.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "packing group")]
    groups = max(1, -(-n_documents // GROUP_DOCUMENTS))
    grouped = pieces.select(*kept, spread_over(groups, *kept).alias("packing group"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema), "sequence_id long, offset long"])
    return grouped.groupBy("packing group").applyInArrow(lambda group: pack_group(group, capacity), schema)

