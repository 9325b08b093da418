"""Stretches of text that repeat themselves: every maximal periodic run of words.

A run of period p that is four periods long has two equal words p apart at some multiple of 3p.  The
search therefore looks only at that grid, n / 3p places for each p, and asks at each how far the text equals itself p words on,
forwards and backwards.  These common extensions are answered in constant time: words are compared one by one
until both places reach a sampled one, which a difference cover guarantees within a few words; sampled suffixes alone are
sorted, block by block, and the least common prefix between two of them in that order is looked up in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.text_arrays import Words, slices, span_hashes, spread_values, windows

MIN_EXPONENT = 4
MIN_WORDS = 6
#: Any difference modulo 13 is one between two of these, so two places reach sampled ones together within 12 words.
COVER, CYCLE = np.array([0, 1, 3, 9]), 13
PAIRS_AT_ONCE = 1 << 21
FIRST_WORDS = 4
EXACT_BYTES = spread_values(256, 11)
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _steps_to_sample() -> np.ndarray:
    """For each two remainders, how many words lead both to a sampled place."""
    sampled = np.isin(np.arange(CYCLE), COVER)
    at = np.arange(CYCLE)
    both = sampled[(at[:, None, None] + at) % CYCLE] & sampled[(at[None, :, None] + at) % CYCLE]
    return both.argmax(axis=2)


STEPS = _steps_to_sample()


class CommonExtensions:
    """How many words from two places on are the same, up to ``longest``; beyond that, at least so many."""

    def __init__(self, words: np.ndarray, longest: int):
        # Values that are no word's hash follow the last word, each once.
        self.words = np.append(words, np.arange(1, 2 * CYCLE + 1, dtype=np.uint64))
        self.places = (np.arange(0, len(words) + CYCLE, CYCLE)[:, None] + COVER).ravel()
        self.places = self.places[self.places < len(words) + CYCLE]
        ranks = np.unique(windows(self.words, CYCLE)[self.places], return_inverse=True)[1] + 1
        levels, reach = [ranks], CYCLE
        while reach < longest and ranks.max() < len(ranks):
            later, step = np.zeros_like(ranks), len(COVER) << (len(levels) - 1)
            later[: max(0, len(ranks) - step)] = ranks[step:]
            ranks = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1] + 1
            levels.append(ranks)
            reach *= 2
        order = np.argsort(ranks, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.table = [self._neighbours(order, levels).astype(np.int32)]
        while 2 ** len(self.table) < len(order):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words in the common blocks of sampled suffixes that follow each other in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(np.maximum(a, b) < len(order))
            same = same[levels[k][a[same]] == levels[k][b[same]]]
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
            common[same] += CYCLE << k
        return common

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words, compared one by one and ``most`` of them at most."""
        common, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(int(most.max(initial=0))):
            going = going[(most[going] > k) & (np.maximum(i[going], j[going]) + k < len(self.words))]
            going = going[self.words[i[going] + k] == self.words[j[going] + k]]
            common[going] += 1
        return common

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from each i and j on, which must differ; the end of a document doesn't stop the count."""
        steps = STEPS[i % CYCLE, j % CYCLE]
        common = self._compared(i, j, steps)
        far = np.flatnonzero(common == steps)
        ranks = [self.rank[np.searchsorted(self.places, x[far] + steps[far])] for x in (i, j)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            common[far[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        # Blocks are sorted by their hashes, so the words that two different blocks begin with are compared here.
        common[far] += self._compared(i[far] + common[far], j[far] + common[far], np.full(len(far), CYCLE))
        return common


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a ragged table, its number repeated, and the places within it."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def grid(first: np.ndarray, min_exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, place, period) of all grid places where a run may be seen, in portions of bounded size.

    ``first`` holds the first word of each document, and the end.
    """
    n = np.diff(first)
    documents, period = ragged(n // min_exponent)
    period = period + 1
    per_period = -(-(n[documents] - period) // ((min_exponent - 1) * period))
    ends = np.cumsum(per_period)
    at = 0
    while at < len(ends):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        row, k = ragged(per_period[at:until])
        p = period[at:until][row]
        document = documents[at:until][row]
        yield document, first[document] + k * p * (min_exponent - 1), p
        at = until


def likely(words: np.ndarray, place: np.ndarray, period: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Whether at least ``matches`` words from the place on, or up to it, equal those a period later."""
    out = np.zeros(len(place), bool)
    hits = np.flatnonzero(words[place] == words[place + period])
    for direction in (1, -1):
        going = hits
        for k in range(1, int(matches.max(initial=1))):
            at = place[going] + direction * k
            done = matches[going] <= k
            out[going[done]] = True
            inside = ~done & (at >= 0) & (at + period[going] < len(words))
            going, at = going[inside], at[inside]
            going = going[words[at] == words[at + period[going]]]
        out[going] = True
    return out


def find_runs(words: np.ndarray, first: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (document, start, length, period) of the runs in documents of hashed words, by document, start and period.

    ``first`` holds the place of each document's first word, and the end.
    """
    seen = []
    for document, place, period in grid(first, min_exponent):
        # At least half of a run's matches lie on one side of the place; a few of them tell most chance matches apart.
        half = (np.maximum(min_words - period, (min_exponent - 1) * period) + 1) // 2
        hit = likely(words, place, period, np.minimum(half, FIRST_WORDS))
        seen.append(np.stack([document[hit], place[hit], period[hit]]))
    document, place, period = np.concatenate([np.zeros((3, 0), np.int64), *seen], axis=1)
    if not len(document):
        return np.zeros((0, 4), np.int64)
    with_hits, document = np.unique(document, return_inverse=True)
    lengths = np.diff(first)[with_hits]
    row, k = ragged(lengths)
    own = words[first[with_hits][row] + k]
    end = np.cumsum(lengths)[document]
    start = end - lengths[document]
    place = place - first[with_hits][document] + start
    longest, last = int(lengths.max()), len(own) - 1
    ahead = np.minimum(CommonExtensions(own, longest).between(place, place + period), end - place - period)
    behind = np.minimum(CommonExtensions(own[::-1], longest).between(last - place - period, last - place), place - start + 1) - 1
    runs = np.stack([with_hits[document], place - behind - start, ahead + behind + period, period], axis=1)
    runs = runs[runs[:, 2] >= np.maximum(min_words, min_exponent * period)]
    # A run shows at several places, and at multiples of its period: the least period is its own.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapsed(words: Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    at = np.flatnonzero(kept)
    document = words.documents()[at]
    followed = np.append(document[1:] == document[:-1], False)[: len(at)]
    data, border = words.data.copy(), np.zeros(len(words.data) + 1, np.int32)
    border[words.starts[at]] += 1
    border[words.ends[at] + followed] -= 1
    data[words.ends[at[followed]]] = ord(" ")
    shown = np.cumsum(border)[:-1] > 0
    lengths = np.bincount(document, words.ends[at] - words.starts[at] + followed, len(words.counts)).astype(np.int64)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data[shown]))


def periodic_runs(text: str, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> Column:
    """A text's periodic runs and what is left without their repeats: struct of ``runs`` and ``collapsed``.

    Words are runs of characters other than the six ASCII white-space ones, numbered from 0.  A run (start, length, period)
    is a stretch of at least ``min_exponent`` periods and ``min_words`` words in which words a period apart are
    identical, as long as it can be and with its least period.  ``collapsed`` has the words that are in no run or in its
    first period, joined by one space.  A null text counts as empty: no run, and an empty text.  ``min_exponent`` is at least 2.
    """

    @F.arrow_udf(T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))
    def runs_of(texts: pa.Array) -> pa.Array:
        runs, counts, left = [np.zeros((0, 4), np.int64)], [], [pa.array([], pa.string())]
        for _, _, data, at in slices(texts):
            words = Words(data, at)
            found = find_runs(span_hashes(data, words.starts, words.ends, EXACT_BYTES), words.first, min_exponent, min_words)
            repeats = np.zeros(len(words.starts) + 1, np.int64)
            begin = words.first[found[:, 0]] + found[:, 1]
            np.add.at(repeats, begin + found[:, 3], 1)
            np.add.at(repeats, begin + found[:, 2], -1)
            left.append(collapsed(words, np.cumsum(repeats)[:-1] == 0))
            runs.append(found)
            counts.append(np.bincount(found[:, 0], minlength=len(words.counts)))
        fields = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs)[:, 1:].T], ["start", "length", "period"])
        offsets = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))).astype(np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), fields), pa.concat_arrays(left)], ["runs", "collapsed"])

    return runs_of(text)
