"""Periodic runs against a search of every start and period in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from parcelframe.llm.periodic_runs import CommonExtensions, periodic_runs


def brute_force(text: str | None, min_exponent: int = 4, min_words: int = 6) -> tuple[list[tuple], str]:
    words = [w for w in (text or "").translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    n, runs, seen = len(words), [], set()
    for p in range(1, n // min_exponent + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(min_words, min_exponent * p) and (i, length) not in seen:
                seen.add((i, length))
                runs.append((i, length, p))
            i = j + 1
    dropped = {k for s, length, p in runs for k in range(s + p, s + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up_texts() -> list[str | None]:
    dice = random.Random(5)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "a\ta\na a\x0ba a b", "é é é é é é ü", "A a A a A a A a", "x x x x " * 4]
    for _ in range(300):
        words = [dice.choice("ab" if dice.random() < 0.5 else "abcdefgh") for _ in range(dice.randrange(80))]
        for _ in range(dice.randrange(3)):
            at, p = dice.randrange(len(words) + 1), dice.randrange(1, 12)
            words[at:at] = (words[at : at + p] or ["z"]) * dice.randrange(2, 9)
        texts.append(dice.choice(["  ", "\n"]).join(words))
    long_unit = [str(dice.randrange(50)) for _ in range(700)]
    return texts + [" ".join(long_unit * 5 + ["end"]), " ".join(["w"] * 9000), " ".join(["q"] * 3000 + long_unit[:200] * 6)]


@pytest.mark.parametrize("limits", [(4, 6), (2, 2), (3, 10)])
def test_runs_and_rest_equal_brute_force(spark, limits):
    texts = made_up_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    rows = table.select("doc_id", periodic_runs("text", *limits).alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert ([tuple(r) for r in row.found.runs], row.found.collapsed) == brute_force(texts[row.doc_id], *limits), texts[row.doc_id]


def test_common_extensions():
    dice = np.random.default_rng(2)
    words = np.concatenate([dice.integers(100, 103, 300), np.tile(dice.integers(100, 110, 37), 20)]).astype(np.uint64)
    i, j = np.array([(a, b) for a in range(0, 1000, 7) for b in range(a + 1, 1000, 11)]).T
    found = CommonExtensions(words, len(words)).between(i, j)
    for a, b, common in zip(i, j, found):
        k = 0
        while b + k < len(words) and words[a + k] == words[b + k]:
            k += 1
        assert common == k
