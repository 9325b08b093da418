"""Severity of toxic text by cumulative-link ordinal regression.

A text's features are the words it holds (letters only, lower-cased).  One weight per word is shared by all
thresholds: P(grade <= k) = sigmoid(threshold_k - sum of weights).  The result is the expected grade.
Most words get weight 0 from the absolute-value penalty, so long texts gather no noise; it falls with the
square root of the sample, as the noise does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.language_id import LETTERS_ONLY
from parcelframe.llm.text_arrays import KeyLookup, Words, slices

SAMPLE_TEXTS = 4000
HASH_STEPS = 1 << 40
MIN_TEXTS = 3
STEPS = 300
PENALTY = 0.02
RATE = 0.3
MARKED_RATIO = 20


def held_words(texts: pa.Array | pa.ChunkedArray, known: KeyLookup | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word) once for each distinct word of each text; words are hashes, or places in ``known`` (others left out)."""
    rows, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if known is None else np.int64)]
    for first, _, data, at in slices(pc.utf8_lower(texts)):
        found = Words(np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8), at)
        row, word = found.documents(), found.hashes()
        if known is not None:
            word = known.find(word)
            row, word = row[word >= 0], word[word >= 0]
        order = np.lexsort((word, row))
        row, word = row[order], word[order]
        new = np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))[: len(row)]
        rows.append(first + row[new])
        words.append(word[new])
    return np.concatenate(rows), np.concatenate(words)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SeverityModel:
    """Word weights and ordered thresholds, fitted to grades 0, 1, ... of texts."""

    def __init__(self, row: np.ndarray, word: np.ndarray, grades: np.ndarray):
        """``row`` and ``word``: the words that each text holds, as hashes."""
        words, column, n = np.unique(word, return_inverse=True, return_counts=True)
        common = n >= MIN_TEXTS
        row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        weights = np.zeros(int(common.sum()))
        share = np.array([(grades <= k).mean() for k in range(grades.max())])
        self.thresholds = np.log(share / (1 - share))
        squares, threshold_squares = np.full(len(weights), 1e-8), np.full(len(share), 1e-8)
        for _ in range(STEPS):
            cut = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            score = np.bincount(row, weights[column], len(grades))
            upper, lower = sigmoid(cut[grades + 1] - score), sigmoid(cut[grades] - score)
            upper[grades == len(share)], lower[grades == 0] = 1, 0
            slope = (1 - upper - lower) / len(grades)
            gradient = np.bincount(column, slope[row], len(weights))
            width = np.maximum(upper - lower, 1e-9) * len(grades)
            rise = np.bincount(grades, upper * (1 - upper) / width, len(share) + 1)[:-1] - np.bincount(grades, lower * (1 - lower) / width, len(share) + 1)[1:]
            squares += gradient**2
            threshold_squares += rise**2
            step = RATE / np.sqrt(squares)
            weights -= step * gradient
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * PENALTY / np.sqrt(len(grades)), 0)
            self.thresholds = np.maximum.accumulate(self.thresholds + RATE * rise / np.sqrt(threshold_squares) + 1e-3 * np.arange(len(share)))
        kept = weights != 0
        self.words, self.weights = KeyLookup(words[common][kept]), weights[kept]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Expected grade, and the probability of any grade above 0."""
        row, word = held_words(texts, self.words)
        score = np.bincount(row, self.weights[word], len(texts))
        above = sigmoid(score[:, None] - self.thresholds)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0])], ["expected_severity", "toxic_probability"])


def grades_of(toxic: np.ndarray, row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Grades for texts labelled only toxic or not: 0, or 1 to 3 by how many words typical of toxic texts they hold.

    A word is typical if its share among toxic texts is ``MARKED_RATIO`` times that among the others.
    """
    words, column = np.unique(word, return_inverse=True)
    bad, good = (np.bincount(column, toxic[row] == k, len(words)) for k in (1, 0))
    marked = (bad >= MIN_TEXTS) & (bad / max(1, toxic.sum()) >= MARKED_RATIO * (good + 0.5) / max(1, (1 - toxic).sum()))
    n = np.bincount(row, marked[column], len(toxic))
    cuts = np.quantile(n[toxic == 1], [1 / 3, 2 / 3])
    return np.unique(np.where(toxic == 1, 1 + (n[:, None] > cuts).sum(1), 0), return_inverse=True)[1]


def fit_severity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> SeverityModel | None:
    """A model from about ``sample_texts`` toxic and as many other documents, drawn by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls teach
    nothing, and an id labelled both ways counts as toxic.  Returns None without both kinds.  The sample is drawn
    from the labels, so only its own texts leave the scan; the Spark driver receives one text for each of its ids.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    share = F.when(F.col("toxic") == 1, sample_texts / n[1]).otherwise(sample_texts / n[0])
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS)) < share * HASH_STEPS)
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
    sample = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).toArrow()
    toxic = sample["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return None
    row, word = held_words(sample["text"])
    return SeverityModel(row, word, grades_of(toxic, row, word))


def score_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``docs`` with ``expected_severity`` and ``toxic_probability``, replacing columns of these names.

    A null text counts as an empty one.  Without a model both are 0.
    """
    kept = [c for c in docs.columns if c.lower() not in ("expected_severity", "toxic_probability")]
    if model is None:
        return docs.select(*kept, F.lit(0.0).alias("expected_severity"), F.lit(0.0).alias("toxic_probability"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected_severity double, toxic_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    return docs.select(*kept, predict("text").alias("found in text")).select(*kept, "found in text.*")
