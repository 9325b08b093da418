"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes, counted on a bounded sample of
labelled texts and then frozen.  A byte is coded in the longest context that has been followed by
it; every longer context seen in training costs an escape (method C: a context followed by ``q``
distinct bytes ``t`` times escapes with q / (t + q)); a byte never seen at all costs 8 bits more.  The language with the
shortest code for a whole text wins.

Only letters matter: texts are lower-cased and each run of other ASCII characters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.blocks import give_back_memory, tidy
from parcelframe.llm.text_arrays import KeyLookup, byte_contexts, counted, slices

DEPTH = 4
SAMPLE_DOCUMENTS = 1500
UNDETERMINED = "und"
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_contexts(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first document, end document, byte contexts, offsets) of the letters of the texts."""
    for first, end, data, at in slices(pc.utf8_lower(column)):
        data = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8)
        space = data == 32
        after_space = np.append(True, space)
        after_space[at] = True
        keep = ~(space & after_space[:-1])
        yield first, end, *byte_contexts(data[keep], np.append(0, np.cumsum(keep))[at], DEPTH)


class ContextTrees:
    """Frozen statistics of all languages, and code lengths under them."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, n: np.ndarray):
        """``n[i]`` training occurrences of the byte-in-context ``grams[i]`` in language number ``language[i]``."""
        self.languages, self.orders = languages, []
        for order in range(DEPTH + 1):
            followed, place = np.unique(grams >> np.uint64(8 * (DEPTH - order)), return_inverse=True)
            count = np.zeros((len(followed) + 1, len(languages)), np.float32)
            np.add.at(count, (place, language), n)
            contexts, place = np.unique(followed & np.uint64((1 << 8 * order) - 1), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts) + 1, len(languages)), np.float32)
            np.add.at(total, place, count[:-1])
            np.add.at(distinct, place, count[:-1] > 0)
            self.orders.append((followed, count, contexts, total, distinct))
        known = np.unique(grams)
        self.lookup, self.known_bits = KeyLookup(known), self.code_lengths(known)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits of each byte in its context, one column per language."""
        p = np.full((len(grams), len(self.languages)), 1 / 256)
        for order, (followed, count, contexts, total, distinct) in enumerate(self.orders):
            g = grams >> np.uint64(8 * (DEPTH - order))
            c = count[found(followed, g)]
            at = found(contexts, g & np.uint64((1 << 8 * order) - 1))
            t, q = total[at], distinct[at]
            with np.errstate(divide="ignore", invalid="ignore"):
                p = np.where(t == 0, p, np.where(c > 0, c / (t + q), p * q / (t + q)))
        return -np.log2(p).astype(np.float32)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        place = self.lookup.find(grams)
        bits = self.known_bits[place]
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, back = np.unique(grams[new], return_inverse=True)
            bits[new] = self.code_lengths(distinct)[back]
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, end, grams, at in letter_contexts(texts):
            total = np.add.reduceat(self.bits(grams), at[:-1], axis=0, dtype=np.float64)
            best[first:end] = total.argmin(1)
            score[first:end] = 1 / np.exp2(total.min(1, keepdims=True) - total).sum(1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        named = pa.array(self.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [pc.if_else(letters, named, UNDETERMINED), pc.if_else(letters, pa.array(score), 0.0)], ["lang_pred", "score"]
        )


def found(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each asked key among sorted keys; one past the end if it is not there."""
    place = np.searchsorted(keys, asked)
    return np.where(keys[np.minimum(place, len(keys) - 1)] == asked, place, len(keys))


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, _, grams, _ in letter_contexts(texts):
                keys, n = counted(grams)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])
    give_back_memory()


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees | None:
    """Context trees from about ``sample_documents`` texts of each language, drawn by hash.

    ``labelled`` has the columns ``lang`` and ``text``; rows without a language or a text teach
    nothing.  Returns None if there is nothing to learn from.  The Spark driver receives the
    counts of the sample only.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, sample_documents / n))])
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = drawn.mapInArrow(count_contexts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counts.num_rows:
        return None
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    return ContextTrees(
        languages,
        pc.index_in(counts["lang"], pa.array(languages)).to_numpy().astype(np.int64),
        counts["gram"].to_numpy().view(np.uint64),
        counts["n"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: ContextTrees | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned.

    Null texts, texts without a letter, and all texts when nothing was learned are ``und`` with score 0.
    Columns of these two names are replaced; equal code lengths go to the first language by name.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return tidy(shared.value.predict)(texts)

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text)).alias("found in text")).select(*kept, "found in text.*")
