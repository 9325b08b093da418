"""Scoring of texts by context-tree weighting, beside a plain word-frequency score.

A byte is eight binary decisions, each with its own tree of contexts (the bytes before it, up to
``DEPTH``).  At every context the Krichevsky-Trofimov estimate of the next bit is mixed with the
mixture of the longer contexts; the weights are what context-tree weighting gives after the whole
training text, and stay frozen while texts are scored.  A context that training never reached adds
nothing: the longest context it did reach then predicts alone.

Counts cover the whole corpus.  Blocks of documents send their distinct byte contexts and words
with counts, trees are weighted in groups by their two most recent bytes, and each block gets back
what it needs to score its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelframe.llm.blocks import give_back_memory, with_blocks
from parcelframe.llm.text_arrays import ASCII_LOWER, KeyLookup, Words, byte_contexts, counted, slices, sums
from parcelframe.session import new_work_dir

DEPTH = 5
TREE_GROUPS = 256
MERGED_SLICES = 16
WORD, CONTEXT = 0, 1
RESULTS = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}


def lowered_contexts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_contexts(np.frombuffer(data.tobytes().translate(ASCII_LOWER), np.uint8), at, DEPTH)


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts with their summed counts."""
    return counted(*(np.concatenate(x) for x in zip(*parts)))


def block_keys(block: pa.Table) -> pa.Table:
    """Distinct words and byte contexts of a block, with their counts in its training texts."""
    found = {kind: [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for kind in (WORD, CONTEXT)}
    for learns in (True, False):
        texts = block["text"].filter(pc.equal(pc.fill_null(block["training"], False), learns))
        for _, _, data, at in slices(texts):
            for kind, distinct in ((WORD, counted(Words(data, at).hashes())), (CONTEXT, counted(lowered_contexts(data, at)[0]))):
                found[kind].append((distinct[0], distinct[1] * learns))
                if len(found[kind]) > MERGED_SLICES:
                    found[kind] = [merge(found[kind])]
    tables = []
    for kind in (WORD, CONTEXT):
        keys, n = merge(found.pop(kind))
        tables.append(pa.table({"block": np.full(len(keys), block["block"][0].as_py(), np.int32), "kind": np.full(len(keys), kind, np.int32), "key": keys.view(np.int64), "n": n}))
    return pa.concat_tables(tables)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5 (Stirling's series after eight steps up)."""
    steps = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - steps


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def own_weight(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log weighted probability, posterior weight of the node's own estimate); ``longer``: log probability by the longer contexts."""
    own = log_estimate(zeros, ones)
    weighted = np.logaddexp(own, longer) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def weigh_trees(grams: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """For each of a byte's eight bits: its node, its value, its probability by contexts of two bytes and more, and the totals of the two-byte contexts."""
    byte, context = (grams >> np.uint64(8 * DEPTH)).astype(np.int64), (grams & np.uint64((1 << 8 * DEPTH) - 1)).astype(np.int64)
    for k in range(8):
        node, bit = (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1
        for depth in range(DEPTH, 1, -1):
            keys, at = np.unique((context >> 8 * (DEPTH - depth)) << 8 | node, return_inverse=True)
            ones, zeros = np.bincount(at, n * bit), np.bincount(at, n * (1 - bit))
            known = (ones + zeros)[at] > 0
            estimate = (np.where(bit, ones[at], zeros[at]) + 0.5) / (ones + zeros + 1)[at]
            if depth == DEPTH:
                weighted, p = log_estimate(zeros, ones), estimate
            else:
                parent = np.searchsorted(keys, (longer_keys >> 16) << 8 | longer_keys & 255)
                weighted, weight = own_weight(zeros, ones, np.bincount(parent, weighted))
                p = np.where(longer_known, weight[at] * estimate + (1 - weight[at]) * p, estimate)
            longer_keys, longer_known = keys, known
        yield node, bit, p, known, keys, zeros, ones, weighted


def tree_totals(group: pa.Table) -> pa.Table:
    """Per most recent byte and bit node: counts, and the summed log probabilities of its two-byte contexts."""
    parts = []
    for _, _, _, _, keys, zeros, ones, weighted in weigh_trees(group["key"].to_numpy().view(np.uint64), group["n"].to_numpy()):
        parts.append(pa.table({"recent": (keys >> 16).astype(np.int32), "node": (keys & 255).astype(np.int32), "zeros": zeros, "ones": ones, "weighted": weighted}))
    return pa.concat_tables(parts)


class TopOfTrees:
    """Estimates and weights for contexts of no byte and of one byte: two tables of 256 x 256 numbers at most."""

    def __init__(self, totals: pa.Table):
        zeros, ones, longer = np.zeros((3, 256, 256))
        at = (totals["recent"].to_numpy(), totals["node"].to_numpy())
        zeros[at], ones[at], longer[at] = (totals[c].to_numpy() for c in ("zeros", "ones", "weighted"))
        self.seen = zeros + ones > 0
        weighted, self.weight = own_weight(zeros, ones, longer)
        self.one = (ones + 0.5) / (zeros + ones + 1)
        _, self.root_weight = own_weight(zeros.sum(0), ones.sum(0), weighted.sum(0))
        self.root_one = (ones.sum(0) + 0.5) / (zeros.sum(0) + ones.sum(0) + 1)

    def log10(self, group: pa.Table) -> pa.Table:
        """The log10 probability of each byte in its context."""
        grams = group["key"].to_numpy().view(np.uint64)
        recent = (grams >> np.uint64(8 * DEPTH - 8)).astype(np.int64) & 255
        total = np.zeros(len(grams))
        for node, bit, p, known, *_ in weigh_trees(grams, group["n"].to_numpy()):
            for weight, one, seen in (
                (self.weight[recent, node], self.one[recent, node], self.seen[recent, node]),
                (self.root_weight[node], self.root_one[node], True),
            ):
                estimate = np.where(bit, one, 1 - one)
                p, known = np.where(known, weight * estimate + (1 - weight) * p, estimate), seen
            total += np.log10(p)
        return pa.table({"key": group["key"], "value": total})


def score_block(block: pa.Table, known: pa.Table, columns: list[str], n_tokens: int, n_distinct: int, n_ends: int) -> pa.Table:
    """Scores of a block's texts from the totals of its words and the code lengths of its byte contexts."""
    tables = {}
    for kind in (WORD, CONTEXT):
        part = known.filter(pc.equal(known["kind"], kind))
        tables[kind] = KeyLookup(part["key"].to_numpy().view(np.uint64)), part["value"].to_numpy()
    (words, counts), (contexts, logs) = tables[WORD], tables[CONTEXT]
    plus_one, out = np.log10(counts + 1), []
    for _, _, data, at in slices(block["text"]):
        found = Words(data, at)
        place = words.find(found.hashes())
        length = found.counts + 1
        base = sums(plus_one[place], found.first) + np.log10(n_ends + 1) - length * np.log10(n_tokens + n_distinct + 1)
        grams, ends = lowered_contexts(data, at)
        out.append((length, sums(counts[place] > 0, found.first) + (n_ends > 0), np.full(len(length), n_tokens), base, sums(logs[contexts.find(grams)], ends)))
    results = {name: np.concatenate(x) for name, x in zip(RESULTS, zip(*out))}
    return pa.table({c: block[c] for c in columns} | results)


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Score every text of ``docs``, learning from the rows where the boolean column ``training`` holds.

    Returns the other columns of ``docs`` (none named ``block`` or ``training``) with ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies)
    and ``score`` (log10 probability of the lower-cased text's bytes and its end by context-tree
    weighting); columns of these names are replaced.  Null texts are scored as empty ones.  With no training row, words
    are unknown and every bit counts a half.
    """
    kept = [c for c in docs.columns if c.lower() not in {"text", "block", "training", *RESULTS}]
    docs = with_blocks(docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training")))

    def keys_of(block: pa.Table) -> pa.Table:
        found = block_keys(block)
        give_back_memory()
        return found

    path = new_work_dir(docs.sparkSession, "text-keys")
    docs.select("block", "text", "training").groupBy("block").applyInArrow(keys_of, "block int, kind int, key long, n long").write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)
    words, contexts = keys.filter(F.col("kind") == WORD), keys.filter(F.col("kind") == CONTEXT)

    n_ends = docs.filter("training").count()
    n_words, n_distinct = words.filter("n > 0").groupBy("key").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    totals = contexts.groupBy("key").agg(F.sum("n").alias("n"))
    trees = totals.groupBy(F.pmod(F.hash(F.shiftright("key", 8 * DEPTH - 16).bitwiseAND(65535)), F.lit(TREE_GROUPS)).alias("tree"))
    top = TopOfTrees(
        trees.applyInArrow(tree_totals, "recent int, node int, zeros double, ones double, weighted double")
        .groupBy("recent", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toArrow()
    )
    coded = contexts.select("block", "kind", "key").join(trees.applyInArrow(lambda tree: top.log10(tree), "key long, value double"), "key")
    total = F.sum("n").over(Window.partitionBy("key")).cast("double")
    known = words.select("block", "kind", "key", total.alias("value")).union(coded.select("block", "kind", "key", "value"))

    n_tokens, distinct = n_words + n_ends, n_distinct + (n_ends > 0)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        scored = score_block(block, known, kept, n_tokens, distinct, n_ends)
        give_back_memory()
        return scored

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), *(f"{c} {t}" for c, t in RESULTS.items())])
    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
