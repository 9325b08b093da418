"""Similarity join of documents by the Jaccard index of their five-word shingles.

Documents with equal words are one text.  MinHash bands put similar texts into common buckets, and
connected buckets form candidate groups.  Within a group, pairs are compared hash by hash; a pair is dropped as soon as
the posterior probability that it reaches the threshold falls below a tolerance, and the rest are verified exactly.

Groups are worked on in tiles of bounded size, and a tile reports one row per text (its links, and the group
they form), so a large group of similar texts costs comparisons but never a row per pair.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.blocks import tidy
from parcelframe.llm.text_arrays import FACTOR, Words, mix, slices, spread_values, windows
from parcelframe.session import new_work_dir, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_HASHES = 21, 6
MULTIPLIERS = (spread_values(BANDS * BAND_HASHES, 5) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
COMPARED_AT_ONCE = 18
TOLERANCE = 1e-4
TILE_TEXTS = 1000


def text_shingles(texts: pa.Array | pa.ChunkedArray) -> list[tuple[int, np.ndarray]]:
    """For each text its key (a hash of its words in order, A-Z lower-cased; 0 if it has none) and its shingles.

    A text of fewer words than a shingle has one, of all its words.
    """
    out = []
    for _, _, data, at in slices(texts):
        words = Words(data, at)
        hashes = words.hashes()
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts).astype(np.uint64)
        placed = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + place * np.uint64(FACTOR)), out=placed[1:])
        keys = mix(placed[words.first[1:]] - placed[words.first[:-1]])
        shingles = (windows(hashes, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
        for key, start, n in zip(keys, words.first[:-1].tolist(), words.counts.tolist()):
            if n >= SHINGLE_WORDS:
                out.append((int(key), shingles[start : start + n - SHINGLE_WORDS + 1]))
            else:
                out.append((int(key) if n else 0, np.array([key >> np.uint64(32)] if n else [], np.uint32)))
    return out


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    for first in range(0, len(shingles), 256):
        np.minimum(least, (shingles[first : first + 256, None] * MULTIPLIERS).min(0), out=least)
    return least


def sketch(texts: pa.Array) -> pa.Array:
    """Key and band hashes of each text; null for texts without a word."""
    keys, bands = [], []
    for key, shingles in text_shingles(texts):
        keys.append(key)
        bands.append(min_hashes(shingles))
    values = np.array(bands, np.uint64).reshape(len(keys), BANDS, BAND_HASHES)
    hashes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(keys), 1))
    for k in range(BAND_HASHES):
        hashes = mix(hashes * np.uint64(FACTOR) + values[:, :, k])
    keys = np.array(keys, np.uint64)
    none = pa.array(keys == 0)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, BANDS, dtype=np.int32)), pa.array(hashes.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), lists], ["text_key", "bands"], mask=none)


def fewest_matches(n: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``n`` MinHash values with which a pair may still reach the threshold.

    With a uniform prior, the posterior probability after m matches is that of at most m successes in n + 1 draws.
    """
    total = 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if total >= tolerance:
            return m
    return n + 1


def link_texts(shingles: list[np.ndarray], sides: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text (counting copies) and a label for the texts that links connect.

    ``sides``: texts of 0 are compared among themselves, or with those of 1 if there are any.
    """
    n = len(shingles)
    hashes = np.array([min_hashes(s) for s in shingles])
    sets = [np.unique(s) for s in shingles]
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    sets = np.split(ids, np.cumsum(sizes)[:-1])
    steps = range(COMPARED_AT_ONCE, hashes.shape[1] + 1, COMPARED_AT_ONCE)
    fewest = [fewest_matches(k, threshold, TOLERANCE) for k in steps]
    member = np.zeros(ids.max(initial=0) + 1, bool)
    links, label = np.zeros(n, np.int64), np.arange(n)
    others = np.flatnonzero(sides == 1)
    for i in np.flatnonzero(sides == 0) if len(others) else range(n - 1):
        rest = others if len(others) else np.arange(i + 1, n)
        matches = np.zeros(len(rest), np.int64)
        for k, least in zip(steps, fewest):
            matches += (hashes[rest, k - COMPARED_AT_ONCE : k] == hashes[i, k - COMPARED_AT_ONCE : k]).sum(1)
            rest, matches = rest[matches >= least], matches[matches >= least]
        if not len(rest):
            continue
        member[sets[i]] = True
        common = np.add.reduceat(member[np.concatenate([sets[j] for j in rest])], np.append(0, np.cumsum(sizes[rest])[:-1]), dtype=np.int64)
        member[sets[i]] = False
        linked = rest[common >= threshold * (sizes[i] + sizes[rest] - common) - 1e-9]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        joined = np.unique(label[np.append(linked, i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return links, label


def link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Links and connected texts of a tile: whole candidate groups, or one or two parts of a large one."""
    tile = tile.sort_by("candidate group")
    keys, group = tile["text_key"].to_numpy(), tile["candidate group"].to_numpy()
    part, copies = tile["part"].to_numpy(), tile["copies"].to_numpy()
    shingles = [s for _, s in text_shingles(tile["text"])]
    links, root = np.zeros(len(keys), np.int64), keys.copy()
    edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    for a, b in zip(edges[:-1], edges[1:]):
        links[a:b], label = link_texts(shingles[a:b], (part[a:b] != part[a:b].min()).astype(int), copies[a:b], threshold)
        root[a:b] = keys[a:b][label]
    return pa.table({"text_key": keys, "links": links, "root": root})


def beside_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest ``b`` of each ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``edges`` (``a``, ``b``; not equal).

    Alternating star steps: each node's larger neighbours, then its smaller ones, are linked to the smallest
    instead.  Edges only get fewer, until each node is linked to its component's smallest alone.  A step reads its edges
    many times, so they are stored before the first one too.
    """
    spark, before = edges.sparkSession, None
    edges = stored(edges.select("a", "b"))
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
        larger = beside_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        near = beside_least(larger)
        stars = near.select("a", F.col("least").alias("b")).union(near.filter("b <> least").select("b", "least")).distinct()
        path = new_work_dir(spark, "components")
        stars.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingles have a Jaccard index of at least ``threshold`` with
    this one's; ``class_id`` is the smallest ``doc_id`` among all that such links connect.  Columns of these names are
    replaced.  Documents without a word have no links and are their own class.  Each row counts as a document.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("class_id", "n_links", "text_key", "row")]

    @F.arrow_udf("text_key long, bands array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        return tidy(sketch)(texts)

    path = new_work_dir(spark, "text-sketches")
    docs.select(*kept, F.monotonically_increasing_id().alias("row"), sketched("text").alias("sketch")).select(*kept, "row", "sketch.*").write.parquet(path)
    rows = spark.read.parquet(path)

    texts = rows.filter("text_key IS NOT NULL").groupBy("text_key").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    banded = rows.select("row", "bands").join(texts.select("row", "text_key"), "row").select("text_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("text_key").alias("b"), F.max("text_key").alias("last")).filter("b < last")
    groups = connected(banded.join(hubs, "band").select(F.col("text_key").alias("a"), "b").filter("a <> b").distinct())

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE_TEXTS).cast("int").alias("parts"))
    tiles = max(1, groups.count() // TILE_TEXTS)
    placed = (
        groups.join(sizes, "component").join(texts, F.col("node") == F.col("text_key"))
        .withColumn("part", F.pmod(F.xxhash64("text_key"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("tile", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tiles))).otherwise(F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other"))))
        .select("row", "text_key", "copies", "part", "tile", F.col("component").alias("candidate group"))
    )
    work = placed.join(rows.select("row", "text"), "row").drop("row")
    path = new_work_dir(spark, "text-links")
    work.groupBy("tile").applyInArrow(lambda tile: tidy(link_tile)(tile, threshold), "text_key long, links long, root long").write.parquet(path)
    found = spark.read.parquet(path)

    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = connected(found.filter("text_key <> root").select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    described = (
        texts.join(links, "text_key", "left").join(classes, F.col("text_key") == F.col("node"), "left")
        .select("text_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "text_key").alias("class"))
    )
    least = rows.filter("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("least"))
    ids = described.join(least, "text_key").groupBy("class").agg(F.min("least").alias("class_id"))
    described = described.join(ids, "class").drop("class")
    return rows.join(described, "text_key", "left").select(*kept, F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
