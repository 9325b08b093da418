"""The trie of all openings that conversations share: what a cache of prefixes would save, and where talks part.

Conversations are sorted by their turns, so those with a common opening are neighbours, and the number
of turns that two neighbours share is an edge between them.  Each sorted block joins its conversations by
union-find over these edges, deepest first: a merge at some depth is the node where the conversations part.

Blocks cut the trie into a forest.  Only openings that reach over a block's border are in more than one
block; each block sends one row for each of these, and as every figure of a node is a sum or a minimum over blocks, adding up
these rows merges the forest.  A block needs no more for this than how many turns it shares with the blocks beside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.llm.blocks import give_back_memory, stored_small_side
from parcelframe.session import checkpointed, new_work_dir

BLOCK_TURNS = 500_000
DIGEST_BYTES = 16
TURNS = "array<struct<digest: binary, characters: int>>"
NODE_COLUMNS = (
    "node binary, parent binary, block int, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string"
)
NODE_SCHEMA = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("block", pa.int32())]
    + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string()), ("ends_sha256", pa.string())]
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its turns in order, each as a digest of role and text and the text's length.

    ``rows`` has conv_id, turn, role and text.  A null turn comes first; turns of one number are ordered by their digests.
    A null role or text counts as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("characters"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.digest.alias("digest"), t.characters.alias("characters"))).alias("turns"))


def common_turns(a: str, b: str) -> Column:
    """How many leading digests two arrays share; -1 if one of them is null."""
    differs = f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)"
    return F.expr(f"cast(coalesce(if({differs} = 0, size({a}), {differs} - 1), -1) as int)")


def shared_with_neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per block, the turns that its first conversation shares with the one before and its last with the one after.

    Two numbers for each block reach the Spark driver; -1 stands for no neighbour.
    """
    edges = ordered.groupBy(F.spark_partition_id().alias("block")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = Window.orderBy("block")
    edges = edges.withColumns({"before": F.lag("last").over(beside), "after": F.lead("first").over(beside)})
    return {r.block: (r.shared_before, r.shared_after) for r in edges.select("block", common_turns("before", "first").alias("shared_before"), common_turns("last", "after").alias("shared_after")).collect()}


class Branch:
    """Conversations of a block that share their first ``depth`` turns: neighbours ``left`` to ``right`` in sorted order."""

    __slots__ = ("depth", "left", "right", "n_convs", "least", "leaves", "saved", "children", "ends", "below")

    def __init__(self, depth: int, place: int, ids: list[int | None], is_leaf: bool):
        known = [i for i in ids if i is not None]
        self.depth, self.left, self.right, self.n_convs = depth, place, place, len(ids)
        self.least, self.leaves, self.saved, self.children = min(known, default=None), int(is_leaf), 0, 0
        self.ends, self.below = ",".join(map(str, known)), []

    def take(self, other: Branch) -> None:
        """Merge with the neighbouring branch of the same depth."""
        self.left, self.right = min(self.left, other.left), max(self.right, other.right)
        self.n_convs += other.n_convs
        self.least = min((i for i in (self.least, other.least) if i is not None), default=None)
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.ends = self.ends or other.ends
        if len(self.below) < len(other.below):
            self.below, other.below = other.below, self.below
        self.below += other.below


def prefix_digests(path: bytes, turns: int) -> list[bytes]:
    """A digest of each opening of up to ``turns`` turns, from none on."""
    running, out = hashlib.md5(), [hashlib.md5().digest()]
    for k in range(turns):
        running.update(path[k * DIGEST_BYTES : (k + 1) * DIGEST_BYTES])
        out.append(running.digest())
    return out


class Forest:
    """The part of the trie that one sorted block of conversations shows."""

    def __init__(self, paths: list[bytes], ids: list[list[int | None]], lengths: list[list[int]], block: int, before: int, after: int):
        self.paths, self.ids, self.lengths, self.block, self.before, self.after = paths, ids, lengths, block, before, after
        self.first_digests, self.last_digests = prefix_digests(paths[0], before), prefix_digests(paths[-1], after)
        self.rows: list[list] = []

    def nodes(self) -> list[list]:
        """One row per node, children before their parents."""
        depths = [len(path) // DIGEST_BYTES for path in self.paths]
        shared = [self._shared(a, b) for a, b in zip(self.paths, self.paths[1:])]
        branches = [Branch(d, k, ids, s < d) for k, (d, ids, s) in enumerate(zip(depths, self.ids, [*shared, self.after]))]
        group = list(range(len(branches)))

        def find(k: int) -> int:
            while group[k] != k:
                group[k] = group[group[k]]
                k = group[k]
            return k

        for k in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            a, b = find(k), find(k + 1)
            for branch in (branches[a], branches[b]):
                self._rise(branch, shared[k])
            a, b = (a, b) if branches[a].n_convs >= branches[b].n_convs else (b, a)
            branches[a].take(branches[b])
            group[b] = a
        top = branches[find(0)]
        self._rise(top, 0)
        self._close(top)
        return self.rows

    @staticmethod
    def _shared(a: bytes, b: bytes) -> int:
        k = 0
        while a[k : k + DIGEST_BYTES] == b[k : k + DIGEST_BYTES] != b"":
            k += DIGEST_BYTES
        return k // DIGEST_BYTES

    def _rise(self, branch: Branch, depth: int) -> None:
        """Move a branch up to ``depth``, leaving a node at every depth that it passes."""
        while branch.depth > depth:
            counts_here = self._close(branch)
            branch.depth, branch.children, branch.ends, branch.below = branch.depth - 1, int(counts_here), "", [self.rows[-1]]

    def _close(self, branch: Branch) -> bool:
        """Add the branch's node; returns whether this block is the first that shows the node, and so counts it."""
        depth = branch.depth
        counts_here = not (branch.left == 0 and depth <= self.before)
        digest = None
        if not counts_here:
            digest = self.first_digests[depth]
        elif branch.right == len(self.paths) - 1 and depth <= self.after:
            digest = self.last_digests[depth]
        if depth:
            branch.saved += (branch.n_convs - counts_here) * self.lengths[branch.left][depth - 1]
        for row in branch.below:
            row[1], row[5] = digest, None if digest else branch.least
        ends = [branch.ends, None] if digest else [None, hashlib.sha256(branch.ends.encode()).hexdigest()]
        self.rows.append([digest, None, self.block, depth, branch.least, None, branch.n_convs, branch.children, branch.leaves, branch.saved, *ends])
        return counts_here


def ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's listed ids; its parts come one after the other, so that none needs the whole list."""
    node, running, found = None, None, []
    for batch in batches:
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key != node:
                if running:
                    found.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        found.append((node, running.hexdigest()))
    yield pa.RecordBatch.from_pydict({"node": [f[0] for f in found], "ends_sha256": [f[1] for f in found]}, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def build_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one of depth 0 on.

    ``conversations`` has ``conv_id`` and ``turns`` as ``gather_turns`` gives them.  A conversation with null or no turns
    belongs to the empty opening only; no conversations give no rows.  Columns: conv_id (least id among the
    conversations that start so), depth, parent_conv_id (that of the opening one turn shorter), n_convs,
    n_children, n_leaves (openings below it that nothing continues, itself included), saved_tokens (characters
    that need no second reading if every shared turn below and at the opening is read once) and ends_sha256 (of the sorted ids of
    the conversations that end there).  A null id counts as a conversation, but is neither least nor listed.  One
    conversation's digests, 20 bytes a turn, must fit into a task.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(TURNS))
    paths = checkpointed(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), turns["digest"].alias("path"), turns["characters"].alias("lengths")))
    size = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ordered = checkpointed(paths.repartitionByRange(1 + size // block_turns, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    shared = shared_with_neighbours(ordered)

    def block_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, ids, lengths, block = [], [], [], None
        for batch in batches:
            for conv_id, path, own, block in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "lengths", "block"))):
                path = b"".join(path)
                if not sequences or path != sequences[-1]:
                    sequences.append(path)
                    ids.append([])
                    lengths.append(own)
                ids[-1].append(conv_id)
        if sequences:
            rows = Forest(sequences, ids, lengths, block, *shared[block]).nodes()
            for first in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[first : first + 20_000]), NODE_SCHEMA.types)], schema=NODE_SCHEMA)
        give_back_memory()

    stored = new_work_dir(spark, "trie-nodes")
    ordered.withColumn("block", F.spark_partition_id()).mapInArrow(block_nodes, NODE_COLUMNS).write.parquet(stored)
    nodes = spark.read.parquet(stored)
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner, border = nodes.filter("node is null"), nodes.filter("node is not null")

    listed = border.filter("ends <> ''").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    ends = listed.mapInArrow(ends_digests, "node binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = border.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    merged = stored_small_side(merged.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))

    below_border = inner.filter("parent is not null").drop("parent_conv_id").unionByName(merged.filter("parent is not null"), allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = merged.filter("parent is null").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return inner.filter("parent is null").select(figures).unionByName(top.select(figures)).unionByName(below_border.join(parents, "parent").select(figures))
