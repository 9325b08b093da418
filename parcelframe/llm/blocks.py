"""Corpus statistics by blocks of documents.

A block is some tens of megabytes of text.  It sends each key it holds (a word, a byte context, a chunk)
once, with its count, so a key that a third of all documents share costs a row per block rather
than a row per occurrence.  Totals go back to the blocks that asked, where they meet the texts again;
no table of all keys is ever held in one place.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.session import new_work_dir

BLOCK_BYTES = 40 << 20
BROADCAST_ROWS = 500_000


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on between tasks, and an executor has several."""
    pa.default_memory_pool().release_unused()
    c_library = ctypes.CDLL(None)
    if hasattr(c_library, "malloc_trim"):
        c_library.malloc_trim(0)


def tidy(work: Callable) -> Callable:
    """``work`` on an Arrow batch, after which its memory goes back to the system."""

    def tidied(*columns: pa.Array) -> pa.Array:
        out = work(*columns)
        give_back_memory()
        return out

    return tidied


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def with_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``block``, which spreads rows evenly whatever their ids are."""
    blocks = max(1, -(-text_bytes(docs, text) // block_bytes))
    return docs.withColumn("block", spread_over(blocks, *docs.columns))


def spread_over(n: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def stored_small_side(df: DataFrame) -> DataFrame:
    """``df`` written out, and marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    For rows of a few numbers or short words, so that the count bounds the size; a larger side is joined by shuffle.
    """
    path = new_work_dir(df.sparkSession, "small-side")
    df.write.parquet(path)
    df = df.sparkSession.read.parquet(path)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
