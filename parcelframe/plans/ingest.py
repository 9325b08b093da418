"""Ingestion of drop files offered in batches over time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelframe.sources.landing import DropIngestor, EvolvingLanding


def ingest_offers(spark: SparkSession, offers: Iterable[DataFrame], root: str) -> DropIngestor:
    """Ingest each offered batch of drop-file lines exactly once into the landing table at ``root``."""
    ingestor = DropIngestor(spark, root)
    for lines in offers:
        ingestor.ingest(lines)
    return ingestor


def ingest_evolving(spark: SparkSession, batches: Iterable[DataFrame], path: str) -> DataFrame:
    """Append batches of drop files, in order, to a landing table whose columns may grow."""
    landing = EvolvingLanding(spark, path)
    for lines in batches:
        landing.append(lines)
    return landing.table()
