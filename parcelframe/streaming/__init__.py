"""Structured Streaming jobs: refine drops, keep current sales, audit quality, score requests.

Each job reads a folder where new Parquet files arrive, keeps its progress
in a checkpoint folder, and writes its output so that a restart after a stop
neither loses nor repeats rows: file sinks commit through their own log, and
``foreachBatch`` writers overwrite the folder of their batch id, which makes
a replayed batch replace its earlier partial output.
"""
