"""Exact deduplication against grouping in plain Python, over several arrivals and with digests that clash."""

from __future__ import annotations

import hashlib

import pytest

from parcelframe.llm.exact_dedup import ExactDeduplicator

# All texts are made up for the test.
FIRST = [(1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "École"), (6, "école"), (7, "alone"), (8, "x" * 300_000)]
SECOND = [(10, "same text"), (9, "X" * 300_000), (11, "new"), (None, "alone"), (12, "same text "), (13, "new"), (13, "new")]


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    best = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted((str(i), str(best[lowered(t)]), len(groups[lowered(t)])) for i, t in rows)


def found(table: ExactDeduplicator) -> list[tuple]:
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in table.documents().collect())


@pytest.mark.parametrize("digest", [lambda text: hashlib.sha256(text).digest(), lambda text: bytes([len(text) % 3])], ids=["sha256", "clashing"])
def test_copies_are_found_across_arrivals(spark, tmp_path, digest):
    inbox = str(tmp_path / "in box%20")
    table = None
    seen: list[tuple] = []
    for rows in (FIRST, SECOND):
        frame = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id bigint, text string, digest string")
        frame.repartition(3).write.mode("append").parquet(inbox)
        table = ExactDeduplicator(spark, inbox, str(tmp_path / "state"), digest)
        table.add_arrived()
        seen += rows
        assert found(table) == expected(seen)
    table.add_arrived()
    assert found(table) == expected(seen)
    kept = [r.doc_id for r in table.documents().filter("kept").collect()]
    assert len(kept) == len({lowered(t) for _, t in seen})


def test_nothing_arrived(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(inbox)
    table = ExactDeduplicator(spark, inbox, str(tmp_path / "state"))
    table.add_arrived()
    assert table.documents().columns == ["doc_id", "digest", "keep_id", "group_size", "kept"]
    assert table.documents().isEmpty()
