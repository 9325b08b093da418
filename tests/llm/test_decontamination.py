"""Benchmark passages in made-up documents: copies in capitals, with other values, and in parts."""

import random

import pytest
from pyspark.sql import functions as F

from parcelframe.llm.blocks import stored_small_side
from parcelframe.llm.decontamination import find_contaminated, item_windows, item_words

NAMES = "Anna Ben Carla Dan Eva Finn Gina Hugo Ida Jan Kim Leo".split()


def leaks(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r["doc_id"], r["item_id"]) for r in found.collect()}


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_copies_are_checked_one_by_one(spark):
    asked = "A farmer keeps 12 hens and buys 12 more hens, then sells 7 hens at the old market before noon."
    variant = asked.replace("12", "30").replace("7", "4")
    clash = asked.replace("keeps 12", "keeps 30").replace("buys 12", "buys 31").replace("the old", "some")
    assert leaks(spark, [asked], [f"{asked} {variant}", f"{clash} {asked}", variant, clash]) == {(0, 0), (1, 0), (2, 0)}


def test_lists_of_names_and_numbers(spark):
    named = f"The children {', '.join(NAMES)} went to the lake and swam there until the evening."
    numbers = "7 19 23 4 88 15 61 3 42 97 12 5 70"
    assert leaks(spark, [named, numbers], [f"so {named}", f"see {numbers} there", " ".join(map(str, range(100, 160)))]) == {(0, 0), (1, 1)}


def test_copies_in_capitals_or_with_other_names(spark):
    plain = "The river runs past Old Town and Newham before it turns south to the sea near Marsh End."
    named = "Anna has 12 apples. Anna gives 5 to her friend. Anna eats 2 of them."
    assert leaks(spark, [plain, named], [f"so {plain.upper()}", named.replace("Anna", "Maria")]) == {(0, 0), (1, 1)}


def test_parts_at_every_offset(spark):
    text = words(8, 45)
    items = [" ".join(text[:8]), " ".join(text[8:18]), " ".join(text[18:40])]
    texts = [f"{'x ' * k}{passage} y" for k in range(4) for passage in (items[0], items[1], " ".join(text[22:37]))]
    assert leaks(spark, items, texts) == {(i, i % 3) for i in range(12)}
    parts = [" ".join(["x"] * 3 + text[18 + k : 33 + k] + ["y"] * 3) for k in range(8)]
    assert leaks(spark, items[2:], parts) == {(i, 0) for i in range(8)}


def test_clean_and_odd_rows(spark):
    item = " ".join(words(9, 30))
    texts = [None, "", " ", "one", " ".join(words(10, 5000)), item, item, " ".join(words(9, 10)), f"{item} " * 300]
    assert leaks(spark, [item, None, "", "too short"], texts) == {(5, 0), (6, 0), (8, 0)}


@pytest.mark.parametrize("which", ["documents", "benchmark"])
def test_empty_tables_null_ids_and_further_columns(spark, which):
    item = " ".join(words(9, 30))
    docs, items = (spark.createDataFrame([(None, item, "h", "i")], f"{name} long, text string, hash string, item string") for name in ("doc_id", "item_id"))
    assert find_contaminated(docs, items).collect()[0]["n_windows"] == 23
    assert find_contaminated(docs.limit(0) if which == "documents" else docs, items.limit(0) if which == "benchmark" else items).count() == 0


def test_windows_of_items_split_each_text_once(spark, capsys):
    items = spark.createDataFrame([(1, "The river runs past 2 old towns before it turns south to the sea.")], "item long, text string").withColumn("item_id", F.col("item"))
    found = item_windows(items, stored_small_side(item_words(items)))
    assert found.filter("same").count() == 7
    found.explain()
    assert capsys.readouterr().out.count("split(") == 1
