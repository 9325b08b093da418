"""Documents that hold benchmark passages, also with other numbers, names or units.

Texts become templates: numbers, units after numbers and capitalised words are replaced by typed placeholders, and case and punctuation
go.  Windows of ``WINDOW`` words are matched by hash at every place, once as templates and once as they are, so that lists of
numbers and copies in capitals match too.  Matches at one distance between document and item form an alignment.  It counts if it
covers enough words and fills the slots consistently: one benchmark value always stands for one value in the document.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.blocks import stored_small_side
from parcelframe.session import new_work_dir

WINDOW, MIN_WORDS = 8, 11
#: So many words in windows that stand as in the benchmark are a leak whatever the values around them.
VERBATIM_WORDS = 2 * WINDOW
NUMBER, NAME, UNIT = "0", "1n", "2u"
UNITS = (
    "percent degrees dollars euros pounds cents seconds minutes hours days weeks months years "
    "mm cm m km inches feet yards miles mg g kg grams kilograms tons ml l litres liters gallons mph kmh watts volts"
).split()
#: What lies between words: anything but letters, digits and the marks within numbers.
BETWEEN_WORDS = r"(?:[^\p{L}\p{M}\p{N}.,:/]++|[.,:/](?![0-9]))++"


def words_of(text: Column) -> Column:
    """The words and numbers of a text."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def is_number(word: str) -> str:
    """Whether a word starts with a digit or a mark before one; these characters follow each other from comma to colon."""
    return f"({word} >= ',' AND {word} < ';')"


#: What the ``i``-th word ``w`` of ``words`` is in a template.
TEMPLATE_WORD = (
    f"CASE WHEN {is_number('w')} THEN '{NUMBER}' WHEN substr(w, 1, 1) <> lower(substr(w, 1, 1)) THEN '{NAME}' "
    f"WHEN w IN ({', '.join(map(repr, UNITS))}) AND {is_number('get(words, i - 1)')} THEN '{UNIT}' ELSE w END"
)


def with_windows(texts: DataFrame) -> DataFrame:
    """``texts`` with hashes of the windows at all places: ``plain`` for the words as they are, ``template`` for those of the template.

    Word hashes are joined in pairs, pairs in fours and fours in eights, so a window costs three steps, whatever its length.
    """
    kept = [c for c in texts.columns if c != "text"]
    hashes = {"plain": "transform(words, w -> xxhash64(lower(w)))", "template": f"transform(words, (w, i) -> xxhash64({TEMPLATE_WORD}))"}
    hashed = texts.select(*kept, words_of(F.col("text")).alias("words")).select(*kept, *[F.expr(h).alias(kind) for kind, h in hashes.items()])
    step = 1
    while step < WINDOW:
        hashed = hashed.select(*kept, *[
            F.expr(f"zip_with({kind}, slice({kind}, {step + 1}, size({kind})), (a, b) -> xxhash64(a, b, '{kind}'))").alias(kind) for kind in hashes
        ])
        step *= 2
    return hashed.select(*kept, *[F.slice(kind, 1, F.greatest(F.size(kind) - (WINDOW - 1), F.lit(0))).alias(kind) for kind in hashes])


def item_words(items: DataFrame) -> DataFrame:
    """Each item's words in small letters (``asked``), its template (``kinds``), and the placeholders whose values must be consistent (``slots``).

    A capitalised word that only ever starts a sentence may be any word, so its value is free.
    """
    names = F.regexp_extract_all("text", F.lit(r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}\p{M}]*+"), F.lit(0))
    split = items.select("item", "item_id", words_of(F.col("text")).alias("words"), names.alias("names"))
    split = split.select("item", "item_id", "words", "names", F.expr(f"transform(words, (w, i) -> {TEMPLATE_WORD})").alias("kinds"))
    slots = f"transform(kinds, (k, i) -> CASE WHEN k = '{NAME}' AND NOT array_contains(names, words[i]) OR NOT k RLIKE '^[0-9]' THEN '' ELSE k END)"
    return split.select("item", "item_id", F.transform("words", F.lower).alias("asked"), "kinds", F.expr(slots).alias("slots"))


def item_windows(items: DataFrame, words: DataFrame) -> DataFrame:
    """A row for each window of the items: its ``hash``, its ``place`` and whether it stands for the ``same`` words or for a template.

    Templates with less than half of their words left are matched as they are only: there, too much would look alike.
    """
    telling = f"size(filter(slice(kinds, place + 1, {WINDOW}), k -> NOT k RLIKE '^[0-9]')) BETWEEN {WINDOW // 2} AND {WINDOW - 1}"
    # Both kinds are exploded as one list: exploding a column makes Spark filter by it first, with all its steps written out again and again.
    windows = with_windows(items.select("item", "text")).join(words, "item").select(
        "item", F.size("asked").alias("item_words"), "kinds", F.posexplode(F.concat("plain", "template")).alias("at", "hash"), F.size("plain").alias("n")
    )
    placed = windows.select("item", "item_words", "kinds", (F.col("at") % F.col("n")).alias("place"), "hash", (F.col("at") < F.col("n")).alias("same"))
    return placed.filter(F.col("same") | F.expr(telling)).drop("kinds")


def alignments(docs: DataFrame, items: DataFrame, words: DataFrame) -> DataFrame:
    """Documents and items with equal windows at one ``distance``: the item's ``places`` of all and of ``verbatim`` ones."""
    sides = item_windows(items, words)
    of_docs = with_windows(docs.select("doc_id", "text")).select("doc_id", F.posexplode(F.concat("plain", "template")).alias("at", "hash"), F.size("plain").alias("n"))
    found = of_docs.join(stored_small_side(sides), "hash").withColumn("distance", F.col("at") % F.col("n") - F.col("place"))
    return (
        found.groupBy("doc_id", "item", "distance")
        .agg(F.max("item_words").alias("item_words"), F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("same"), F.col("place"))).alias("verbatim"))
        .select("doc_id", "item", "distance", "item_words", F.size("places").alias("n_windows"), covered("places").alias("places"), F.size(covered("verbatim")).alias("verbatim"))
        .filter(F.size("places") >= F.least(F.lit(MIN_WORDS), F.col("item_words")))
        .drop("item_words")
    )


def covered(places: str) -> Column:
    """Places of all words in the windows that start at ``places``."""
    return F.expr(f"array_sort(array_distinct(flatten(transform({places}, p -> sequence(p, p + {WINDOW - 1})))))")


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item whose passage it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are not looked at.
    Returns ``doc_id``, ``item_id``, ``n_windows`` (matching windows) and ``reparameterised`` (whether every copy has other values than the
    benchmark).  A copy has ``MIN_WORDS`` words in matching windows, or all of a shorter item; at least half of them are the
    benchmark's, and slots are filled consistently unless ``VERBATIM_WORDS`` stand as they are.  Null texts and items shorter than a window
    match nothing.  Rows with equal ids count as one document.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    words = stored_small_side(item_words(items))
    path = new_work_dir(spark, "alignments")
    alignments(docs, items, words).write.parquet(path)
    aligned = spark.read.parquet(path).groupBy(F.col("doc_id").alias("aligned doc_id")).agg(F.collect_list(F.struct("item", "distance", "n_windows", "places", "verbatim")).alias("found"))
    texts = docs.select("doc_id", "text").join(aligned, F.col("doc_id").eqNullSafe(F.col("aligned doc_id"))).select("doc_id", "found", words_of(F.col("text")).alias("words"))
    # Two mentions of the words keep them from being split again for each copy.
    copied = "transform(f.places, p -> lower(get(words, least(p + f.distance, size(words)))))"
    given = texts.select("doc_id", F.explode(F.expr(f"transform(found, f -> struct(f AS copy, {copied} AS given))")).alias("f"))
    pairs = given.select("doc_id", "f.copy.*", "f.given").join(words, "item").select(
        "doc_id", "item_id", "n_windows", "verbatim",
        F.expr("transform(places, (p, i) -> struct(slots[p] AS slot, asked[p] AS asked, given[i] AS given))").alias("pairs"),
    )
    judged = pairs.select(
        "doc_id", "item_id", "n_windows", "verbatim", F.size("pairs").alias("n"), F.expr("size(filter(pairs, w -> w.asked <=> w.given))").alias("equal"),
        F.expr("array_distinct(transform(filter(pairs, w -> w.slot <> ''), w -> struct(w.asked, w.given)))").alias("filled"),
    )
    consistent = F.expr("size(filled) = size(array_distinct(filled.asked)) AND 2 * equal >= n")
    return (
        judged.filter(consistent | (F.col("verbatim") >= VERBATIM_WORDS))
        .groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"), F.min(F.col("equal") < F.col("n")).alias("reparameterised"))
    )
