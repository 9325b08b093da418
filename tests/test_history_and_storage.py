"""Version history laws and table writes."""

import os
from collections import Counter

from pyspark.sql import functions as F

from parcelframe.operators.history import changed_columns, current_versions, dedupe_rows, merge_counts, merge_outcomes, split_by_repeats, upsert_latest
from parcelframe.plans import records
from parcelframe.plans.inputs import house_records, refined_records
from parcelframe.session import new_work_dir
from parcelframe.schema import SALE_RECORD_COLUMNS
from parcelframe.sources.current_table import CurrentTable
from parcelframe.sources.landing import EvolvingLanding


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_drops_in_any_order(spark, odd_dir):
    records_df = house_records(spark, odd_dir)
    files = sorted(r[0] for r in records_df.select("source_file").distinct().collect())
    halves = [files[: len(files) // 2], files[len(files) // 2:]]
    parts = [records_df.filter(F.col("source_file").isin(h)) for h in halves]
    all_at_once = _rows(current_versions(records_df))
    forward = upsert_latest(upsert_latest(records_df.limit(0), parts[0]), parts[1])
    backward = upsert_latest(upsert_latest(records_df.limit(0), parts[1]), parts[0])
    assert _rows(forward) == all_at_once == _rows(backward)
    assert _rows(upsert_latest(forward, parts[1])) == all_at_once


def test_merge_outcomes_end_in_current_table(spark, odd_dir):
    records_df = house_records(spark, odd_dir)
    outcomes = merge_outcomes(records_df)
    # The last accepted (inserted or updated) row of each Id is its current version.
    accepted = outcomes.filter(F.col("outcome") != "stale")
    last = current_versions(accepted.drop("n_copies", "outcome"))
    assert _rows(last) == _rows(current_versions(records_df))


def test_overwrite_leaves_only_second_write(spark, small_dir):
    path = new_work_dir(spark, "overwrite-test")
    refined = refined_records(spark, small_dir)
    records.store_refined(refined.limit(5), path)
    again = records.store_refined(refined.limit(3), path)
    assert again.count() == 3 and again.columns == refined.columns


def test_year_partitions_replace_only_written_years(spark, odd_dir):
    path = new_work_dir(spark, "by-year-test")
    refined = refined_records(spark, odd_dir)
    first = records.store_by_year(refined, path)
    total = first.count()
    years = first.groupBy("YearSold").count().collect()
    one_year = sorted([r["YearSold"] for r in years if r["YearSold"] is not None])[0]
    n_one = [r["count"] for r in years if r["YearSold"] == one_year][0]
    again = records.store_by_year(refined.filter(F.col("YearSold") == one_year).limit(1), path)
    assert again.count() == total - n_one + 1
    assert again.columns[-1] == "YearSold" and dict(again.dtypes)["YearSold"] == "int"
    assert again.filter(F.col("YearSold").isNull()).count() == first.filter(F.col("YearSold").isNull()).count()


def test_projected_current_versions_pick_the_same_rows(spark, odd_dir):
    df = house_records(spark, odd_dir)
    kept = ["Id", "recorded_at", "source_file", "SalePrice", "Neighborhood", "LivingArea"]
    whole = current_versions(df).select(*kept)
    projected = current_versions(df, columns=["SalePrice", "Neighborhood", "LivingArea", "Id"])
    assert projected.columns == kept
    assert whole.exceptAll(projected).count() == 0 and projected.exceptAll(whole).count() == 0


def test_current_table_merges_in_any_order_and_twice(spark):
    schema = "Id long, price int, source_file string, recorded_at int"
    first = spark.createDataFrame([(1, 10, "a", 1), (2, 20, "a", 5), (3, 30, "a", 1), (3, 30, "a", 1)], schema)
    second = spark.createDataFrame([(1, 11, "b", 2), (2, 21, "b", 4), (3, 31, "b", 1), (4, None, "b", 1)], schema)
    expected = [(1, 11, "b", 2), (2, 20, "a", 5), (3, 31, "b", 1), (4, None, "b", 1)]
    for drops in ([first, second, second], [second, first, second]):
        table = CurrentTable(spark, new_work_dir(spark, "current-test"), first.schema, compact_after=1)
        assert table.rows().count() == 0
        for drop in drops:
            table.merge(drop)
        assert _rows(table.rows()) == expected


def test_a_small_merge_writes_its_own_rows_only(spark, odd_dir):
    """Two halves of the drop files, merged one after the other: counts add up, and the second writes no row of the first."""
    records = house_records(spark, odd_dir)
    late = F.col("source_file") > sorted(r[0] for r in records.select("source_file").distinct().collect())[-2]
    root = new_work_dir(spark, "current-test")
    table = CurrentTable(spark, root, records.schema)
    counts = table.merge_counted(records.filter(~late)).unionByName(table.merge_counted(records.filter(late)))
    assert _rows(counts) == _rows(merge_counts(records))
    written = sorted(spark.read.parquet(f"{root}/merges/{r['folder']}").count() for r in spark.read.parquet(f"{root}/log").collect())
    assert written[0] == records.filter(late).select("Id").distinct().count() < written[1]
    assert _rows(table.rows()) == _rows(current_versions(records))


def test_extra_columns_keep_their_order_of_appearance(spark):
    standard = ",".join(SALE_RECORD_COLUMNS)
    landing = EvolvingLanding(spark, new_work_dir(spark, "evolving-test"))
    for file, extra in (("a", ["Zeta"]), ("b", ["Mid", "Alpha"]), ("c", [])):
        rows = [(file, 1, ",".join([standard, *extra])), (file, 2, "7" + "," * (len(SALE_RECORD_COLUMNS) - 1) + "".join(f",{c.lower()}" for c in extra))]
        landing.append(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    table = landing.table()
    assert table.columns[-3:] == ["Zeta", "Mid", "Alpha"]
    assert _rows(table.select("source_file", "Zeta", "Mid", "Alpha").fillna("-")) == [("a", "zeta", "-", "-"), ("b", "-", "mid", "alpha"), ("c", "-", "-", "-")]


def test_only_repeated_keys_are_set_apart(spark):
    """Of 3,000 keys, ten and the null one come again."""
    rows = [(k, 0) for k in range(3000)] + [(k, 1) for k in range(10)] + [(None, 0), (None, 1)]
    df = spark.createDataFrame(rows, "Id long, recorded_at int").withColumn("source_file", F.lit("a"))
    single, rest = split_by_repeats(df, ["Id"])
    assert single.count() + rest.count() == len(rows)
    assert single.select("Id").distinct().count() == single.count() and 22 <= rest.count() < 50
    assert single.join(rest.select("Id"), "Id").count() == 0
    current = {r["Id"]: r["recorded_at"] for r in current_versions(df).collect()}
    assert current == {**dict(rows), None: 1} and current_versions(df).count() == 3001


def test_copies_are_dropped_and_corrections_stay(spark):
    rows = [(1, "a", 10), (1, "a", 10), (1, "a", None), (2, None, None), (2, None, None), (3, "c", 30)]
    df = spark.createDataFrame(rows, "Id long, file string, price int")
    for keys in (None, ["Id"], ["Id", "file"]):
        assert Counter(tuple(r) for r in dedupe_rows(df, keys).collect()) == Counter(set(rows))


def test_conflicts_are_looked_for_among_repeated_ids_only(spark):
    """The report of a table's repeated ids is that of the whole table."""
    rows = [(k, "a", 1, 5) for k in range(500)] + [(1, "b", 2, 5), (2, "b", 2, 6), (3, "b", 2, None)]
    df = spark.createDataFrame(rows, "Id long, source_file string, recorded_at int, price int")
    report = changed_columns(df, ignore=("recorded_at", "source_file"))
    assert _rows(report) == [(2, 2, 2, 1, 2, ["price"]), (3, 2, 2, 1, 2, ["price"])]
    assert _rows(changed_columns(split_by_repeats(df, ["Id"])[1])) == _rows(report)
