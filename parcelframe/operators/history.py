"""Version history of keyed records: repeats, current versions, upserts and conflicts.

A record version is ordered by ``(recorded_at, source_file)``; the greatest
one is current.  Most keys have one row, which needs no comparing: only rows
whose key may occur again are shuffled.  Among them, choosing is a ``max``
aggregate per key, which Spark pre-aggregates on the map side, so neither
exact repeats nor a hot key reach a single task in full.  Merging is a union followed by that same reduction,
which makes it commutative, associative and idempotent: drops can be merged
one at a time, in any order, or all at once with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted

ORDER_COLUMNS = ("recorded_at", "source_file")


#: Repeated keys are marked in this many bits (8 MB), which every task gets.
MARKS = 1 << 26


def split_by_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key no other row has, and the rest.

    Only a hash of each key is shuffled to find repeats.  Repeated ones are marked in a bit table of bounded size, so the rest may
    also hold some rows that are alone with their key; the first part never holds two rows of one key.
    """
    hashed = F.xxhash64(*[F.col(quoted(k)) for k in keys])

    def mark(value: Column) -> Column:
        return F.pmod(value, F.lit(MARKS))

    repeated = df.select(hashed.alias("__hash")).groupBy("__hash").count().filter("count > 1").select(mark(F.col("__hash")).alias("__mark"))
    bits = repeated.groupBy(F.shiftright("__mark", 6).alias("__word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(__mark & 63 AS int))")).alias("__bits"))
    is_marked = (F.shiftright(mark(hashed), 6) == F.col("__word")) & (F.getbit("__bits", mark(hashed).bitwiseAND(F.lit(63)).cast("int")) == 1)
    return df.join(F.broadcast(bits), is_marked, "left_anti"), df.join(F.broadcast(bits), is_marked, "left_semi")


def dedupe_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once.

    ``keys`` names columns that tell most different rows apart; by default all do.
    """
    single, rest = split_by_repeats(df, keys or df.columns)
    return single.unionByName(rest.distinct())


def current_versions(
    df: DataFrame, key: str = "Id", order: tuple[str, ...] = ORDER_COLUMNS, columns: list[str] | None = None
) -> DataFrame:
    """One row per key: the row greatest in ``order``; ties between exact repeats are harmless.

    With ``columns``, only the key, the order columns and these are kept
    before the reduction, so the shuffle carries just them.  Rows equal in the
    key and the order columns are copies of one version, so projecting first
    does not change which version wins.
    """
    if columns is not None:
        kept = [key, *order, *[c for c in columns if c != key and c not in order]]
        df = df.select(*[quoted(c) for c in kept])
    single, rest = split_by_repeats(df, [key])
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(quoted(c)) for c in list(order) + others]).alias("__v")
    best = rest.groupBy(quoted(key)).agg(F.max(packed).alias("__v"))
    return single.unionByName(best.select(*[F.col(quoted(key)) if c == key else F.col(f"__v.{quoted(c)}").alias(c) for c in df.columns]))


def upsert_latest(current: DataFrame, changes: DataFrame, key: str = "Id", order: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Merge ``changes`` into a table keyed by ``key``.

    A newer version replaces the stored row, an older one changes nothing,
    a new key is inserted, and applying the same changes twice changes nothing.
    """
    return current_versions(current.unionByName(changes), key, order)


def version_history(df: DataFrame, key: str = "Id", order: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Each distinct version with ``valid_to`` (next version's time) and ``is_current``.

    Columns: key, source file, time, valid_to, is_current.
    """
    versions = df.select(quoted(key), *order).distinct()
    w = Window.partitionBy(quoted(key)).orderBy(*[F.col(c) for c in order])
    nxt = F.lead(F.col(order[0])).over(w)
    return versions.select(
        quoted(key), *reversed(order), nxt.alias("valid_to"), F.lead(F.lit(1)).over(w).isNull().alias("is_current")
    )


def changed_columns(df: DataFrame, key: str = "Id", ignore: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Keys with more than one version and which columns differ between their rows.

    A version ignores ``ignore`` columns.  A column changed when its values are
    not all equal among the key's rows, NULL differing from any value.
    Two aggregations over the keys with several rows: versions with their row counts, then per key.
    """
    _, df = split_by_repeats(df, [key])
    value_cols = [c for c in df.columns if c != key and c not in ignore]
    stage1 = df.groupBy(quoted(key), *[quoted(c) for c in value_cols]).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(F.col(ignore[0])).alias("__first"),
        F.max(F.col(ignore[0])).alias("__last"),
    )
    aggs = [
        F.sum("__rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("__first").alias("first_recorded_at"),
        F.max("__last").alias("last_recorded_at"),
    ]
    flags = []
    for i, c in enumerate(value_cols):
        col = F.col(quoted(c))
        aggs += [F.min(col).alias(f"__min{i}"), F.max(col).alias(f"__max{i}"), F.count(col).alias(f"__nn{i}")]
        changed = (F.col(f"__min{i}") != F.col(f"__max{i}")) | (
            (F.col(f"__nn{i}") > 0) & (F.col(f"__nn{i}") < F.col("n_versions"))
        )
        flags.append(F.when(changed, F.lit(c)))
    stage2 = stage1.groupBy(quoted(key)).agg(*aggs).filter(F.col("n_versions") > 1)
    return stage2.select(
        quoted(key),
        "n_rows",
        "n_versions",
        "first_recorded_at",
        "last_recorded_at",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed_columns"),
    )


def merge_outcomes(df: DataFrame, key: str = "Id", file_col: str = "source_file", time_col: str = "recorded_at") -> DataFrame:
    """Outcome of applying drop files one at a time to a table keyed by ``key``.

    Files apply in ascending byte order and, within a file, distinct rows in
    ascending time.  A row is ``inserted`` when its key is new, ``updated``
    when its time is at least the stored row's, else ``stale``.  The stored
    row's time before a row applies is the running maximum of the key's
    earlier rows, so one ordered window per key replays the whole sequence.
    Returns per distinct row: its columns, ``n_copies`` and ``outcome``.
    """
    distinct = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n_copies"))
    w = Window.partitionBy(quoted(key)).orderBy(F.col(file_col), F.col(time_col)).rowsBetween(Window.unboundedPreceding, -1)
    stored_time = F.max(F.col(time_col)).over(w)
    earlier = F.count(F.lit(1)).over(w)
    outcome = (
        F.when(earlier == 0, F.lit("inserted"))
        .when(F.col(time_col) >= stored_time, F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    return distinct.withColumn("outcome", outcome)


def merge_counts(df: DataFrame, key: str = "Id", file_col: str = "source_file", time_col: str = "recorded_at") -> DataFrame:
    """Per drop file: n_rows, n_repeats, n_inserted, n_updated, n_stale.

    Rows equal in key, file and time are copies of one version, so only these columns are read.
    """
    outcomes = merge_outcomes(df.select(quoted(key), file_col, time_col), key, file_col, time_col)
    return outcomes.groupBy(file_col).agg(
        F.sum("n_copies").alias("n_rows"),
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        F.count_if(F.col("outcome") == "inserted").alias("n_inserted"),
        F.count_if(F.col("outcome") == "updated").alias("n_updated"),
        F.count_if(F.col("outcome") == "stale").alias("n_stale"),
    )
