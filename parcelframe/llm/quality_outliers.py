"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each text gets a vector of transformed statistics.  For every language and source, the minimum
covariance determinant estimate (mean and covariance of the three quarters of documents that lie closest together)
is found by concentration steps over all documents of the group: take the nearest, estimate again,
repeat.  Documents far from that core by Mahalanobis distance are rejected.

Each step is two aggregations, so a source with a third of all documents is summed task by task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelframe.llm.text_arrays import Words, mix, slices, span_hashes, spread_values, sums, windows
from parcelframe.session import new_work_dir

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
IS_SYMBOL, IS_CAPITAL = (np.isin(np.arange(256), list(s)) for s in (SYMBOLS, bytes(range(65, 91))))
CASED_VALUES = spread_values(256, 2)
MIN_WORDS, MOST_REPEATED = 50, 0.5

CORE_SHARE = 0.75
STEPS = 4
MIN_GROUP = 100
#: Least standard deviation of each transformed statistic: most documents have no symbol or repeated line at all.
VECTOR = {"word_length": 0.5, "symbol_share": 0.08, "repeated_line_share": 0.15, "repeated_word_share": 0.1, "capital_share": 0.05}
#: Median of the chi-squared distribution with five degrees of freedom, which scales distances.
MEDIAN_DISTANCE = 4.351
MOST_DISTANCE = 60.0


def repeats(keys: np.ndarray, documents: np.ndarray, first: bool) -> np.ndarray:
    """Which keys occur again in their document; ``first``: whether the first occurrence counts too."""
    keys = mix(keys + documents.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if first:
        out[order[:-1][same]] = True
    return out


def text_statistics(texts: pa.Array) -> pa.Array:
    """The counts named in ``STATISTICS`` for each text; all 0 for a null text."""
    parts = [np.zeros((0, len(STATISTICS)), np.int64)]
    for _, _, data, at in slices(texts):
        words = Words(data, at)
        n = words.counts
        document = words.documents()

        window = windows(span_hashes(data, words.starts, words.ends, CASED_VALUES), 3)
        whole = document[: len(window)] == document[2:] if len(window) else np.zeros(0, bool)
        again = np.flatnonzero(whole)[repeats(window[whole], document[: len(window)][whole], first=True)]
        covered = np.zeros(len(document), bool)
        for k in range(3):
            covered[again + k] = True

        breaks = np.flatnonzero(data == 10)
        starts = np.concatenate([at[:-1], breaks + 1])
        order = np.argsort(starts, kind="stable")
        line_document = np.concatenate([np.arange(len(n)), np.searchsorted(at, breaks, "right") - 1])[order]
        starts = starts[order]
        ends = np.minimum(np.append(starts[1:] - 1, len(data)), at[line_document + 1])
        ends = np.where(np.append(line_document[1:] != line_document[:-1], True), at[line_document + 1], ends)
        holds_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends, line_document = starts[holds_word], ends[holds_word], line_document[holds_word]
        repeated = repeats(span_hashes(data, starts, ends, CASED_VALUES), line_document, first=False)

        parts.append(np.stack([
            n,
            sums(words.inside & ((data & 0xC0) != 0x80), at),
            sums(IS_SYMBOL[data], at),
            np.bincount(line_document[repeated], minlength=len(n)),
            sums(covered, words.first),
            np.bincount(line_document, minlength=len(n)),
            sums(IS_CAPITAL[data], at),
        ], axis=1))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T.astype(np.int64, order="C")], list(STATISTICS))


def robust_inverse(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance of each group from its sums, with variances held above their least values."""
    p = len(VECTOR)
    upper = np.triu_indices(p)
    for batch in rows:
        n = batch["n"].to_numpy()
        mean = np.stack([batch[f"s{i}"].to_numpy() for i in range(p)], 1) / n[:, None]
        cov = np.zeros((len(n), p, p))
        for i, j in zip(*upper):
            cov[:, i, j] = cov[:, j, i] = batch[f"s{i}_{j}"].to_numpy() / n - mean[:, i] * mean[:, j]
        inverse = np.linalg.inv(cov + np.diag(np.square(list(VECTOR.values()))))
        columns = {"group": batch["group"]} | {f"m{i}": mean[:, i] for i in range(p)} | {f"p{i}_{j}": inverse[:, i, j] for i, j in zip(*upper)}
        yield pa.RecordBatch.from_pydict(columns)


def distance() -> F.Column:
    """Squared Mahalanobis distance of a row's vector from its group's centre."""
    z = [F.col(c) - F.col(f"m{i}") for i, c in enumerate(VECTOR)]
    return sum((1 if i == j else 2) * F.col(f"p{i}_{j}") * z[i] * z[j] for i in range(len(z)) for j in range(i, len(z)))


def with_distances(vectors: DataFrame) -> DataFrame:
    """``vectors`` (columns ``group`` and those of ``VECTOR``) with ``distance`` from the core of their group."""
    spark, p = vectors.sparkSession, len(VECTOR)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    names = list(VECTOR)
    state_schema = ", ".join(["group string", *(f"m{i} double" for i in range(p)), *(f"p{i}_{j} double" for i, j in pairs)])

    middle = vectors.groupBy("group").agg(*[F.percentile_approx(c, 0.5).alias(f"m{i}") for i, c in enumerate(names)])
    state = middle.select("*", *[F.lit(1 / VECTOR[names[i]] ** 2 if i == j else 0.0).alias(f"p{i}_{j}") for i, j in pairs])
    for _ in range(STEPS):
        placed = vectors.join(state, "group").select("group", *names, distance().alias("distance"))
        limits = placed.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = placed.join(limits, "group").filter("distance <= limit")
        moments = core.groupBy("group").agg(
            F.count("*").cast("double").alias("n"),
            *[F.sum(c).alias(f"s{i}") for i, c in enumerate(names)],
            *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s{i}_{j}") for i, j in pairs],
        )
        path = new_work_dir(spark, "robust-estimates")
        moments.mapInArrow(robust_inverse, state_schema).write.parquet(path)
        state = spark.read.parquet(path)
    placed = vectors.join(state, "group").withColumn("distance", distance()).select(*vectors.columns, "distance")
    scale = placed.groupBy("group").agg((F.lit(MEDIAN_DISTANCE) / F.greatest(F.percentile_approx("distance", 0.5, 1000), F.lit(MEDIAN_DISTANCE))).alias("scale"))
    return placed.join(scale, "group").withColumn("distance", F.col("distance") * F.col("scale")).drop("scale")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics of every text, and whether the document is kept.

    Returns the columns of ``docs`` but ``text``, then ``STATISTICS``, ``base_failed`` (under 50 words, or over half of
    the words in repeated three-word runs), ``distance`` (null where the limits failed) and ``kept``.  Columns of these names
    are replaced.  A null text has no words.  Groups are language and source; those with under
    ``MIN_GROUP`` documents within the limits are judged with their language, or with all documents if that has as few.
    """
    added = {*STATISTICS, *VECTOR, "base_failed", "distance", "kept", "group", "text"}
    others = [c for c in docs.columns if c.lower() not in added]

    @F.arrow_udf(", ".join(f"{c} long" for c in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        return text_statistics(texts)

    path = new_work_dir(docs.sparkSession, "text-statistics")
    found = docs.select(*others, statistics("text").alias("text statistics")).select(*others, "text statistics.*")
    repetitive = F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    passed = grouped(found.filter("NOT base_failed")).withColumns(dict(zip(VECTOR, (
        F.col("word_chars") / F.col("n_words"),
        F.sqrt(F.col("n_symbols") / F.col("n_words")),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
        F.col("n_capitals") / F.col("word_chars"),
    ))))
    judged = with_distances(passed).select(*found.columns, "distance", (F.col("distance") <= MOST_DISTANCE).alias("kept"))
    failed = found.filter("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.union(failed)


def grouped(docs: DataFrame) -> DataFrame:
    """``docs`` with ``group``: language and source, or less where there are too few documents."""
    sizes = docs.groupBy("lang", "source").count().withColumn("of language", F.sum("count").over(Window.partitionBy("lang")))
    name = (
        F.when(F.col("count") >= MIN_GROUP, F.to_json(F.struct("lang", "source")))
        .when(F.col("of language") >= MIN_GROUP, F.to_json(F.struct("lang")))
        .otherwise("all")
    )
    names = sizes.select(F.col("lang").alias("group lang"), F.col("source").alias("group source"), name.alias("group"))
    same = F.col("lang").eqNullSafe(F.col("group lang")) & F.col("source").eqNullSafe(F.col("group source"))
    return docs.join(names, same).drop("group lang", "group source")
