"""Feature selection and assembly for the sale-price model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.names import ascii_fold, quoted, resolve
from parcelframe.functions.typeclass import columns_of_class
from parcelframe.operators.moments import complete_rows


def pick_features(
    schema: T.StructType,
    label: str,
    classes: tuple[str, ...] = ("integer", "floating"),
    strict: bool = False,
    skip_first: int = 0,
    exclude_label: bool = True,
    keep: tuple[str, ...] = (),
) -> list[str]:
    """Feature names chosen by type class and position.

    Columns are taken class by class in table order; ``keep`` columns (such as
    the sale id) are never features; the first ``skip_first`` candidates are
    skipped; the label, matched ignoring ASCII case, is left out unless
    ``exclude_label`` is false.
    """
    kept = {ascii_fold(k) for k in keep}
    candidates = [c for c in columns_of_class(schema, classes, strict) if ascii_fold(c) not in kept]
    candidates = candidates[skip_first:]
    if exclude_label:
        candidates = [c for c in candidates if ascii_fold(c) != ascii_fold(label)]
    return candidates


def feature_array(features: list[str]) -> F.Column:
    """An ``array<double>`` of the features, in order."""
    return F.array(*[F.col(quoted(c)).cast("double") for c in features])


def assemble_features(
    df: DataFrame, features: list[str], output: str = "features", on_invalid: str = "skip"
) -> DataFrame:
    """Append the features as one array of doubles.

    ``on_invalid``: ``skip`` leaves out rows where a feature is NULL or NaN,
    ``keep`` keeps them (NULL stays NULL inside the array), ``error`` fails
    the job on the first such row, as a vector assembler does by default.
    """
    if on_invalid == "skip":
        return complete_rows(df, features).withColumn(output, feature_array(features))
    if on_invalid == "error":
        bad = F.lit(False)
        for c in features:
            col = F.col(quoted(c))
            bad = bad | col.isNull() | F.isnan(col.cast("double"))
        checked = F.when(bad, F.raise_error(F.lit("a feature is NULL or NaN"))).otherwise(feature_array(features))
        return df.withColumn(output, checked)
    if on_invalid != "keep":
        raise ValueError("on_invalid must be 'skip', 'keep' or 'error'")
    return df.withColumn(output, feature_array(features))


def training_frame(
    df: DataFrame,
    label: str,
    features: list[str] | None = None,
    keep: tuple[str, ...] = (),
    **pick_options,
) -> tuple[DataFrame, list[str]]:
    """The model's input: ``(*keep, features, <label> as double)`` over complete rows.

    Rows with a NULL or NaN label or feature are left out.  Returns the frame
    and the feature names, in array order.
    """
    stored_label = resolve(df, label)
    if stored_label is None:
        raise ValueError(f"no label column matches {label!r}")
    if features is None:
        features = pick_features(df.schema, stored_label, keep=keep, **pick_options)
    rows = complete_rows(df, features + [stored_label])
    out = rows.select(
        *[F.col(quoted(k)) for k in keep],
        feature_array(features).alias("features"),
        F.col(quoted(stored_label)).cast("double").alias(stored_label),
    )
    return out, features
