"""Cleaning: sentinel replacement and numeric conversion of text columns.

All steps are one projection each; they keep every row and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.numeric_text import parse_number, replace_sentinel as sentinel_expr
from parcelframe.schema import ID_COLUMN, NA_REPLACEMENT, NA_SENTINEL, NUMERIC_TEXT_COLUMNS


def replace_sentinel(df: DataFrame, cols: list[str], sentinel: str = NA_SENTINEL, value: str = NA_REPLACEMENT) -> DataFrame:
    """Replace exact, case-sensitive matches of ``sentinel`` in the named string columns."""
    return df.withColumns({c: sentinel_expr(c, sentinel, value) for c in cols})


def cast_columns(df: DataFrame, cols: list[str], to: str = "float", on_error: str = "null") -> DataFrame:
    """Convert text columns to numbers in place, keeping names and positions.

    ``on_error="null"`` turns text that is not a number into NULL;
    ``on_error="raise"`` uses a plain cast, which fails under ANSI mode.
    """
    if on_error == "raise":
        return df.withColumns({c: F.col(c).cast(to) for c in cols})
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return df.withColumns({c: parse_number(c, to) for c in cols})


def refine_numeric_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The refining step for numeric text: ``NA`` becomes 0.0, then 32-bit floats.

    Text that is not a number after trimming white space, and NULL, give NULL.
    """
    cols = NUMERIC_TEXT_COLUMNS if cols is None else cols
    return df.withColumns({c: parse_number(sentinel_expr(c, NA_SENTINEL, NA_REPLACEMENT), "float") for c in cols})


def refine_records(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """Refined sale records: numeric text cleaned and, unless kept, the sale id dropped."""
    out = refine_numeric_text(df)
    return out if keep_id else out.drop(ID_COLUMN)
