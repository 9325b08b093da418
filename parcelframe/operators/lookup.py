"""Matching free-text codes against a reference list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted

def normalize_code(c: Column) -> Column:
    """Code text compared without surrounding white space and without case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def code_lookup(codes: DataFrame, code_col: str = "code") -> DataFrame:
    """``(match_key, matched_code)``: per normalised key the least code in byte order."""
    return codes.groupBy(normalize_code(F.col(quoted(code_col))).alias("match_key")).agg(
        F.min(F.col(quoted(code_col)).cast("binary")).cast("string").alias("matched_code")
    )


def match_codes(df: DataFrame, codes: DataFrame, raw_col: str, out_col: str, code_col: str = "code") -> DataFrame:
    """Append ``out_col``: the code matching ``raw_col`` after trimming and ignoring case, else NULL."""
    lookup = code_lookup(codes, code_col)
    keyed = df.withColumn("__match_key", normalize_code(F.col(quoted(raw_col))))
    joined = keyed.join(lookup, keyed["__match_key"] == lookup["match_key"], "left")
    return joined.drop("__match_key", "match_key").withColumnRenamed("matched_code", out_col)
