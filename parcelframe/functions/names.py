"""Column-name resolution that ignores ASCII case, as Spark's analyser does by default."""

from __future__ import annotations

from pyspark.sql import DataFrame


def ascii_fold(name: str) -> str:
    """Name with ASCII letters lower-cased; other characters unchanged."""
    return name.translate(_ASCII_LOWER)


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def resolve(df: DataFrame, name: str) -> str | None:
    """Stored name of the column matching ``name`` ignoring ASCII case; exact match first."""
    if name in df.columns:
        return name
    folded = ascii_fold(name)
    for column in df.columns:
        if ascii_fold(column) == folded:
            return column
    return None


def quoted(name: str) -> str:
    """Backtick-quoted name, safe for names with spaces or dots."""
    return "`" + name.replace("`", "``") + "`"
