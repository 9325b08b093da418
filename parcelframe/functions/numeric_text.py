"""Expressions that turn numeric text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional white space, optional sign, a decimal
# number with an optional exponent, or a name of NaN or infinity.
NUMBER_TEXT_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)

# Text that is a whole number: optional sign and digits, nothing else.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def replace_sentinel(column: Column | str, sentinel: str, value: str) -> Column:
    """Exact, case-sensitive replacement of one text value; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == F.lit(sentinel), F.lit(value)).otherwise(c)


def parse_number(column: Column | str, to: str = "float") -> Column:
    """Number held in text, or NULL when the text is not a number.

    White space around the number is ignored; NaN and infinity names give
    those values.  The cast never fails, whatever the ANSI setting.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), c.try_cast(to))


def parse_integer(column: Column | str, to: str = "int") -> Column:
    """Whole number held in text (sign and digits only, in range), else NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast(to))
