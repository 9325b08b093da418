"""Type classes of columns: categorical, integer, floating or other."""

from __future__ import annotations

from pyspark.sql import types as T

CLASSES = ("categorical", "integer", "floating", "other")


def type_class(data_type: T.DataType, strict: bool = False) -> str:
    """Class of a Spark type.

    By family, ``int`` and ``bigint`` are integer and ``float``, ``double`` and
    decimals are floating.  With ``strict`` only ``int`` and ``float`` count,
    as an exact match on the type name would.
    """
    if isinstance(data_type, T.StringType):
        return "categorical"
    if strict:
        if isinstance(data_type, T.IntegerType):
            return "integer"
        if isinstance(data_type, T.FloatType):
            return "floating"
        return "other"
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "floating"
    return "other"


def columns_of_class(schema: T.StructType, classes: tuple[str, ...] | str, strict: bool = False) -> list[str]:
    """Column names of the given classes, ordered by class and then position."""
    if isinstance(classes, str):
        classes = (classes,)
    return [f.name for cls in classes for f in schema.fields if type_class(f.dataType, strict) == cls]
