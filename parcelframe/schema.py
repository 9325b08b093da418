"""Column layout of sale records as they arrive in drop files.

The standard header of a CSV drop file names these columns, in this order,
with these declared Spark types.  The stored sale-record table adds
``source_file`` and ``recorded_at`` after them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Standard drop-file header: column name and declared type, in header order.
SALE_RECORD_FIELDS: list[tuple[str, str]] = [
    ("Id", "bigint"),
    ("BuildingClass", "int"),
    ("ZoningCode", "string"),
    ("LotFrontage", "string"),
    ("LotArea", "int"),
    ("StreetSurface", "string"),
    ("AlleyAccess", "string"),
    ("Neighborhood", "string"),
    ("DwellingType", "string"),
    ("Storeys", "string"),
    ("OverallQuality", "int"),
    ("OverallCondition", "int"),
    ("YearBuilt", "int"),
    ("YearRemodeled", "int"),
    ("VeneerType", "string"),
    ("MasVnrArea", "string"),
    ("BasementGrade", "string"),
    ("BasementArea", "int"),
    ("LivingArea", "int"),
    ("FullBaths", "int"),
    ("HalfBaths", "int"),
    ("Bedrooms", "int"),
    ("KitchenGrade", "string"),
    ("Rooms", "int"),
    ("Fireplaces", "int"),
    ("GarageKind", "string"),
    ("GarageYrBlt", "string"),
    ("GarageCars", "int"),
    ("GarageArea", "int"),
    ("PoolArea", "int"),
    ("ExtraFeature", "string"),
    ("MonthSold", "int"),
    ("YearSold", "int"),
    ("DeedType", "string"),
    ("SaleCondition", "string"),
    ("SalePrice", "int"),
    ("Remarks", "string"),
]

SALE_RECORD_COLUMNS: list[str] = [name for name, _ in SALE_RECORD_FIELDS]

# Numeric columns that arrive as text and may hold the sentinel "NA".
NUMERIC_TEXT_COLUMNS: list[str] = ["LotFrontage", "MasVnrArea", "GarageYrBlt"]

# Sentinel the exports use for a missing number, and what the refining step writes instead.
NA_SENTINEL = "NA"
NA_REPLACEMENT = "0.0"

ID_COLUMN = "Id"
LABEL_COLUMN = "SalePrice"

# Columns the registry adds when it records a row.
RECORD_META_COLUMNS: list[str] = ["source_file", "recorded_at"]


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}


def spark_type(name: str) -> T.DataType:
    """Spark type for one of the declared type names above."""
    return _TYPES[name]


def sale_record_struct() -> T.StructType:
    """Declared schema of one parsed drop-file line, Id to Remarks."""
    return T.StructType([T.StructField(name, spark_type(kind), True) for name, kind in SALE_RECORD_FIELDS])
