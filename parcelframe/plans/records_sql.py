"""DuckDB statements of what the record-cleaning jobs return (used by the tests)."""

from parcelframe.plans.sql_parts import INT_COLUMNS, NUMERIC_COLUMNS, REFINED_COLUMNS, q, refined_cte
from parcelframe.schema import NUMERIC_TEXT_COLUMNS

NA_REPLACED_RECORDS_SQL = "SELECT * REPLACE ({}) FROM house_records".format(
    ", ".join(f"CASE WHEN {q(c)} = 'NA' THEN '0.0' ELSE {q(c)} END AS {q(c)}" for c in NUMERIC_TEXT_COLUMNS)
)

NUMERIC_TEXT_AS_FLOAT_SQL = "SELECT * REPLACE ({}) FROM house_records".format(
    ", ".join(f"TRY_CAST({q(c)} AS FLOAT) AS {q(c)}" for c in NUMERIC_TEXT_COLUMNS)
)

RECORDS_WITHOUT_ID_SQL = "SELECT * EXCLUDE (Id) FROM house_records"

CASE_FOLDED_PROJECTION_SQL = (
    "SELECT SalePrice AS saleprice, LivingArea AS LIVINGAREA, Neighborhood AS Neighborhood, YearSold AS yearsold FROM house_records"
)

LABEL_RENAMED_RECORDS_SQL = "SELECT * RENAME (SalePrice AS Actual_SalePrice) FROM house_records"

NUMERIC_PROJECTION_SQL = f"WITH {refined_cte(keep_id=True)} SELECT Id, {', '.join(q(c) for c in NUMERIC_COLUMNS)} FROM refined"

COLUMN_CLASSES_SQL = """
SELECT column_index::INT AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
            ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER') THEN 'integer'
            WHEN data_type IN ('FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'floating'
            WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS type_class,
       CASE WHEN data_type = 'INTEGER' THEN 'integer' WHEN data_type = 'FLOAT' THEN 'floating'
            WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS strict_class
FROM duckdb_columns() WHERE table_name = 'house_records'
"""

FIRST_RECORDS_SQL = "SELECT * FROM house_records ORDER BY recorded_at, Id, source_file LIMIT 10"

REFINED_RECORDS_SQL = f"WITH {refined_cte()} SELECT {', '.join(q(c) for c in REFINED_COLUMNS)} FROM refined"

REFINED_INT_COLUMNS_SQL = f"WITH {refined_cte()} SELECT {', '.join(q(c) for c in INT_COLUMNS)} FROM refined"

REFINED_BY_YEAR_SQL = "WITH {} SELECT {}, YearSold FROM refined".format(
    refined_cte(), ", ".join(q(c) for c in REFINED_COLUMNS if c != "YearSold")
)

