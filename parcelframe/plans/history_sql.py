"""DuckDB statements of what the version-history jobs return (used by the tests)."""

from parcelframe.plans.sql_parts import RECORD_COLUMNS, q

_VALUES = [c for c in RECORD_COLUMNS if c not in ("Id", "source_file", "recorded_at")]

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM house_records"

CURRENT_VERSIONS_SQL = """
SELECT * FROM house_records
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1
"""

VERSION_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT Id, recorded_at, source_file FROM house_records)
SELECT Id, source_file, recorded_at,
       lead(recorded_at) OVER (PARTITION BY Id ORDER BY recorded_at, source_file) AS valid_to,
       lead(recorded_at) OVER (PARTITION BY Id ORDER BY recorded_at, source_file) IS NULL
         AND row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1 AS is_current
FROM v
"""

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {q(c)}) > 1 OR (count({q(c)}) > 0 AND count({q(c)}) < count(*)) THEN '{c}' END" for c in _VALUES
)

ID_CONFLICTS_SQL = f"""
WITH per_id AS (
  SELECT Id, count(*) AS n_rows, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
  FROM house_records GROUP BY Id
), versions AS (
  SELECT Id, count(*) AS n_versions FROM (SELECT DISTINCT {', '.join(q(c) for c in ['Id'] + _VALUES)} FROM house_records) GROUP BY Id
)
SELECT p.Id, p.n_rows, v.n_versions, p.first_recorded_at, p.last_recorded_at, p.changed_columns
FROM per_id p JOIN versions v USING (Id) WHERE v.n_versions > 1
"""

UPSERT_COUNTS_SQL = """
WITH d AS (SELECT *, count(*) AS n_copies FROM house_records GROUP BY ALL),
o AS (
  SELECT source_file, n_copies,
         count(*) OVER w AS earlier, max(recorded_at) OVER w AS stored, recorded_at
  FROM d
  WINDOW w AS (PARTITION BY Id ORDER BY source_file, recorded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source_file, sum(n_copies)::BIGINT AS n_rows, sum(n_copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (WHERE earlier = 0) AS n_inserted,
       count(*) FILTER (WHERE earlier > 0 AND recorded_at >= stored) AS n_updated,
       count(*) FILTER (WHERE earlier > 0 AND recorded_at < stored) AS n_stale
FROM o GROUP BY source_file
"""

LATE_RECORDS_SQL = """
WITH l AS (
  SELECT recorded_at,
         CASE WHEN MonthSold BETWEEN 1 AND 12 AND YearSold BETWEEN 1 AND 9999
              THEN date_diff('day', make_date(YearSold, MonthSold, 1), recorded_at::DATE) END AS lag
  FROM house_records
)
SELECT strftime(recorded_at, '%Y-%m') AS record_month, count(*) AS n_records,
       count(*) FILTER (WHERE lag >= 180) AS n_late, max(lag)::INT AS max_lag_days
FROM l GROUP BY 1
"""

PUBLISHED_FIGURES_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS published_month, m + INTERVAL 1 MONTH AS until
  FROM (SELECT unnest(generate_series(date_trunc('month', min(recorded_at)), max(recorded_at), INTERVAL 1 MONTH)) AS m FROM house_records)
), known AS (
  SELECT published_month, r.* FROM months JOIN house_records r ON r.recorded_at < until
  QUALIFY row_number() OVER (PARTITION BY published_month, Id ORDER BY recorded_at DESC, source_file DESC) = 1
), figures AS (
  SELECT published_month, printf('%04d-%02d', YearSold, MonthSold) AS sale_month, count(*) AS n_sales, avg(SalePrice) AS avg_price
  FROM known WHERE SalePrice IS NOT NULL AND YearSold IS NOT NULL AND MonthSold BETWEEN 1 AND 12 GROUP BY 1, 2
)
SELECT *, avg_price / nullif(first_value(avg_price) OVER (PARTITION BY sale_month ORDER BY published_month), 0) - 1 AS change_since_first
FROM figures
"""
