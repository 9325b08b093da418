"""DuckDB statement of the sales comparable to each home to be priced (used by the tests)."""

from parcelframe.plans.sql_parts import NORMALIZE

COMPARABLE_SALES_SQL = f"""
WITH codes AS (SELECT {NORMALIZE.format('code')} AS k, min(code) AS area FROM neighborhoods GROUP BY 1),
sales AS (
  SELECT s.*, c.area FROM (
    SELECT * FROM house_records
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1
  ) s JOIN codes c ON {NORMALIZE.format('s.Neighborhood')} = c.k
  WHERE s.SalePrice IS NOT NULL
), requests AS (SELECT r.*, c.area FROM homes_to_price r JOIN codes c ON {NORMALIZE.format('r.Neighborhood')} = c.k)
SELECT r.request_id,
       (row_number() OVER (PARTITION BY r.request_id ORDER BY abs(s.LivingArea - r.LivingArea), s.recorded_at DESC, s.Id))::INT AS rank,
       s.Id AS sale_id, (s.LivingArea - r.LivingArea)::BIGINT AS area_difference, s.SalePrice AS sale_price, s.YearSold AS year_sold
FROM requests r JOIN sales s
  ON r.area = s.area AND r.DwellingType = s.DwellingType AND r.OverallQuality = s.OverallQuality AND r.Id <> s.Id
WHERE s.LivingArea IS NOT NULL AND r.LivingArea IS NOT NULL
QUALIFY rank <= 5
"""
