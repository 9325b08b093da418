"""DuckDB statements of what the neighbourhood jobs return (used by the tests)."""

from parcelframe.plans.sql_parts import NORMALIZE, neighborhood_match_cte

CODE_VALIDATION_SQL = f"""
WITH raw AS (SELECT Neighborhood AS raw_value, count(*) AS n_rows FROM house_records GROUP BY 1),
codes AS (SELECT {NORMALIZE.format('code')} AS k, min(code) AS matched_code FROM neighborhoods GROUP BY 1)
SELECT r.raw_value, r.n_rows, c.matched_code,
       CASE WHEN r.raw_value IS NULL THEN 'missing'
            WHEN r.raw_value IN (SELECT code FROM neighborhoods) THEN 'exact'
            WHEN c.matched_code IS NULL THEN 'unknown'
            ELSE 'normalized' END AS status
FROM raw r LEFT JOIN codes c ON {NORMALIZE.format('r.raw_value')} = c.k
"""

CURRENT_PRICE_SUMMARY_SQL = f"""
WITH cur AS (
  SELECT * FROM house_records
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1
), priced AS (SELECT * FROM cur WHERE SalePrice IS NOT NULL),
{neighborhood_match_cte('priced')}
SELECT m.neighborhood, n.display_name, n.district, count(*) AS n_sales, avg(SalePrice) AS avg_price,
       min(SalePrice) AS min_price, max(SalePrice) AS max_price, median(SalePrice)::DOUBLE AS median_price
FROM matched m LEFT JOIN neighborhoods n ON m.neighborhood = n.code
GROUP BY m.neighborhood, n.display_name, n.district
"""


def _corr(x: str) -> str:
    both = f"{x} IS NOT NULL AND SalePrice IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN {x}::DOUBLE END", f"CASE WHEN {both} THEN SalePrice::DOUBLE END"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({xs}) > 0 AND var_pop({ys}) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_pop({xs}, {ys}) / sqrt(var_pop({xs}) * var_pop({ys})))) END"
    )


PRICE_CORRELATION_BY_NEIGHBORHOOD_SQL = f"""
WITH {neighborhood_match_cte('house_records')}
SELECT neighborhood, count(*) AS n_rows, {_corr('LivingArea')} AS corr_living_area,
       {_corr('OverallQuality')} AS corr_quality, {_corr('LotArea')} AS corr_lot_area
FROM matched GROUP BY neighborhood
"""


def _small_models(source: str, group: str, out_name: str) -> str:
    """Closed-form three-feature least squares per group (centred normal equations)."""
    return f"""
WITH s AS (
  SELECT {group} AS g, LivingArea::DOUBLE AS x1, OverallQuality::DOUBLE AS x2, LotArea::DOUBLE AS x3, SalePrice::DOUBLE AS y
  FROM {source}
  WHERE LivingArea IS NOT NULL AND OverallQuality IS NOT NULL AND LotArea IS NOT NULL AND SalePrice IS NOT NULL
), m AS (
  SELECT g, count(*) AS n, var_pop(x1) AS a, covar_pop(x1, x2) AS b, covar_pop(x1, x3) AS c,
         var_pop(x2) AS d, covar_pop(x2, x3) AS e, var_pop(x3) AS f,
         covar_pop(x1, y) AS u, covar_pop(x2, y) AS v, covar_pop(x3, y) AS w, var_pop(y) AS vy,
         avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my
  FROM s GROUP BY g HAVING count(*) >= 10
), fit AS (
  SELECT *, a*(d*f - e*e) + b*(c*e - b*f) + c*(b*e - c*d) AS det,
         CASE WHEN a > 0 AND d > 0 AND f > 0 THEN
           abs((a*(d*f - e*e) + b*(c*e - b*f) + c*(b*e - c*d)) / (a*d*f)) > 1e-10 ELSE false END AS full_rank
  FROM m
), coef AS (
  SELECT *, (u*(d*f - e*e) + v*(c*e - b*f) + w*(b*e - c*d)) / det AS b1,
            (u*(c*e - b*f) + v*(a*f - c*c) + w*(b*c - a*e)) / det AS b2,
            (u*(b*e - c*d) + v*(b*c - a*e) + w*(a*d - b*b)) / det AS b3
  FROM fit
), first AS (SELECT *, CASE WHEN a > 0 THEN 1/a ELSE 0 END AS i1 FROM coef
), second AS (
  SELECT *, v - b*u*i1 AS v2, w - c*u*i1 AS w2, e - b*c*i1 AS e2, f - c*c*i1 AS f2,
         CASE WHEN d - b*b*i1 > 1e-10*d THEN 1/(d - b*b*i1) ELSE 0 END AS i2
  FROM first
), explained AS (
  SELECT *, u*u*i1 + v2*v2*i2 + CASE WHEN f2 - e2*e2*i2 > 1e-10*f THEN (w2 - e2*v2*i2)**2 / (f2 - e2*e2*i2) ELSE 0 END AS by_features
  FROM second
)
SELECT g AS {out_name}, n AS n_rows,
       CASE WHEN full_rank THEN my - b1*m1 - b2*m2 - b3*m3 END AS intercept,
       CASE WHEN full_rank THEN b1 END AS coef_living_area,
       CASE WHEN full_rank THEN b2 END AS coef_quality,
       CASE WHEN full_rank THEN b3 END AS coef_lot_area,
       CASE WHEN vy = 0 THEN 1.0 ELSE by_features / vy END AS r2
FROM explained
"""


NEIGHBORHOOD_MODELS_SQL = f"WITH {neighborhood_match_cte('house_records')}, " + _small_models("matched", "neighborhood", "neighborhood").strip()[5:]

YEARLY_MODELS_SQL = _small_models("(SELECT * FROM house_records WHERE YearSold IS NOT NULL)", "YearSold", "year_sold")

QUALITY_BY_RECORD_DATE_SQL = f"""
WITH codes AS (SELECT DISTINCT {NORMALIZE.format('code')} AS k FROM neighborhoods)
SELECT recorded_at::DATE AS record_date, count(*) AS n_rows,
       count(*) FILTER (WHERE SalePrice IS NULL) AS n_null_price,
       count(*) FILTER (WHERE LotFrontage = 'NA') AS n_na_lot_frontage,
       count(*) FILTER (WHERE c.k IS NULL) AS n_unmatched_neighborhood
FROM house_records h LEFT JOIN codes c ON {NORMALIZE.format('h.Neighborhood')} = c.k
GROUP BY 1
"""

PRICE_PER_AREA_SQL = f"""
WITH cur AS (
  SELECT * FROM house_records
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1
), sized AS (SELECT * FROM cur WHERE SalePrice IS NOT NULL AND LivingArea > 0),
{neighborhood_match_cte('sized')}
SELECT m.neighborhood, n.display_name, count(*) AS n_sales,
       sum(SalePrice::DOUBLE) / sum(LivingArea::DOUBLE) AS price_per_sqft,
       avg(SalePrice::DOUBLE / LivingArea) AS avg_price_per_sqft,
       min(SalePrice::DOUBLE / LivingArea) AS min_price_per_sqft,
       max(SalePrice::DOUBLE / LivingArea) AS max_price_per_sqft
FROM matched m LEFT JOIN neighborhoods n ON m.neighborhood = n.code
GROUP BY m.neighborhood, n.display_name
"""
