"""DuckDB statements of what the model-input jobs return (used by the tests)."""

from parcelframe.plans.sql_parts import FEATURE_COLUMNS, all_valid, bucket, q, refined_cte

_FEATURES = "[" + ", ".join(f"{q(c)}::DOUBLE" for c in FEATURE_COLUMNS) + "]"

MODEL_INPUT_SQL = (
    f"WITH {refined_cte(keep_id=True)} SELECT Id, {_FEATURES} AS features, SalePrice::DOUBLE AS SalePrice "
    f"FROM refined WHERE {all_valid(FEATURE_COLUMNS + ['SalePrice'])}"
)

FEATURE_ARRAYS_SQL = (
    f"WITH {refined_cte(keep_id=True)} SELECT Id, source_file, recorded_at, {_FEATURES} AS features "
    f"FROM refined WHERE {all_valid(FEATURE_COLUMNS)}"
)

KEYED_SPLIT_SQL = f"SELECT Id, source_file, recorded_at, {bucket()}::INT AS bucket, {bucket()} < 8000 AS is_train FROM house_records"

_DRIFT_FEATURES = [c for c in FEATURE_COLUMNS if c != "YearSold"]

FEATURE_DRIFT_BY_YEAR_SQL = (
    f"WITH {refined_cte()}, rows AS (SELECT * FROM refined WHERE {all_valid(FEATURE_COLUMNS + ['SalePrice'])}), "
    "overall AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, avg({q(c)}::DOUBLE) AS overall_mean, stddev_pop({q(c)}::DOUBLE) AS sd FROM rows"
        for c in _DRIFT_FEATURES
    ) + "), yearly AS (" + " UNION ALL ".join(
        f"SELECT YearSold AS year_sold, '{c}' AS feature, count(*) AS n_rows, avg({q(c)}::DOUBLE) AS mean FROM rows GROUP BY 1"
        for c in _DRIFT_FEATURES
    ) + ") SELECT y.year_sold, y.feature, y.n_rows, y.mean, o.overall_mean, "
    "CASE WHEN o.sd > 0 THEN (y.mean - o.overall_mean) / o.sd END AS shift_sd "
    "FROM yearly y JOIN overall o USING (feature)"
)
