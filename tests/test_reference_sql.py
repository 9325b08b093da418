"""Each job against its DuckDB reference statement, on the small tables and on the odd ones."""

import pytest

from parcelframe.plans import (
    comparables,
    comparables_sql,
    history,
    history_sql,
    neighborhoods,
    neighborhoods_sql,
    price_model,
    price_model_sql,
    profiles,
    profiles_sql,
    records,
    records_sql,
)
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (records.replace_na_sentinel, records_sql.NA_REPLACED_RECORDS_SQL),
    (records.cast_numeric_text, records_sql.NUMERIC_TEXT_AS_FLOAT_SQL),
    (records.drop_identifier, records_sql.RECORDS_WITHOUT_ID_SQL),
    (records.select_columns_nocase, records_sql.CASE_FOLDED_PROJECTION_SQL),
    (records.rename_prediction_columns, records_sql.LABEL_RENAMED_RECORDS_SQL),
    (records.select_numeric_columns, records_sql.NUMERIC_PROJECTION_SQL),
    (records.column_classes, records_sql.COLUMN_CLASSES_SQL),
    (records.preview_rows, records_sql.FIRST_RECORDS_SQL),
    (records.write_refined_parquet, records_sql.REFINED_RECORDS_SQL),
    (records.read_refined_parquet, records_sql.REFINED_INT_COLUMNS_SQL),
    (records.write_refined_by_sale_year, records_sql.REFINED_BY_YEAR_SQL),
    (profiles.table_shape, profiles_sql.REFINED_SHAPE_SQL),
    (profiles.categorical_cardinality, profiles_sql.DISTINCT_STRING_VALUES_SQL),
    (profiles.null_counts, profiles_sql.REFINED_NULL_AUDIT_SQL),
    (profiles.null_counts_by_drop, profiles_sql.NULLS_PER_DROP_SQL),
    (profiles.column_profile, profiles_sql.REFINED_COLUMN_PROFILE_SQL),
    (profiles.numeric_column_summary, profiles_sql.NUMERIC_SUMMARY_SQL),
    (profiles.correlation_matrix, profiles_sql.CORRELATION_MATRIX_SQL),
    (profiles.correlation_pairs, profiles_sql.CORRELATION_CELLS_SQL),
    (profiles.correlation_with_label, profiles_sql.LABEL_CORRELATION_RANKING_SQL),
    (profiles.feature_missingness, profiles_sql.FEATURE_MISSINGNESS_SQL),
    (profiles.na_sentinel_counts, profiles_sql.NA_SENTINEL_COUNTS_SQL),
    (profiles.profile_refined_table, profiles_sql.REFINED_PROFILE_SQL),
    (history.dedupe_repeated_records, history_sql.DISTINCT_RECORDS_SQL),
    (history.current_house_records, history_sql.CURRENT_VERSIONS_SQL),
    (history.sale_record_versions, history_sql.VERSION_INTERVALS_SQL),
    (history.id_conflict_report, history_sql.ID_CONFLICTS_SQL),
    (history.merge_counts_per_drop, history_sql.UPSERT_COUNTS_SQL),
    (history.late_records_by_month, history_sql.LATE_RECORDS_SQL),
    (neighborhoods.validate_neighborhood_codes, neighborhoods_sql.CODE_VALIDATION_SQL),
    (neighborhoods.price_summary_by_neighborhood, neighborhoods_sql.CURRENT_PRICE_SUMMARY_SQL),
    (neighborhoods.price_correlation_by_neighborhood, neighborhoods_sql.PRICE_CORRELATION_BY_NEIGHBORHOOD_SQL),
    (neighborhoods.neighborhood_price_models, neighborhoods_sql.NEIGHBORHOOD_MODELS_SQL),
    (neighborhoods.yearly_price_models, neighborhoods_sql.YEARLY_MODELS_SQL),
    (neighborhoods.price_per_area_by_neighborhood, neighborhoods_sql.PRICE_PER_AREA_SQL),
    (price_model.drift_of_feature_means_by_year, price_model_sql.FEATURE_DRIFT_BY_YEAR_SQL),
    (price_model.training_frame, price_model_sql.MODEL_INPUT_SQL),
    (price_model.assemble_feature_vectors, price_model_sql.FEATURE_ARRAYS_SQL),
    (price_model.keyed_train_test_split, price_model_sql.KEYED_SPLIT_SQL),
    (history.sales_figures_as_published, history_sql.PUBLISHED_FIGURES_SQL),
    (comparables.comparable_sales, comparables_sql.COMPARABLE_SALES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    df = job(spark, folder)
    cols, rows = duckdb_rows(folder, sql)
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, rows, cols)
