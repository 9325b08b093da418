"""DuckDB statements of what the profiling jobs return (used by the tests)."""

from parcelframe.plans.sql_parts import (
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_STRING_COLUMNS,
    RECORD_COLUMNS,
    REFINED_COLUMNS,
    REFINED_TYPES,
    STRING_COLUMNS,
    all_valid,
    q,
    refined_cte,
    valid,
)
from parcelframe.schema import LABEL_COLUMN

_R = refined_cte()

REFINED_SHAPE_SQL = f"""WITH {_R}
SELECT count(*) AS n_rows, {len(REFINED_COLUMNS)} AS n_columns, {len(STRING_COLUMNS)} AS n_categorical,
       {len([c for c in REFINED_COLUMNS if REFINED_TYPES[c] in ('int', 'bigint')])} AS n_integer,
       {len([c for c in REFINED_COLUMNS if REFINED_TYPES[c] == 'float'])} AS n_floating,
       {len(NUMERIC_COLUMNS)} AS n_numeric
FROM refined"""

DISTINCT_STRING_VALUES_SQL = f"WITH {_R} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {q(c)}) + max(CASE WHEN {q(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct FROM refined"
    for c in STRING_COLUMNS
)

REFINED_NULL_AUDIT_SQL = f"WITH {_R} SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {q(c)} IS NULL) AS {q(c)}" for c in REFINED_COLUMNS
) + " FROM refined"

NULLS_PER_DROP_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null "
    f"FROM house_records GROUP BY source_file"
    for c in RECORD_COLUMNS
    if c != "source_file"
)

_CLASS = {"int": "integer", "bigint": "integer", "float": "floating", "string": "categorical", "timestamp_ntz": "other"}

REFINED_COLUMN_PROFILE_SQL = f"WITH {_R} " + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{REFINED_TYPES[c]}' AS data_type, '{_CLASS[REFINED_TYPES[c]]}' AS type_class, "
    f"count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, "
    + (
        f"(count(DISTINCT {q(c)}) + max(CASE WHEN {q(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT"
        if REFINED_TYPES[c] == "string"
        else "NULL::BIGINT"
    )
    + " AS n_distinct FROM refined"
    for i, c in enumerate(REFINED_COLUMNS)
)

NUMERIC_SUMMARY_SQL = f"WITH {_R} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, "
    f"min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN {valid(c)} THEN {q(c)}::DOUBLE END AS v FROM refined)"
    for c in NUMERIC_COLUMNS
)


def _corr(x: str, y: str) -> str:
    if x == y:
        return "(1.0 + 0 * count(*))"
    return (
        f"CASE WHEN count(*) >= 2 AND var_pop({q(x)}::DOUBLE) > 0 AND var_pop({q(y)}::DOUBLE) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_pop({q(x)}::DOUBLE, {q(y)}::DOUBLE) / sqrt(var_pop({q(x)}::DOUBLE) * var_pop({q(y)}::DOUBLE)))) END"
    )


_COMPLETE = f"complete AS (SELECT * FROM refined WHERE {all_valid(NUMERIC_COLUMNS)})"

CORRELATION_MATRIX_SQL = f"WITH {_R}, {_COMPLETE} " + " UNION ALL ".join(
    f"SELECT '{x}' AS column_name, " + ", ".join(f"{_corr(x, y)} AS {q(y)}" for y in NUMERIC_COLUMNS) + " FROM complete"
    for x in NUMERIC_COLUMNS
)

CORRELATION_CELLS_SQL = f"WITH {_R}, {_COMPLETE} " + " UNION ALL ".join(
    f"SELECT '{x}' AS column_x, '{y}' AS column_y, {_corr(x, y)} AS correlation FROM complete"
    for x in NUMERIC_COLUMNS
    for y in NUMERIC_COLUMNS
)


def _pair_corr(c: str, label: str) -> str:
    both = f"{valid(c)} AND {valid(label)}"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_pairs, "
        f"CASE WHEN count(*) >= 2 AND var_pop({q(c)}::DOUBLE) > 0 AND var_pop({q(label)}::DOUBLE) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_pop({q(c)}::DOUBLE, {q(label)}::DOUBLE) / sqrt(var_pop({q(c)}::DOUBLE) * var_pop({q(label)}::DOUBLE)))) END AS correlation "
        f"FROM refined WHERE {both}"
    )


LABEL_CORRELATION_RANKING_SQL = (
    f"WITH {_R}, c AS ({' UNION ALL '.join(_pair_corr(c, LABEL_COLUMN) for c in FEATURE_COLUMNS)}) "
    "SELECT column_name, n_pairs, correlation, "
    "row_number() OVER (ORDER BY correlation IS NULL, abs(correlation) DESC, column_name::BLOB)::INT AS rank FROM c"
)

_MISSING_ALL = " OR ".join(f"NOT {valid(c)}" for c in FEATURE_COLUMNS + [LABEL_COLUMN])

FEATURE_MISSINGNESS_SQL = f"WITH {_R} " + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT {valid(c)}) AS n_missing, "
        f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE NOT {valid(c)}))::DOUBLE / count(*) END AS share_missing FROM refined"
        for c in FEATURE_COLUMNS + [LABEL_COLUMN]
    ]
    + [
        f"SELECT 'ALL' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {_MISSING_ALL}) AS n_missing, "
        f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {_MISSING_ALL}))::DOUBLE / count(*) END AS share_missing FROM refined"
    ]
)

NA_SENTINEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {q(c)} = 'NA') AS n_na, "
    f"count(*) FILTER (WHERE {q(c)} <> 'NA' AND upper(trim({q(c)})) = 'NA') AS n_na_variant, "
    f"count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null FROM house_records"
    for c in RAW_STRING_COLUMNS
)


def _profile_row(i: int, c: str) -> str:
    kind = REFINED_TYPES[c]
    distinct = (
        f"(count(DISTINCT {q(c)}) + max(CASE WHEN {q(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT" if kind == "string" else "NULL::BIGINT"
    )
    if c == LABEL_COLUMN:
        corr = "1.0"
    elif kind in ("int", "float"):
        both = f"{valid(c)} AND {valid(LABEL_COLUMN)}"
        x, y = f"CASE WHEN {both} THEN {q(c)}::DOUBLE END", f"CASE WHEN {both} THEN {q(LABEL_COLUMN)}::DOUBLE END"
        corr = (
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})))) END"
        )
    else:
        corr = "NULL::DOUBLE"
    return (
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{kind}' AS data_type, '{_CLASS[kind]}' AS type_class, "
        f"count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, {distinct} AS n_distinct, {corr} AS corr_sale_price FROM refined"
    )


REFINED_PROFILE_SQL = f"WITH {_R} " + " UNION ALL ".join(_profile_row(i, c) for i, c in enumerate(REFINED_COLUMNS))
