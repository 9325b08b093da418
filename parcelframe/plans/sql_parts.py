"""Fragments of DuckDB SQL shared by the reference statements of the jobs.

The statements restate, over the stored tables, what each job returns; the
tests run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from parcelframe.schema import ID_COLUMN, LABEL_COLUMN, NUMERIC_TEXT_COLUMNS, SALE_RECORD_FIELDS

RECORD_COLUMNS = [name for name, _ in SALE_RECORD_FIELDS] + ["source_file", "recorded_at"]
RECORD_TYPES = dict(SALE_RECORD_FIELDS) | {"source_file": "string", "recorded_at": "timestamp_ntz"}
REFINED_COLUMNS = [c for c in RECORD_COLUMNS if c != ID_COLUMN]
REFINED_TYPES = {c: ("float" if c in NUMERIC_TEXT_COLUMNS else RECORD_TYPES[c]) for c in RECORD_COLUMNS}
INT_COLUMNS = [c for c in REFINED_COLUMNS if REFINED_TYPES[c] == "int"]
FLOAT_COLUMNS = list(NUMERIC_TEXT_COLUMNS)
NUMERIC_COLUMNS = INT_COLUMNS + FLOAT_COLUMNS
FEATURE_COLUMNS = [c for c in INT_COLUMNS if c != LABEL_COLUMN] + FLOAT_COLUMNS
STRING_COLUMNS = [c for c in REFINED_COLUMNS if REFINED_TYPES[c] == "string"]
RAW_STRING_COLUMNS = [c for c in RECORD_COLUMNS if RECORD_TYPES[c] == "string"]


def q(name: str) -> str:
    """Double-quoted identifier."""
    return '"' + name.replace('"', '""') + '"'


def refine_expr(c: str) -> str:
    return f"TRY_CAST(CASE WHEN {q(c)} = 'NA' THEN '0.0' ELSE {q(c)} END AS FLOAT)"


def refined_cte(keep_id: bool = False, source: str = "house_records") -> str:
    """``refined AS (...)``: NA becomes 0.0 then float in the three numeric text columns."""
    replace = ", ".join(f"{refine_expr(c)} AS {q(c)}" for c in NUMERIC_TEXT_COLUMNS)
    exclude = "" if keep_id else f" EXCLUDE ({ID_COLUMN})"
    return f"refined AS (SELECT *{exclude} REPLACE ({replace}) FROM {source})"


def valid(c: str) -> str:
    """Neither NULL nor NaN."""
    return f"({q(c)} IS NOT NULL AND NOT isnan({q(c)}::DOUBLE))"


def all_valid(cols: list[str]) -> str:
    return " AND ".join(valid(c) for c in cols)


def bucket(key: str = "Id", seed: int = 42) -> str:
    """The keyed-split bucket of a key."""
    return f"(('0x' || substr(md5('{seed}:' || {q(key)}::VARCHAR), 1, 8))::BIGINT % 10000)"


NORMALIZE = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"


def neighborhood_match_cte(source: str, raw: str = "Neighborhood") -> str:
    """``codes`` and ``matched AS (...)``: source rows, ``raw`` replaced by ``neighborhood``,
    the listed code it matches after trimming and ignoring case."""
    return (
        f"codes AS (SELECT {NORMALIZE.format('code')} AS k, min(code) AS matched_code FROM neighborhoods GROUP BY 1), "
        f"matched AS (SELECT s.* EXCLUDE ({q(raw)}), c.matched_code AS neighborhood FROM {source} s "
        f"LEFT JOIN codes c ON {NORMALIZE.format('s.' + q(raw))} = c.k)"
    )
