"""The profile kept as summaries of files against exact counts over all rows."""

import numpy as np

from parcelframe.operators.cleaning import refine_records
from parcelframe.plans.profiles import profile_arriving_files
from parcelframe.session import new_work_dir
from parcelframe.sources.profile_store import ProfileStore


def test_profile_grows_with_files(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/house_records.parquet")
    early = records.filter("crc32(cast(source_file AS binary)) % 2 = 0")
    # The second arrival brings the early files again; they must not count twice.
    profile = profile_arriving_files(spark, [early, records], new_work_dir(spark, "profile-test")).toPandas()
    rows = refine_records(records).toPandas()
    months = rows.recorded_at.dt.strftime("%Y-%m")
    assert len(profile) == months.nunique() * len(rows.columns)
    nulls = {c: refine_records(records).filter(f"`{c}` IS NULL").select("recorded_at").toPandas().recorded_at.dt.strftime("%Y-%m") for c in ("SalePrice", "LotFrontage", "Remarks")}
    for month in sorted(months.unique())[::12] + [months.max()]:
        shown = profile[profile.record_month == month].set_index("column_name")
        so_far = rows[months <= month]
        assert (shown.n_rows == len(so_far)).all()
        for c, at in nulls.items():
            assert shown.n_null[c] == (at <= month).sum()
        for c in rows.columns:
            assert abs(shown.approx_distinct[c] - so_far[c].nunique()) <= max(1, 0.05 * so_far[c].nunique())
        for c in ("SalePrice", "LotFrontage", "PoolArea"):
            values = np.sort(so_far[c].dropna().to_numpy(float))
            slack = max(1, 0.01 * len(values))
            assert np.searchsorted(values, shown.approx_median[c]) - slack <= len(values) / 2 <= np.searchsorted(values, shown.approx_median[c], "right") + slack
    assert profile[profile.column_name == "Remarks"].approx_median.isna().all()


def test_profile_of_no_files(spark, odd_dir):
    store = ProfileStore(spark, new_work_dir(spark, "profile-test"))
    assert store.by_month().count() == 0
    store.add(refine_records(spark.read.parquet(f"{odd_dir}/house_records.parquet").limit(0)))
    assert store.by_month().count() == 0
