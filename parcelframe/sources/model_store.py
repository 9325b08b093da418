"""Stored price models: each version of a model stays as it was saved, and can be loaded to price with.

A version is one small file that holds all its terms, so readers see it whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.regression import LinearModel
from parcelframe.sources.files import read_written

TERMS = "position int, term string, estimate double, n_rows bigint, full_rank boolean"


class ModelStore:
    """Linear models by name and version number under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _terms(self) -> DataFrame:
        return read_written(self.spark, self.root, f"{TERMS}, model string, version bigint")

    def versions(self) -> dict[str, int]:
        """The newest version of every stored model."""
        return {r["model"]: r["version"] for r in self._terms().groupBy("model").agg(F.max("version").alias("version")).collect()}

    def save(self, name: str, model: LinearModel, version: int | None = None) -> int:
        """Store a model as its name's next version, or as the given one; returns the version.

        Saving a version again replaces it, which a job uses that repeats a step after a stop.
        """
        if version is None:
            version = self.versions().get(name, 0) + 1
        rows = [(k, term, float(estimate), model.n_rows, bool(model.full_rank)) for k, (term, estimate) in enumerate(model.terms())]
        self.spark.createDataFrame(rows, TERMS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/model={name}/version={version}")
        return version

    def load(self, name: str, version: int | None = None) -> LinearModel:
        """The given version of a model, by default its newest."""
        return self.load_all([name], version)[name]

    def load_all(self, names: list[str] | None = None, version: int | None = None) -> dict[str, LinearModel]:
        """The newest version of every stored model, or of those named."""
        terms = self._terms()
        if names is not None:
            terms = terms.filter(F.col("model").isin(names))
        if version is not None:
            terms = terms.filter(F.col("version") == version)
        newest: dict[str, tuple[int, list]] = {}
        for row in terms.collect():
            kept = newest.setdefault(row["model"], (row["version"], []))
            if row["version"] > kept[0]:
                kept = newest[row["model"]] = (row["version"], [])
            if row["version"] == kept[0]:
                kept[1].append(row)
        for name in names or []:
            if name not in newest:
                raise KeyError(f"no stored model {name!r}")
        return {name: _as_model(sorted(rows, key=lambda r: r["position"])) for name, (_, rows) in newest.items()}


def _as_model(rows: list) -> LinearModel:
    intercept, *others = rows
    return LinearModel([r["term"] for r in others], [r["estimate"] for r in others], intercept["estimate"], intercept["n_rows"], intercept["full_rank"])
