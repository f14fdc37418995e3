"""Access to the input tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rankforge.sources.tables import CATEGORY, NUMERIC, catalog_entries, read_table


class Inputs:
    """The tables of the folder ``base``: ``train_features``, ``test_features``,
    ``train_labels``, ``feature_catalog``, ``member_predictions``, ``trial_log``,
    ``blend_weights``, ``repeat_predictions`` and ``submissions``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def train(self) -> DataFrame:
        return self.table("train_features")

    @property
    def test(self) -> DataFrame:
        return self.table("test_features")

    @property
    def labels(self) -> DataFrame:
        return self.table("train_labels")

    @property
    def catalog(self) -> DataFrame:
        return self.table("feature_catalog")

    @property
    def predictions(self) -> DataFrame:
        return self.table("member_predictions")

    @property
    def trial_log(self) -> DataFrame:
        return self.table("trial_log")

    @property
    def blend_weights(self) -> DataFrame:
        return self.table("blend_weights")

    @property
    def repeat_predictions(self) -> DataFrame:
        return self.table("repeat_predictions")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @cached_property
    def entries(self) -> list[tuple[str, str]]:
        return catalog_entries(self.catalog)

    @property
    def features(self) -> list[str]:
        return [f for f, _ in self.entries]

    @property
    def numerics(self) -> list[str]:
        return [f for f, t in self.entries if t == NUMERIC]

    @property
    def categories(self) -> list[str]:
        return [f for f, t in self.entries if t == CATEGORY]
