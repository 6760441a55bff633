"""Reading the input tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Names of the input tables, one Parquet file each in a data folder.
LEGACY_EXTRACTS = "notif_legacy"
RECENT_EXTRACTS = "notif_recent"
MUNICIPALITIES = "municipalities"
FACILITIES = "facilities"
POPULATIONS = "populations"
BOUNDARIES = "boundaries"
TRACTS = "tracts"
PATIENTS = "patients"
BIRTHS = "births"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Inputs:
    """The raw tables of one data folder, read lazily and at most once each."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def legacy(self) -> DataFrame:
        return self.table(LEGACY_EXTRACTS)

    @property
    def recent(self) -> DataFrame:
        return self.table(RECENT_EXTRACTS)

    @property
    def municipalities(self) -> DataFrame:
        return self.table(MUNICIPALITIES)

    @property
    def facilities(self) -> DataFrame:
        return self.table(FACILITIES)

    @property
    def populations(self) -> DataFrame:
        return self.table(POPULATIONS)

    @property
    def boundaries(self) -> DataFrame:
        return self.table(BOUNDARIES)

    @property
    def tracts(self) -> DataFrame:
        return self.table(TRACTS)

    @property
    def patients(self) -> DataFrame:
        return self.table(PATIENTS)

    @property
    def births(self) -> DataFrame:
        return self.table(BIRTHS)
