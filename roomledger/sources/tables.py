"""Reading hotel tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roomledger.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """Lazy accessor for the tables of one data folder.

    ``overrides`` replaces a table by a DataFrame (a job's earlier output, a
    test fixture); everything else is read from ``base_dir`` on first use.
    """

    spark: SparkSession
    base_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.overrides:
            self.overrides[name] = read_table(self.spark, self.base_dir, name)
        return self.overrides[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir", "overrides"):
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, merged)
