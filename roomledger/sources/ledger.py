"""Tables that change together, in runs that are published by one record each.

A run writes its tables to a folder of its own, which no reader opens until a
record names it.  So all tables of a run appear together or not at all: a run that
stopped half-way is never seen, and one that is done is found by its name and not
repeated.  A ledger has one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

RUNS = "_runs"
_RECORD = "number bigint, name string, folder string, tables array<string>"


class Ledger:
    """The published runs of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def runs(self) -> list[Row]:
        """One record for each published run, the earliest first."""
        try:
            return self.spark.read.schema(_RECORD).json(f"{self.folder}/{RUNS}").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def begin(self) -> Run:
        """A new run; what it writes stays unseen until it is published."""
        return Run(self, f"{self.folder}/run-{uuid.uuid4().hex[:12]}")

    def folders(self, table: str) -> list[str]:
        """Where the published runs wrote ``table``, the earliest first."""
        return list(dict.fromkeys(f"{run.folder}/{table}" for run in self.runs() if table in run.tables))

    def rows(self, table: str) -> DataFrame | None:
        """What all runs together wrote to ``table``; None if none did."""
        folders = self.folders(table)
        return self.spark.read.parquet(*folders) if folders else None

    def latest(self, table: str) -> DataFrame | None:
        """What the last run that wrote ``table`` made of it; None if none did."""
        folders = self.folders(table)
        return self.spark.read.parquet(folders[-1]) if folders else None


class Run:
    """Tables on their way into a ledger."""

    def __init__(self, ledger: Ledger, folder: str):
        self.ledger, self.folder, self.tables = ledger, folder, []

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` written as this run's ``table`` and read back."""
        rows.write.mode("errorifexists").parquet(path := f"{self.folder}/{table}")
        self.tables.append(table)
        return self.ledger.spark.read.schema(rows.schema).parquet(path)

    def publish(self, names: Sequence[str]) -> None:
        """Let readers see what was written, under the name of each run that it covers.

        All records are in one file, which appears whole.
        """
        number = max((run.number for run in self.ledger.runs()), default=0)
        records = [(number + i, name, self.folder, self.tables) for i, name in enumerate(names, 1)]
        self.ledger.spark.createDataFrame(records, _RECORD).coalesce(1).write.mode("append").json(
            f"{self.ledger.folder}/{RUNS}")
