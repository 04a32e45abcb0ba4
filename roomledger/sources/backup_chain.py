"""Backups that store only what changed since the backup before.

Each table is cut into ranges of one column.  Every range has a row count and a
content hash, and a table's own are their sums.  To back up a changed state, its
hashes are compared with those of the backup before, first by table and then by
range; only the rows of ranges that differ are compared, and only rows to add or to
remove are stored.  A chain of such backups starts with a full one.

A state is restored by applying the chain, and accepted only if every range then has
the hash that was recorded when it was backed up.  So a damaged or missing part of any
backup of the chain is noticed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.quarantine import repeated
from roomledger.session import run_concurrently
from roomledger.sources.snapshot import content_measures

MANIFEST = "_manifest"
_MANIFEST = "table_name string, before string, changed boolean, rows_added bigint, rows_removed bigint"
_RANGE = "_range"
_SURPLUS = "_surplus"


class DamagedBackup(RuntimeError):
    """A backup, or one that it builds on, does not hold what was stored."""


@dataclass(frozen=True)
class Backup:
    """A backup's folder, and the column that cuts each table into ranges (default: its first)."""

    spark: SparkSession
    folder: str
    columns: dict[str, str]

    def read(self, table: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}/{part}")

    def manifest(self) -> dict:
        """The record of each table; written last, so an unfinished backup has none."""
        rows = self.spark.read.schema(_MANIFEST).json(f"{self.folder}/{MANIFEST}").collect()
        return {row.table_name: row for row in rows}

    def finish(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("errorifexists").json(
            f"{self.folder}/{MANIFEST}")

    def ranged(self, rows: DataFrame, table: str) -> DataFrame:
        """``rows`` with the name of the range that each belongs to."""
        column = self.columns.get(table, rows.columns[0])
        return rows.withColumn(_RANGE, _range_of(F.col(column), dict(rows.dtypes)[column]))

    def measured(self, rows: DataFrame, table: str) -> DataFrame:
        """The row count and content hash of each range."""
        return self.ranged(rows, table).groupBy(_RANGE).agg(*content_measures(rows))

    def row_count(self, table: str) -> int:
        """The table's number of rows when it was backed up."""
        return self.read(table, "ranges").agg(F.sum("row_count")).first()[0] or 0


def _range_of(column: Column, kind: str) -> Column:
    """Months for days and times, 4096 neighbouring numbers, or two first letters; empty text for null."""
    if kind in ("date", "timestamp_ntz", "timestamp"):
        name = F.date_format(column, "yyyy-MM")
    elif kind in ("bigint", "int"):
        name = F.shiftright(column, 12).cast("string")
    else:
        name = F.substring(column.cast("string"), 1, 2)
    return F.coalesce(name, F.lit(""))


def surplus_of(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each different row whose number is not the same in both, and how many more ``new`` has (or less, below 0)."""
    both = new.withColumn(_SURPLUS, F.lit(1)).unionByName(old.withColumn(_SURPLUS, F.lit(-1)))
    return both.groupBy(*new.columns).agg(F.sum(_SURPLUS).alias(_SURPLUS)).where(F.col(_SURPLUS) != 0)


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """The names of the ranges that are not the same in both; each side is computed once."""
    return surplus_of(one, other).select(_RANGE).distinct()


def full_backup(spark: SparkSession, tables: dict[str, DataFrame], folder: str, columns: dict[str, str]) -> Backup:
    """Store all tables whole in a new folder."""
    backup = Backup(spark, folder, columns)

    def store(table: str) -> tuple:
        tables[table].write.mode("errorifexists").parquet(f"{folder}/{table}/rows")
        backup.measured(backup.read(table, "rows"), table).write.parquet(f"{folder}/{table}/ranges")
        return table, None, True, None, None

    backup.finish([*run_concurrently({name: lambda name=name: store(name) for name in tables}).values()])
    return backup


def backup_changes(tables: dict[str, DataFrame], before: Backup, folder: str) -> Backup:
    """Store in a new folder only what makes the tables differ from the backup ``before``."""
    backup, chain = Backup(before.spark, folder, before.columns), chain_of(before)

    def store(table: str) -> tuple:
        backup.measured(tables[table], table).write.parquet(f"{folder}/{table}/ranges")
        differ = differing_ranges(backup.read(table, "ranges"), before.read(table, "ranges"))
        if differ.isEmpty():
            return table, before.folder, False, 0, 0
        differ.write.parquet(f"{folder}/{table}/differ")
        differ = backup.read(table, "differ")
        new, old = (backup.ranged(rows, table).join(differ, _RANGE, "left_semi").drop(_RANGE)
                    for rows in (tables[table], state(chain, table)))
        surplus = surplus_of(new, old).persist(StorageLevel.DISK_ONLY)
        parts = {"added": F.col(_SURPLUS), "removed": -F.col(_SURPLUS)}
        counts = surplus.agg(*(F.coalesce(F.sum(F.greatest(times, F.lit(0))), F.lit(0)) for times in parts.values()))
        rows_added, rows_removed = counts.first()
        for part, times in parts.items():
            repeated(surplus.where(times > 0), times).drop(_SURPLUS).write.parquet(f"{folder}/{table}/{part}")
        surplus.unpersist()
        return table, before.folder, True, rows_added, rows_removed

    backup.finish([*run_concurrently({name: lambda name=name: store(name) for name in tables}).values()])
    return backup


def chain_of(backup: Backup) -> list[tuple[Backup, dict]]:
    """The full backup, then each later one up to ``backup``, with their manifests."""
    records = backup.manifest()
    before = next((record.before for record in records.values()), None)
    earlier = [] if before is None else chain_of(Backup(backup.spark, before, backup.columns))
    return [*earlier, (backup, records)]


def state(chain: list[tuple[Backup, dict]], table: str) -> DataFrame:
    """The rows of a table as they were backed up, from the whole chain; not verified."""
    rows = chain[0][0].read(table, "rows")
    for backup, records in chain[1:]:
        if not records[table].changed:
            continue
        differ, removed, added = (backup.read(table, part) for part in ("differ", "removed", "added"))
        if records[table].rows_removed:  # else the rows before stay as they are, and are read once
            ranged = backup.ranged(rows, table)
            kept = ranged.join(differ, _RANGE, "left_anti").drop(_RANGE)
            rows = kept.unionByName(ranged.join(differ, _RANGE, "left_semi").drop(_RANGE).exceptAll(removed))
        rows = rows.unionByName(added)
    return rows


def restore(backup: Backup, folder: str) -> dict[str, DataFrame]:
    """Write all tables of a backup to a new folder; refuse if one is not what was backed up."""
    def one(table: str) -> DataFrame:
        try:
            state(chain, table).write.mode("errorifexists").parquet(f"{folder}/{table}")
            rows = backup.spark.read.parquet(f"{folder}/{table}")
            sound = differing_ranges(backup.measured(rows, table), backup.read(table, "ranges")).isEmpty()
        except Exception as error:  # a lost file, or one that cannot be read
            raise DamagedBackup(f"{table} cannot be restored from {backup.folder}") from error
        if not sound:
            raise DamagedBackup(f"{table} is not what was backed up in {backup.folder}")
        return rows

    try:
        chain = chain_of(backup)
    except Exception as error:
        raise DamagedBackup(f"{backup.folder}, or a backup before it, has no manifest") from error
    return run_concurrently({name: lambda name=name: one(name) for name in chain[-1][1]})
