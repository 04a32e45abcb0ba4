"""Plan which rows to delete before the references between tables can be enforced.

A row without a parent goes in round 1, the rows that refer to it in round 2, and
so on.  No reference leads back to its own table, so the tables are taken parents
first: a row's round follows from its parents' rounds alone, and each table is read
once.
"""

from __future__ import annotations

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.session import new_run_dir
from roomledger.sources import schemas as S
from roomledger.sources.tables import Tables

Reference = tuple[str, str, str, str]  # child table, its column, parent table, its key


def _key(frame: DataFrame, column: str) -> Column:
    """Text keys compare ignoring letter case."""
    return F.lower(column) if dict(frame.dtypes)[column] == "string" else F.col(column)


def _rounds(child: DataFrame, references: Sequence[Reference], parents: dict[str, DataFrame]) -> DataFrame:
    """``child`` with the ``round`` that deletes each row; null where it stays."""
    found = []
    for number, (_, column, parent, _) in enumerate(references):
        key = f"_key_{number}"
        # Dealt anew after its aggregation, or Spark could not split a busy parent's children.
        keys = parents[parent].select(F.col("key").alias(key), F.coalesce("round", F.lit(0)).alias(f"_round_{number}")
                                      ).hint("rebalance")
        child = child.withColumn("_ref", _key(child, column)).join(keys, F.col("_ref") == F.col(key), "left")
        gone = F.col(f"_round_{number}")
        found.append(F.when(F.col("_ref").isNotNull(), F.when(gone.isNull(), 1).when(gone > 0, gone + 1)))
        child = child.withColumn(f"_found_{number}", found[-1]).drop("_ref", key, f"_round_{number}")
    names = [f"_found_{number}" for number in range(len(references))]
    return child.withColumn("round", F.array_min(F.array_compact(F.array(*names)))).drop(*names)


def rows_to_delete(t: Tables, references: Sequence[Reference], row_keys: dict[str, list[str]]) -> DataFrame:
    """(table_name, row_key, round) of every row that some broken reference, its own or a parent's, takes along.

    Repeated rows repeat.  A null reference refers to nothing.  Of several parent
    rows with one key, the first to go takes the children along.
    """
    needs: dict[str, set[str]] = {}
    for child, _, parent, _ in references:
        needs.setdefault(child, set()).add(parent)
        needs.setdefault(parent, set())
    folder = new_run_dir(t.spark, "cascade")
    parents: dict[str, DataFrame] = {}
    result = None
    for table in TopologicalSorter(needs).static_order():
        own = [r for r in references if r[0] == table]
        key = next((r[3] for r in references if r[2] == table), None)
        columns = dict.fromkeys([*row_keys[table], *(r[1] for r in own), *([key] if key else [])])
        rows = t[table].select(*columns)
        rows = _rounds(rows, own, parents) if own else rows.withColumn("round", F.lit(None).cast("int"))
        if key:  # its children ask for it more than once
            rows.groupBy(_key(rows, key).alias("key")).agg(F.min("round").alias("round")).where(
                "key is not null").write.parquet(path := f"{folder}/{table}")
            parents[table] = t.spark.read.parquet(path)
        if own:
            gone = rows.where("round is not null").select(
                F.lit(table).alias("table_name"),
                F.concat_ws("|", *(F.col(c).cast("string") for c in row_keys[table])).alias("row_key"), "round")
            result = gone if result is None else result.union(gone)
    return result


def cascade_delete_plan(t: Tables) -> DataFrame:
    """Every row of the hotel tables to delete before their eleven references hold."""
    return rows_to_delete(t, S.FOREIGN_KEYS, S.ROW_KEY)


def _cascade_sql() -> str:
    """Round by round: the rows with a broken reference, then those that refer to a deleted row."""
    def text(table: str) -> str:
        return " || '|' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in S.ROW_KEY[table])

    def link(column: str, key: str) -> str:
        return f"lower(CAST(p.{key} AS VARCHAR)) = lower(CAST(c.{column} AS VARCHAR))"

    tables = {child: [r for r in S.FOREIGN_KEYS if r[0] == child] for child, *_ in S.FOREIGN_KEYS}
    steps = [f"r0_{name} AS (SELECT *, NULL::INT AS round FROM {name})" for name in tables]
    for number in range(1, 5):
        for name, references in tables.items():
            broken = " OR ".join(
                f"(c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {link(column, key)}))"
                if number == 1 else f"EXISTS (SELECT 1 FROM r{number - 1}_{parent} p WHERE p.round = {number - 1} "
                                    f"AND {link(column, key)})"
                for _, column, parent, key in references if number == 1 or parent in tables)
            steps.append(f"r{number}_{name} AS (SELECT c.* REPLACE (CASE WHEN c.round IS NULL AND ({broken or 'false'}) "
                         f"THEN {number} ELSE c.round END AS round) FROM r{number - 1}_{name} c)")
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {text(name)} AS row_key, round FROM r4_{name} c WHERE round IS NOT NULL"
        for name in tables)


CASCADE_DELETE_PLAN_SQL = _cascade_sql()
