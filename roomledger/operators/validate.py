"""Constraint checks as DataFrame operators.

Spark does not enforce NOT NULL, CHECK, PRIMARY KEY or REFERENCES on Parquet
tables, so each constraint becomes a job that returns its violations.

* Row rules (nullability, shapes, ranges, lengths, lists) are evaluated
  together in one projection per table: each row yields an array of the
  rules it fails, which is exploded.  Clean rows are dropped by a single
  filter first, so the array is only built for failing rows.
* Key rules aggregate on the key (map-side partial counts keep a hot key
  cheap) and keep counts above one.
* References are left-anti joins from child to parent keys; Spark broadcasts
  the parent when it measures it small.  Parents that grow with their children
  are shuffled and hashed, with AQE splitting a skewed child key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Failure:
    """One row rule: ``fails`` is true on a violating row; ``fields`` are reported."""

    fails: Column
    fields: dict[str, Column]


def any_true(conds: Sequence[Column]) -> Column:
    """True when any condition is true (NULL counts as false)."""
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def explode_failures(df: DataFrame, failures: Sequence[Failure]) -> DataFrame:
    """One output row per (input row, failed rule), all rules in one pass.

    Every ``Failure`` must report the same field names and types.
    """
    if not failures:
        raise ValueError("no rules given")
    names = list(failures[0].fields)
    any_fail = F.lit(False)
    items = []
    for f in failures:
        cond = F.coalesce(f.fails, F.lit(False))
        any_fail = any_fail | cond
        items.append(F.when(cond, F.struct(*[f.fields[n].alias(n) for n in names])))
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (df.where(any_fail)
            .select(F.explode(found).alias("_failure"))
            .select(*[F.col(f"_failure.{n}").alias(n) for n in names]))


def failed_rule_names(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules (name → failing condition) a row breaks."""
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]),
        lambda x: x.isNotNull())


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Primary-key breaches: values held by several rows, and the NULL key if present."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | F.col(key).isNull()))


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                    ignore_case: bool = False, many: bool = False) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (repeats kept).

    ``many`` says that the parent table grows with the child table.  Tasks then
    hold their share of its keys and let the child rows pass, which takes far
    less memory than sorting those.
    """
    ref = F.col(child_col)
    pkey = F.col(parent_col)
    if ignore_case:
        ref, pkey = F.lower(ref), F.lower(pkey)
    parents = parent.select(pkey.alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    if many:
        parents = parents.hint("shuffle_hash")
    return (child.where(F.col(child_col).isNotNull())
            .join(parents, ref == F.col("_parent_key"), "left_anti"))


def rows_differ_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not all identical (one row per such key).

    Counts distinct whole rows per key with two hash aggregates; both combine
    map-side, so a key or a row with very many copies stays cheap.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
            .where(F.col("_variants") > 1)
            .select(key))
