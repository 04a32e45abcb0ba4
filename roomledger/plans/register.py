"""The guest register: loading its text extract, folding repeated records, linking accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.text import email_valid, fold, phone_ok
from roomledger.operators.components import connected_components
from roomledger.operators.quarantine import write_split
from roomledger.session import new_run_dir
from roomledger.sources.schemas import SCHEMAS
from roomledger.sources.tables import Tables

#: Columns of the extract that hold text to convert, and their types.
TYPED = {"passport_series": "int", "passport_number": "int", "issue_date": "date"}
_SHAPES = {"int": r"^-?[0-9]+\z", "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def converted(name: str) -> Column:
    """The typed value of a text column, spaces around it ignored; null if it does not convert."""
    text, kind = F.trim(F.col(name)), TYPED[name]
    return F.when(text.rlike(_SHAPES[kind]), text.try_cast(kind))


def load_guest_extract(t: Tables, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the extract as a typed table and a quarantine, in one pass; return both.

    A delivery counts once.  The quarantine holds rejected records as delivered,
    with the names of the columns that failed in ``failed_rules``.
    """
    columns = SCHEMAS["guest_extract"].fieldNames()
    failed = F.array_compact(F.array(*(
        F.when(F.col(name).isNotNull() & converted(name).isNull(), F.lit(name)) for name in TYPED)))
    rows = t.guest_extract.dropDuplicates(["delivery_id"]).withColumn("failed_rules", failed)
    delivered = F.when(F.size("failed_rules") > 0, F.struct(*TYPED))
    rows = rows.withColumn("as_delivered", delivered).withColumns({n: converted(n) for n in TYPED})
    accepted, rejected = write_split(rows, path, [*columns, "as_delivered"], t.spark)
    return accepted.select(columns), rejected.withColumns(
        {n: F.col("as_delivered")[n] for n in TYPED}).select(*columns, "failed_rules")


def guest_register_merge(t: Tables) -> DataFrame:
    """One record for deliveries that differ only in phone, with its earlier phones as history.

    Deliveries are first reduced to the last one of each phone, so a record that
    arrives very often is combined before the shuffle.
    """
    shared = [c for c in SCHEMAS["guest_extract"].fieldNames()
              if c not in ("delivery_id", "received_at", "phone")]
    last = t.guest_extract.groupBy(*shared, "phone").agg(
        F.max(F.struct("received_at", "delivery_id")).alias("last"))
    records = last.groupBy(*shared).agg(
        F.array_sort(F.collect_list(F.struct("last", "phone"))).alias("phones"))
    earlier = F.slice("phones", F.lit(1), F.size("phones") - 1)["phone"]
    first, rest = shared[:4], shared[4:]
    return records.select(*first, F.element_at("phones", -1)["phone"].alias("phone"), *rest,
                          F.array_compact(earlier).alias("previous_phones"))


def linked_guest_accounts(t: Tables) -> DataFrame:
    """Groups of guest ids that share a passport, phone or e-mail, also through others.

    Every holder of a value is linked to its smallest holder, so a value that
    many accounts share costs one link an account.
    """
    passport = F.concat_ws(" ", F.lit("passport"), "passport_series", "passport_number")
    values = F.array(
        F.when(F.col("passport_series").isNotNull() & F.col("passport_number").isNotNull(), passport),
        F.when(F.col("phone").isNotNull() & phone_ok("phone"), F.concat(F.lit("phone "), fold("phone"))),
        F.when(email_valid("email") == 1, F.concat(F.lit("email "), fold("email"))))
    held = t.guests.where("guest_id is not null").select(
        "guest_id", F.explode(F.array_compact(values)).alias("value")).distinct()
    # Dealt again after the aggregate: Spark splits a hot key only between plain exchanges.
    least = held.groupBy("value").agg(F.min("guest_id").alias("b"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("value", "b").hint("rebalance")
    path = new_run_dir(t.spark, "linked_guest_accounts") + "/links"
    held.join(least, "value").where("guest_id <> b").select(
        F.col("guest_id").alias("a"), "b").distinct().write.parquet(path)

    found = connected_components(t.spark.read.parquet(path))
    groups = t.guests.where("guest_id is not null").select("guest_id").distinct().join(
        found.withColumnRenamed("node", "guest_id"), "guest_id", "left").select(
        "guest_id", F.coalesce("component", "guest_id").alias("group_id"))
    sizes = found.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("n"))
    return groups.join(sizes.hint("rebalance"), "group_id", "left").select(
        "guest_id", "group_id", F.coalesce("n", F.lit(1)).cast("bigint").alias("accounts"))


LOAD_GUEST_EXTRACT_SQL = """
WITH d AS (
  SELECT DISTINCT *, trim(passport_series, ' ') AS s, trim(passport_number, ' ') AS n,
         trim(issue_date, ' ') AS i
  FROM guest_extract),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS s2,
    CASE WHEN regexp_full_match(n, '-?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS n2,
    CASE WHEN regexp_full_match(i, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(i AS DATE) END AS i2
  FROM d)
SELECT delivery_id, guest_id, first_name, last_name, middle_name, phone, email,
       s2 AS passport_series, n2 AS passport_number, i2 AS issue_date, issued_by, received_at
FROM c
WHERE (s IS NULL OR s2 IS NOT NULL) AND (n IS NULL OR n2 IS NOT NULL) AND (i IS NULL OR i2 IS NOT NULL)
"""

GUEST_REGISTER_MERGE_SQL = """
WITH p AS (
  SELECT guest_id, first_name, last_name, middle_name, email, passport_series, passport_number,
         issue_date, issued_by, phone, max({'r': received_at, 'd': delivery_id}) AS last
  FROM guest_extract GROUP BY ALL),
g AS (
  SELECT guest_id, first_name, last_name, middle_name, email, passport_series, passport_number,
         issue_date, issued_by, list(phone ORDER BY last) AS phones
  FROM p GROUP BY ALL)
SELECT guest_id, first_name, last_name, middle_name, phones[-1] AS phone, email, passport_series,
       passport_number, issue_date, issued_by, phones[:-2] AS previous_phones
FROM g
"""
