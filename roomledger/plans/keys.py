"""Identity keys and column defaults for hotel tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.identity import (append_with_ids, dense_ids, read_mark, store_mark,
                                           uuid_default)
from roomledger.sources.tables import Tables

# Room types appended by add_room_types, in list order: (type name, daily rate).
NEW_ROOM_TYPES = [("Стандарт", Decimal("3650.00")), ("Полулюкс", Decimal("5200.00"))]


def add_room_types(t: Tables, rows=NEW_ROOM_TYPES, mark_path: str | None = None,
                   out_path: str | None = None) -> DataFrame:
    """Append literal room types numbered after the highest id ever issued.

    The mark comes from the stored mark table, or else the highest id present.
    With ``out_path`` the extended table is written and the new mark stored
    after it, so a failed write never consumes ids.
    """
    spark = t.spark
    existing = t.room_types
    present_max = existing.select(F.max("room_type_id")).scalar()
    mark = read_mark(spark, mark_path, F.coalesce(present_max, F.lit(0).cast("bigint")))
    literal = spark.createDataFrame(
        [(i + 1, name, price) for i, (name, price) in enumerate(rows)],
        "_pos bigint, type_name string, price_day decimal(18,2)")
    result = append_with_ids(existing, literal, "room_type_id", mark)
    if out_path is not None:
        result.write.mode("errorifexists").parquet(out_path)
        result = spark.read.parquet(out_path)
        if mark_path is not None:
            store_mark(spark, mark_path, result.agg(F.max("room_type_id").alias("mark")))
    return result


def assign_stay_ids(t: Tables, high_water: int = 0, order=("check_in_date", "registration_card_id"),
                    mark_path: str | None = None) -> DataFrame:
    """Number stays high_water+1 .. high_water+n in ``order``; store h+n as the new mark."""
    numbered = dense_ids(t.registration_cards, list(order), start=high_water) \
        .select("registration_card_id", "new_id")
    if mark_path is not None:
        store_mark(t.spark, mark_path,
                   numbered.agg(F.coalesce(F.max("new_id"), F.lit(high_water)).alias("mark")))
    return numbered


def assign_employee_ids(t: Tables, out_path: str | None = None) -> DataFrame:
    """Employees loaded without their id column get random upper-case UUIDs.

    The ids are random, so they are written once (to ``out_path``) and read
    back before anything can refer to them.
    """
    staged = uuid_default(t.employees.drop("employee_id"), "employee_id")
    if out_path is None:
        return staged
    staged.write.mode("errorifexists").parquet(out_path)
    return t.spark.read.parquet(out_path)


ASSIGN_STAY_IDS_SQL = """
SELECT registration_card_id,
       row_number() OVER (ORDER BY check_in_date NULLS FIRST,
                          registration_card_id NULLS FIRST) AS new_id
FROM registration_cards
"""

ADD_ROOM_TYPES_SQL = """
SELECT room_type_id, type_name, price_day FROM room_types
UNION ALL
SELECT (SELECT max(room_type_id) FROM room_types) + pos, type_name,
       CAST(price_day AS DECIMAL(18,2))
FROM (VALUES (1, 'Стандарт', 3650.00), (2, 'Полулюкс', 5200.00)) v(pos, type_name, price_day)
"""
