"""Bookings against each other and against the stays that followed.

A booking claims the nights from its start to the day before its end.  Claims
are spread over their nights, so that every comparison is an equality join on
(room, night) or (guest, night): a busy room or guest falls apart into days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.session import new_run_dir
from roomledger.sources.tables import Tables


def _claims(t: Tables, who: str) -> DataFrame:
    """Each reservation's distinct rooms or guests (``who``) with its dates."""
    dates = t.reservations.where("end_date > start_date").select(
        "reservation_id", "start_date", "end_date")
    return t.reservation_details.select("reservation_id", who).join(dates, "reservation_id").distinct()


def _by_night(claims: DataFrame) -> DataFrame:
    return claims.withColumn("night", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))))


def double_bookings(t: Tables) -> DataFrame:
    """Pairs of reservations that claim one room for the same nights.

    The first night of a clash is the one on which the later booking starts, so
    joining starts with claimed nights finds each pair once.
    """
    claims = _claims(t, "room_id")
    held = _by_night(claims).alias("held")
    starts = claims.alias("later")
    later_first = (F.col("held.start_date") < F.col("later.start_date")) | (
        F.col("held.reservation_id") < F.col("later.reservation_id"))
    return held.join(
        starts, (F.col("held.room_id") == F.col("later.room_id"))
        & (F.col("held.night") == F.col("later.start_date"))
        & (F.col("held.reservation_id") != F.col("later.reservation_id")) & later_first
    ).select(
        "held.room_id",
        F.least("held.reservation_id", "later.reservation_id").alias("reservation_id"),
        F.greatest("held.reservation_id", "later.reservation_id").alias("other_reservation_id"),
        F.col("held.night").alias("first_night"),
        F.datediff(F.least("held.end_date", "later.end_date"), "held.night").alias("nights"))


def no_show_report(t: Tables) -> DataFrame:
    """Per month: booked guests, those that arrived or not, stays, and stays without a booking."""
    booked = _claims(t, "guest_id")
    stays = t.registration_cards.select("guest_id", F.col("check_in_date").alias("night"))
    # Few of the nights see a stay begin.  Those are stored, so that all nights are dealt out only once.
    path = new_run_dir(t.spark, "no_shows")
    _by_night(booked).select("reservation_id", "guest_id", "start_date", "night").join(
        stays.groupBy("guest_id", "night").agg(F.count("*").alias("stays")).hint("rebalance"),
        ["guest_id", "night"]).write.parquet(path)
    met = t.spark.read.parquet(path)
    arrived = met.select("reservation_id", "guest_id", "start_date").distinct()
    expected = met.select("guest_id", "night", "stays").distinct()

    def monthly(rows: DataFrame, day: str, **counts) -> DataFrame:
        names = ("booked", "arrived", "stays", "walk_ins")
        return rows.groupBy(F.trunc(day, "month").alias("month")).agg(
            *(counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names))

    one = F.count(F.lit(1))
    total = (monthly(booked, "start_date", booked=one)
             .union(monthly(arrived, "start_date", arrived=one))
             .union(monthly(stays, "night", stays=one, walk_ins=one))
             .union(monthly(expected, "night", walk_ins=-F.sum("stays"))))
    return total.where("month is not null").groupBy("month").agg(
        F.sum("booked").alias("booked"), F.sum("arrived").alias("arrived"),
        (F.sum("booked") - F.sum("arrived")).alias("no_shows"),
        F.sum("stays").alias("stays"), F.sum("walk_ins").alias("walk_ins"))


DOUBLE_BOOKINGS_SQL = """
WITH c AS (
  SELECT DISTINCT d.room_id, r.reservation_id, r.start_date AS s, r.end_date AS e
  FROM reservation_details d JOIN reservations r ON r.reservation_id = d.reservation_id
  WHERE r.end_date > r.start_date)
SELECT a.room_id, a.reservation_id, b.reservation_id AS other_reservation_id,
       greatest(a.s, b.s) AS first_night,
       CAST(date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) AS INTEGER) AS nights
FROM c a JOIN c b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
                 AND a.s < b.e AND b.s < a.e
"""

NO_SHOW_REPORT_SQL = """
WITH b AS (
  SELECT DISTINCT d.reservation_id, d.guest_id, r.start_date AS s, r.end_date AS e
  FROM reservation_details d JOIN reservations r ON r.reservation_id = d.reservation_id
  WHERE r.end_date > r.start_date),
met AS (
  SELECT DISTINCT b.reservation_id, b.guest_id, c.registration_card_id
  FROM b JOIN registration_cards c
    ON c.guest_id = b.guest_id AND c.check_in_date >= b.s AND c.check_in_date < b.e),
came AS (SELECT DISTINCT reservation_id, guest_id, 1 AS came FROM met),
booked AS (
  SELECT CAST(date_trunc('month', b.s) AS DATE) AS month, count(*) AS booked, count(came) AS arrived
  FROM b LEFT JOIN came ON came.reservation_id = b.reservation_id AND came.guest_id = b.guest_id
  GROUP BY 1),
stays AS (
  SELECT CAST(date_trunc('month', check_in_date) AS DATE) AS month, count(*) AS stays,
         count(*) FILTER (WHERE registration_card_id NOT IN
                          (SELECT registration_card_id FROM met)) AS walk_ins
  FROM registration_cards WHERE check_in_date IS NOT NULL GROUP BY 1)
SELECT coalesce(b.month, s.month) AS month, coalesce(booked, 0) AS booked,
       coalesce(arrived, 0) AS arrived, coalesce(booked - arrived, 0) AS no_shows,
       coalesce(stays, 0) AS stays, coalesce(walk_ins, 0) AS walk_ins
FROM booked b FULL JOIN stays s ON s.month = b.month
"""
