"""How many rooms of each type the bookings need at once.

Bookings are not expanded into nights.  Arrivals add a room on their day and
departures take one off, so a running sum over the days on which something changes
gives the rooms in use until the next such day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables


def rooms_in_use(lines: DataFrame) -> DataFrame:
    """(room_type_id, day, until, in_use): rooms needed from ``day`` to the night before ``until``.

    ``lines`` has a room type and a first and last day for each room booked.
    """
    changes = lines.select("room_type_id", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("change")))).alias("e"))
    by_day = changes.groupBy("room_type_id", "e.day").agg(F.sum("e.change").alias("change"))
    days = Window.partitionBy("room_type_id").orderBy("day")  # a row a day at most
    return by_day.select("room_type_id", "day", F.lead("day").over(days).alias("until"),
                         F.sum("change").over(days).alias("in_use")).where("in_use > 0")


def rooms_needed(t: Tables) -> DataFrame:
    """Per room type and month: its rooms, the most that bookings need in one night, and the first such night."""
    stays = t.reservations.where("end_date > start_date").select("reservation_id", "start_date", "end_date")
    lines = t.reservation_details.select("reservation_id", "room_id").distinct().join(
        stays, "reservation_id").join(t.rooms.select("room_id", "room_type_id"), "room_id")
    months = F.sequence(F.trunc("day", "MM"), F.trunc(F.date_sub("until", 1), "MM"), F.expr("interval 1 month"))
    peaks = rooms_in_use(lines).select("*", F.explode(months).alias("month")).withColumn(
        "night", F.greatest("day", "month")).groupBy("room_type_id", "month").agg(
        F.max("in_use").alias("rooms_needed"),
        F.min_by("night", F.struct(-F.col("in_use"), "night")).alias("peak_night"))
    rooms = t.rooms.groupBy("room_type_id").agg(F.count("*").alias("rooms"))
    return peaks.join(rooms, "room_type_id").select("room_type_id", "month", "rooms", "rooms_needed", "peak_night")


ROOMS_NEEDED_SQL = """
WITH lines AS (
  SELECT DISTINCT r.room_type_id, d.reservation_id, d.room_id, b.start_date, b.end_date
  FROM reservation_details d JOIN reservations b USING (reservation_id) JOIN rooms r USING (room_id)
  WHERE b.end_date > b.start_date),
nights AS (
  SELECT room_type_id, CAST(night AS DATE) AS night, count(*) AS needed
  FROM (SELECT room_type_id, unnest(generate_series(start_date, end_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
        FROM lines)
  GROUP BY ALL),
stock AS (SELECT room_type_id, count(*) AS rooms FROM rooms GROUP BY room_type_id)
SELECT room_type_id, CAST(date_trunc('month', night) AS DATE) AS month, any_value(rooms) AS rooms,
       max(needed) AS rooms_needed, arg_min(night, (-needed, night)) AS peak_night
FROM nights JOIN stock USING (room_type_id) GROUP BY 1, 2
"""
