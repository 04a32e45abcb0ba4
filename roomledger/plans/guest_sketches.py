"""Different guests in any period, from a lasting summary of the nights.

The summary has one small sketch of the guests for each room type and night.
Sketches merge without counting a guest twice, so any period is answered from its
nights' rows alone, and a new night adds rows without touching earlier ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables

SKETCH_SIZE = 14  # a binary logarithm; the error is then under 1 % as a rule, and above 3 % next to never
Period = tuple[dt.date, dt.date]


def add_nights(t: Tables, summary: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Append the nights from ``first`` to ``last`` (both included; default: all) to the summary table.

    A stay covers the nights from check-in to the one before check-out.
    """
    night = F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night")
    stays = t.registration_cards.where("check_out_date > check_in_date").select("room_id", "guest_id", night)
    if first is not None:
        stays = stays.where(F.col("night") >= first)
    if last is not None:
        stays = stays.where(F.col("night") <= last)
    (stays.join(t.rooms.select("room_id", "room_type_id"), "room_id")
     .groupBy("room_type_id", "night").agg(F.hll_sketch_agg("guest_id", SKETCH_SIZE).alias("guests"))
     .write.mode("append").parquet(summary))


def calendar_periods(first: dt.date, last: dt.date) -> list[Period]:
    """Every calendar month, quarter and year that has a day from ``first`` to ``last``."""
    def start(number: int) -> dt.date:
        return dt.date(number // 12, number % 12 + 1, 1)

    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [(start(m), start(m + size) - dt.timedelta(days=1))
            for size in (1, 3, 12) for m in sorted({m - m % size for m in months})]


def guests_in_periods(spark: SparkSession, summary: str, periods: Sequence[Period] | None = None) -> DataFrame:
    """The estimated number of different guests per room type and period, both its nights included.

    By default, the periods are all calendar months, quarters and years.
    """
    nights = spark.read.parquet(summary)
    if periods is None:
        first, last = nights.agg(F.min("night"), F.max("night")).first()
        periods = calendar_periods(first, last) if first else []
    asked = spark.createDataFrame([*dict.fromkeys(periods)], "first_night date, last_night date")
    by_night = asked.where("first_night <= last_night").select(
        "*", F.explode(F.sequence("first_night", "last_night")).alias("night"))
    return nights.join(by_night, "night").groupBy("room_type_id", "first_night", "last_night").agg(
        F.hll_sketch_estimate(F.hll_union_agg("guests")).cast("double").alias("approx_guests"))
