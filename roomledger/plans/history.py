"""Service prices as they were when a stay began, reconstructed from the price log.

The price in force at the start of a check-in day is the new price of the
latest logged change strictly before that day (midnight).  Before a service's
first change it is that change's old price; a service with no dated change
keeps its current catalog price.  Ties on a change time take the larger new
price (and, for the first change, the smaller old price).

This is an as-of join, built so that no group is unbounded and no pairs
multiply:

1. The log is reduced to the last change per (service, day): a partial
   aggregate, so a service with a large share of changes is combined map-side.
2. A window over each service's change *days* turns them into validity
   intervals [from, to).  A window holds at most one row per calendar day,
   however many changes the service has.
3. Each interval is exploded over the months it spans, and stay-service pairs
   join on (service, check-in month) with a range filter, so a pair meets
   only the few intervals of its month, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables


def price_intervals(history: DataFrame, horizon) -> DataFrame:
    """Validity intervals (service_id, valid_from, valid_to, price) from dated log rows.

    A change on day X is in force from day X+1; ``valid_to`` is NULL for the
    last interval.  ``horizon`` (a date column) ends the open intervals when
    exploding them into months.
    """
    daily = (history.groupBy("service_id", F.to_date("change_date").alias("day"))
             .agg(F.max(F.struct("change_date", "new_price")).alias("_last"))
             .select("service_id", F.date_add("day", 1).alias("valid_from"),
                     F.col("_last.new_price").alias("price")))
    by_day = Window.partitionBy("service_id").orderBy("valid_from")
    intervals = daily.withColumn("valid_to", F.lead("valid_from").over(by_day))
    last_day = F.coalesce(F.date_sub("valid_to", 1), horizon)
    return (intervals.where(F.col("valid_from") <= last_day)
            .withColumn("month", F.explode(F.sequence(F.trunc("valid_from", "month"),
                                                      F.trunc(last_day, "month"),
                                                      F.expr("INTERVAL 1 MONTH")))))


def service_price_at_stay(t: Tables) -> DataFrame:
    """Each stay's distinct services with the price in force at check-in and today's price."""
    history = t.price_history.where(F.col("change_date").isNotNull()
                                    & F.col("service_id").isNotNull()
                                    & F.col("new_price").isNotNull())
    horizon = t.registration_cards.select(F.max("check_in_date")).scalar()
    intervals = price_intervals(history, horizon)
    first_old = (history.groupBy("service_id")
                 .agg(F.min(F.struct("change_date", "old_price")).alias("_first"))
                 .select("service_id", F.col("_first.old_price").alias("_first_old")))
    pairs = (t.card_services.select("registration_card_id", "service_id").distinct()
             .join(t.registration_cards.select("registration_card_id", "check_in_date"),
                   "registration_card_id")
             .join(t.services.select("service_id", F.col("price").alias("current_price")),
                   "service_id")
             .withColumn("month", F.trunc("check_in_date", "month")))
    matched = pairs.join(
        intervals.select("service_id", "month", "valid_from", "valid_to",
                         F.col("price").alias("_in_force")),
        (pairs.service_id == intervals.service_id) & (pairs.month == intervals.month)
        & (F.col("valid_from") <= F.col("check_in_date"))
        & (F.col("valid_to").isNull() | (F.col("check_in_date") < F.col("valid_to"))),
        "left").drop(intervals.service_id).drop(intervals.month)
    return (matched.join(first_old, "service_id", "left")
            .select("registration_card_id", "service_id", "check_in_date",
                    F.coalesce("_in_force", "_first_old", F.col("current_price"))
                    .cast("decimal(18,2)").alias("price_at_stay"),
                    "current_price"))


SERVICE_PRICE_AT_STAY_SQL = """
WITH h AS (
  SELECT service_id, change_date, old_price, new_price FROM price_history
  WHERE change_date IS NOT NULL AND service_id IS NOT NULL AND new_price IS NOT NULL),
pairs AS (
  SELECT DISTINCT p.registration_card_id, p.service_id, rc.check_in_date, s.price AS current_price
  FROM (SELECT DISTINCT registration_card_id, service_id FROM card_services) p
  JOIN registration_cards rc ON rc.registration_card_id = p.registration_card_id
  JOIN services s ON s.service_id = p.service_id)
SELECT p.registration_card_id, p.service_id, p.check_in_date,
       CAST(coalesce(
         (SELECT h.new_price FROM h WHERE h.service_id = p.service_id
            AND CAST(h.change_date AS DATE) < p.check_in_date
          ORDER BY h.change_date DESC, h.new_price DESC LIMIT 1),
         (SELECT h.old_price FROM h WHERE h.service_id = p.service_id
          ORDER BY h.change_date, h.old_price LIMIT 1),
         p.current_price) AS DECIMAL(18,2)) AS price_at_stay,
       p.current_price
FROM pairs p
"""
