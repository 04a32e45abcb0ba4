"""Services that guests take together, to offer them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables


def services_taken_together(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` services that share most stays with each service; ties go to the lower id.

    Pairs are counted in one direction, then mirrored.  A stay has each service
    once, so its pairs are bounded by the catalog, however often they were booked.
    """
    known = t.services.select("service_id").distinct()
    taken = t.card_services.select("registration_card_id", "service_id").join(
        known, "service_id", "left_semi").distinct()
    together = taken.alias("a").join(
        taken.alias("b"), (F.col("a.registration_card_id") == F.col("b.registration_card_id"))
        & (F.col("a.service_id") < F.col("b.service_id"))
    ).groupBy(F.col("a.service_id").alias("low"), F.col("b.service_id").alias("high")).agg(
        F.count(F.lit(1)).alias("stays_together"))
    both = together.select("stays_together", F.explode(F.array(
        F.struct(F.col("low").alias("service_id"), F.col("high").alias("companion_id")),
        F.struct(F.col("high").alias("service_id"), F.col("low").alias("companion_id")))).alias("p"))
    order = Window.partitionBy("service_id").orderBy(F.desc("stays_together"), "companion_id")
    best = both.select("p.*", "stays_together").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)
    stays = taken.groupBy("service_id").agg(F.count(F.lit(1)).alias("stays"))
    return best.join(stays, "service_id").select(
        "service_id", "rank", "companion_id", "stays_together",
        (F.col("stays_together") / F.col("stays")).alias("share"))


SERVICES_TAKEN_TOGETHER_SQL = """
WITH p AS (
  SELECT DISTINCT registration_card_id AS c, service_id AS s FROM card_services
  WHERE service_id IN (SELECT service_id FROM services)),
n AS (SELECT s, count(*) AS n FROM p GROUP BY s),
t AS (SELECT a.s, b.s AS o, count(*) AS k FROM p a JOIN p b ON a.c = b.c AND a.s <> b.s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY k DESC, o) AS place FROM t)
SELECT r.s AS service_id, CAST(place AS INTEGER) AS rank, o AS companion_id, k AS stays_together,
       k / n.n AS share
FROM r JOIN n ON n.s = r.s WHERE place <= 5
"""
