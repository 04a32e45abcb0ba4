"""Guest billing: nights times the daily rate plus the services taken.

Plan shape (chosen for scale, see ``explain``):

1. ``card_services`` (the largest table) is hash-partitioned once on the stay
   id; the distinct (stay, service) pairs and the per-stay service totals are
   computed inside that partitioning, so both aggregates share one shuffle.
   The service catalog joins by broadcast when Spark measures it small.
2. Stays join their per-stay totals on the stay id (the total side keeps its
   partitioning), then the room and room type (small dimension tables).
3. The bill grain is aggregated *before* guest names are attached: the grain
   (guest, dates, rate) spreads a hot guest's stays over many partitions, and
   the single remaining join on guest id is left to AQE's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.money import money, nights
from roomledger.operators.partitions import dealt_by
from roomledger.sources.tables import Tables

CARD, GUEST, SERVICE = "registration_card_id", "guest_id", "service_id"


def guests_once(guests: DataFrame) -> DataFrame:
    """One row per guest id; differing copies give the smallest (first, last) name.

    The rows are dealt again after grouping: Spark splits a busy guest's stays only
    where both sides of the join come straight from an exchange.
    """
    return (guests.where(F.col(GUEST).isNotNull())
            .groupBy(GUEST)
            .agg(F.min(F.struct("first_name", "last_name")).alias("_name"))
            .select(GUEST, "_name.first_name", "_name.last_name").hint("rebalance"))


def service_totals(card_services: DataFrame, services: DataFrame) -> DataFrame:
    """Per stay: distinct (stay, service) pairs and the sum of their current prices.

    Unknown services and NULL prices add nothing; they still count as pairs.
    """
    pairs = dealt_by(card_services.select(CARD, SERVICE), CARD).dropDuplicates([CARD, SERVICE])
    priced = pairs.join(services.select(SERVICE, "price"), SERVICE, "left")
    return priced.groupBy(CARD).agg(
        F.count(F.lit(1)).alias("service_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("services_total"))


def priced_stays(t: Tables, room_types: DataFrame | None = None) -> DataFrame:
    """Stays with their room's daily rate, nights and service total.

    Stays without a matching room or room type are dropped; stays without
    services get a total of 0.
    """
    room_types = t.room_types if room_types is None else room_types
    stays = t.registration_cards.select(CARD, GUEST, "check_in_date", "check_out_date", "room_id")
    totals = service_totals(t.card_services, t.services)
    rate = (t.rooms.select("room_id", "room_type_id")
            .join(room_types.select("room_type_id", "price_day"), "room_type_id"))
    return (stays.join(totals, CARD, "left")
            .join(rate, "room_id")
            .select(CARD, GUEST, "check_in_date", "check_out_date", "price_day",
                    nights("check_in_date", "check_out_date").alias("nights"),
                    F.coalesce("services_total", F.lit(0).cast("decimal(38,2)"))
                    .alias("services_total")))


def guest_bill(t: Tables, room_types: DataFrame | None = None) -> DataFrame:
    """The bill at its grain: (guest, check-in, check-out, daily rate).

    One room charge per grain row plus the services of every stay in it: two
    equally priced rooms on the same dates are charged once.  The rate is a
    grouping key but not an output column.
    """
    keys = [GUEST, "check_in_date", "check_out_date", "price_day"]
    grain = (dealt_by(priced_stays(t, room_types), *keys, table=t.registration_cards)
             .groupBy(*keys)
             .agg(F.sum("services_total").alias("services")))
    billed = grain.join(guests_once(t.guests), GUEST)
    room_charge = nights("check_in_date", "check_out_date") * F.col("price_day")
    return billed.select(
        GUEST, "first_name", "last_name", "check_in_date", "check_out_date",
        money(room_charge + F.col("services")).alias("total_amount"))


def guest_bill_per_card(t: Tables) -> DataFrame:
    """One bill row per stay: nights times its rate plus its own services."""
    return (priced_stays(t).join(guests_once(t.guests), GUEST)
            .select(CARD, GUEST, "first_name", "last_name", "check_in_date", "check_out_date",
                    money(F.col("nights") * F.col("price_day") + F.col("services_total"))
                    .alias("total_amount")))


def stay_nights(t: Tables) -> DataFrame:
    return t.registration_cards.select(
        CARD, nights("check_in_date", "check_out_date").cast("int").alias("nights"))


def room_charges(t: Tables) -> DataFrame:
    rate = t.rooms.select("room_id", "room_type_id").join(
        t.room_types.select("room_type_id", "price_day"), "room_type_id")
    return (t.registration_cards.select(CARD, "room_id", "check_in_date", "check_out_date")
            .join(rate, "room_id")
            .select(CARD, nights("check_in_date", "check_out_date").cast("int").alias("nights"),
                    "price_day")
            .withColumn("room_charge", money(F.col("nights") * F.col("price_day"))))


def services_total_per_stay(t: Tables) -> DataFrame:
    totals = service_totals(t.card_services, t.services)
    return (t.registration_cards.select(CARD).join(totals, CARD, "left")
            .select(CARD,
                    F.coalesce("service_count", F.lit(0)).cast("bigint").alias("service_count"),
                    F.coalesce("services_total", F.lit(0)).cast("decimal(38,2)")
                    .alias("services_total")))


def stays_without_services(t: Tables) -> DataFrame:
    return (t.registration_cards.select(CARD, GUEST)
            .join(t.card_services.select(CARD), CARD, "left_anti"))


def guest_lifetime_spend(t: Tables) -> DataFrame:
    return (guest_bill(t).groupBy(GUEST)
            .agg(F.count(F.lit(1)).alias("bill_rows"),
                 money(F.sum("total_amount")).alias("total_spend")))


def monthly_stay_revenue(t: Tables) -> DataFrame:
    return (guest_bill_per_card(t)
            .groupBy(F.trunc("check_in_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("stays"), money(F.sum("total_amount")).alias("revenue")))


def room_type_nights(t: Tables) -> DataFrame:
    return (t.registration_cards.select("room_id", "check_in_date", "check_out_date")
            .join(t.rooms.select("room_id", "room_type_id"), "room_id")
            .groupBy("room_type_id")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.sum(nights("check_in_date", "check_out_date")).cast("bigint").alias("nights")))


def write_bill(bill: DataFrame, path: str) -> None:
    """Write a bill to a new table; refuses to replace an existing one."""
    bill.write.mode("errorifexists").parquet(path)


# DuckDB statements of the same results, used by the tests as an independent
# check; the tables are registered as views under their own names.

_GUESTS_ONCE = """
guests_once AS (
  SELECT guest_id, first_name, last_name FROM (
    SELECT guest_id, first_name, last_name,
           row_number() OVER (PARTITION BY guest_id ORDER BY first_name, last_name) AS rn
    FROM guests WHERE guest_id IS NOT NULL) WHERE rn = 1)"""

_PRICED_STAYS = """
pairs AS (SELECT DISTINCT registration_card_id, service_id FROM card_services),
totals AS (
  SELECT p.registration_card_id, count(*) AS service_count,
         coalesce(sum(s.price), 0) AS services_total
  FROM pairs p LEFT JOIN services s ON s.service_id = p.service_id
  GROUP BY p.registration_card_id),
stays AS (
  SELECT rc.registration_card_id, rc.guest_id, rc.check_in_date, rc.check_out_date,
         rt.price_day, (rc.check_out_date - rc.check_in_date) AS nights,
         coalesce(t.services_total, 0) AS services_total
  FROM registration_cards rc
  LEFT JOIN totals t ON t.registration_card_id = rc.registration_card_id
  JOIN rooms r ON r.room_id = rc.room_id
  JOIN room_types rt ON rt.room_type_id = r.room_type_id)"""

GUEST_BILL_SQL = f"""
WITH {_GUESTS_ONCE}, {_PRICED_STAYS}
SELECT g.guest_id, g.first_name, g.last_name, s.check_in_date, s.check_out_date,
       CAST(any_value(s.nights) * s.price_day + sum(s.services_total) AS DECIMAL(38,2))
         AS total_amount
FROM stays s JOIN guests_once g ON g.guest_id = s.guest_id
GROUP BY g.guest_id, g.first_name, g.last_name, s.check_in_date, s.check_out_date, s.price_day
"""

GUEST_BILL_PER_CARD_SQL = f"""
WITH {_GUESTS_ONCE}, {_PRICED_STAYS}
SELECT s.registration_card_id, g.guest_id, g.first_name, g.last_name, s.check_in_date,
       s.check_out_date,
       CAST(s.nights * s.price_day + s.services_total AS DECIMAL(38,2)) AS total_amount
FROM stays s JOIN guests_once g ON g.guest_id = s.guest_id
"""

STAY_NIGHTS_SQL = """
SELECT registration_card_id, CAST(check_out_date - check_in_date AS INTEGER) AS nights
FROM registration_cards
"""

ROOM_CHARGES_SQL = """
SELECT rc.registration_card_id, CAST(rc.check_out_date - rc.check_in_date AS INTEGER) AS nights,
       rt.price_day,
       CAST((rc.check_out_date - rc.check_in_date) * rt.price_day AS DECIMAL(38,2)) AS room_charge
FROM registration_cards rc
JOIN rooms r ON r.room_id = rc.room_id
JOIN room_types rt ON rt.room_type_id = r.room_type_id
"""

SERVICES_TOTAL_PER_STAY_SQL = f"""
WITH {_PRICED_STAYS.split(', stays AS')[0]}
SELECT rc.registration_card_id, coalesce(t.service_count, 0) AS service_count,
       CAST(coalesce(t.services_total, 0) AS DECIMAL(38,2)) AS services_total
FROM registration_cards rc LEFT JOIN totals t ON t.registration_card_id = rc.registration_card_id
"""

STAYS_WITHOUT_SERVICES_SQL = """
SELECT rc.registration_card_id, rc.guest_id FROM registration_cards rc
WHERE NOT EXISTS (SELECT 1 FROM card_services cs
                  WHERE cs.registration_card_id = rc.registration_card_id)
"""

GUEST_LIFETIME_SPEND_SQL = f"""
WITH bill AS ({GUEST_BILL_SQL})
SELECT guest_id, count(*) AS bill_rows, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spend
FROM bill GROUP BY guest_id
"""

MONTHLY_STAY_REVENUE_SQL = f"""
WITH bill AS ({GUEST_BILL_PER_CARD_SQL})
SELECT CAST(date_trunc('month', check_in_date) AS DATE) AS month, count(*) AS stays,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM bill GROUP BY 1
"""

ROOM_TYPE_NIGHTS_SQL = """
SELECT r.room_type_id, count(*) AS stays,
       CAST(sum(rc.check_out_date - rc.check_in_date) AS BIGINT) AS nights
FROM registration_cards rc JOIN rooms r ON r.room_id = rc.room_id
GROUP BY r.room_type_id
"""
