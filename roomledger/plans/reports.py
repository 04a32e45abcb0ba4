"""Lookups and operational reports over the hotel tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import text
from roomledger.functions.money import money, nights
from roomledger.plans import billing
from roomledger.sources.tables import Tables

PAID = "Оплачено"  # the paid booking status


# --- case- and trailing-space-insensitive lookups -----------------------------------

def find_guests_by_first_name(t: Tables, name: str = "олег") -> DataFrame:
    return (t.guests.where(text.folded_equals("first_name", name))
            .select("guest_id", "first_name", "last_name"))


def rooms_of_types(t: Tables, names: Sequence[str] = ("Люкс", "Полулюкс")) -> DataFrame:
    types = (t.room_types.where(text.folded_in("type_name", names))
             .select("room_type_id", "type_name"))
    return t.rooms.select("room_id", "room_type_id").join(types, "room_type_id") \
        .select("room_id", "room_type_id", "type_name")


def employee_by_first_name(employees: DataFrame) -> DataFrame:
    """One employee id per folded first name: the lowest id as text.

    Bounded by the number of distinct first names; joined by broadcast when
    Spark measures it small.
    """
    return (employees.where(F.col("first_name").isNotNull())
            .groupBy(text.fold("first_name").alias("_name_key"))
            .agg(F.min("employee_id").alias("_resolved_id")))


def resolve_agents(reservations: DataFrame, employees: DataFrame) -> DataFrame:
    """Fill a missing booking employee id from the agent's first name."""
    lookup = employee_by_first_name(employees)
    return (reservations.withColumn("_name_key", text.fold("agent_first_name"))
            .join(lookup, "_name_key", "left")
            .withColumn("employee_id", F.coalesce("employee_id", "_resolved_id"))
            .drop("_name_key", "_resolved_id"))


def resolve_agent_employees(t: Tables) -> DataFrame:
    agents = (t.reservations.select("agent_first_name")
              .where(F.col("agent_first_name").isNotNull()).distinct())
    lookup = employee_by_first_name(t.employees)
    return (agents.join(lookup, text.fold("agent_first_name") == F.col("_name_key"), "left")
            .select("agent_first_name", F.col("_resolved_id").alias("employee_id")))


def bookings_per_employee(t: Tables) -> DataFrame:
    resolved = resolve_agents(t.reservations, t.employees)
    return (resolved.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.count(F.when(text.folded_equals("status", PAID), 1)).alias("paid")))


def booking_status_by_channel(t: Tables) -> DataFrame:
    return (t.reservations
            .groupBy(text.fold("reservation_type").alias("reservation_type"),
                     text.fold("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("reservations")))


def booking_lead_times(t: Tables) -> DataFrame:
    lead = nights("application_date", "start_date")
    return (t.reservations
            .where(F.col("application_date").isNotNull() & F.col("start_date").isNotNull())
            .groupBy(text.fold("reservation_type").alias("reservation_type"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.avg(lead).cast("double").alias("avg_lead"),
                 F.min(lead).cast("int").alias("min_lead"), F.max(lead).cast("int").alias("max_lead")))


# --- services and prices --------------------------------------------------------------

def service_revenue_by_category(t: Tables) -> DataFrame:
    pairs = t.card_services.select("registration_card_id", "service_id").distinct()
    used = pairs.join(t.services.select("service_id", "service_category_id", "price"),
                      "service_id")
    per_category = (used.groupBy("service_category_id")
                    .agg(F.count(F.lit(1)).alias("uses"),
                         money(F.coalesce(F.sum("price"), F.lit(0))).alias("revenue")))
    return (per_category.join(t.service_categories, "service_category_id", "left")
            .select("service_category_id", "category_name", "uses", "revenue"))


def price_history_summary(t: Tables) -> DataFrame:
    return (t.price_history.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("change_date").isNull(), 1)).alias("undated"),
                 F.min("new_price").alias("min_new_price"),
                 F.max("new_price").alias("max_new_price"),
                 F.max("change_date").alias("last_change")))


def price_drift_check(t: Tables) -> DataFrame:
    """Services whose price is NULL or none of the new prices logged at their latest change."""
    dated = t.price_history.where(F.col("change_date").isNotNull()) \
        .select("service_id", "change_date", "new_price")
    latest = dated.groupBy("service_id").agg(F.max("change_date").alias("last_change"))
    # Dealt anew after its aggregation, or Spark could not split a busy service's changes.
    latest_prices = (dated.join(latest.hint("rebalance"), "service_id")
                     .where(F.col("change_date") == F.col("last_change"))
                     .select("service_id", F.col("new_price").alias("_logged")).distinct())
    services = t.services.select("service_id", "price").join(latest, "service_id")
    matched = (services.join(latest_prices, "service_id")
               .where(F.col("price") == F.col("_logged")).select("service_id").distinct())
    return (services.join(matched, "service_id", "left_anti")
            .select("service_id", "price", "last_change"))


# --- occupancy -----------------------------------------------------------------------

def occupancy_by_day(t: Tables) -> DataFrame:
    """Rooms occupied and stays in house per night and room type.

    Each stay whose room matches a room occupies the nights from check-in up
    to the day before check-out (same-day and reversed stays occupy none).
    Expanding stays into nights multiplies rows only by the length of stay;
    the counts are partial aggregates on (night, room type).
    """
    stays = (t.registration_cards.select("room_id", "check_in_date", "check_out_date")
             .where(F.col("check_out_date") > F.col("check_in_date"))
             .join(t.rooms.select("room_id", "room_type_id"), "room_id"))
    nights_ = stays.select(
        "room_type_id", "room_id",
        F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("day"))
    return (nights_.groupBy("day", "room_type_id")
            .agg(F.countDistinct("room_id").alias("occupied_rooms"),
                 F.count(F.lit(1)).alias("stays")))


def monthly_room_kpis(t: Tables) -> DataFrame:
    """Hotel room KPIs per calendar month of the night and room type.

    A night is sold when a stay occupies it (check-in up to the day before
    check-out), at its room type's current daily rate.  Per (month, type):
    rooms of the type, nights sold, room revenue, average daily rate
    (revenue / nights sold), occupancy (nights sold / room-nights available
    in the month) and revenue per available room-night.
    """
    rate = t.rooms.select("room_id", "room_type_id").join(
        t.room_types.select("room_type_id", "price_day"), "room_type_id")
    nights_ = (t.registration_cards.select("room_id", "check_in_date", "check_out_date")
               .where(F.col("check_out_date") > F.col("check_in_date"))
               .join(rate, "room_id")
               .select("room_type_id", "price_day",
                       F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1)))
                       .alias("day")))
    sold = (nights_.groupBy(F.trunc("day", "month").alias("month"), "room_type_id")
            .agg(F.count(F.lit(1)).alias("nights_sold"),
                 money(F.sum("price_day")).alias("room_revenue")))
    rooms = t.rooms.groupBy("room_type_id").agg(F.count(F.lit(1)).alias("rooms"))
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    return (sold.join(rooms, "room_type_id")
            .select("month", "room_type_id", "rooms", "nights_sold", "room_revenue",
                    (F.col("room_revenue").cast("double") / F.col("nights_sold")).alias("adr"),
                    (F.col("nights_sold") / available).cast("double").alias("occupancy"),
                    (F.col("room_revenue").cast("double") / available).alias("revpar")))


# --- approximate answers with stated error -------------------------------------------

def approx_distinct_guests_per_room_type(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates; rsd 1% keeps the estimate well within 5% of the truth."""
    return (t.registration_cards.select("room_id", "guest_id")
            .join(t.rooms.select("room_id", "room_type_id"), "room_id")
            .groupBy("room_type_id")
            .agg(F.approx_count_distinct("guest_id", rsd).cast("double").alias("approx_guests")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_bill_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of per-stay totals from mergeable quantile sketches.

    The rank error is at most 1/accuracy of n (0.01% by default).
    """
    totals = billing.guest_bill_per_card(t).select("total_amount")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = totals.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return (est.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("total_amount")))
                       .alias("_z"))
            .select(F.col("_z.quantile").cast("double").alias("quantile"),
                    F.col("_z.total_amount").cast("decimal(38,2)").alias("total_amount")))


def approx_top_services(t: Tables, share: float = 0.01) -> DataFrame:
    """Services holding at least ``share`` of stay-service rows, with their usage.

    Per-service counts are partial aggregates (map-side combined, so exact at
    the cost of one small shuffle); the total row count is a scalar subquery.
    """
    n = t.card_services.select(F.count(F.lit(1))).scalar()
    return (t.card_services.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("uses"))
            .where(F.col("uses") >= F.lit(share) * n)
            .select("service_id", F.col("uses").cast("double").alias("approx_uses")))


# DuckDB statements of the same results, used by the tests as an independent check.

FIND_GUESTS_BY_FIRST_NAME_SQL = """
SELECT guest_id, first_name, last_name FROM guests
WHERE lower(rtrim(first_name, ' ')) = 'олег'
"""

ROOMS_OF_TYPES_SQL = """
SELECT r.room_id, r.room_type_id, rt.type_name
FROM rooms r JOIN room_types rt ON rt.room_type_id = r.room_type_id
WHERE lower(rtrim(rt.type_name, ' ')) IN ('люкс', 'полулюкс')
"""

_NAME_LOOKUP = """
lookup AS (SELECT lower(rtrim(first_name, ' ')) AS name_key, min(employee_id) AS resolved_id
           FROM employees WHERE first_name IS NOT NULL GROUP BY 1)"""

RESOLVE_AGENT_EMPLOYEES_SQL = f"""
WITH {_NAME_LOOKUP},
agents AS (SELECT DISTINCT agent_first_name FROM reservations WHERE agent_first_name IS NOT NULL)
SELECT a.agent_first_name, l.resolved_id AS employee_id
FROM agents a LEFT JOIN lookup l ON l.name_key = lower(rtrim(a.agent_first_name, ' '))
"""

BOOKINGS_PER_EMPLOYEE_SQL = f"""
WITH {_NAME_LOOKUP},
resolved AS (
  SELECT coalesce(r.employee_id, l.resolved_id) AS employee_id, r.status
  FROM reservations r LEFT JOIN lookup l ON l.name_key = lower(rtrim(r.agent_first_name, ' ')))
SELECT employee_id, count(*) AS reservations,
       count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'оплачено') AS paid
FROM resolved WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

BOOKING_STATUS_BY_CHANNEL_SQL = """
SELECT lower(rtrim(reservation_type, ' ')) AS reservation_type,
       lower(rtrim(status, ' ')) AS status, count(*) AS reservations
FROM reservations GROUP BY 1, 2
"""

BOOKING_LEAD_TIMES_SQL = """
SELECT lower(rtrim(reservation_type, ' ')) AS reservation_type, count(*) AS bookings,
       avg(start_date - application_date) AS avg_lead,
       CAST(min(start_date - application_date) AS INTEGER) AS min_lead,
       CAST(max(start_date - application_date) AS INTEGER) AS max_lead
FROM reservations WHERE application_date IS NOT NULL AND start_date IS NOT NULL
GROUP BY 1
"""

SERVICE_REVENUE_BY_CATEGORY_SQL = """
WITH pairs AS (SELECT DISTINCT registration_card_id, service_id FROM card_services),
per_category AS (
  SELECT s.service_category_id, count(*) AS uses,
         CAST(coalesce(sum(s.price), 0) AS DECIMAL(38,2)) AS revenue
  FROM pairs p JOIN services s ON s.service_id = p.service_id
  GROUP BY s.service_category_id)
SELECT p.service_category_id, c.category_name, p.uses, p.revenue
FROM per_category p LEFT JOIN service_categories c
  ON c.service_category_id = p.service_category_id
"""

PRICE_HISTORY_SUMMARY_SQL = """
SELECT service_id, count(*) AS changes, count(*) FILTER (WHERE change_date IS NULL) AS undated,
       min(new_price) AS min_new_price, max(new_price) AS max_new_price,
       max(change_date) AS last_change
FROM price_history GROUP BY service_id
"""

PRICE_DRIFT_CHECK_SQL = """
WITH latest AS (
  SELECT service_id, max(change_date) AS last_change FROM price_history
  WHERE change_date IS NOT NULL GROUP BY service_id)
SELECT s.service_id, s.price, l.last_change
FROM services s JOIN latest l ON l.service_id = s.service_id
WHERE NOT EXISTS (SELECT 1 FROM price_history h
                  WHERE h.service_id = s.service_id AND h.change_date = l.last_change
                    AND h.new_price = s.price)
"""

OCCUPANCY_BY_DAY_SQL = """
WITH s AS (
  SELECT r.room_type_id, rc.room_id, rc.check_in_date, rc.check_out_date
  FROM registration_cards rc JOIN rooms r ON r.room_id = rc.room_id
  WHERE rc.check_out_date > rc.check_in_date),
n AS (
  SELECT room_type_id, room_id,
         CAST(unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS DATE)
           AS day
  FROM s)
SELECT day, room_type_id, count(DISTINCT room_id) AS occupied_rooms, count(*) AS stays
FROM n GROUP BY day, room_type_id
"""

MONTHLY_ROOM_KPIS_SQL = """
WITH rate AS (
  SELECT r.room_id, r.room_type_id, rt.price_day
  FROM rooms r JOIN room_types rt ON rt.room_type_id = r.room_type_id),
n AS (
  SELECT rate.room_type_id, rate.price_day,
         CAST(unnest(generate_series(rc.check_in_date, rc.check_out_date - 1, INTERVAL 1 DAY))
              AS DATE) AS day
  FROM registration_cards rc JOIN rate ON rate.room_id = rc.room_id
  WHERE rc.check_out_date > rc.check_in_date),
sold AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, room_type_id, count(*) AS nights_sold,
         CAST(sum(price_day) AS DECIMAL(38,2)) AS room_revenue
  FROM n GROUP BY 1, 2),
rooms_per_type AS (SELECT room_type_id, count(*) AS rooms FROM rooms GROUP BY room_type_id)
SELECT s.month, s.room_type_id, p.rooms, s.nights_sold, s.room_revenue,
       CAST(s.room_revenue AS DOUBLE) / s.nights_sold AS adr,
       s.nights_sold / (p.rooms * day(last_day(s.month)))::DOUBLE AS occupancy,
       CAST(s.room_revenue AS DOUBLE) / (p.rooms * day(last_day(s.month))) AS revpar
FROM sold s JOIN rooms_per_type p ON p.room_type_id = s.room_type_id
"""
