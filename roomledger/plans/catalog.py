"""Set-based changes to the catalogs: purging unused services, repricing the
most booked room type, and applying service price updates with their audit.

Every mutation returns new DataFrames and writes them to a new location; an
input table is never overwritten (overwriting a Parquet path the same plan
reads would destroy it).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.money import RAISE_FACTOR, raise_price
from roomledger.plans import billing
from roomledger.sources.ledger import Ledger
from roomledger.sources.tables import Tables

SERVICE = "service_id"


class BlockedPurge(RuntimeError):
    """Raised in strict mode when an unused service is still referred to."""


# --- service usage ------------------------------------------------------------------

def used_service_ids(t: Tables) -> DataFrame:
    """Distinct services taken in any stay (partial aggregation keeps a hot id cheap)."""
    return t.card_services.select(SERVICE).where(F.col(SERVICE).isNotNull()).distinct()


def _any_null_usage(t: Tables):
    """Scalar: true when some stay-service row has no service id.

    ``k NOT IN (subquery)`` is unknown for every k once the subquery holds a
    NULL, so then no service counts as unused.
    """
    return (t.card_services.where(F.col(SERVICE).isNull()).limit(1)
            .select((F.count(F.lit(1)) > 0).alias("has_null")).scalar())


def flag_services(t: Tables) -> DataFrame:
    """Services with ``unused`` (no stay took them) and ``in_history`` flags.

    Both id sets are distinct service ids, so they are at most the size of the
    catalog; Spark broadcasts them when it measures them small.
    """
    used = used_service_ids(t).withColumn("_used", F.lit(True))
    hist = (t.price_history.select(SERVICE).where(F.col(SERVICE).isNotNull()).distinct()
            .withColumn("in_history", F.lit(True)))
    return (t.services.join(used, SERVICE, "left").join(hist, SERVICE, "left")
            .withColumn("unused", F.col(SERVICE).isNotNull() & F.col("_used").isNull()
                        & ~_any_null_usage(t))
            .withColumn("in_history", F.coalesce("in_history", F.lit(False)))
            .drop("_used"))


def unused_services(t: Tables) -> DataFrame:
    return (flag_services(t).where("unused")
            .select(SERVICE, "service_name", "price", "in_history"))


SERVICE_COLUMNS = [SERVICE, "service_name", "service_category_id", "price"]


def purge_unused_services(t: Tables, out_dir: str | None = None, strict: bool = False) -> dict:
    """Delete unused services, keeping (and reporting) those the price history refers to.

    Returns ``remaining``, ``deleted`` and ``blocked`` DataFrames; with
    ``out_dir`` each is written there (remaining last) and read back.  In strict
    mode a blocked service refuses the whole purge before anything is written.
    """
    flagged = flag_services(t)
    if strict and not flagged.where("unused and in_history").isEmpty():
        raise BlockedPurge("unused services are still referred to by the price history")
    if out_dir is not None:
        flagged.write.mode("errorifexists").parquet(f"{out_dir}/_flagged")
        flagged = t.spark.read.parquet(f"{out_dir}/_flagged")
    blocked = flagged.where(F.col("unused") & F.col("in_history")).select(*SERVICE_COLUMNS)
    deleted = flagged.where(F.col("unused") & ~F.col("in_history")).select(*SERVICE_COLUMNS)
    remaining = flagged.where(~F.col("unused") | F.col("in_history")).select(*SERVICE_COLUMNS)
    out = {"remaining": remaining, "deleted": deleted, "blocked": blocked}
    if out_dir is not None:
        for name in ("blocked", "deleted", "remaining"):
            out[name].write.mode("errorifexists").parquet(f"{out_dir}/{name}")
            out[name] = t.spark.read.parquet(f"{out_dir}/{name}")
    return out


# --- most booked room type ------------------------------------------------------------

def bookings_per_room_type(t: Tables) -> DataFrame:
    """Booking lines per room type through each line's room.

    Lines are counted per room first (partial aggregation), so the join with
    rooms sees one row per booked room rather than one per line.
    """
    per_room = (t.reservation_details.groupBy("room_id")
                .agg(F.count(F.lit(1)).alias("lines")))
    return (per_room.join(t.rooms.select("room_id", "room_type_id"), "room_id")
            .groupBy("room_type_id").agg(F.sum("lines").cast("bigint").alias("bookings")))


def most_booked_room_type(t: Tables) -> DataFrame:
    """The room type with the most booking lines; ties go to the lowest id."""
    return (bookings_per_room_type(t)
            .orderBy(F.desc("bookings"), F.asc_nulls_last("room_type_id"))
            .limit(1))


def reprice(room_types: DataFrame, winner: DataFrame, rounds: int = 1,
            factor: Decimal = RAISE_FACTOR) -> DataFrame:
    """Raise the winner's daily rate ``rounds`` times, rounding each time.

    ``winner`` holds at most one row (a top-1), so broadcasting it is bounded.
    """
    marked = room_types.join(F.broadcast(winner.select("room_type_id")
                                         .withColumn("_win", F.lit(True))),
                             "room_type_id", "left")
    price = F.col("price_day")
    for _ in range(rounds):
        price = raise_price(price, factor)
    return marked.select("room_type_id", "type_name",
                         F.when(F.col("_win"), price).otherwise(F.col("price_day"))
                         .alias("price_day"))


def reprice_most_booked(t: Tables, out_path: str | None = None) -> DataFrame:
    """Raise the most booked room type's rate by 15% (no price history: it covers services)."""
    result = reprice(t.room_types, most_booked_room_type(t))
    if out_path is not None:
        result.write.mode("errorifexists").parquet(out_path)
        result = t.spark.read.parquet(out_path)
    return result


def reprice_rounds(t: Tables, k: int = 3) -> DataFrame:
    """The reprice applied ``k`` times in a row.

    Popularity does not depend on prices, so every round picks the same
    winner; it is computed once and the raise is applied and rounded k times.
    """
    return reprice(t.room_types, most_booked_room_type(t), rounds=k)


def reprice_then_bill(t: Tables) -> DataFrame:
    return billing.guest_bill(t, room_types=reprice(t.room_types, most_booked_room_type(t)))


# --- price updates and their audit ------------------------------------------------------

def latest_updates(updates: DataFrame, price_only: bool) -> DataFrame:
    """Each service's latest update by (updated_at, update_id).

    Redelivered copies are identical, so they cannot change the latest one and
    need no separate de-duplication.  A max over a struct is a partial
    aggregate, so a service with a large share of updates stays cheap.
    """
    if price_only:
        updates = updates.where(F.col("new_price").isNotNull())
    return (updates.groupBy(SERVICE)
            .agg(F.max(F.struct("updated_at", "update_id", "new_price", "new_name"))
                 .alias("_u"))
            .select(SERVICE, F.col("_u.update_id").alias("update_id"),
                    F.col("_u.new_price").alias("new_price"),
                    F.col("_u.new_name").alias("new_name")))


def _price_ok(c) -> F.Column:
    return F.coalesce(c > 0, F.lit(False))


def price_change_audit(t: Tables, change_date=None) -> dict:
    """Apply one statement of price updates; return ``history``, ``services``, ``rejected``.

    Each known service takes its latest price-assigning update.  A change whose
    old or new price is NULL or not above zero is rejected whole.  Equal old
    and new prices are still logged, as an update trigger logs assignments.
    """
    stamp = F.localtimestamp() if change_date is None else F.lit(change_date).cast("timestamp_ntz")
    chosen = latest_updates(t.price_updates, price_only=True)
    joined = t.services.join(chosen.withColumnRenamed("new_price", "_new"), SERVICE, "left")
    has_update = F.col("update_id").isNotNull()
    ok = _price_ok(F.col("price")) & _price_ok(F.col("_new"))
    history = joined.where(has_update & ok).select(
        stamp.alias("change_date"), SERVICE,
        F.col("price").cast("decimal(18,2)").alias("old_price"),
        F.col("_new").cast("decimal(18,2)").alias("new_price"))
    services = joined.select(SERVICE, "service_name", "service_category_id",
                             F.when(has_update & ok, F.col("_new")).otherwise(F.col("price"))
                             .cast("decimal(10,2)").alias("price"))
    rejected = joined.where(has_update & ~ok).select(
        "update_id", SERVICE, F.col("price").alias("old_price"), F.col("_new").alias("new_price"),
        F.when(~_price_ok(F.col("_new")), F.lit("bad_new_price"))
        .otherwise(F.lit("bad_old_price")).alias("reason"))
    return {"history": history, "services": services, "rejected": rejected}


def audited_service_update(t: Tables) -> dict:
    """Apply each service's latest update to name and price; log price assignments.

    Returns ``services`` (every row after the update), ``history`` (one row per
    applied update that assigns the price, equal prices included) and
    ``rejected`` (updates refused whole for a bad old or new price).
    """
    chosen = latest_updates(t.price_updates, price_only=False)
    joined = t.services.join(chosen.withColumnRenamed("new_price", "_new"), SERVICE, "left")
    has_update = F.col("update_id").isNotNull()
    assigns_price = F.col("_new").isNotNull()
    rejected_cond = has_update & assigns_price & ~(_price_ok(F.col("price"))
                                                   & _price_ok(F.col("_new")))
    applied = has_update & ~rejected_cond
    services = joined.select(
        SERVICE,
        F.when(applied & F.col("new_name").isNotNull(), F.col("new_name"))
        .otherwise(F.col("service_name")).alias("service_name"),
        "service_category_id",
        F.when(applied & assigns_price, F.col("_new")).otherwise(F.col("price"))
        .cast("decimal(10,2)").alias("price"))
    history = history_rows(joined.where(applied & assigns_price).select(
        SERVICE, F.col("price").cast("decimal(18,2)").alias("old_price"),
        F.col("_new").cast("decimal(18,2)").alias("new_price")))
    rejected = joined.where(rejected_cond).select(
        "update_id", SERVICE, F.col("price").alias("old_price"), F.col("_new").alias("new_price"),
        F.when(~_price_ok(F.col("_new")), F.lit("bad_new_price"))
        .otherwise(F.lit("bad_old_price")).alias("reason"))
    return {"services": services, "history": history, "rejected": rejected}


HISTORY_COLUMNS = ["change_date", SERVICE, "old_price", "new_price"]


def history_rows(changes: DataFrame) -> DataFrame:
    """Price-log rows from (service_id, old_price, new_price[, change_date]).

    An omitted change_date takes the statement time (the column default); a
    given one, NULL included, is kept.
    """
    from roomledger.operators.identity import column_defaults
    return column_defaults(changes, {"change_date": F.localtimestamp()}, HISTORY_COLUMNS)


def publish_change_set(parts: dict[str, DataFrame], ledger: Ledger, name: str) -> None:
    """Publish the outputs of one update statement as the run ``name`` of a ledger.

    The ledger's log of price changes is what its runs wrote as ``history``, so the
    new prices and their log rows appear together or not at all.  A statement whose
    run is published already changes nothing.
    """
    if name in {run.name for run in ledger.runs()}:
        return
    run = ledger.begin()
    for table, rows in parts.items():
        run.write(table, rows)
    run.publish([name])


# DuckDB statements of the same results, used by the tests as an independent check.

USED_SERVICE_IDS_SQL = """
SELECT DISTINCT service_id FROM card_services WHERE service_id IS NOT NULL
"""

_UNUSED = "coalesce(s.service_id NOT IN (SELECT service_id FROM card_services), false)"
_IN_HISTORY = "EXISTS (SELECT 1 FROM price_history h WHERE h.service_id = s.service_id)"

UNUSED_SERVICES_SQL = f"""
SELECT s.service_id, s.service_name, s.price, {_IN_HISTORY} AS in_history
FROM services s WHERE {_UNUSED}
"""

PURGE_UNUSED_SERVICES_SQL = f"""
SELECT s.service_id, s.service_name, s.service_category_id, s.price
FROM services s WHERE NOT {_UNUSED} OR {_IN_HISTORY}
"""

BOOKINGS_PER_ROOM_TYPE_SQL = """
SELECT r.room_type_id, count(*) AS bookings
FROM reservation_details d JOIN rooms r ON r.room_id = d.room_id
GROUP BY r.room_type_id
"""

MOST_BOOKED_ROOM_TYPE_SQL = BOOKINGS_PER_ROOM_TYPE_SQL + """
ORDER BY bookings DESC, room_type_id ASC NULLS LAST LIMIT 1
"""


def _repriced_sql(rounds: int) -> str:
    price = "rt.price_day"
    for _ in range(rounds):
        price = f"CAST(round({price} * 1.15, 2) AS DECIMAL(18,2))"
    return f"""
SELECT rt.room_type_id, rt.type_name,
       CASE WHEN rt.room_type_id = (SELECT room_type_id FROM ({MOST_BOOKED_ROOM_TYPE_SQL}))
            THEN {price} ELSE rt.price_day END AS price_day
FROM room_types rt
"""


REPRICE_MOST_BOOKED_SQL = _repriced_sql(1)
REPRICE_ROUNDS_SQL = _repriced_sql(3)

REPRICE_THEN_BILL_SQL = ("WITH repriced AS (" + REPRICE_MOST_BOOKED_SQL + "),"
                         + billing.GUEST_BILL_SQL.replace("WITH", "", 1)
                         .replace("JOIN room_types rt", "JOIN repriced rt"))

_LATEST_UPDATE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service_id
                                 ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM price_updates {where}) WHERE rn = 1)"""

AUDITED_SERVICE_UPDATE_SQL = f"""
WITH {_LATEST_UPDATE.format(where='')},
j AS (
  SELECT s.service_id, s.service_name, s.service_category_id, s.price, u.update_id,
         u.new_price, u.new_name,
         u.update_id IS NOT NULL AND NOT (u.new_price IS NOT NULL AND NOT (
           coalesce(s.price > 0, false) AND coalesce(u.new_price > 0, false))) AS applied
  FROM services s LEFT JOIN latest u ON u.service_id = s.service_id)
SELECT service_id,
       CASE WHEN applied AND new_name IS NOT NULL THEN new_name ELSE service_name END
         AS service_name,
       service_category_id,
       CAST(CASE WHEN applied AND new_price IS NOT NULL THEN new_price ELSE price END
            AS DECIMAL(10,2)) AS price
FROM j
"""

# The audit history without its statement timestamp (compared column by column).
PRICE_CHANGE_AUDIT_NO_DATE_SQL = f"""
WITH {_LATEST_UPDATE.format(where='WHERE new_price IS NOT NULL')}
SELECT s.service_id, CAST(s.price AS DECIMAL(18,2)) AS old_price,
       CAST(u.new_price AS DECIMAL(18,2)) AS new_price
FROM services s JOIN latest u ON u.service_id = s.service_id
WHERE s.price > 0 AND u.new_price > 0
"""
