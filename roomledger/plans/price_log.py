"""One lasting log of service prices, extended by monthly runs.

A run takes each service's last price update of its month, starting from the prices
that the run before it left.  Log rows, refused updates and the new prices are
published together in a ledger.  Months that wait are worked out in one plan: a
service has one update a month at most, so its chain of old and new prices is short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.ledger import Ledger
from roomledger.sources.tables import Tables

START = "start"
CHANGES = "changes"
SERVICES = "services"
_COLUMNS = ("month string, update_id bigint, change_date timestamp_ntz, service_id bigint, "
            "old_price decimal(18,2), new_price decimal(18,2), reason string")


def _begin_log(t: Tables, ledger: Ledger) -> None:
    """The log starts with the stored price history as it is, and with the catalog's prices."""
    run = ledger.begin()
    run.write(CHANGES, t.price_history.select(
        F.lit(None).cast("string").alias("month"), F.lit(None).cast("bigint").alias("update_id"),
        "change_date", "service_id", "old_price", "new_price", F.lit(None).cast("string").alias("reason")))
    run.write(SERVICES, t.services)
    run.publish([START])


def monthly_changes(updates: DataFrame, services: DataFrame) -> DataFrame:
    """What each month's last price update of every known service does, chained over the months.

    ``reason`` tells why an update is refused; it then leaves the price as it is.
    """
    chosen = updates.where("new_price is not null").groupBy("service_id", "month").agg(
        F.max(F.struct("updated_at", "update_id", "new_price")).alias("last"))
    before = Window.partitionBy("service_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("last.new_price")
    starts_well = F.coalesce(F.col("price") > 0, F.lit(False))
    accepted = F.when(starts_well & (new > 0), new)
    return chosen.join(services.select("service_id", "price"), "service_id").select(
        "month", "last.update_id",
        F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1).cast("timestamp_ntz").alias("change_date"),
        "service_id",
        F.coalesce(F.last(accepted, ignorenulls=True).over(before), "price").cast("decimal(18,2)").alias("old_price"),
        new.cast("decimal(18,2)").alias("new_price"),
        F.when(new <= 0, "bad_new_price").when(~starts_well, "bad_old_price").alias("reason"))


def run_months(t: Tables, folder: str, through: str | None = None) -> Ledger:
    """Apply the updates of every month not yet in the log at ``folder``, up to ``through`` (yyyy-MM).

    Months count by arrival, and one that is done is never taken up again.
    """
    ledger = Ledger(t.spark, folder)
    if not ledger.runs():
        _begin_log(t, ledger)
    done = max((run.name for run in ledger.runs() if run.name != START), default="")
    waiting = t.price_updates.withColumn("month", F.date_format("received_at", "yyyy-MM")).where(F.col("month") > done)
    if through is not None:
        waiting = waiting.where(F.col("month") <= through)
    months = sorted(row.month for row in waiting.select("month").distinct().collect())
    if not months:
        return ledger
    run, services = ledger.begin(), ledger.latest(SERVICES)
    changes = run.write(CHANGES, monthly_changes(waiting, services))
    last = changes.where("reason is null").groupBy("service_id").agg(F.max_by("new_price", "month").alias("last"))
    run.write(SERVICES, services.join(last, "service_id", "left").withColumn(
        "price", F.coalesce("last", "price").cast("decimal(10,2)")).select(*services.columns))
    run.publish(months)
    return ledger


def price_log(ledger: Ledger) -> DataFrame:
    """All logged price changes of the published runs."""
    return ledger.rows(CHANGES).where("reason is null").select("change_date", "service_id", "old_price", "new_price")


def refused_updates(ledger: Ledger) -> DataFrame:
    """The updates that the published runs refused, with reasons."""
    return ledger.rows(CHANGES).where("reason is not null").select(
        "month", "update_id", "service_id", "old_price", "new_price", "reason")


PRICE_LOG_RUNS_SQL = """
WITH latest AS (
  SELECT service_id, new_price, date_trunc('month', received_at) AS month
  FROM price_updates WHERE new_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_id, date_trunc('month', received_at)
                             ORDER BY updated_at DESC, update_id DESC) = 1),
accepted AS (
  SELECT l.*, s.price FROM latest l JOIN services s USING (service_id) WHERE s.price > 0 AND l.new_price > 0)
SELECT change_date, service_id, old_price, new_price FROM price_history
UNION ALL
SELECT CAST(month + INTERVAL 1 MONTH AS TIMESTAMP), service_id,
       CAST(coalesce(lag(new_price) OVER (PARTITION BY service_id ORDER BY month), price) AS DECIMAL(18,2)),
       CAST(new_price AS DECIMAL(18,2))
FROM accepted
"""
