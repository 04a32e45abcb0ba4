"""The update feed applied as it arrives: price log, refused updates and current prices.

Every micro-batch is one run of a ledger, named by its batch id.  It appends the
log rows of its own updates, each old price taken from the current prices that the
batch before left, and publishes them with the new prices.  A batch that is retried
finds its run and changes nothing.

Files may come late.  An update that arrived before others already logged changes
the old price of its successor, so only for the services concerned is the log
worked out again, and rows that differ are appended as corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.ledger import Ledger, Run
from roomledger.streaming.price_feed import judged, price_history

UPDATES, HISTORY, CORRECTIONS, PRICES = "updates", "history", "corrections", "prices"
_HISTORY = ("update_id bigint, change_date timestamp_ntz, service_id bigint, old_price decimal(18,2), "
            "new_price decimal(18,2)")
_UPDATES = "update_id bigint, service_id bigint, new_price decimal(10,2), updated_at timestamp_ntz, reason string"
_PRICED = "reason is null and new_price is not null"


def _arrival(at: str = "received_at", update: str = "update_id") -> F.Column:
    return F.struct(F.col(at).alias("at"), F.col(update).alias("update"))


def _starting_prices(services: DataFrame) -> DataFrame:
    return services.select("service_id", F.col("price").alias("first_price"), "price",
                           F.lit(None).cast("struct<at: timestamp_ntz, update: bigint>").alias("arrival"))


def _corrections(ledger: Ledger, updates: DataFrame, late: DataFrame, prices: DataFrame) -> DataFrame:
    """Log rows of the ``late`` services that are new or differ from what was logged."""
    seen = ledger.rows(UPDATES).unionByName(updates).join(late, "service_id", "left_semi")
    right = price_history(seen, prices.select("service_id", F.col("first_price").alias("price")))
    logged = history(ledger).select("update_id", "old_price")
    return right.join(logged, ["update_id", "old_price"], "left_anti").select(*right.columns)


def apply_batch(ledger: Ledger, run: Run, batch: DataFrame, services: DataFrame) -> None:
    """Write what one batch of updates, none seen before, adds to the ledger."""
    prices = ledger.latest(PRICES)
    prices = _starting_prices(services) if prices is None else prices
    # Written first: a stream's batch would otherwise be read again for each table.
    updates = run.write(UPDATES, judged(batch, prices).drop("start_price"))
    last = updates.where(_PRICED).groupBy("service_id").agg(
        F.min(_arrival()).alias("earliest"), F.max(_arrival()).alias("latest"),
        F.max_by("new_price", _arrival()).alias("last_price"))
    both = prices.join(last, "service_id", "left")
    late = both.where("earliest < arrival").select("service_id")
    on_time = updates
    if not late.isEmpty():
        run.write(CORRECTIONS, _corrections(ledger, updates, late, prices).withColumn(
            "version", F.lit(len(ledger.runs()))))
        on_time = updates.join(late, "service_id", "left_anti")
    run.write(HISTORY, price_history(on_time, prices.select("service_id", "price")))
    newer = F.col("latest").isNotNull() & (F.col("arrival").isNull() | (F.col("latest") > F.col("arrival")))
    run.write(PRICES, both.select(
        "service_id", "first_price", F.when(newer, F.col("last_price")).otherwise(F.col("price")).alias("price"),
        F.when(newer, F.col("latest")).otherwise(F.col("arrival")).alias("arrival")))


def run_price_audit(feed: DataFrame, services: DataFrame, folder: str, checkpoint_dir: str,
                    trigger: dict | None = None):
    """Follow the update feed and keep the ledger at ``folder`` current; returns the StreamingQuery.

    With the default trigger (availableNow) the query processes what has arrived
    and stops.  After a stop it goes on where it was.
    """
    ledger = Ledger(feed.sparkSession, folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in {run.name for run in ledger.runs()}:
            # Published before a stop; the batch is still read, so that its ids are remembered.
            batch.write.format("noop").mode("overwrite").save()
            return
        run = ledger.begin()
        apply_batch(ledger, run, batch, services)
        run.publish([str(batch_id)])

    writer = feed.dropDuplicates(["update_id"]).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _table(ledger: Ledger, table: str, schema: str) -> DataFrame:
    rows = ledger.rows(table)
    return ledger.spark.createDataFrame([], schema) if rows is None else rows


def history(ledger: Ledger) -> DataFrame:
    """The price log: one row for each accepted price, with the price before it."""
    logged, corrected = _table(ledger, HISTORY, _HISTORY), ledger.rows(CORRECTIONS)
    if corrected is None:
        return logged
    columns = logged.columns
    return logged.withColumn("version", F.lit(-1)).unionByName(corrected).groupBy("update_id").agg(
        F.max_by(F.struct(*columns), "version").alias("row")).select("row.*")


def refused(ledger: Ledger) -> DataFrame:
    """The quarantine: updates that changed nothing, with reasons."""
    return _table(ledger, UPDATES, _UPDATES).where("reason is not null").select("update_id", "service_id", "reason")


def changes_by_day(ledger: Ledger) -> DataFrame:
    """Logged price changes per service and the day on which their updates were made."""
    return _table(ledger, UPDATES, _UPDATES).where(_PRICED).groupBy(
        F.to_date("updated_at").alias("day"), "service_id").agg(F.count("*").alias("changes"))


def start_audit(spark: SparkSession, feed: DataFrame, services: DataFrame, folder: str) -> Ledger:
    """Bring a ledger up to date with what has arrived, and return it."""
    run_price_audit(feed, services, f"{folder}/ledger", f"{folder}/checkpoint").awaitTermination()
    return Ledger(spark, f"{folder}/ledger")
