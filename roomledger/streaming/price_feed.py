"""The service update feed as Structured Streaming jobs.

    feed files -> ``run_ingest``: every update id once, in a typed feed table
    feed table -> ``price_history``, ``quarantine``, ``daily_price_changes``,
                  ``current_services``: what the updates did, as DataFrames
    feed table -> ``run_catalog_upserts``: the catalog, a new version per micro-batch

Updates apply one at a time in arrival order (received_at, update_id).  Files
may come in any order, late or again, so nothing is decided from one micro-batch
alone: each result follows from the feed table as a whole, and an update that
turns up behind newer ones changes the old price of its successor.

Restarts resume after the last committed batch.  De-duplication remembers every
update id, which is what makes it lossless; keep its state in RocksDB
(``session.RECOMMENDED_CONF`` sets it), so that it does not have to fit in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.sources.schemas import SCHEMAS

FEED_SCHEMA = SCHEMAS["price_updates"]


def read_feed(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The update feed as a stream: the Parquet file, or every file of the folder, at ``feed_path``.

    Results do not depend on how files fall into micro-batches;
    ``max_files_per_trigger`` only bounds the size of one.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file, which a stream does not accept otherwise.
    return reader.parquet(f"{feed_path[:-1]}[{feed_path[-1]}]" if feed_path[-1].isalnum() else feed_path)


def run_ingest(feed: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Append each update id once to a typed feed table; returns the StreamingQuery.

    Nothing else is filtered; other jobs decide what an update means.  With the
    default trigger (availableNow) the query processes what has arrived and
    stops; pass e.g. ``{"processingTime": "1 minute"}`` to keep it running.
    """
    writer = (feed.dropDuplicates(["update_id"]).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- what the updates did -----------------------------------------------------------------

def _arrival() -> Column:
    return F.struct("received_at", "update_id")


def judged(updates: DataFrame, services: DataFrame) -> DataFrame:
    """``updates`` with ``start_price`` from the catalog and the ``reason`` of each refusal.

    A price is refused if it is not positive, or if the service had no positive
    price to start from: then no update of its price can ever be accepted.
    """
    catalog = services.select("service_id", F.col("price").alias("start_price"),
                              F.lit(True).alias("known"))
    assigns = F.col("new_price").isNotNull()
    return updates.join(catalog, "service_id", "left").withColumn(
        "reason", F.when(F.col("known").isNull(), "unknown_service")
        .when(assigns & (F.col("new_price") <= 0), "bad_new_price")
        .when(assigns & ~F.coalesce(F.col("start_price") > 0, F.lit(False)), "bad_old_price")
    ).drop("known")


def accepted_prices(updates: DataFrame, services: DataFrame) -> DataFrame:
    return judged(updates, services).where("reason is null and new_price is not null")


def price_history(updates: DataFrame, services: DataFrame) -> DataFrame:
    """One row per accepted price, with the price before it; equal prices included.

    A busy service is split by day of arrival: the last price of each day is found
    first and carried over to the next day that has updates.
    """
    prices = accepted_prices(updates, services).withColumn("day", F.to_date("received_at"))
    in_day = Window.partitionBy("service_id", "day").orderBy("received_at", "update_id")
    carried = prices.groupBy("service_id", "day").agg(
        F.max_by("new_price", _arrival()).alias("last")).select(
        "service_id", "day", F.lag("last").over(
            Window.partitionBy("service_id").orderBy("day")).alias("carried"))
    return (prices.withColumn("before", F.lag("new_price").over(in_day))
            .join(carried, ["service_id", "day"])
            .select("update_id", F.col("received_at").alias("change_date"), "service_id",
                    F.coalesce("before", "carried", "start_price").cast("decimal(18,2)").alias("old_price"),
                    F.col("new_price").cast("decimal(18,2)").alias("new_price")))


def quarantine(updates: DataFrame, services: DataFrame) -> DataFrame:
    """The refused updates, with reasons."""
    return judged(updates, services).where("reason is not null").select(
        "update_id", "service_id", "reason")


def daily_price_changes(updates: DataFrame, services: DataFrame) -> DataFrame:
    """Accepted prices per service and event day."""
    return accepted_prices(updates, services).groupBy(
        F.to_date("updated_at").alias("day"), "service_id").agg(F.count("*").alias("changes"))


def current_services(updates: DataFrame, services: DataFrame) -> DataFrame:
    """The catalog after all updates: each service's last accepted price and name."""
    latest = judged(updates, services).where("reason is null").groupBy("service_id").agg(
        F.max_by("new_price", F.when(F.col("new_price").isNotNull(), _arrival())).alias("last_price"),
        F.max_by("new_name", F.when(F.col("new_name").isNotNull(), _arrival())).alias("last_name"))
    return services.join(latest, "service_id", "left").select(
        "service_id", F.coalesce("last_name", "service_name").alias("service_name"),
        "service_category_id",
        F.coalesce("last_price", "price").cast("decimal(10,2)").alias("price"))


# --- the catalog table, upserted per micro-batch ----------------------------------------

VERSION_LOG = "_versions"
VERSION_LOG_SCHEMA = "batch_id bigint, path string"


def _version_log(spark: SparkSession, catalog_dir: str) -> DataFrame:
    from pyspark.sql.utils import AnalysisException
    try:
        log = spark.read.schema(VERSION_LOG_SCHEMA).json(f"{catalog_dir}/{VERSION_LOG}")
        log.limit(0).collect()
        return log
    except AnalysisException:
        return spark.createDataFrame([], VERSION_LOG_SCHEMA)


def latest_catalog(spark: SparkSession, catalog_dir: str, services: DataFrame) -> DataFrame:
    """The newest committed catalog version, or ``services`` before the first batch."""
    last = _version_log(spark, catalog_dir).orderBy(F.desc("batch_id")).limit(1).collect()
    return spark.read.parquet(last[0]["path"]) if last else services


def run_catalog_upserts(spark: SparkSession, table_dir: str, services: DataFrame,
                        catalog_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Follow the feed table and bring the catalog's touched services up to date.

    Every batch writes a new catalog version and then records it in an append-only
    log; a batch id already in the log is skipped, so a batch retried after a
    restart changes nothing.  Readers take the newest logged version.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if _version_log(spark, catalog_dir).where(F.col("batch_id") == batch_id).limit(1).count():
            return  # committed before a restart
        touched = batch.select("service_id").distinct()
        updates = spark.read.parquet(table_dir).join(touched, "service_id", "left_semi")
        changed = current_services(updates, services.join(touched, "service_id", "left_semi"))
        catalog = latest_catalog(spark, catalog_dir, services).join(
            touched, "service_id", "left_anti").unionByName(changed)
        path = f"{catalog_dir}/v{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        catalog.write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(batch_id, path)], VERSION_LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{catalog_dir}/{VERSION_LOG}")

    writer = (spark.readStream.schema(FEED_SCHEMA).parquet(table_dir).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint_dir))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# DuckDB statements of the streams' final results (the tests replay the feed).

_CHAIN = """
u AS (SELECT DISTINCT * FROM price_updates),
j AS (SELECT u.*, s.price AS p0, s.service_id IS NOT NULL AS known
      FROM u LEFT JOIN services s ON s.service_id = u.service_id),
h AS (SELECT *, coalesce(p0 > 0, false) AND new_price > 0 AS accepted_price,
             coalesce(last_value(CASE WHEN new_price > 0 THEN new_price END IGNORE NULLS)
               OVER (PARTITION BY service_id ORDER BY received_at, update_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), p0) AS before
      FROM j WHERE known)"""

PRICE_AUDIT_STREAM_SQL = f"""
WITH {_CHAIN}
SELECT update_id, received_at AS change_date, service_id,
       CAST(before AS DECIMAL(18,2)) AS old_price, CAST(new_price AS DECIMAL(18,2)) AS new_price
FROM h WHERE accepted_price
"""

PRICE_FEED_QUARANTINE_STREAM_SQL = f"""
WITH {_CHAIN}
SELECT update_id, service_id, 'unknown_service' AS reason FROM j WHERE NOT known
UNION ALL
SELECT update_id, service_id,
       CASE WHEN new_price <= 0 THEN 'bad_new_price' ELSE 'bad_old_price' END
FROM h WHERE new_price IS NOT NULL AND NOT accepted_price
"""

DAILY_PRICE_CHANGES_STREAM_SQL = f"""
WITH {_CHAIN}
SELECT CAST(updated_at AS DATE) AS day, service_id, count(*) AS changes
FROM h WHERE accepted_price GROUP BY 1, 2
"""

CURRENT_SERVICES_STREAM_SQL = f"""
WITH {_CHAIN},
last_price AS (
  SELECT service_id, arg_max(new_price, (received_at, update_id)) AS price
  FROM h WHERE accepted_price GROUP BY service_id),
last_name AS (
  SELECT service_id, arg_max(new_name, (received_at, update_id)) AS name
  FROM h WHERE new_name IS NOT NULL AND (new_price IS NULL OR accepted_price)
  GROUP BY service_id)
SELECT s.service_id, coalesce(n.name, s.service_name) AS service_name, s.service_category_id,
       CAST(coalesce(p.price, s.price) AS DECIMAL(10,2)) AS price
FROM services s LEFT JOIN last_price p ON p.service_id = s.service_id
LEFT JOIN last_name n ON n.service_id = s.service_id
"""

INGEST_PRICE_FEED_SQL = "SELECT DISTINCT * FROM price_updates"
