"""Sets of services that many stays take together, as candidates for packages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables

LEAST_SERVICES = 3


def _in_frequent_pairs(baskets: DataFrame, min_stays: int) -> DataFrame:
    """``baskets`` with only the services that can be in a reported set.

    All pairs within such a set are frequent too.  So in every stay that has the set,
    each of its services is in two frequent pairs at least.
    """
    pairs = baskets.select("registration_card_id", "items", F.posexplode("items").alias("at", "a")).select(
        "registration_card_id", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    frequent = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_stays).select("a", "b")
    met = pairs.join(frequent.hint("rebalance"), ["a", "b"]).groupBy("registration_card_id").agg(
        F.flatten(F.collect_list(F.array("a", "b"))).alias("met"))
    return met.select(F.filter(F.array_distinct("met"), lambda x: F.size(
        F.filter("met", lambda y: y == x)) >= LEAST_SERVICES - 1).alias("items"))


def service_bundles(t: Tables, min_stays: int = 20) -> DataFrame:
    """Every set of three or more services that at least ``min_stays`` stays have, whatever else they took.

    Only services that enough stays took can be in such a set, and only stays with
    three of them can have one.  Counting pairs first leaves few services in most
    stays, so that the search for larger sets builds small trees.  They are split
    over the tasks by service, and hold equal stays once.
    """
    pairs = t.card_services.join(t.services.select("service_id").distinct(), "service_id").distinct()
    often = pairs.groupBy("service_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_stays)
    # Dealt anew after its aggregation, or Spark could not split a busy service's rows.
    baskets = pairs.join(often.select("service_id").hint("rebalance"), "service_id").groupBy(
        "registration_card_id").agg(F.array_sort(F.collect_list("service_id")).alias("items")).where(
        F.size("items") >= LEAST_SERVICES).persist()
    baskets = _in_frequent_pairs(baskets, min_stays).where(F.size("items") >= LEAST_SERVICES).persist()
    n = baskets.count()
    # The search takes the least share of all baskets; half a stay less keeps rounding out of it.
    share = min(1.0, max(0.0, min_stays - 0.5) / max(1, n))
    found = FPGrowth(itemsCol="items", minSupport=share, numPartitions=int(
        t.spark.conf.get("spark.sql.shuffle.partitions"))).fit(baskets).freqItemsets
    return found.where((F.size("items") >= LEAST_SERVICES) & (F.col("freq") >= min_stays)).select(
        F.array_sort("items").alias("services"), F.col("freq").alias("stays"))
