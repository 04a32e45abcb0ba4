"""Results stay exact when one key holds a third of a table's rows.

The skewed tables are derived with Spark from the sf0.01 tables: a third of
the stays move to guest 1, and a third of the stay-service rows to service 1.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomledger.operators import partitions
from roomledger.plans import billing, catalog, checks
from roomledger.sources.schemas import SCHEMAS
from roomledger.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    t = Tables(spark, sf001)
    hot_stays = t.registration_cards.withColumn(
        "guest_id", F.when(F.col("registration_card_id") % 3 == 0, F.lit(1))
        .otherwise(F.col("guest_id")))
    hot_uses = t.card_services.withColumn(
        "service_id", F.when(F.xxhash64("registration_card_id", "service_id") % 3 == 0, F.lit(1))
        .otherwise(F.col("service_id")))
    frames = {"registration_cards": hot_stays, "card_services": hot_uses}
    for name in SCHEMAS:
        frames.get(name, t[name]).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name, fn, sql", [
    ("guest_bill", billing.guest_bill, billing.GUEST_BILL_SQL),
    ("guest_bill_per_card", billing.guest_bill_per_card, billing.GUEST_BILL_PER_CARD_SQL),
    ("services_total_per_stay", billing.services_total_per_stay,
     billing.SERVICES_TOTAL_PER_STAY_SQL),
    ("check_foreign_keys", checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    ("check_card_service_pairs", checks.check_card_service_pairs,
     checks.CHECK_CARD_SERVICE_PAIRS_SQL),
    ("purge_unused_services", lambda t: catalog.purge_unused_services(t)["remaining"],
     catalog.PURGE_UNUSED_SERVICES_SQL),
])
def test_hot_keys_give_exact_results(spark, skewed, name, fn, sql):
    assert_matches_sql(fn(Tables(spark, skewed)), skewed, sql)


def test_hot_share_is_real(spark, skewed):
    stays = spark.read.parquet(f"{skewed}/registration_cards.parquet")
    assert stays.where("guest_id = 1").count() >= stays.count() // 3


@pytest.fixture()
def small_thresholds(spark):
    """Settings under which a few thousand rows count as a skewed partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_a_busy_guests_stays_are_split(spark, skewed, small_thresholds):
    bill = billing.guest_bill_per_card(Tables(spark, skewed))
    bill.collect()
    plan = bill._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [guest_id" in plan


def test_small_partitions_of_stay_services_are_not_merged(spark, skewed):
    totals = billing.services_total_per_stay(Tables(spark, skewed))
    totals.collect()
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_more_stay_services_make_more_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_TOGETHER", 1_000)
    uses = Tables(spark, skewed).card_services
    dealt = partitions.dealt_by(uses, "registration_card_id")
    assert dealt.rdd.getNumPartitions() == uses.count() // 1_000 + 1 > 4


@pytest.mark.parametrize("bill", [
    billing.guest_bill,
    billing.guest_bill_per_card,
    billing.guest_lifetime_spend,
    billing.monthly_stay_revenue,
    catalog.reprice_then_bill,
])
def test_bills_deal_stay_services_by_their_number(spark, skewed, monkeypatch, bill):
    monkeypatch.setattr(partitions, "ROWS_TOGETHER", 1_000)
    t = Tables(spark, skewed)
    number = t.card_services.count() // 1_000 + 1
    assert f"{number}), REPARTITION_BY_NUM" in bill(t)._jdf.queryExecution().toString()


@pytest.mark.parametrize("bill", [billing.guest_bill, billing.guest_lifetime_spend, catalog.reprice_then_bill])
def test_bills_are_added_up_in_partitions_that_grow_with_the_stays(spark, skewed, monkeypatch, bill):
    monkeypatch.setattr(partitions, "ROWS_TOGETHER", 100)
    t = Tables(spark, skewed)
    number = t.registration_cards.count() // 100 + 1
    plan = bill(t)._jdf.queryExecution().executedPlan().toString()
    assert any("price_day" in line and f"{number}), REPARTITION_BY_NUM" in line for line in plan.splitlines())


def test_keys_of_growing_tables_are_looked_up_without_sorting(spark, skewed, small_thresholds):
    missing = checks.check_foreign_keys(Tables(spark, skewed))
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin [") == 4
    assert not any("SortMergeJoin [registration_card_id" in line for line in plan.splitlines())
