"""Laws that hold whatever the data: round trips, partition independence, replay."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roomledger.operators.identity import dense_ids
from roomledger.plans import accounts, catalog
from roomledger.sources.schemas import HOTEL_TABLES
from roomledger.sources.snapshot import export_snapshot, read_restored, restore_snapshot
from roomledger.sources.tables import Tables
from roomledger.streaming import price_feed
from tests.oracle import assert_matches_sql, rows_of


def test_dense_ids_do_not_depend_on_partitioning(spark, sf001):
    stays = Tables(spark, sf001).registration_cards
    order = ["check_in_date", "registration_card_id"]
    a = dense_ids(stays.repartition(3), order, start=100, partitions=2)
    b = dense_ids(stays.repartition(11, "guest_id"), order, start=100, partitions=7)
    pairs_a = rows_of(a.select("registration_card_id", "new_id"))
    assert pairs_a == rows_of(b.select("registration_card_id", "new_id"))
    ids = sorted(r.new_id for r in a.select("new_id").collect())
    assert ids == list(range(101, 101 + stays.count()))


def test_snapshot_round_trip_and_refusal(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    tables = {n: t[n] for n in HOTEL_TABLES}
    manifest = export_snapshot(spark, tables, str(tmp_path / "snap"))
    assert manifest.count() == len(HOTEL_TABLES)
    status = {r.table_name: r.restored for r in
              restore_snapshot(spark, str(tmp_path / "snap"), str(tmp_path / "back")).collect()}
    assert all(status.values())
    for name in ("guests", "card_services"):
        back = read_restored(spark, str(tmp_path / "back"), name)
        assert rows_of(back) == rows_of(tables[name])
    # A rerun reaches the same end state without rewriting anything.
    again = restore_snapshot(spark, str(tmp_path / "snap"), str(tmp_path / "back")).collect()
    assert all(r.restored for r in again)
    # An extra row in one table is refused; the others still restore.
    t.services.limit(1).write.mode("append").parquet(str(tmp_path / "snap" / "services"))
    status = {r.table_name: r.restored for r in
              restore_snapshot(spark, str(tmp_path / "snap"), str(tmp_path / "back2")).collect()}
    assert status["services"] is False and status["guests"] is True


def test_generated_passwords_round_trip(spark, sf001, tmp_path):
    key = os.urandom(32)
    users = accounts.generate_accounts(Tables(spark, sf001), key, n=9,
                                       out_path=str(tmp_path / "users"))
    report = accounts.decrypt_report(users, key).orderBy("user_id").collect()
    assert [r.user_name for r in report] == [f"d{i}" for i in range(1, 10)]
    assert all(len(r.decrypted_password) == 8 and
               all(c in "0123456789ABCDEF" for c in r.decrypted_password) for r in report)
    wrong = accounts.decrypt_report(users, os.urandom(32)).collect()
    assert all(r.decrypted_password is None for r in wrong)


def test_purge_law(spark, odd):
    out = catalog.purge_unused_services(Tables(spark, odd))
    assert rows_of(out["remaining"].unionByName(out["deleted"])) == \
        rows_of(Tables(spark, odd).services)


def test_feed_results_do_not_depend_on_file_order_restarts_or_copies(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/price_updates.parquet")
    services = Tables(spark, sf001).services
    source, table, catalog = (str(tmp_path / x) for x in ("feed", "table", "catalog"))
    # Every file mixes early and late arrivals, and each is a micro-batch of its own.
    parts = feed.withColumn("_part", F.pmod(F.xxhash64("update_id"), F.lit(6)))

    def deliver(condition):
        parts.where(condition).repartition("_part").drop("_part").write.mode("append").parquet(source)
        price_feed.run_ingest(price_feed.read_feed(spark, source, 1), table,
                              str(tmp_path / "ck")).awaitTermination()
        price_feed.run_catalog_upserts(spark, table, services, catalog,
                                       str(tmp_path / "ck_catalog")).awaitTermination()

    deliver("_part >= 3")
    deliver("_part <= 3")  # after a restart, with one file delivered again
    updates = spark.read.parquet(table)
    assert_matches_sql(updates, sf001, price_feed.INGEST_PRICE_FEED_SQL)
    assert_matches_sql(price_feed.price_history(updates, services), sf001,
                       price_feed.PRICE_AUDIT_STREAM_SQL)
    assert_matches_sql(price_feed.quarantine(updates, services), sf001,
                       price_feed.PRICE_FEED_QUARANTINE_STREAM_SQL)
    assert_matches_sql(price_feed.daily_price_changes(updates, services), sf001,
                       price_feed.DAILY_PRICE_CHANGES_STREAM_SQL)
    assert_matches_sql(price_feed.latest_catalog(spark, catalog, services), sf001,
                       price_feed.CURRENT_SERVICES_STREAM_SQL)
    assert spark.read.json(f"{catalog}/_versions").count() >= 2
