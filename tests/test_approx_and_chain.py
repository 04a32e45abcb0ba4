"""Approximate queries against brute-force answers, and the end-of-day chain."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from roomledger.plans import billing, reports
from roomledger.plans.end_of_day import end_of_day_run
from roomledger.sources.snapshot import restore_snapshot
from roomledger.sources.tables import Tables


def test_distinct_guests_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r.room_type_id: r.n for r in
             t.registration_cards.join(t.rooms, "room_id").groupBy("room_type_id")
             .agg(F.countDistinct("guest_id").alias("n")).collect()}
    approx = {r.room_type_id: r.approx_guests for r in
              reports.approx_distinct_guests_per_room_type(t).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_bill_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    totals = sorted(r.total_amount for r in billing.guest_bill_per_card(t).collect())
    n = len(totals)
    for r in reports.approx_bill_quantiles(t).collect():
        assert r.total_amount in totals
        lo = bisect.bisect_left(totals, r.total_amount) + 1
        hi = bisect.bisect_right(totals, r.total_amount)
        target = r.quantile * n
        # Some rank held by this value lies within 1% of n of the target rank.
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.quantile, lo, hi, target)


def test_top_services_report_every_heavy_service(spark, odd):
    t = Tables(spark, odd)
    n = t.card_services.count()
    exact = {r.service_id: r["count"] for r in t.card_services.groupBy("service_id").count().collect()}
    got = {r.service_id: r.approx_uses for r in reports.approx_top_services(t).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.01 * exact[s] for s in got)


def test_end_of_day_chain_snapshot_restores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    manifest = {r.table_name: r.row_count for r in
                end_of_day_run(spark, data_dir, str(tmp_path / "day")).collect()}
    assert "guest_bill" in manifest and len(manifest) == 12
    status = restore_snapshot(spark, str(tmp_path / "day" / "snapshot")).collect()
    assert all(r.restored for r in status)
    # The bill in the snapshot is the bill of the loaded tables (rows of known guests only).
    assert manifest["guest_bill"] == spark.read.parquet(str(tmp_path / "day" / "guest_bill")).count()
    assert os.path.isdir(str(tmp_path / "day" / "violations"))
