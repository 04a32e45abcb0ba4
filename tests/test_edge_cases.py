"""Hand-worked cases for billing, text rules, purge, reprice and the update audit."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from roomledger.functions import text
from roomledger.functions.crypto import decrypt_text, encrypt_text, with_key
from roomledger.functions.money import raise_price
from roomledger.plans import billing, catalog, checks, keys
from roomledger.sources.schemas import SCHEMAS
from tests.fixtures import make_tables, seed_rows

D = Decimal


def totals(df, key="guest_id"):
    return sorted((r[key], r["total_amount"]) for r in df.collect())


def test_seed_bill(spark):
    t = make_tables(spark)
    assert totals(billing.guest_bill(t)) == [(1, D("20500.00")), (2, D("44500.00"))]


def test_stay_without_services_pays_room_only(spark):
    rows = seed_rows()
    t = make_tables(spark, rows, card_services=[c for c in rows["card_services"] if c[0] != 1])
    assert totals(billing.guest_bill(t))[0] == (1, D("12500.00"))


def test_same_day_and_swapped_dates(spark):
    rows = seed_rows()
    same = [(1, 1, dt.date(2024, 5, 10), dt.date(2024, 5, 10), 1, "Карта"), rows["registration_cards"][1]]
    assert totals(billing.guest_bill(make_tables(spark, rows, registration_cards=same)))[0] \
        == (1, D("8000.00"))
    swapped = [(1, 1, dt.date(2024, 5, 15), dt.date(2024, 5, 10), 1, "Карта"),
               rows["registration_cards"][1]]
    assert totals(billing.guest_bill(make_tables(spark, rows, registration_cards=swapped)))[0] \
        == (1, D("-4500.00"))


def test_equal_rate_rooms_same_dates_share_one_room_charge(spark):
    rows = seed_rows()
    cards = rows["registration_cards"] + [(3, 1, dt.date(2024, 5, 10), dt.date(2024, 5, 15), 3, "Карта")]
    t = make_tables(spark, rows, registration_cards=cards)
    assert totals(billing.guest_bill(t))[0] == (1, D("20500.00"))
    per_card = totals(billing.guest_bill_per_card(t), "registration_card_id")
    assert per_card == [(1, D("20500.00")), (2, D("44500.00")), (3, D("12500.00"))]


def test_other_rate_room_gives_second_row(spark):
    rows = seed_rows()
    cards = rows["registration_cards"] + [(3, 1, dt.date(2024, 5, 10), dt.date(2024, 5, 15), 4, "Карта")]
    bill = billing.guest_bill(make_tables(spark, rows, registration_cards=cards))
    assert sorted(r.total_amount for r in bill.where("guest_id = 1").collect()) == \
        [D("20500.00"), D("37500.00")]


def test_guest_without_stay_is_absent(spark):
    rows = seed_rows()
    extra = rows["guests"] + [(3, "Олег", "Петров", None, "89000000000", "o@x.ru", 4512, 111111,
                               dt.date(2017, 1, 1), "office")]
    bill = billing.guest_bill(make_tables(spark, rows, guests=extra))
    assert {r.guest_id for r in bill.collect()} == {1, 2}


# Made-up addresses for the tests.
VALID = ["kim@host.org", "KIM@HOST.ORG", "a@b.c", "a b@c.d", "a@@b.c", "a@b..c", "a@b.c d!",
         "o'x@b.c", "я1@b.c"]
INVALID = ["a_@b.c", "a@b-.c", "a@b", "@b.c", "a@.c", "a@b.", "<a@b.c>", 'a"b@c.d',
           "я@почта.рф", "", None]


def test_email_rule(spark):
    df = spark.createDataFrame([(e,) for e in VALID + INVALID], "email string")
    got = {r.email: r.v for r in df.select("email", text.email_valid("email").alias("v")).collect()}
    assert all(got[e] == 1 for e in VALID)
    assert all(got[e] == 0 for e in INVALID)


def test_phone_digits_enum_and_contact_rules(spark):
    df = spark.createDataFrame(
        [("89abcdefghi", 1000, "люкс", "89"), ("79000000000", -123, "Люкс ", "<a@b.c>"),
         ("8900000000", 123, "Lux", "hello"), ("89000000000 ", 10000, None, None)],
        "phone string, series int, type_name string, contact string")
    rows = df.select(text.phone_ok("phone").alias("p"), text.digits_ok("series", 4).alias("s"),
                     text.folded_in("type_name", ["Люкс"]).alias("e"),
                     text.contact_ok("contact").alias("c")).collect()
    assert [r.p for r in rows] == [True, False, False, True]
    assert [r.s for r in rows] == [True, True, False, False]
    assert [r.e for r in rows] == [True, True, False, None]
    assert [r.c for r in rows] == [True, True, False, True]


def test_folding_keeps_accents_and_yo_apart(spark):
    df = spark.createDataFrame([("ОЛЕГ ",), (" Олег",), ("Алёна",), ("Алена",)], "n string")
    hits = [r.n for r in df.where(text.folded_equals("n", "олег")).collect()]
    assert hits == ["ОЛЕГ "]
    assert df.where(text.folded_equals("n", "Алена")).count() == 1


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a" * 9 + "😀",), ("abc   ",)], "s string")
    assert [r.n for r in df.select(text.utf16_length("s").alias("n")).collect()] == [11, 3]


def test_raise_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.10"),), (D("0.30"),), (D("7200.30"),)], "p decimal(18,2)")
    assert [r.q for r in df.select(raise_price("p").alias("q")).collect()] == \
        [D("0.12"), D("0.35"), D("8280.35")]


def test_reprice_tie_goes_to_lowest_id(spark):
    t = make_tables(spark)
    prices = {r.room_type_id: r.price_day for r in catalog.reprice_most_booked(t).collect()}
    assert prices[1] == D("2875.00") and prices[2] == D("7500.00")


def test_reprice_without_bookings_changes_nothing(spark):
    t = make_tables(spark, reservation_details=[])
    assert sorted(catalog.reprice_most_booked(t).collect()) == sorted(t.room_types.collect())


def test_purge_cases(spark, tmp_path):
    rows = seed_rows()
    services = rows["services"] + [(11, "Не нужна", 1, D("10.00")), (12, "В истории", 1, D("20.00"))]
    history = [(dt.datetime(2024, 1, 1), 12, D("15.00"), D("20.00"))]
    t = make_tables(spark, rows, services=services, price_history=history)
    out = catalog.purge_unused_services(t)
    assert {r.service_id for r in out["deleted"].collect()} == {11}
    assert {r.service_id for r in out["blocked"].collect()} == {12}
    assert out["remaining"].count() + out["deleted"].count() == len(services)
    with pytest.raises(catalog.BlockedPurge):
        catalog.purge_unused_services(t, out_dir=str(tmp_path / "p"), strict=True)
    assert not (tmp_path / "p").exists()
    empty = make_tables(spark, rows, services=services, card_services=[], price_history=history)
    assert catalog.purge_unused_services(empty)["deleted"].count() == 11


def test_null_usage_makes_nothing_unused(spark):
    rows = seed_rows()
    t = make_tables(spark, rows, services=rows["services"] + [(11, "x", 1, D("1.00"))],
                    card_services=rows["card_services"] + [(1, None)])
    assert catalog.unused_services(t).count() == 0
    assert catalog.purge_unused_services(t)["deleted"].count() == 0


def _update(uid, sid, price, name=None, minute=0):
    ts = dt.datetime(2024, 1, 1, 10, minute)
    return (uid, sid, price, name, ts, ts)


def test_audited_update_cases(spark):
    rows = seed_rows()
    updates = [_update(1, 1, D("3000.00")),          # same price: logged
               _update(2, 2, None, "Новое имя"),     # name only: no history
               _update(3, 3, D("0.00")),             # bad new price: rejected
               _update(4, 99, D("5.00"))]            # unknown service: ignored
    out = catalog.audited_service_update(make_tables(spark, rows, price_updates=updates))
    hist = {(r.service_id, r.old_price, r.new_price) for r in out["history"].collect()}
    assert hist == {(1, D("3000.00"), D("3000.00"))}
    svc = {r.service_id: (r.service_name, r.price) for r in out["services"].collect()}
    assert svc[2] == ("Новое имя", D("1500.00")) and svc[3][1] == D("2000.00")
    assert [r.update_id for r in out["rejected"].collect()] == [3]


def test_price_change_audit_takes_latest_price_per_service(spark):
    updates = [_update(1, 1, D("10.00"), minute=1), _update(2, 1, D("20.00"), minute=2),
               _update(2, 1, D("20.00"), minute=2), _update(3, 1, None, "x", minute=3)]
    out = catalog.price_change_audit(make_tables(spark, price_updates=updates))
    assert [(r.old_price, r.new_price) for r in out["history"].collect()] == \
        [(D("3000.00"), D("20.00"))]


def test_ids_not_reused_after_delete(spark, tmp_path):
    rows = seed_rows()
    mark = str(tmp_path / "mark")
    t = make_tables(spark, rows)
    first = keys.add_room_types(t, rows=[("Люкс", D("1.00"))], mark_path=mark,
                                out_path=str(tmp_path / "a"))
    assert max(r.room_type_id for r in first.collect()) == 5
    shrunk = make_tables(spark, rows, room_types=rows["room_types"][:3])
    again = keys.add_room_types(shrunk, rows=[("Люкс", D("2.00"))], mark_path=mark,
                                out_path=str(tmp_path / "b"))
    assert max(r.room_type_id for r in again.collect()) == 6


def test_uuid_default_fills_only_omitted_column(spark):
    from roomledger.operators.identity import uuid_default
    df = spark.createDataFrame([(None, "a")], "employee_id string, name string")
    assert uuid_default(df, "employee_id").collect()[0].employee_id is None
    filled = uuid_default(df.drop("employee_id"), "employee_id").collect()[0].employee_id
    assert len(filled) == 36 and filled == filled.upper()


def test_wrong_key_and_null_decrypt_to_null(spark):
    key, other = os.urandom(32), os.urandom(32)
    df = spark.createDataFrame([("secret",), (None,)], "s string")
    enc = with_key(df, key).select(encrypt_text("s").alias("c"))
    right, wrong = ([r.s for r in with_key(enc, k).select(decrypt_text("c").alias("s")).collect()]
                    for k in (key, other))
    assert sorted(right, key=str) == sorted(["secret", None], key=str)
    assert wrong == [None, None]


def test_check_not_null_passes_empty_strings(spark):
    rows = seed_rows()
    g = rows["guests"][0]
    t = make_tables(spark, rows, guests=[g[:1] + ("",) + g[2:], g[:1] + (None,) + g[2:]])
    got = checks.check_not_null(t).where("table_name = 'guests'").collect()
    assert [(r.column_name, r.row_key) for r in got] == [("first_name", "1")]


def test_declared_schemas_cover_every_table():
    assert set(SCHEMAS) >= set(seed_rows())


def test_encrypting_equal_texts_differs(spark):
    key = os.urandom(32)
    df = spark.createDataFrame([("same",), ("same",)], "s string")
    a, b = [r.c for r in with_key(df, key).select(encrypt_text("s").alias("c")).collect()]
    assert a != b


def test_column_defaults_fill_only_omitted_columns(spark):
    from roomledger.plans.catalog import history_rows
    given = spark.createDataFrame([(1, D("1.00"), D("2.00"), None)],
                                  "service_id bigint, old_price decimal(18,2), "
                                  "new_price decimal(18,2), change_date timestamp_ntz")
    assert history_rows(given).collect()[0].change_date is None
    omitted = history_rows(given.drop("change_date")).collect()[0]
    assert omitted.change_date is not None
    assert history_rows(given).columns == ["change_date", "service_id", "old_price", "new_price"]


def test_named_queries_serve_sql_callers(spark):
    from roomledger.plans.views import email_flags, register_named_queries
    t = make_tables(spark)
    register_named_queries(t, ["validate_emails"])
    assert spark.sql("SELECT sum(is_valid) AS n FROM validate_emails").first().n == 2
    assert t.guests.transform(email_flags).count() == 2


def test_key_stays_out_of_plans(spark, capsys):
    from roomledger.plans import accounts
    # A made-up key for the test.
    key = bytes(range(32))
    t = make_tables(spark, employees=[("ABC", "Ира", "Котова", None, "Горничная",
                                       dt.date(1990, 1, 1), "89000000000", "Город", "Улица",
                                       "1", "2")])
    users = accounts.generate_accounts(t, key)
    accounts.decrypt_report(users, key).explain(True)
    accounts.encrypt_guest_documents(t, key).explain(True)
    shown = capsys.readouterr().out.upper()
    assert key.hex().upper() not in shown
    assert "DECRYPTED_PASSWORD" in shown


# Made-up staff rows for the tests below.
STAFF = [
    ("B-2", "Олег", "Котов", None, "Портье", dt.date(1990, 1, 1), "89000000001", "Город", "Улица",
     "1", "2"),
    ("A-1", "олег ", "Лисин", None, "портье ", dt.date(1991, 1, 1), "89000000002", "Город",
     "Улица", "1", "2"),
]


def _booking(rid, emp, agent, contact="89001112233", rtype="Сайт", status="Оплачено"):
    d = dt.date(2024, 5, 1)
    return (rid, emp, agent, rtype, contact, d, d, d, status)


def test_employee_references_ignore_case(spark):
    t = make_tables(spark, employees=STAFF,
                    reservations=[_booking(1, "b-2", None), _booking(2, "C-3", None)])
    fks = checks.check_foreign_keys(t).where("table_name = 'reservations'").collect()
    assert [(r.row_key, r.missing_value) for r in fks] == [("2", "C-3")]


def test_stay_ids_continue_from_the_mark(spark, tmp_path):
    rows = seed_rows()
    t = make_tables(spark, rows)
    ids = keys.assign_stay_ids(t, high_water=100, mark_path=str(tmp_path / "mark"))
    assert sorted((r.registration_card_id, r.new_id) for r in ids.collect()) == [(1, 101), (2, 102)]
    assert spark.read.json(str(tmp_path / "mark")).first().mark == 102


def test_price_at_stay_follows_the_log(spark):
    from roomledger.plans.history import service_price_at_stay
    log = [(dt.datetime(2024, 5, 1, 9), 1, D("3000.00"), D("2800.00")),
           (dt.datetime(2024, 5, 10, 8), 1, D("2800.00"), D("2900.00")),   # on check-in day
           (dt.datetime(2024, 6, 1, 9), 2, D("1500.00"), D("1600.00")),    # after the stay
           (None, 3, D("2000.00"), D("1.00"))]                             # undated: ignored
    t = make_tables(spark, price_history=log)
    got = {r.service_id: r.price_at_stay for r in
           service_price_at_stay(t).where("registration_card_id = 1").collect()}
    assert got[1] == D("2800.00")   # the change of the check-in day applies from the next day
    assert got[2] == D("1500.00")   # before the first change: its old price
    assert got[3] == D("2000.00")   # no dated change: today's price


def test_differing_guest_copies_bill_once_under_the_smallest_name(spark):
    rows = seed_rows()
    g1 = rows["guests"][0]
    # A made-up second spelling of guest 1.
    other = (1, "Алла", "Яшина") + g1[3:]
    t = make_tables(spark, rows, guests=[g1, other, g1, rows["guests"][1]])
    bill = [r for r in billing.guest_bill(t).collect() if r.guest_id == 1]
    assert [(r.first_name, r.last_name, r.total_amount) for r in bill] == \
        [("Алла", "Яшина", D("20500.00"))]


def test_restore_refuses_a_missing_table(spark, tmp_path):
    from roomledger.sources.snapshot import export_snapshot, restore_snapshot
    t = make_tables(spark)
    import shutil
    export_snapshot(spark, {"services": t.services, "rooms": t.rooms}, str(tmp_path / "snap"))
    # An incomplete copy of the snapshot: the manifest and one of its two tables.
    for part in ("_manifest", "services"):
        shutil.copytree(tmp_path / "snap" / part, tmp_path / "partial" / part)
    status = {r.table_name: r.restored for r in
              restore_snapshot(spark, str(tmp_path / "partial"), str(tmp_path / "back")).collect()}
    assert status == {"services": True, "rooms": False}
