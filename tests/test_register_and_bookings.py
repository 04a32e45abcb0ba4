"""Bookings, companions, and the guest register, against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from roomledger import jobs
from roomledger.plans import accounts, bookings, companions, register
from roomledger.sources.schemas import SCHEMAS
from roomledger.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = {
    "double_bookings": bookings.DOUBLE_BOOKINGS_SQL,
    "no_show_report": bookings.NO_SHOW_REPORT_SQL,
    "services_taken_together": companions.SERVICES_TAKEN_TOGETHER_SQL,
    "guest_register_merge": register.GUEST_REGISTER_MERGE_SQL,
    "load_guest_extract": register.LOAD_GUEST_EXTRACT_SQL,
    "rotate_document_key": accounts.ROTATE_DOCUMENT_KEY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])


def _table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_accounts_link_through_others(spark):
    # Made-up accounts: 5-3 share a phone, 3-9 a passport, 9-7 an e-mail; 8 has a phone that does not count.
    rows = [{"guest_id": 5, "phone": "89000000001"},
            {"guest_id": 3, "phone": "89000000001 ", "passport_series": 1, "passport_number": 2},
            {"guest_id": 9, "passport_series": 1, "passport_number": 2, "email": "A@b.c"},
            {"guest_id": 7, "email": "a@B.c "}, {"guest_id": 7, "email": "a@B.c "},
            {"guest_id": 8, "phone": "79000000001"}, {"guest_id": 6, "phone": "79000000001"}]
    t = Tables(spark, "", {"guests": _table(spark, "guests", rows)})
    found = {tuple(r) for r in register.linked_guest_accounts(t).collect()}
    assert found == {(5, 3, 4), (3, 3, 4), (9, 3, 4), (7, 3, 4), (8, 8, 1), (6, 6, 1)}


def test_linked_accounts_match_a_plain_union_find(spark, small):
    import re
    root: dict = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for g in Tables(spark, small).guests.collect():
        phone, email = (g.phone or "").rstrip(" "), (g.email or "").rstrip(" ").lower()
        keys = [("id", g.guest_id)]
        if g.passport_series is not None and g.passport_number is not None:
            keys.append(("passport", g.passport_series, g.passport_number))
        if phone.startswith("89") and len(phone) == 11:
            keys.append(("phone", phone.lower()))
        if re.search(r"(?s)[a-zA-Z0-9]@.*[a-zA-Z0-9]\..*[a-zA-Z0-9]", g.email or "") and not re.search('["<>]', email):
            keys.append(("email", email))
        for key in keys[1:]:
            root[top(key)] = top(keys[0])
    groups: dict = {}
    for key in [k for k in root if k[0] == "id"]:
        groups.setdefault(top(key), set()).add(key[1])
    expected = {(i, min(ids), len(ids)) for ids in groups.values() for i in ids}
    found = {tuple(r) for r in jobs.linked_guest_accounts(spark, small).collect()}
    assert {f for f in found if f[2] > 1} == {e for e in expected if e[2] > 1}


def test_phone_that_came_back_is_current(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [{"delivery_id": i, "guest_id": 1, "phone": p, "received_at": day} for i, p in enumerate("abcab")]
    t = Tables(spark, "", {"guest_extract": _table(spark, "guest_extract", rows + rows[:2])})
    [row] = register.guest_register_merge(t).collect()
    assert (row.phone, row.previous_phones) == ("b", ["c", "a"])


def test_extract_quarantine_keeps_what_was_delivered(spark, tmp_path):
    rows = [{"delivery_id": 1, "passport_series": " 0123 ", "issue_date": "2021-02-28"},
            {"delivery_id": 2, "passport_series": "1234.0", "passport_number": "", "issue_date": "2021-02-30"},
            {"delivery_id": 3, "passport_number": "2147483648"}, {"delivery_id": 4}]
    t = Tables(spark, "", {"guest_extract": _table(spark, "guest_extract", rows + rows)})
    good, bad = register.load_guest_extract(t, str(tmp_path / "out"))
    assert {(r.delivery_id, r.passport_series, r.issue_date) for r in good.collect()} == {
        (1, 123, dt.date(2021, 2, 28)), (4, None, None)}
    assert {(r.delivery_id, r.passport_series, r.passport_number, *r.failed_rules) for r in bad.collect()} == {
        (2, "1234.0", "", "passport_series", "passport_number", "issue_date"),
        (3, None, "2147483648", "passport_number")}


def test_rotation_refuses_a_wrong_old_key(spark, small, tmp_path):
    right, wrong, new = (bytes([n] * 32) for n in (1, 2, 3))  # made up for the test
    store = accounts.encrypt_guest_documents(Tables(spark, small), right)
    with pytest.raises(ValueError, match="old key"):
        accounts.rotate_key(store, wrong, new, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_booked_nights_are_dealt_out_once(spark, small):
    report = bookings.no_show_report(Tables(spark, small))
    assert "Generate" not in report._jdf.queryExecution().optimizedPlan().toString()  # no night is listed again
