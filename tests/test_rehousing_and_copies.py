"""Rooms for double bookings, and copies of guests with made-up personal data."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from hashlib import shake_256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomledger import jobs
from roomledger.functions import disguise
from roomledger.functions.disguise import disguised_number, disguised_numbers, disguised_text, disguised_texts
from roomledger.plans import checks, rehousing, shareable
from roomledger.sources.tables import Tables

KEY = bytes(range(32))  # made up for the test


# --- double bookings ----------------------------------------------------------------------

def _check_rooms(t, moves):
    """No night is given twice, and lines move, or get nothing, only where they must."""
    types = {r.room_id: r.room_type_id for r in t.rooms.collect()}
    dates = {r.reservation_id: (r.start_date, r.end_date) for r in t.reservations.collect()
             if r.start_date and r.end_date and r.end_date > r.start_date}
    lines = {(r.reservation_id, r.room_id) for r in t.reservation_details.collect()
             if r.reservation_id in dates and r.room_id in types}
    assert sorted(lines) == sorted((r.reservation_id, r.room_id) for r in moves)

    def nights(line):
        first, past = dates[line]
        return [first + dt.timedelta(days=n) for n in range((past - first).days)]

    given_to = {}
    for r in moves:
        for night in nights(r.reservation_id) if r.new_room_id is not None else []:
            assert given_to.setdefault((r.new_room_id, night), r) is r
    by_type = defaultdict(list)
    for room, room_type in types.items():
        by_type[room_type].append(room)
    for r in moves:
        if r.new_room_id != r.room_id:
            keepers = [given_to.get((r.room_id, night)) for night in nights(r.reservation_id)]
            assert any(k is not None and k.room_id == r.room_id for k in keepers)
        if r.new_room_id is None:
            assert all(any((room, night) in given_to for night in nights(r.reservation_id))
                       for room in by_type[types[r.room_id]])
        else:
            assert types[r.new_room_id] == types[r.room_id]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_double_bookings_move_to_free_rooms(spark, data_root, scale):
    t = Tables(spark, f"{data_root}/{scale}")
    moves = rehousing.rehouse_double_bookings(t).collect()
    assert any(r.new_room_id not in (None, r.room_id) for r in moves)
    _check_rooms(t, moves)


def _bookings(spark, small, rooms, lines):
    """Tables with (room, type) pairs and (reservation, room, start, nights) lines."""
    day = dt.date(2024, 1, 1)
    t = Tables(spark, small)
    dates = {line: (day + dt.timedelta(days=start), day + dt.timedelta(days=start + nights))
             for line, _, start, nights in lines}
    return t.replace(
        rooms=spark.createDataFrame(rooms, "room_id long, room_type_id long"),
        reservations=spark.createDataFrame([(k, *v) for k, v in dates.items()],
                                           "reservation_id long, start_date date, end_date date"),
        reservation_details=spark.createDataFrame([x[:2] for x in lines], "reservation_id long, room_id long"))


def test_long_and_short_bookings_in_few_rooms(spark, small):
    rng = random.Random(5)
    rooms = [(n, n % 2) for n in range(1, 9)]
    lines = [(n, rng.randint(1, 9), rng.randint(0, 300), rng.choice([0, 1, 2, 5, 20, 45, 150]))
             for n in range(150)]
    t = _bookings(spark, small, rooms, lines + lines[:9])  # repeated lines count once
    moves = rehousing.rehouse_double_bookings(t).collect()
    assert {None} < {r.new_room_id for r in moves}
    _check_rooms(t, moves)


def test_a_double_booking_takes_the_other_room(spark, small):
    t = _bookings(spark, small, [(1, 7), (2, 7), (3, 8)], [(10, 1, 0, 3), (11, 1, 2, 3), (12, 1, 2, 1), (13, 1, 3, 1)])
    moves = {r.reservation_id: r.new_room_id for r in rehousing.rehouse_double_bookings(t).collect()}
    assert moves == {10: 1, 11: 2, 12: None, 13: 1} or moves == {10: 1, 11: 1, 12: 2, 13: 2}
    _check_rooms(t, rehousing.rehouse_double_bookings(t).collect())
    assert rehousing.rehouse_double_bookings(_bookings(spark, small, [(1, 7)], [(10, 2, 0, 3)])).isEmpty()


# --- copies for testers -------------------------------------------------------------------

def _form(text):
    return [("89" if text.startswith("89") else "")] + [
        (c.isascii(), c.isupper()) if c.isalpha() else "0" if c in "0123456789" else c for c in text]


@given(st.lists(st.text("abzAZ019@. -éÉßẞñяЯёЁσς中", max_size=6), max_size=20))
def test_disguised_texts_keep_form_and_equality(texts):
    found = [disguised_text(text, KEY) for text in texts]
    assert [_form(text) for text in texts] == [_form(text) for text in found]
    assert len({t.lower().rstrip(" ") for t in texts}) == len({t.lower().rstrip(" ") for t in found})
    assert len({(a.lower().rstrip(" "), b.lower().rstrip(" ")) for a, b in zip(texts, found, strict=True)}) \
        == len({t.lower().rstrip(" ") for t in texts})


def test_every_short_value_gets_another_of_its_own():
    for values, disguised in ((range(-999, 1000), disguised_number), ([f"{n:04}" for n in range(10_000)], disguised_text),
                              ([f"{a}{b}" for a in "абвгдеёжзийклмнопрстуфхцчшщъыьэюя" for b in "xyz"], disguised_text)):
        found = {v: disguised(v, KEY) for v in values}
        assert len(set(found.values())) == len(found)
        assert [len(str(v)) for v in found] == [len(str(v)) for v in found.values()]
    for number in (2**31 - 1, 2_000_000_000, -(2**31) + 1, 1_999_999_999):
        assert len(str(disguised_number(number, KEY))) == len(str(number))
        assert abs(disguised_number(number, KEY)) < 2**31


def test_the_same_key_gives_the_same_copy_however_values_are_grouped():
    texts = {"89001234567": "89284761459", "Anna.K@mail.ru ": "Qksx.B@vqkq.op ", "Ёлкина-Смит": "Рчфтсф-Скаб",
             "ab12": "ga95", "": "", "?!": "?!"}  # made up for the test
    numbers = {4510: 5099, 123456: 988235, -7: -3, 0: 0, 2147483647: 1129349945}
    for values, together, alone in ((texts, disguised_texts, disguised_text),
                                    (numbers, disguised_numbers, disguised_number)):
        assert together([*values, *values], KEY) == [*values.values()] * 2
        assert [alone(v, KEY) for v in values] == [*values.values()]
        assert together([], KEY) == []


def test_halves_that_come_often_are_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(disguise, "shake_256", lambda seed: hashed.append(seed) or shake_256(seed))
    disguised_numbers([*range(1_000, 10_000)], KEY)
    assert len(hashed) == len(set(hashed)) <= disguise.ROUNDS * 100  # there are 100 halves of two digits


def _violations(t):
    return [sorted(job(t).groupBy(*by).count().collect()) for job, by in (
        (checks.check_phones, ["table_name"]), (checks.check_contact_info, []), (checks.validate_emails, ["is_valid"]),
        (checks.duplicate_passports, []), (checks.check_passport_digits, []))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_of_the_copy_find_as_much(spark, data_root, scale, tmp_path):
    t = Tables(spark, f"{data_root}/{scale}")
    copies = {}
    for name, rows in shareable.shareable_copy(t, KEY).items():
        rows.write.parquet(f"{tmp_path}/{name}")
        copies[name] = spark.read.parquet(f"{tmp_path}/{name}")
        assert copies[name].columns == t[name].columns and copies[name].count() == t[name].count()
    assert _violations(t.replace(**copies)) == _violations(t)

    def shared(t):
        return t.guests.join(t.reservations, (t.guests.phone == t.reservations.contact_info)
                             | (t.guests.email == t.reservations.contact_info)).count()

    assert shared(t.replace(**copies)) == shared(t) > 0
    kept = t.guests.select("phone").intersect(copies["guests"].select("phone")).count()
    assert kept < 0.01 * t.guests.select("phone").distinct().count()


def test_shareable_copy_needs_a_whole_key(spark, small):
    with pytest.raises(ValueError):
        shareable.shareable_copy(Tables(spark, small), b"short")
    guests = jobs.shareable_guest_copy(spark, small, KEY)
    assert sorted(guests.collect(), key=str) == sorted(jobs.shareable_guest_copy(spark, small, KEY).collect(), key=str)
