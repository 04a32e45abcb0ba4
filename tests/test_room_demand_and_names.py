"""Misspelt names, rooms needed, demand breaks, guests in periods, bundles and the delete plan."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomledger.plans import bundles, cascade, demand_breaks, guest_sketches, misspellings, room_demand
from roomledger.sources.schemas import SCHEMAS
from roomledger.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (room_demand.rooms_needed, room_demand.ROOMS_NEEDED_SQL),
    (cascade.cascade_delete_plan, cascade.CASCADE_DELETE_PLAN_SQL)])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    assert_matches_sql(job(Tables(spark, f"{data_root}/{scale}")), f"{data_root}/{scale}", sql)


# --- misspelt names -----------------------------------------------------------------------

def _one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(a == b[:i] + b[i + 1:] for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                               and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def _plain_misspellings(rows):
    guests = defaultdict(set)
    for guest_id, first, last, middle in rows:
        parts = [x.lower().rstrip(" ") for x in (first, last, middle or "")]
        guests[" ".join(parts if parts[2] else parts[:2])].add(guest_id)
    found = set()
    for a, b in itertools.combinations(guests, 2):
        if abs(len(a) - len(b)) < 2 and _one_error_apart(a, b):
            rare, usual = sorted((a, b), key=lambda n: (len(guests[n]), [-ord(c) for c in n] + [1]))
            found.add((rare, len(guests[rare]), usual, len(guests[usual])))
    return found


def test_misspelt_names_equal_comparing_all_pairs(spark, small):
    t = Tables(spark, small)
    rows = t.guests.select("guest_id", "first_name", "last_name", "middle_name").collect()
    extra = [(10**6 + i, *n) for i, n in enumerate([
        ("ab", "c", None), ("ab", "c", None), ("ba", "c", " "), ("AB ", "c", ""), ("aab", "c", None), ("aaab", "c", None),
        ("b", "c", None), ("abb", "c", None), ("ab", "cd", "e"), ("ёж", "c", None), ("еж", "c", None), ("🙂b", "c", None)])]
    names = spark.createDataFrame(rows + extra, "guest_id long, first_name string, last_name string, middle_name string")
    found = misspellings.misspelt_guests(t.replace(guests=names))
    assert sorted(map(tuple, found.collect())) == sorted(_plain_misspellings(map(tuple, names.collect())))
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan


# --- demand breaks ------------------------------------------------------------------------

def _plain_parts(uses, least):
    days, best = len(uses), None
    charge = 2 * np.log(days) * max(1.0, float(np.var(uses)))
    for count in range(days // least + 1):
        for breaks in itertools.combinations(range(least, days - least + 1), count):
            edges = [0, *breaks, days]
            if min(np.diff(edges)) < least and breaks:
                continue
            cost = sum(float(np.sum((uses[a:b] - uses[a:b].mean()) ** 2)) + charge for a, b in itertools.pairwise(edges))
            if best is None or (round(cost, 6), count, breaks) < best:
                best = (round(cost, 6), count, breaks)
    return [0, *best[2]]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 30, 31]), min_size=1, max_size=14))
def test_parts_equal_trying_all_breaks(uses):
    assert demand_breaks.parts_of(np.array(uses), 3) == _plain_parts(np.array(uses), 3)


def test_a_lasting_change_is_found_and_stays_are_counted_once(spark, tmp_path):
    first = dt.date(2024, 1, 1)
    stays, taken = [], []
    for day in range(120):
        for number in range(1 if day < 60 else 9):
            stays.append((len(stays), 1, first + dt.timedelta(days=day), first + dt.timedelta(days=day + 1), 1, "x"))
            taken += [(len(stays) - 1, 7)] * 2  # repeated rows count once
    taken += [(3, 8), (10**9, 7)]               # a rare service; a stay that nobody knows
    t = Tables(spark, str(tmp_path)).replace(
        registration_cards=spark.createDataFrame(stays, SCHEMAS["registration_cards"]),
        card_services=spark.createDataFrame(taken, SCHEMAS["card_services"]))
    found = {(r.service_id, r.first_day, r.last_day, r.mean_uses) for r in demand_breaks.demand_breaks(t).collect()}
    last = first + dt.timedelta(days=119)
    assert found == {(7, first, dt.date(2024, 2, 29), 1.0), (7, dt.date(2024, 3, 1), last, 9.0), (8, first, last, 1 / 120)}


def test_services_divided_together_equal_those_divided_alone(spark, tmp_path, monkeypatch):
    rng, first = np.random.default_rng(8), dt.date(2024, 1, 1)
    series = np.concatenate([rng.integers(0, 3, (9, 40)), rng.integers(0, 9, (9, 45))], 1)
    assert demand_breaks.parts_of_each(series) == [demand_breaks.parts_of(one) for one in series]
    stays = [(i, 1, first + dt.timedelta(days=i // 9), first, 1, "x") for i in range(85 * 9)]
    taken = [(day * 9 + i, service) for service, one in enumerate(series) for day, n in enumerate(one) for i in range(n)]
    t = Tables(spark, str(tmp_path)).replace(
        registration_cards=spark.createDataFrame(stays, SCHEMAS["registration_cards"]),
        card_services=spark.createDataFrame(taken, SCHEMAS["card_services"]))
    monkeypatch.setattr(demand_breaks, "ROWS_HELD", 100)
    monkeypatch.setattr(demand_breaks, "TOGETHER", 2)
    found = {(r.service_id, (r.first_day - first).days) for r in demand_breaks.demand_breaks(t).collect()}
    assert found == {(i, a) for i, one in enumerate(series) for a in demand_breaks.parts_of(one)}


# --- guests in periods --------------------------------------------------------------------

def test_period_estimates_are_close_and_nights_can_be_added(spark, sf001, tmp_path):
    t, summary = Tables(spark, sf001), str(tmp_path / "summary")
    middle = dt.date(2024, 3, 10)
    guest_sketches.add_nights(t, summary, last=middle)
    before = {p.name: p.read_bytes() for p in (tmp_path / "summary").glob("*.parquet")}
    guest_sketches.add_nights(t, summary, first=middle + dt.timedelta(days=1))
    assert all((tmp_path / "summary" / name).read_bytes() == data for name, data in before.items())
    odd = [(dt.date(2023, 1, 17), dt.date(2024, 5, 3)), (middle, middle), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    stays = [tuple(r) for r in t.registration_cards.join(t.rooms, "room_id").select(
        "room_type_id", "guest_id", "check_in_date", "check_out_date").collect()]
    for periods in (None, odd):
        found = {(r.room_type_id, r.first_night, r.last_night): r.approx_guests
                 for r in guest_sketches.guests_in_periods(spark, summary, periods).collect()}
        asked = periods or guest_sketches.calendar_periods(
            min(s[2] for s in stays if s[3] > s[2]), max(s[3] for s in stays if s[3] > s[2]) - dt.timedelta(days=1))
        exact = defaultdict(set)
        for (first, last), (kind, guest, start, end) in itertools.product(asked, stays):
            if start < end and start <= last and end > first:
                exact[kind, first, last].add(guest)
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_calendar_periods_reach_over_the_span():
    found = guest_sketches.calendar_periods(dt.date(2023, 11, 30), dt.date(2024, 1, 1))
    assert found == [(dt.date(2023, 11, 1), dt.date(2023, 11, 30)), (dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
                     (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2023, 10, 1), dt.date(2023, 12, 31)),
                     (dt.date(2024, 1, 1), dt.date(2024, 3, 31)), (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                     (dt.date(2024, 1, 1), dt.date(2024, 12, 31))]


# --- bundles ------------------------------------------------------------------------------

def test_only_services_in_two_frequent_pairs_are_searched(spark):
    baskets = [(1, [1, 2, 3, 9]), (2, [1, 2, 3, 8]), (3, [1, 4, 5]), (4, [1, 4, 6]), (5, [1, 5, 7])]
    left = bundles._in_frequent_pairs(spark.createDataFrame(
        baskets, "registration_card_id long, items array<long>"), 2).where("size(items) >= 3").collect()
    assert [sorted(r.items) for r in left] == [[1, 2, 3]] * 2


@pytest.mark.parametrize("least", [1, 3, 200])
def test_bundles_equal_a_plain_count(spark, tmp_path, least):
    rng = np.random.default_rng(3)
    taken = [(stay, int(service)) for stay in range(60) for service in rng.choice(9, rng.integers(0, 6), replace=False)]
    taken += taken[:50] + [(stay, 99) for stay in range(60)]  # repeats, and a service that is not in the catalog
    t = Tables(spark, str(tmp_path)).replace(
        card_services=spark.createDataFrame(taken, SCHEMAS["card_services"]),
        services=spark.createDataFrame([(i, "s", 1, None) for i in range(9)], SCHEMAS["services"]))
    stays = defaultdict(set)
    for stay, service in taken:
        if service < 9:
            stays[stay].add(service)
    exact = defaultdict(int)
    for had in stays.values():
        for size in range(3, len(had) + 1):
            for found in itertools.combinations(sorted(had), size):
                exact[found] += 1
    found = {tuple(r.services): r.stays for r in bundles.service_bundles(t, least).collect()}
    assert found == {k: n for k, n in exact.items() if n >= least}
