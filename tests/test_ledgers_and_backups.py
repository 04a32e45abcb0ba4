"""Price log runs, the audit stream, guest document keys, references and backup chains."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from roomledger import jobs
from roomledger.plans import backups, catalog, document_keys, price_log, references
from roomledger.sources import backup_chain
from roomledger.sources.ledger import Ledger, Run
from roomledger.sources.schemas import FOREIGN_KEYS, SCHEMAS
from roomledger.sources.tables import Tables
from roomledger.streaming import price_audit, price_feed
from tests.oracle import assert_matches_sql, rows_of


class Stopped(Exception):
    """Stands for the end of a process in the middle of a run."""


# --- runs that extend one log -------------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_log_matches_sql_and_repeats_change_nothing(spark, data_root, scale, tmp_path):
    data_dir = f"{data_root}/{scale}"
    t, folder = Tables(spark, data_dir), str(tmp_path / "log")
    ledger = price_log.run_months(t, folder)
    assert_matches_sql(price_log.price_log(ledger), data_dir, price_log.PRICE_LOG_RUNS_SQL)
    before = ledger.runs()
    assert price_log.run_months(t, folder).runs() == before


def test_months_may_run_one_by_one(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    updates = t.price_updates.where("received_at < timestamp_ntz'2022-05-01'")
    t = t.replace(price_updates=updates)
    whole = price_log.run_months(t, str(tmp_path / "whole"))
    for month in ("2022-01", "2022-02", "2022-04"):
        steps = price_log.run_months(t, str(tmp_path / "steps"), through=month)
    assert [r.name for r in steps.runs()] == [r.name for r in whole.runs()]
    for read in (price_log.price_log, price_log.refused_updates, lambda ledger: ledger.latest("services")):
        assert rows_of(read(steps)) == rows_of(read(whole))


@pytest.mark.parametrize("stop_at", ["changes", "services", "publish"])
def test_a_stopped_run_shows_nothing(spark, sf001, tmp_path, monkeypatch, stop_at):
    t, folder = Tables(spark, sf001), str(tmp_path / "log")
    ledger = price_log.run_months(t, folder, through="2022-02")
    before = rows_of(price_log.price_log(ledger)), rows_of(ledger.latest("services"))
    write, publish = Run.write, Run.publish

    def stopping_write(self, table, rows):
        written = write(self, table, rows)
        if table == stop_at:
            raise Stopped
        return written

    def stopping_publish(self, names):
        if stop_at == "publish":
            raise Stopped
        publish(self, names)

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(Run, "write", stopping_write)
        m.setattr(Run, "publish", stopping_publish)
        price_log.run_months(t, folder)
    assert (rows_of(price_log.price_log(ledger)), rows_of(ledger.latest("services"))) == before
    assert_matches_sql(price_log.price_log(price_log.run_months(t, folder)), sf001, price_log.PRICE_LOG_RUNS_SQL)


def test_new_prices_and_their_log_rows_appear_together(spark, sf001, tmp_path, monkeypatch):
    parts, ledger = catalog.price_change_audit(Tables(spark, sf001)), Ledger(spark, str(tmp_path / "audit"))

    def stopped(self, names):
        raise Stopped

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(Run, "publish", stopped)
        catalog.publish_change_set(parts, ledger, "1")
    assert ledger.rows("history") is None and ledger.latest("services") is None
    for _ in range(2):  # the second time changes nothing
        catalog.publish_change_set(parts, ledger, "1")
    assert ledger.rows("history").count() == parts["history"].count() > 0
    assert ledger.latest("services").count() == parts["services"].count()


# --- the audit stream ---------------------------------------------------------------------

def _update(number, service, price, arrived, made=None):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=arrived)
    return number, service, None if price is None else D(price), None, made or at, at


def test_late_and_repeated_files_give_the_whole_feeds_result(spark, tmp_path):
    services = spark.createDataFrame([(1, "a", 1, D(10)), (2, "b", 1, D(20)), (3, "c", 1, D(0))], SCHEMAS["services"])
    files = [
        [_update(1, 1, 11, 1), _update(2, 1, 12, 5), _update(3, 2, -1, 5), _update(4, 9, 5, 5), _update(5, 3, 5, 5)],
        [_update(6, 1, 13, 3), _update(2, 1, 12, 5), _update(7, 2, 21, 6), _update(8, 1, None, 6)],  # 6 is late
        [_update(9, 1, 13, 2), _update(10, 2, 21, 7)],                                                # 9 is later still
        [_update(1, 1, 11, 1)],                                                                       # nothing new
    ]
    feed, folder = tmp_path / "feed", str(tmp_path / "audit")
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["price_updates"]).coalesce(1).write.parquet(str(tmp_path / f"new{number}"))
        feed.mkdir(exist_ok=True)
        for part in (tmp_path / f"new{number}").glob("part*.parquet"):
            shutil.copy(part, feed / part.name)
        ledger = price_audit.start_audit(spark, price_feed.read_feed(spark, str(feed)), services, folder)
        updates = spark.createDataFrame([r for rows in files[:number + 1] for r in rows],
                                        SCHEMAS["price_updates"]).dropDuplicates(["update_id"])
        assert rows_of(price_audit.history(ledger)) == rows_of(price_feed.price_history(updates, services))
        assert rows_of(price_audit.refused(ledger)) == rows_of(price_feed.quarantine(updates, services))
        assert rows_of(price_audit.changes_by_day(ledger)) == rows_of(price_feed.daily_price_changes(updates, services))


def test_a_retried_batch_adds_nothing(spark, sf001, tmp_path, monkeypatch):
    services, folder = Tables(spark, sf001).services, str(tmp_path / "audit")
    publish = Run.publish

    def stops_after_publishing(self, names):
        publish(self, names)
        raise Stopped  # the batch is in the ledger, but the stream does not know

    with monkeypatch.context() as m, pytest.raises(Exception, match="Stopped"):
        m.setattr(Run, "publish", stops_after_publishing)
        price_audit.start_audit(spark, price_feed.read_feed(spark, f"{sf001}/price_updates.parquet"), services, folder)
    ledger = price_audit.start_audit(
        spark, price_feed.read_feed(spark, f"{sf001}/price_updates.parquet"), services, folder)
    assert len(ledger.runs()) == 1
    assert_matches_sql(price_audit.history(ledger), sf001, price_feed.PRICE_AUDIT_STREAM_SQL)


# --- guests -------------------------------------------------------------------------------


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_documents_match_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(jobs.erase_guest_documents(spark, data_dir), data_dir, document_keys.ERASE_GUEST_DOCUMENTS_SQL)


def test_dropping_one_key_closes_one_guest(spark, tmp_path):
    key = os.urandom(32)
    guests = spark.createDataFrame(
        [(i % 4, "a", "b", None, "x", "y", 1000 + i if i else None, 200000 + i, None, None) for i in range(8)],
        SCHEMAS["guests"])
    keys = document_keys.make_keys(guests, key, str(tmp_path / "keys"))
    documents = document_keys.store_documents(guests, keys, key, str(tmp_path / "documents"))
    stored = {p: p.read_bytes() for p in (tmp_path / "documents").iterdir()}
    texts = {(i % 4, f"{1000 + i} {200000 + i}" if i else None) for i in range(8)}
    assert {(r.guest_id, r.passport_text) for r in document_keys.read_documents(documents, keys, key).collect()} == texts
    gone = guests.where("guest_id = 2").select("guest_id")
    left = document_keys.surviving_keys(keys, gone, str(tmp_path / "left"))
    found = {tuple(r) for r in document_keys.read_documents(documents, left, key).collect()}
    assert found == {(g, g == 2, None if g == 2 else text) for g, text in texts}
    assert document_keys.surviving_keys(left, gone, str(tmp_path / "again")) is None
    assert {p: p.read_bytes() for p in (tmp_path / "documents").iterdir()} == stored
    assert not any(key in p.read_bytes() for p in tmp_path.rglob("*.parquet"))


# --- references ---------------------------------------------------------------------------

def _plain_references(tables):
    values = {}
    for table, frame in tables.items():
        for column, kind in frame.dtypes:
            found = [r[0].lower().rstrip(" ") if kind == "string" else r[0]
                     for r in frame.select(column).collect() if r[0] is not None]
            values[table, column, kind] = found
    keys = {k: set(v) for k, v in values.items() if v and len(set(v)) >= 0.9 * len(v)}
    found = set()
    for (table, column, kind), own in values.items():
        if not own or (table, column, kind) in keys:
            continue
        matches = [(-len(key & set(own)) / len(key), c != column, name, c, sum(v in key for v in own) / len(own))
                   for (name, c, k), key in keys.items() if k == kind and name != table]
        matches = sorted(m for m in matches if m[4] >= 0.95)
        if matches:
            found.add((table, column, *matches[0][2:4], round(matches[0][4], 6)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_equal_comparing_all_columns(spark, data_root, scale):
    t = Tables(spark, f"{data_root}/{scale}")
    found = set(rows_of(references.find_references(t)))
    assert found == _plain_references({name: t[name] for name in references.HOTEL_TABLES})


def test_declared_references_are_found_on_clean_tables(spark, tmp_path):
    def ids(n, start):
        return [start + 3 * i for i in range(n)]

    keys = {"room_types": ids(40, 1), "service_categories": ids(40, 10**4), "services": ids(200, 2 * 10**4),
            "rooms": ids(200, 3 * 10**4), "employees": [f"E{i}" for i in range(100)], "guests": ids(300, 4 * 10**4),
            "reservations": ids(300, 5 * 10**4), "registration_cards": ids(300, 6 * 10**4)}
    parents = {(child, column): parent for child, column, parent, _ in FOREIGN_KEYS}
    frames = {}
    for table in references.HOTEL_TABLES:
        rows = []
        for i in range(600 if table not in keys else len(keys[table])):
            rows.append(tuple(
                keys[parents[table, f.name]][(i * 7) % len(keys[parents[table, f.name]]) // 2] if (table, f.name) in parents
                else keys[table][i] if table in keys and f is SCHEMAS[table].fields[0] else None
                for f in SCHEMAS[table].fields))
        frames[table] = spark.createDataFrame(rows, SCHEMAS[table])
    found = references.find_references(Tables(spark, str(tmp_path)).replace(**frames))
    assert {tuple(r[:4]) for r in found.collect()} == set(FOREIGN_KEYS)


def test_odd_columns_are_compared_as_plainly(spark, tmp_path):
    ids = [(i, str(i), f"Name {i}") for i in range(300)]
    frames = {
        "a": spark.createDataFrame(
            ids + ids[:20] + [(None, None, None), (None, " ", "")], "id long, code string, name string"),
        "b": spark.createDataFrame(
            [(i % 90, f"{i % 70}  ", f"NAME {i % 50} ", None) for i in range(400)] + [(None, "", " ", None)] * 2,
            "id long, code string, name string, none string"),
        "c": spark.createDataFrame([], "id long, name string")}
    t = Tables(spark, str(tmp_path)).replace(**frames)
    found = set(rows_of(references.find_references(t, ("a", "b", "c"))))
    assert found == _plain_references(frames) and len(found) == 3
    assert references.find_references(t, ("b", "c")).collect() == []


def test_sketches_tell_sizes_and_lengths(spark):
    sizes = {"a.few": (10, 500), "b.some": (3_000, 7), "c.many": (60_000, 2)}  # different values, repeats of each
    cells = None
    for name, (different, repeats) in sizes.items():
        rows = spark.range(different * repeats).selectExpr(
            "'string' kind", f"'{name}' name", f"concat('{name[0] * 9}', id % {different}) value")
        cells = rows if cells is None else cells.union(rows)
    short, long = (spark.range(n).selectExpr("'string' kind", f"'{name}' name", f"{value} value") for n, name, value in (
        (20_000, "d.short", "lpad(id % 500, 3, '0')"), (90_000, "e.long", "lpad(id, 12, '0')")))
    sketches = references.sketches_of(cells.union(short).union(long)).cache()
    found = {r.name: r for r in references.sizes_of(sketches).collect()}
    for name, (different, repeats) in sizes.items():
        assert found[name].total == different * repeats
        assert abs(found[name].different - different) < 0.06 * different
    pairs = references.possible_pairs(sketches, references.sizes_of(sketches))
    assert "d.short" not in {r.name for r in pairs.collect()}


def test_shared_values_are_found_without_joining_columns(spark):
    values = spark.createDataFrame(
        [("a.id", "1", 1), ("a.id", "2", 1), ("b.a_id", "1", 5), ("b.a_id", "3", 2), ("c.id", "3", 1), ("d.x", "9", 4)],
        "name string, value string, n long")
    shared = references.shared_values(values, ["a.id", "c.id"])
    assert {tuple(r) for r in shared.collect()} == {
        ("a.id", "a.id", 2, 2), ("b.a_id", "b.a_id", 7, 2), ("b.a_id", "a.id", 5, 1), ("b.a_id", "c.id", 2, 1),
        ("c.id", "c.id", 1, 1), ("d.x", "d.x", 4, 1)}
    assert "Join" not in shared._jdf.queryExecution().executedPlan().toString()


# --- backup chains ------------------------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backup_counts_equal_plain_differences(spark, data_root, scale, tmp_path):
    t, day = Tables(spark, f"{data_root}/{scale}"), dt.date(2025, 1, 1)
    rows = {r.table_name: r for r in backups.backup_report(t, str(tmp_path / "b"), day).collect()}
    earlier, current = backups.state_before(t, day), backups.state_after_changes(t)
    for name, record in rows.items():
        old, new = rows_of(earlier[name]), rows_of(current[name])
        assert tuple(record)[1:] == (new.total(), (new - old).total(), (old - new).total(), True)
        stored = tmp_path / "b" / "changes" / name / "added"
        assert stored.exists() == (old != new)


def test_a_chain_restores_every_state_and_notices_damage(spark, tmp_path):
    def table(rows):
        return {"t": spark.createDataFrame(rows, "id long, name string")}

    same = [(20_000, "y"), (20_000, "y")]
    states = [same + [(i, "x") for i in range(9_000)] + [(None, None)] * 3,
              same + [(i, "x") for i in range(8_000)] + [(5, "x"), (None, None)],
              same + [(i, "x" if i != 4_500 else None) for i in range(8_000)]]
    chain = [backup_chain.full_backup(spark, table(states[0]), str(tmp_path / "0"), {})]
    for number, rows in enumerate(states[1:], 1):
        chain.append(backup_chain.backup_changes(table(rows), chain[-1], str(tmp_path / str(number))))
    for number, (backup, rows) in enumerate(zip(chain, states, strict=True)):
        restored = backup_chain.restore(backup, str(tmp_path / f"restored{number}"))["t"]
        assert rows_of(restored) == rows_of(table(rows)["t"])
    assert chain[2].read("t", "added").count() == chain[2].read("t", "removed").count() - 2 == 1
    assert all(backup.read("t", "differ").where(F.col("_range") == "4").isEmpty() for backup in chain[1:])
    victim = next((tmp_path / "0" / "t" / "rows").glob("*.parquet"))
    victim.rename(tmp_path / "lost")
    with pytest.raises(backup_chain.DamagedBackup):
        backup_chain.restore(chain[2], str(tmp_path / "refused"))


def test_two_states_are_compared_at_once(spark):
    new = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    old = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c"), (4, "d")], "id int, name string")
    assert sorted((tuple(row) for row in backup_chain.surplus_of(new, old).collect()), key=lambda row: row[0]) == [
        (1, "a", 2), (2, None, -1), (4, "d", -1)]


def test_ranges_of_two_states_are_each_computed_once(spark):
    kind = "_range string, row_count long, h1 string, h2 string"
    one = spark.createDataFrame([("", 2, "1", "1"), ("a", 1, "5", "5"), ("b", 1, "7", "7")], kind)
    other = spark.createDataFrame([("", 2, "1", "1"), ("a", 1, "6", "6"), ("c", 1, "7", "7")], kind)
    differ = backup_chain.differing_ranges(one, other)
    assert sorted(r[0] for r in differ.collect()) == ["a", "b", "c"]
    assert differ._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_rows_before_are_read_once_if_none_was_removed(spark, tmp_path):
    def table(rows):
        return {"t": spark.createDataFrame(rows, "id long, name string")}

    rows = [(i, "x") for i in range(50)] + [(None, None)] * 2 + [(7, "")] * 3
    first = backup_chain.full_backup(spark, table(rows), str(tmp_path / "0"), {})
    second = backup_chain.backup_changes(table(rows + [(7, ""), (9_000, None)]), first, str(tmp_path / "1"))
    record = second.manifest()["t"]
    assert (record.rows_added, record.rows_removed, second.row_count("t")) == (2, 0, 57)
    plan = backup_chain.state(backup_chain.chain_of(second), "t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2 and "Join" not in plan
    assert rows_of(backup_chain.restore(second, str(tmp_path / "2"))["t"]) == rows_of(
        table(rows + [(7, ""), (9_000, None)])["t"])
    (tmp_path / "1" / "t" / "removed").rename(tmp_path / "lost")
    with pytest.raises(backup_chain.DamagedBackup):
        backup_chain.restore(second, str(tmp_path / "refused"))
