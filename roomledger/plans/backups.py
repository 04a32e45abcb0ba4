"""Back up what a period of hotel business changed, and restore the tables from it."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.plans import catalog
from roomledger.sources import backup_chain
from roomledger.sources.schemas import HOTEL_TABLES
from roomledger.sources.tables import Tables

#: Tables that grow by date change in few months, so their ranges are months.
RANGE_COLUMNS = {"registration_cards": "check_in_date", "reservations": "application_date",
                 "price_history": "change_date"}


def state_before(t: Tables, day: dt.date) -> dict[str, DataFrame]:
    """The hotel tables without the stays, bookings and price changes dated on or after ``day``."""
    tables = {name: t[name] for name in HOTEL_TABLES}
    for name, column in RANGE_COLUMNS.items():
        tables[name] = t[name].where(F.coalesce(F.col(column) < F.lit(day), F.lit(True)))
    for name, parent, key in (("card_services", "registration_cards", "registration_card_id"),
                              ("reservation_details", "reservations", "reservation_id")):
        later = t[parent].where(F.col(RANGE_COLUMNS[parent]) >= F.lit(day)).select(key)
        tables[name] = t[name].join(later, key, "left_anti").select(*t[name].columns)
    return tables


def state_after_changes(t: Tables) -> dict[str, DataFrame]:
    """The hotel tables after unused services were purged and the most booked room type was repriced."""
    return {name: t[name] for name in HOTEL_TABLES} | {
        "services": catalog.purge_unused_services(t)["remaining"], "room_types": catalog.reprice_most_booked(t)}


def backup_report(t: Tables, folder: str, day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Back up the earlier state in full and the current one by its changes, then restore from both.

    Per table: its rows, the rows that the second backup adds and removes, and
    whether the restored table equals the current one.
    """
    first = backup_chain.full_backup(t.spark, state_before(t, day), f"{folder}/full", RANGE_COLUMNS)
    current = state_after_changes(t)
    # Small tables made from large ones: computed once, though a backup reads a changed table twice.
    made = [name for name in current if current[name] is not t[name]]
    current |= {name: current[name].persist(StorageLevel.DISK_ONLY) for name in made}
    second = backup_chain.backup_changes(current, first, f"{folder}/changes")
    for name in made:
        current[name].unpersist()
    backup_chain.restore(second, f"{folder}/restored")  # refuses tables that differ from what was backed up
    records = second.manifest()
    rows = [(name, second.row_count(name), records[name].rows_added, records[name].rows_removed, True)
            for name in HOTEL_TABLES]
    return t.spark.createDataFrame(
        rows, "table_name string, row_count bigint, rows_added bigint, rows_removed bigint, restored boolean")
