"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

These are the entry points a scheduler (or ``spark-submit`` wrapper) calls.
Jobs that write tables put them in a fresh run folder under the cluster's
shared folder (``spark.checkpoint.dir``), then return what they wrote read
back from storage, so the result is computed exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from roomledger.plans import (accounts, backups, billing, bookings, bundles, cascade, catalog, checks, companions,
                              demand_breaks as demand, document_keys, guest_sketches, history, keys, loads,
                              misspellings, price_log, references, register, rehousing, reports, room_demand, shareable)
from roomledger.plans.end_of_day import end_of_day_run as _end_of_day
from roomledger.sources import snapshot
from roomledger.sources.ledger import Ledger
from roomledger.streaming import price_audit, price_feed
from roomledger.sources.schemas import HOTEL_TABLES
from roomledger.session import new_run_dir, run_concurrently
from roomledger.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- billing --------------------------------------------------------------------------

def guest_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill every guest per (guest, dates, daily rate) and write the bill to a new table."""
    path = new_run_dir(spark, "guest_bill") + "/bill"
    billing.write_bill(billing.guest_bill(_tables(spark, data_dir)), path)
    return spark.read.parquet(path)


def guest_bill_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each stay separately: nights times its room's rate plus its own services."""
    return billing.guest_bill_per_card(_tables(spark, data_dir))


def stay_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights per stay as day boundaries crossed, with sign."""
    return billing.stay_nights(_tables(spark, data_dir))


def room_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's room charge: nights times its room type's daily rate, exact."""
    return billing.room_charges(_tables(spark, data_dir))


def services_total_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-price total and count of the distinct services taken per stay."""
    return billing.services_total_per_stay(_tables(spark, data_dir))


def stays_without_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays that took no service (billed for the room alone)."""
    return billing.stays_without_services(_tables(spark, data_dir))


def guest_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest's total over all their bill rows."""
    return billing.guest_lifetime_spend(_tables(spark, data_dir))


def monthly_stay_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stay bills summed by check-in month."""
    return billing.monthly_stay_revenue(_tables(spark, data_dir))


def room_type_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and nights per room type."""
    return billing.room_type_nights(_tables(spark, data_dir))


# --- validation -----------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL in a column the schema requires, across the hotel tables."""
    return checks.check_not_null(_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by several rows, and NULL keys, per table."""
    return checks.check_primary_keys(_tables(spark, data_dir))


def check_card_service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stay, service) pairs recorded more than once."""
    return checks.check_card_service_pairs(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent row, for every reference."""
    return checks.check_foreign_keys(_tables(spark, data_dir))


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unused services the price log still refers to, which a purge may not delete."""
    return checks.check_delete_restrict(_tables(spark, data_dir))


def check_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest and staff phones without the '89' prefix or not 11 characters long."""
    return checks.check_phones(_tables(spark, data_dir))


def check_passport_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passport series not printing as 4 characters, numbers not as 6."""
    return checks.check_passport_digits(_tables(spark, data_dir))


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed lists (staff type, room type, statuses, booking type)."""
    return checks.check_enums(_tables(spark, data_dir))


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rates, room numbers, floors and logged prices that are not above zero."""
    return checks.check_positive(_tables(spark, data_dir))


def check_contact_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose contact is neither an '89' phone nor shaped like an e-mail."""
    return checks.check_contact_info(_tables(spark, data_dir))


def check_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text longer than its declared limit, counted in UTF-16 units."""
    return checks.check_max_lengths(_tables(spark, data_dir))


def validate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per table and rule; the full violation report is written first."""
    path = new_run_dir(spark, "validate_all_tables") + "/violations"
    return checks.validate_all_tables(_tables(spark, data_dir), report_path=path)


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest e-mail flagged valid (1) or not (0)."""
    return checks.validate_emails(_tables(spark, data_dir))


def reservation_contact_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's contact classified as phone, e-mail or invalid."""
    return checks.reservation_contact_kind(_tables(spark, data_dir))


def duplicate_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passports registered under more than one guest id."""
    return checks.duplicate_passports(_tables(spark, data_dir))


def guest_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest, the sorted names of the guest rules its rows break."""
    return checks.guest_violation_report(_tables(spark, data_dir))


# --- catalog changes ------------------------------------------------------------------

def used_service_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct services taken in any stay."""
    return catalog.used_service_ids(_tables(spark, data_dir))


def unused_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services no stay has taken, and whether the price log refers to them."""
    return catalog.unused_services(_tables(spark, data_dir))


def purge_unused_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge unused services in report mode; returns the services that remain.

    Remaining, deleted and blocked services are written to a new run folder.
    """
    out = new_run_dir(spark, "purge_unused_services")
    return catalog.purge_unused_services(_tables(spark, data_dir), out_dir=out)["remaining"]


def bookings_per_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines per room type through each line's room."""
    return catalog.bookings_per_room_type(_tables(spark, data_dir))


def most_booked_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The room type with the most booking lines (ties to the lowest id)."""
    return catalog.most_booked_room_type(_tables(spark, data_dir))


def reprice_most_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the most booked room type's rate by 15% and write the new room types."""
    out = new_run_dir(spark, "reprice_most_booked") + "/room_types"
    return catalog.reprice_most_booked(_tables(spark, data_dir), out_path=out)


def reprice_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-booked reprice applied three times in a row."""
    return catalog.reprice_rounds(_tables(spark, data_dir), k=3)


def reprice_then_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the most booked room type, then bill every guest at the new rates."""
    return catalog.reprice_then_bill(_tables(spark, data_dir))


def price_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update batch as one statement; publish services, history and rejects together."""
    ledger = Ledger(spark, new_run_dir(spark, "price_change_audit"))
    catalog.publish_change_set(catalog.price_change_audit(_tables(spark, data_dir)), ledger, "updates")
    return ledger.rows("history")


def price_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the service updates in monthly runs that extend one price log; returns the whole log."""
    return price_log.price_log(price_log.run_months(_tables(spark, data_dir), new_run_dir(spark, "price_log")))


def audited_service_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest update per service; publish services, history and rejects together."""
    ledger = Ledger(spark, new_run_dir(spark, "audited_service_update"))
    catalog.publish_change_set(catalog.audited_service_update(_tables(spark, data_dir)), ledger, "updates")
    return ledger.latest("services")


def cascade_delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row to delete before the references between the tables hold, and in which round."""
    return cascade.cascade_delete_plan(_tables(spark, data_dir))


# --- lookups and reports --------------------------------------------------------------

def find_guests_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests whose first name matches, ignoring case and trailing spaces."""
    return reports.find_guests_by_first_name(_tables(spark, data_dir))


def rooms_of_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms whose room type name is in a list, ignoring case and trailing spaces."""
    return reports.rooms_of_types(_tables(spark, data_dir))


def resolve_agent_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking agent's first name resolved to the lowest matching employee id."""
    return reports.resolve_agent_employees(_tables(spark, data_dir))


def bookings_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and paid bookings per employee, after resolving agents by name."""
    return reports.bookings_per_employee(_tables(spark, data_dir))


def booking_status_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per channel and payment status, case and spacing folded."""
    return reports.booking_status_by_channel(_tables(spark, data_dir))


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from application to arrival per channel: count, mean, min, max."""
    return reports.booking_lead_times(_tables(spark, data_dir))


def service_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service uses and revenue per category at current prices."""
    return reports.service_revenue_by_category(_tables(spark, data_dir))


def price_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service in the price log: changes, undated rows, price range, last change."""
    return reports.price_history_summary(_tables(spark, data_dir))


def price_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services whose price differs from the new price of their latest logged change."""
    return reports.price_drift_check(_tables(spark, data_dir))


def occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms occupied and stays in house per night and room type."""
    return reports.occupancy_by_day(_tables(spark, data_dir))


def monthly_room_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and room type: nights sold, revenue, daily rate, occupancy, RevPAR."""
    return reports.monthly_room_kpis(_tables(spark, data_dir))


def service_price_at_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's services at the price in force when the stay began, beside today's price."""
    return history.service_price_at_stay(_tables(spark, data_dir))


def approx_distinct_guests_per_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct guests per room type (HyperLogLog++)."""
    return reports.approx_distinct_guests_per_room_type(_tables(spark, data_dir))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 of per-stay bill totals from quantile sketches."""
    return reports.approx_bill_quantiles(_tables(spark, data_dir))


def approx_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services holding at least 1% of stay-service rows, with their usage."""
    return reports.approx_top_services(_tables(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that two bookings claim for the same nights."""
    return bookings.double_bookings(_tables(spark, data_dir))


def rehouse_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The room that each booking gets once no room is promised twice for a night."""
    return rehousing.rehouse_double_bookings(_tables(spark, data_dir))


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, booked guests who arrived or did not, and stays without a booking."""
    return bookings.no_show_report(_tables(spark, data_dir))


def services_taken_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The services most often taken in the same stay as each service."""
    return companions.services_taken_together(_tables(spark, data_dir), k)


def service_bundles(spark: SparkSession, data_dir: str, min_stays: int = 20) -> DataFrame:
    """Sets of three or more services that many stays take together."""
    return bundles.service_bundles(_tables(spark, data_dir), min_stays)


def demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which demand for each service changed lastingly, and its level in between."""
    return demand.demand_breaks(_tables(spark, data_dir))


def rooms_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rooms of each type that bookings need in one night of each month."""
    return room_demand.rooms_needed(_tables(spark, data_dir))


def guests_in_any_period(spark: SparkSession, data_dir: str,
                         periods: list[guest_sketches.Period] | None = None) -> DataFrame:
    """Estimated different guests per room type and period, from a summary of the nights."""
    summary = new_run_dir(spark, "guests_by_night") + "/summary"
    guest_sketches.add_nights(_tables(spark, data_dir), summary)
    return guest_sketches.guests_in_periods(spark, summary, periods)


def misspelt_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest names that are one typing error away from another one."""
    return misspellings.misspelt_guests(_tables(spark, data_dir))


def find_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns refer to which key columns, judged by their values alone."""
    return references.find_references(_tables(spark, data_dir))


def linked_guest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest accounts grouped by shared passports, phones and e-mails."""
    return register.linked_guest_accounts(_tables(spark, data_dir))


def guest_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest records that differ only in phone, folded into one with its earlier phones."""
    return register.guest_register_merge(_tables(spark, data_dir))


# --- loading --------------------------------------------------------------------------

def load_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the guest register; accepted guests and the quarantine are written together."""
    out = new_run_dir(spark, "load_guests")
    return loads.load_guests(_tables(spark, data_dir), out)[0]


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staff; accepted rows and the quarantine are written together."""
    out = new_run_dir(spark, "load_employees")
    return loads.load_employees(_tables(spark, data_dir), out)[0]


def load_room_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load room types then rooms; returns accepted rooms with their type's name and rate."""
    out = new_run_dir(spark, "load_room_catalog")
    return loads.load_room_catalog(_tables(spark, data_dir), out)["room_catalog"]


def load_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load service categories then services; returns the accepted services."""
    out = new_run_dir(spark, "load_service_catalog")
    return loads.load_service_catalog(_tables(spark, data_dir), out)["services"]


def load_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings (agents resolved to employees) and their lines; returns accepted bookings."""
    out = new_run_dir(spark, "load_reservations")
    return loads.load_reservations(_tables(spark, data_dir), out)["reservations"]


def load_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stays and their services; returns the accepted stays."""
    out = new_run_dir(spark, "load_stays")
    return loads.load_stays(_tables(spark, data_dir), out)["registration_cards"]


def load_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored log and append the accepted rows to the run's history table."""
    out = new_run_dir(spark, "load_price_history")
    loads.load_price_history(_tables(spark, data_dir), out, history_table=f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def load_guest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text extract of the guest register; quarantine what does not convert."""
    path = new_run_dir(spark, "load_guest_extract") + "/guests"
    return register.load_guest_extract(_tables(spark, data_dir), path)[0]


# --- keys and defaults ----------------------------------------------------------------

def add_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the two literal room types after the high-water mark and store the new mark."""
    out = new_run_dir(spark, "add_room_types")
    return keys.add_room_types(_tables(spark, data_dir), mark_path=f"{out}/mark",
                               out_path=f"{out}/room_types")


def assign_stay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number stays densely in check-in order from a high-water mark; store the new mark."""
    out = new_run_dir(spark, "assign_stay_ids")
    return keys.assign_stay_ids(_tables(spark, data_dir), high_water=0, mark_path=f"{out}/mark")


def assign_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give employees loaded without ids fresh upper-case UUIDs, written once."""
    out = new_run_dir(spark, "assign_employee_ids")
    return keys.assign_employee_ids(_tables(spark, data_dir), out_path=f"{out}/employees")


# --- accounts and encryption ----------------------------------------------------------
# The key normally comes from the caller's key store; without one a fresh random
# key is made for the run (it never leaves the process).

def generate_accounts(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Provision accounts d1..dn for the first employees with encrypted passwords."""
    out = new_run_dir(spark, "generate_accounts")
    return accounts.generate_accounts(_tables(spark, data_dir), key or os.urandom(32),
                                      out_path=f"{out}/users")


def decrypt_report(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Provision accounts, then list them with decrypted passwords."""
    key = key or os.urandom(32)
    out = new_run_dir(spark, "decrypt_report")
    users = accounts.generate_accounts(_tables(spark, data_dir), key, out_path=f"{out}/users")
    return accounts.decrypt_report(users, key)


def encrypt_guest_documents(spark: SparkSession, data_dir: str,
                            key: bytes | None = None) -> DataFrame:
    """Encrypt each guest's passport details with AES-256 and write them."""
    out = new_run_dir(spark, "encrypt_guest_documents") + "/guest_documents"
    accounts.encrypt_guest_documents(_tables(spark, data_dir), key or os.urandom(32)) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def decrypt_guest_documents(spark: SparkSession, data_dir: str,
                            key: bytes | None = None) -> DataFrame:
    """Encrypt passport details, then decrypt them back to text."""
    key = key or os.urandom(32)
    out = new_run_dir(spark, "decrypt_guest_documents") + "/guest_documents"
    accounts.encrypt_guest_documents(_tables(spark, data_dir), key) \
        .write.mode("errorifexists").parquet(out)
    return accounts.decrypt_guest_documents(spark.read.parquet(out), key)


def rotate_document_key(spark: SparkSession, data_dir: str, key: bytes | None = None,
                        new_key: bytes | None = None) -> DataFrame:
    """Encrypt passport details, then store them anew under a second key."""
    key, new_key = key or os.urandom(32), new_key or os.urandom(32)
    out = new_run_dir(spark, "rotate_document_key")
    accounts.encrypt_guest_documents(_tables(spark, data_dir), key).write.parquet(f"{out}/before")
    rotated = accounts.rotate_key(spark.read.parquet(f"{out}/before"), key, new_key, f"{out}/guest_documents")
    return accounts.documents_after_rotation(rotated, key, new_key)


def erase_guest_documents(spark: SparkSession, data_dir: str, key: bytes | None = None,
                          retention_date: dt.date = document_keys.RETENTION_DATE) -> DataFrame:
    """Store passport details under a key for each guest, then destroy the keys of guests long gone."""
    t, key, out = _tables(spark, data_dir), key or os.urandom(32), new_run_dir(spark, "erase_guest_documents")
    keys = document_keys.make_keys(t.guests, key, f"{out}/keys")
    documents = document_keys.store_documents(t.guests, keys, key, f"{out}/documents")
    left = document_keys.surviving_keys(keys, document_keys.past_retention(t, retention_date), f"{out}/keys-left")
    if left is not None:
        document_keys.destroy(spark, f"{out}/keys")
        keys = left
    return document_keys.read_documents(documents, keys, key)


def shareable_guest_copy(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write guests and bookings with made-up personal data for testers; returns the guests."""
    out = new_run_dir(spark, "shareable_guest_copy")
    copies = shareable.shareable_copy(_tables(spark, data_dir), key or os.urandom(32))
    run_concurrently({name: lambda name=name, rows=rows: rows.write.parquet(f"{out}/{name}")
                      for name, rows in copies.items()})
    return spark.read.parquet(f"{out}/guests")


# --- snapshots ------------------------------------------------------------------------

def _hotel_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, data_dir)
    return {name: t[name] for name in HOTEL_TABLES}


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the hotel tables to a new folder; returns the manifest."""
    dest = new_run_dir(spark, "snapshot") + "/snapshot"
    return snapshot.export_snapshot(spark, _hotel_tables(spark, data_dir), dest)


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the hotel tables, then restore them into a new folder, verifying each."""
    run = new_run_dir(spark, "snapshot")
    snapshot.export_snapshot(spark, _hotel_tables(spark, data_dir), f"{run}/snapshot")
    return snapshot.restore_snapshot(spark, f"{run}/snapshot", f"{run}/restored")


def backup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up an earlier state in full and the current one by its changes, and restore from both."""
    return backups.backup_report(_tables(spark, data_dir), new_run_dir(spark, "backup_changes"))


# --- the update feed as streams -----------------------------------------------------------

def _ingested(spark: SparkSession, data_dir: str) -> str:
    """Stream the feed into a new typed table until it has caught up; returns the table's folder."""
    run = new_run_dir(spark, "price_feed")
    price_feed.run_ingest(price_feed.read_feed(spark, f"{data_dir}/price_updates.parquet"),
                          f"{run}/feed", f"{run}/checkpoint").awaitTermination()
    return f"{run}/feed"


def _audited(spark: SparkSession, data_dir: str) -> Ledger:
    """Stream the feed into a new price ledger until it has caught up."""
    return price_audit.start_audit(
        spark, price_feed.read_feed(spark, f"{data_dir}/price_updates.parquet"),
        _tables(spark, data_dir).services, new_run_dir(spark, "price_audit"))


def price_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price log that the update feed leaves, each old price chained from the last."""
    return price_audit.history(_audited(spark, data_dir))


def current_services_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table, and the table's changes into the service catalog."""
    feed, services = _ingested(spark, data_dir), _tables(spark, data_dir).services
    run = new_run_dir(spark, "catalog")
    price_feed.run_catalog_upserts(spark, feed, services, f"{run}/versions",
                                   f"{run}/checkpoint").awaitTermination()
    return price_feed.latest_catalog(spark, f"{run}/versions", services)


def price_feed_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates from the feed that are refused, with reasons."""
    return price_audit.refused(_audited(spark, data_dir))


def daily_price_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged price changes per service and event day from the feed."""
    return price_audit.changes_by_day(_audited(spark, data_dir))


def ingest_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed table, each update id once."""
    return spark.read.parquet(_ingested(spark, data_dir))


# --- the daily chain --------------------------------------------------------------------

def end_of_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate, bill, purge, reprice and snapshot; returns the snapshot manifest."""
    return _end_of_day(spark, data_dir, new_run_dir(spark, "end_of_day"))
