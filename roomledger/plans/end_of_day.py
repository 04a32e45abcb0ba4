"""The end-of-day chain: load and validate, bill, purge, reprice, snapshot.

Each step reads the previous step's *written* output, so lineage is cut at
every stage and a failed step can be rerun from the last written table.
The result is the snapshot manifest: one row per table of the day's state
with its row count and content hash, measured while the snapshot was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.plans import billing, catalog, checks, loads
from roomledger.session import run_concurrently
from roomledger.sources.snapshot import export_snapshot
from roomledger.sources.tables import Tables


def end_of_day_run(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir)

    # 1. Validate the raw extracts (the report is kept with the run) and load the
    #    parent tables; these steps read only raw tables, so they run side by side.
    loaded_dir = f"{run_dir}/loaded"
    first = run_concurrently({
        "violations": lambda: checks.validate_all_tables(
            raw, report_path=f"{run_dir}/violations"),
        "rooms": lambda: loads.load_room_catalog(raw, loaded_dir),
        "services": lambda: loads.load_service_catalog(raw, loaded_dir),
        "guests": lambda: loads.load_guests(raw, loaded_dir),
        "employees": lambda: loads.load_employees(raw, loaded_dir),
    })
    rooms, svc = first["rooms"], first["services"]
    loaded = raw.replace(room_types=rooms["room_types"], rooms=rooms["rooms"],
                         service_categories=svc["service_categories"],
                         services=svc["services"], guests=first["guests"][0],
                         employees=first["employees"][0])

    # 2. Children against the loaded parents.
    second = run_concurrently({
        "bookings": lambda: loads.load_reservations(loaded, loaded_dir),
        "stays": lambda: loads.load_stays(loaded, loaded_dir),
        "history": lambda: loads.load_price_history(loaded, loaded_dir),
    })
    bookings, stays = second["bookings"], second["stays"]
    day = loaded.replace(reservations=bookings["reservations"],
                         reservation_details=bookings["reservation_details"],
                         registration_cards=stays["registration_cards"],
                         card_services=stays["card_services"],
                         price_history=second["history"][0])

    # 3. Bill guests, purge unused services (report mode) and reprice the most
    #    booked room type.  Each reads the loaded tables and writes a new table,
    #    so running them together gives the same result as running them in order.
    bill_path = f"{run_dir}/guest_bill"
    third = run_concurrently({
        "bill": lambda: billing.write_bill(billing.guest_bill(day), bill_path),
        "purge": lambda: catalog.purge_unused_services(day, out_dir=f"{run_dir}/purge"),
        "reprice": lambda: catalog.reprice_most_booked(day, out_path=f"{run_dir}/room_types"),
    })
    day = day.replace(services=third["purge"]["remaining"], room_types=third["reprice"])

    # 5. Snapshot the day's tables and the bill.
    tables = {name: day[name] for name in
              ("room_types", "service_categories", "services", "rooms", "employees", "guests",
               "reservations", "reservation_details", "registration_cards", "card_services",
               "price_history")}
    tables["guest_bill"] = spark.read.parquet(bill_path)
    return export_snapshot(spark, tables, f"{run_dir}/snapshot")
