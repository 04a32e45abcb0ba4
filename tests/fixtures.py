"""Small hand-built hotel tables: two guests, four rooms, ten services, two stays.

All names, phones and e-mail addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from roomledger.sources.schemas import SCHEMAS
from roomledger.sources.tables import Tables

D = Decimal


def seed_rows() -> dict[str, list[tuple]]:
    """Two guests, four rooms, ten services, two stays (values that affect results)."""
    guests = [
        (1, "Анна", "Иванова", None, "89001234567", "anna@mail.ru", 4510, 123456,
         dt.date(2015, 1, 1), "office"),
        (2, "Пётр", "Смирнов", None, "89007654321", "petr@mail.ru", 4511, 654321,
         dt.date(2016, 1, 1), "office"),
    ]
    room_types = [(1, "Эконом-класс", D("2500.00")), (2, "Люкс", D("7500.00")),
                  (3, "Стандарт", D("3500.00")), (4, "Полулюкс", D("5000.00"))]
    rooms = [(1, 1, 101, 1, "", "Свободен"), (2, 2, 102, 1, "", "Свободен"),
             (3, 1, 201, 2, "", "Занят"), (4, 2, 202, 2, "", "Занят")]
    prices = [3000, 1500, 2000, 1000, 500, 1200, 1000, 800, 1500, 2500]
    services = [(i + 1, f"Услуга {i + 1}", 1, D(p).quantize(D("0.01"))) for i, p in enumerate(prices)]
    cards = [(1, 1, dt.date(2024, 5, 10), dt.date(2024, 5, 15), 1, "Карта"),
             (2, 2, dt.date(2024, 5, 12), dt.date(2024, 5, 17), 2, "Наличные")]
    card_services = [(1, s) for s in range(1, 6)] + [(2, s) for s in range(6, 11)]
    details = [(r, 1 if r % 2 else 2, (r - 1) % 4 + 1) for r in range(1, 11)]
    return {"guests": guests, "room_types": room_types, "rooms": rooms, "services": services,
            "service_categories": [(1, "Питание")], "registration_cards": cards,
            "card_services": card_services, "reservation_details": details,
            "price_history": [], "price_updates": [], "employees": [], "reservations": []}


def make_tables(spark, rows: dict[str, list[tuple]] | None = None, **changes) -> Tables:
    rows = dict(rows or seed_rows())
    rows.update(changes)
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, "/nonexistent", frames)
