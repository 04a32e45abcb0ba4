"""Declared schemas of the hotel tables and their rules.

Each table is read with an explicit ``StructType``: nothing is inferred.  The
rule tables below are the hotel schema's constraints restated as data, so the
validation jobs can evaluate every rule of a table in one projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS = T.TimestampNTZType()
RATE = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "room_types": _schema(("room_type_id", L), ("type_name", S), ("price_day", RATE)),
    "service_categories": _schema(("service_category_id", L), ("category_name", S)),
    "services": _schema(("service_id", L), ("service_name", S), ("service_category_id", L),
                        ("price", PRICE)),
    "rooms": _schema(("room_id", L), ("room_type_id", L), ("number", I), ("floor", I),
                     ("notes", S), ("status", S)),
    "employees": _schema(("employee_id", S), ("first_name", S), ("last_name", S),
                         ("middle_name", S), ("employee_type", S), ("birth_date", D),
                         ("phone", S), ("city", S), ("street", S), ("house", S),
                         ("apartment", S)),
    "guests": _schema(("guest_id", L), ("first_name", S), ("last_name", S), ("middle_name", S),
                      ("phone", S), ("email", S), ("passport_series", I),
                      ("passport_number", I), ("issue_date", D), ("issued_by", S)),
    "reservations": _schema(("reservation_id", L), ("employee_id", S), ("agent_first_name", S),
                            ("reservation_type", S), ("contact_info", S),
                            ("application_date", D), ("start_date", D), ("end_date", D),
                            ("status", S)),
    "reservation_details": _schema(("reservation_id", L), ("guest_id", L), ("room_id", L)),
    "registration_cards": _schema(("registration_card_id", L), ("guest_id", L),
                                  ("check_in_date", D), ("check_out_date", D), ("room_id", L),
                                  ("payment_type", S)),
    "card_services": _schema(("registration_card_id", L), ("service_id", L)),
    "price_history": _schema(("change_date", TS), ("service_id", L), ("old_price", RATE),
                             ("new_price", RATE)),
    "price_updates": _schema(("update_id", L), ("service_id", L), ("new_price", PRICE),
                             ("new_name", S), ("updated_at", TS), ("received_at", TS)),
    "guest_extract": _schema(("delivery_id", L), ("guest_id", L), ("first_name", S),
                             ("last_name", S), ("middle_name", S), ("phone", S), ("email", S),
                             ("passport_series", S), ("passport_number", S), ("issue_date", S),
                             ("issued_by", S), ("received_at", TS)),
}

# The eleven tables of the hotel schema (the update feed and the text extract are not among them).
HOTEL_TABLES = [
    "room_types", "service_categories", "services", "rooms", "employees", "guests",
    "reservations", "reservation_details", "registration_cards", "card_services",
    "price_history",
]

# Columns that may hold NULL; every other column of a hotel table is NOT NULL.
NULLABLE = {
    "guests": {"middle_name"},
    "employees": {"middle_name"},
    "reservations": {"agent_first_name"},
    "price_history": {"change_date"},
}

# The key rendered as text in violation reports: one column, or a pair joined by '|'.
ROW_KEY = {
    "room_types": ["room_type_id"],
    "service_categories": ["service_category_id"],
    "services": ["service_id"],
    "rooms": ["room_id"],
    "employees": ["employee_id"],
    "guests": ["guest_id"],
    "reservations": ["reservation_id"],
    "reservation_details": ["reservation_id"],
    "registration_cards": ["registration_card_id"],
    "card_services": ["registration_card_id", "service_id"],
    "price_history": ["service_id"],
}

# Single-column primary keys.
PRIMARY_KEYS = {
    "room_types": "room_type_id",
    "service_categories": "service_category_id",
    "services": "service_id",
    "rooms": "room_id",
    "employees": "employee_id",
    "guests": "guest_id",
    "reservations": "reservation_id",
    "registration_cards": "registration_card_id",
}

# The eleven references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("rooms", "room_type_id", "room_types", "room_type_id"),
    ("reservations", "employee_id", "employees", "employee_id"),
    ("reservation_details", "reservation_id", "reservations", "reservation_id"),
    ("reservation_details", "guest_id", "guests", "guest_id"),
    ("reservation_details", "room_id", "rooms", "room_id"),
    ("services", "service_category_id", "service_categories", "service_category_id"),
    ("registration_cards", "guest_id", "guests", "guest_id"),
    ("registration_cards", "room_id", "rooms", "room_id"),
    ("card_services", "registration_card_id", "registration_cards", "registration_card_id"),
    ("card_services", "service_id", "services", "service_id"),
    ("price_history", "service_id", "services", "service_id"),
]

# Parent tables that grow with the tables that refer to them.
GROWING_PARENTS = {"guests", "reservations", "registration_cards"}

# Declared text lengths (NVARCHAR(n)); counted in UTF-16 units, trailing spaces dropped.
MAX_LENGTHS = {
    "guests": {"first_name": 50, "last_name": 50, "middle_name": 50, "phone": 11,
               "email": 100, "issued_by": 100},
    "employees": {"first_name": 50, "last_name": 50, "middle_name": 50, "employee_type": 50,
                  "phone": 20, "city": 50, "street": 100, "house": 10, "apartment": 10},
    "room_types": {"type_name": 50},
    "rooms": {"status": 10},
    "reservations": {"reservation_type": 10, "contact_info": 100, "status": 20},
    "service_categories": {"category_name": 50},
    "services": {"service_name": 50},
    "registration_cards": {"payment_type": 50},
}

# Allowed values of the enumerated columns, as the hotel schema lists them.
EMPLOYEE_TYPES = ["Администратор", "Горничная", "Портье", "Водитель", "Кухонный персонал",
                  "Официанты", "Охранник", "Главный инженер"]
ROOM_TYPE_NAMES = ["Эконом-класс", "Стандарт", "Полулюкс", "Люкс", "Президентский номер"]
ROOM_STATUSES = ["Свободен", "Занят"]
RESERVATION_TYPES = ["Телефон", "Сайт"]
RESERVATION_STATUSES = ["Оплачено", "Не оплачено"]

ENUMS = {
    "employees": {"employee_type": EMPLOYEE_TYPES},
    "room_types": {"type_name": ROOM_TYPE_NAMES},
    "rooms": {"status": ROOM_STATUSES},
    "reservations": {"reservation_type": RESERVATION_TYPES, "status": RESERVATION_STATUSES},
}

# Columns that must be above zero (NULL passes).
POSITIVE = {
    "room_types": ["price_day"],
    "rooms": ["number", "floor"],
    "price_history": ["old_price", "new_price"],
}

# Phone columns checked for the '89' prefix and 11 characters.
PHONES = {"guests": "phone", "employees": "phone"}


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that the schema declares NOT NULL."""
    skip = NULLABLE.get(table, set())
    return [f.name for f in SCHEMAS[table].fields if f.name not in skip]


def ddl(schema: T.StructType) -> str:
    """Column names and types in order, as a DDL string Spark can read back."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
