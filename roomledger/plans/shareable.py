"""Copies of guests and bookings that can be given to testers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomledger.functions.crypto import check_key
from roomledger.functions.disguise import disguise
from roomledger.sources.tables import Tables

#: What identifies a guest, by table.
PERSONAL = {
    "guests": {"first_name": "string", "last_name": "string", "middle_name": "string", "phone": "string",
               "email": "string", "passport_series": "int", "passport_number": "int"},
    "reservations": {"contact_info": "string"},
}


def shareable_copy(t: Tables, key: bytes) -> dict[str, DataFrame]:
    """Guests and reservations with made-up names, contacts and passport numbers.

    Equal values stay equal across both tables, and values keep their form, so
    joins and the checks of phones, passports and contacts come out as before.
    The same key gives the same copy.  Repeated rows stay repeated.
    """
    check_key(key)
    return {name: getattr(t, name).select(*(
        disguise(c, key, personal[c]) if c in personal else c for c in getattr(t, name).columns))
        for name, personal in PERSONAL.items()}
