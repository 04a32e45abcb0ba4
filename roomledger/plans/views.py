"""Named queries for SQL callers.

A stored procedure that returns a result set becomes a DataFrame function
(usable with ``DataFrame.transform``) plus a temporary view, so SQL users can
``SELECT * FROM validate_emails`` as they would call the procedure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from roomledger.plans import billing, checks
from roomledger.sources.tables import Tables

NAMED_QUERIES: dict[str, Callable[[Tables], DataFrame]] = {
    "validate_emails": checks.validate_emails,
    "guest_bill": billing.guest_bill,
    "guest_bill_per_card": billing.guest_bill_per_card,
}


def register_named_queries(t: Tables, names: list[str] | None = None) -> list[str]:
    """Register the named queries as temporary views over ``t``; returns their names."""
    chosen = names or list(NAMED_QUERIES)
    for name in chosen:
        NAMED_QUERIES[name](t).createOrReplaceTempView(name)
    return chosen


def email_flags(guests: DataFrame) -> DataFrame:
    """The e-mail check as a transform: ``guests.transform(email_flags)``."""
    from roomledger.functions.text import email_valid
    return guests.select("email", email_valid("email").alias("is_valid"))
