"""Exact money arithmetic and date spans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RAISE_FACTOR = Decimal("1.15")


def nights(check_in: str | Column, check_out: str | Column) -> Column:
    """Day boundaries crossed from check-in to check-out, with sign."""
    return F.datediff(F.col(check_out) if isinstance(check_out, str) else check_out,
                      F.col(check_in) if isinstance(check_in, str) else check_in)


def raise_price(c: str | Column, factor: Decimal = RAISE_FACTOR, scale: int = 2,
                precision: int = 18) -> Column:
    """``c * factor`` rounded half away from zero to ``scale`` places, kept decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(factor), scale).cast(f"decimal({precision},{scale})")


def money(c: str | Column, precision: int = 38, scale: int = 2) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},{scale})")
