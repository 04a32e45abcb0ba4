"""Guest names that are one typing error away from another name.

Names are not compared pair by pair.  Each is written down whole and once without
each of its characters; two names one error apart always meet in one of these
forms.  Where the characters were taken out tells which error lies between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables


def full_name() -> Column:
    """First, last and middle name in lower case without trailing spaces; no empty middle name."""
    first, last, middle = (F.lower(F.rtrim(c)) for c in ("first_name", "last_name", "middle_name"))
    return F.concat_ws(" ", first, last, F.when(middle != "", middle))


def name_forms(names: DataFrame) -> DataFrame:
    """Each name whole (``at`` 0), and without its character ``letter`` at each place ``at``."""
    place = F.col("at")
    return names.select("*", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")).select(
        "name", "guests", "at", F.substring(F.col("name"), place, F.lit(1)).alias("letter"),
        F.when(place == 0, F.col("name")).otherwise(F.concat(
            F.substring(F.col("name"), F.lit(1), place - 1),
            F.substring(F.col("name"), place + 1, F.length("name")))).alias("form"))


def misspelt_guests(t: Tables) -> DataFrame:
    """Pairs of names one inserted, deleted, replaced or swapped character apart.

    ``name`` is the one with fewer guests; on a tie, the later one in order.
    """
    names = t.guests.select(full_name().alias("name"), "guest_id").distinct().groupBy("name").agg(
        F.count("guest_id").alias("guests"))
    forms = name_forms(names)
    one, other = forms.alias("one"), forms.alias("other")
    at, letter = (F.col("one.at"), F.col("other.at")), (F.col("one.letter"), F.col("other.letter"))
    inserted = (at[0] == 0) != (at[1] == 0)
    replaced = (at[0] > 0) & (at[0] == at[1])
    swapped = (at[0] > 0) & (at[1] > 0) & (F.abs(at[0] - at[1]) == 1) & (letter[0] == letter[1])
    fewer = (F.col("one.guests") < F.col("other.guests")) | (
        (F.col("one.guests") == F.col("other.guests")) & (F.col("one.name") > F.col("other.name")))
    return one.join(other, F.col("one.form") == F.col("other.form")).where(
        fewer & (F.col("one.name") != F.col("other.name")) & (inserted | replaced | swapped)).select(
        F.col("one.name").alias("name"), F.col("one.guests").alias("guests"),
        F.col("other.name").alias("likely_name"), F.col("other.guests").alias("likely_guests")).distinct()
