"""Find the days on which the demand for a service changed lastingly.

Spark counts each service's uses a day.  A service's days are then divided into
parts of steady demand: the division with the least total of squared deviations
from the parts' means, plus a charge for each part, found exactly by working
backwards from the last day.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.tables import Tables

LEAST_DAYS = 28  # in a part
TOGETHER = 64    # services that are divided at once
ROWS_HELD = 50_000  # rows that a task collects before it divides their services
_TIE = 1e-9      # costs that differ by this share or less count as equal


def parts_of(uses: np.ndarray, least_days: int = LEAST_DAYS) -> list[int]:
    """The first day of each part of a daily series, as places in it.

    Ties go to fewer parts, then to earlier breaks.
    """
    return parts_of_each(uses[None], least_days)[0]


def parts_of_each(series: np.ndarray, least_days: int = LEAST_DAYS) -> list[list[int]]:
    """``parts_of`` for every row of ``series``; many rows at once cost far less than one by one."""
    count, days = series.shape
    if days < 2 * least_days:
        return [[0] for _ in range(count)]
    sums, squares = (np.concatenate([np.zeros((count, 1)), np.cumsum(x, 1, dtype=float)], 1)
                     for x in (series, series.astype(float) ** 2))
    charge = 2 * np.log(days) * np.maximum(1.0, series.var(1))
    near = _TIE * np.maximum(1.0, squares[:, days])
    shares = 1 / np.arange(1, days + 1)
    parts, following = np.zeros((2, count, days + 1), np.int64)
    # Squares up to a day and the least cost from there on; the squares before a start are taken off at the end.
    ahead = np.full((count, days + 1), np.inf)
    ahead[:, days] = squares[:, days]
    rows = np.arange(count)
    for start in range(days - least_days, -1, -1):
        end = start + least_days
        found = sums[:, end:] - sums[:, start, None]
        found *= found
        found *= shares[least_days - 1: days - start]
        np.subtract(ahead[:, end:], found, out=found)
        best = found.argmin(1)
        ties = found <= (found[rows, best] + near)[:, None]
        if np.count_nonzero(ties) > count:
            several = np.flatnonzero(np.count_nonzero(ties, 1) > 1)
            # The first of those with fewest parts.
            best[several] = np.where(ties[several], parts[several, end:], days + 1).argmin(1)
        ahead[:, start] = found[rows, best] + charge
        parts[:, start], following[:, start] = parts[rows, best + end] + 1, best + end
    out = []
    for after in following.tolist():
        starts = [0]
        while after[starts[-1]] < days:
            starts.append(after[starts[-1]])
        out.append(starts)
    return out


def demand_breaks(t: Tables) -> DataFrame:
    """Each service's days in parts of steady demand; every part after the first begins with a break.

    Demand is the number of different stays that took the service, by day of
    check-in, over all days from the first to the last check-in of the hotel.
    """
    stays = t.registration_cards.select("registration_card_id", "check_in_date").distinct()
    span = t.registration_cards.agg(F.min("check_in_date").alias("first"), F.max("check_in_date").alias("last"))
    # A service has one row a day at most, however busy it is.
    uses = (t.card_services.where("service_id is not null").distinct().join(stays, "registration_card_id")
            .groupBy("service_id", "check_in_date").agg(F.count("*").alias("uses"))
            .crossJoin(F.broadcast(span))  # one row
            .select("service_id", F.datediff("check_in_date", "first").alias("day"), "uses", "first",
                    F.datediff("last", "first").alias("last")))

    def divide(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """The parts of all services in ``rows``, which has every row of each."""
        first, days = np.datetime64(rows["first"].iloc[0], "D"), int(rows["last"].iloc[0]) + 1
        places, services = pd.factorize(rows.service_id)
        for at in range(0, len(services), TOGETHER):
            some = (places >= at) & (places < at + TOGETHER)
            daily = np.zeros((min(TOGETHER, len(services) - at), days), np.int64)
            daily[places[some] - at, rows.day.to_numpy()[some]] = rows.uses.to_numpy()[some]
            found = [(services[at + i], a, b, float(daily[i, a:b].mean())) for i, starts in enumerate(
                parts_of_each(daily)) for a, b in pairwise([*starts, days])]
            service, begin, end, mean = zip(*found, strict=True)
            yield pd.DataFrame({"service_id": service, "first_day": (first + np.array(begin)).astype(object),
                                "last_day": (first + np.array(end) - 1).astype(object), "mean_uses": mean})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= ROWS_HELD:
                rows = pd.concat(held)
                open_ = rows.service_id == rows.service_id.iloc[-1]  # the last service may go on
                held = [rows[open_]]
                if not open_.all():
                    yield from divide(rows[~open_])
        if sum(map(len, held)):
            yield from divide(pd.concat(held))

    return uses.repartition("service_id").sortWithinPartitions("service_id").mapInPandas(
        run, "service_id bigint, first_day date, last_day date, mean_uses double")
