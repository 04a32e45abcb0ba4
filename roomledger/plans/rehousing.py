"""Rooms for bookings that lost theirs to another booking of the same nights.

Bookings first get the room they asked for, in order of arrival, as long as it is
free.  The others then get a free room of the same type: of the rooms free for
the whole stay, the one that is needed again soonest, so that long gaps last.

Both steps go through the bookings of a room or type in order of arrival and hold
only the gaps of its rooms that are open at that day.  The calendar is cut into
blocks that are worked on side by side; bookings across a cut follow in blocks
cut elsewhere, and those too long for any block in a last step without cuts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.session import new_run_dir
from roomledger.sources.tables import Tables

FAR = 4_000_000  # days from 1970 that no date reaches, either way
BLOCKS = ((64, 0), (64, 32), (2 * FAR, FAR))  # length in days, and days by which the cuts are moved

_PLACED = pa.schema([(name, pa.int64()) for name in (
    "reservation_id", "room_id", "room_type_id", "first", "past", "new_room_id")])


def _lines(t: Tables) -> DataFrame:
    """Each booking's distinct rooms with their type and nights, from ``first`` to before ``past``."""
    dates = t.reservations.where("end_date > start_date").select(
        "reservation_id", F.unix_date("start_date").alias("first"), F.unix_date("end_date").alias("past"))
    return (t.reservation_details.select("reservation_id", "room_id").distinct()
            .join(dates, "reservation_id").join(t.rooms.select("room_id", "room_type_id"), "room_id")
            .select("reservation_id", "room_id", "room_type_id", "first", "past"))


def _gaps(rooms: DataFrame, given: DataFrame) -> DataFrame:
    """The free days of every room between the lines it was given to."""
    spans = given.select(F.col("new_room_id").alias("room_id"), "room_type_id", "first", "past").union(
        rooms.select("room_id", "room_type_id", F.lit(-FAR), F.lit(-FAR)))
    following = F.lead("first", 1, FAR).over(Window.partitionBy("room_id").orderBy("first"))
    return spans.select("room_id", "room_type_id", F.col("past").alias("first"),
                        following.alias("past")).where("first < past")


def _give_rooms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each line a gap that holds it; rows are sorted by pool, block and day, gaps first."""
    group, gaps, freed = None, [], []
    for batch in batches:
        placed = []
        for pool, block, first, line, room, room_type, past in zip(
                *(column.to_pylist() for column in batch.columns), strict=True):
            if group != (pool, block):
                group, gaps, freed = (pool, block), [], []
            if line is None:
                insort(gaps, (past, room))
                continue
            while freed and freed[0][0] <= first:
                insort(gaps, heappop(freed)[1:])
            del gaps[:bisect_right(gaps, (first, FAR * FAR))]  # gaps that are over
            at, new_room = bisect_left(gaps, (past,)), None
            if at < len(gaps):
                end, new_room = gaps.pop(at)
                heappush(freed, (past, end, new_room))
            placed.append((line, room, room_type, first, past, new_room))
        yield pa.RecordBatch.from_pylist([dict(zip(_PLACED.names, row, strict=True)) for row in placed],
                                         schema=_PLACED)


def _place(lines: DataFrame, gaps: DataFrame, pool: str, block_of) -> DataFrame:
    """``lines`` with a room out of those with the same ``pool`` column, or null where none is free."""
    blocks = lines.agg(F.collect_set(block_of("first")).alias("blocks"))  # one row, as long as the calendar
    block = F.explode(F.filter("blocks", lambda b: b.between(
        block_of("first"), block_of(F.col("past") - 1)))).alias("block")
    parts = gaps.crossJoin(F.broadcast(blocks)).select(
        F.col(pool).alias("pool"), block, "first", F.lit(None).cast("bigint").alias("line"),
        "room_id", "room_type_id", "past")
    rows = parts.union(lines.select(F.col(pool), block_of("first"), "first", "reservation_id",
                                    "room_id", "room_type_id", "past"))
    return rows.repartition("pool", "block").sortWithinPartitions(
        "pool", "block", "first", F.col("line").asc_nulls_first(), "room_id").mapInArrow(
        _give_rooms, ", ".join(f"{name} bigint" for name in _PLACED.names))


def rehouse_double_bookings(t: Tables) -> DataFrame:
    """The room that each line of a booking gets: its own, a free one of the same type, or null.

    A line leaves its room only if another line that booked the room keeps it for
    one of the same nights, and gets none only if no room of the type is free for
    all its nights.
    """
    spark, folder = t.rooms.sparkSession, new_run_dir(t.rooms.sparkSession, "rehousing")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rooms = t.rooms.select("room_id", "room_type_id")
    homeless = stored(_lines(t), "lines")
    given = spark.createDataFrame([], ", ".join(f"{name} bigint" for name in _PLACED.names))
    for pool in ("room_id", "room_type_id"):
        waiting, homeless = homeless, given.limit(0)
        for number, (days, moved) in enumerate(BLOCKS):
            def block_of(day: str | Column, days=days, moved=moved) -> Column:
                return F.floor(((F.col(day) if isinstance(day, str) else day) + moved) / days)

            inside = block_of("first") == block_of(F.col("past") - 1)
            if number and waiting.isEmpty():
                break
            placed = stored(_place(waiting.where(inside), _gaps(rooms, given), pool, block_of), f"{pool}-{number}")
            given = given.union(placed.where("new_room_id is not null"))
            homeless = homeless.union(placed.where("new_room_id is null"))
            waiting = waiting.where(~inside)
    return given.union(homeless).select("reservation_id", "room_id", "new_room_id")
