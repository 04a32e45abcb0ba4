"""How many partitions a large table is dealt into."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_TOGETHER = 500_000  # rows in one task, about


def dealt_by(rows: DataFrame, *keys: str, table: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` into partitions whose number grows with the table.

    So a task's share stays the same however large the table is.  As the number
    is given, Spark keeps all partitions.  It would merge them by their compressed
    size, and narrow rows of ids take up to fifty times that in a task's memory.
    ``table`` is what to count where ``rows`` come from joins: a table with about as many.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, (rows if table is None else table).count() // ROWS_TOGETHER + 1), *keys)
