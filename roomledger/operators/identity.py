"""Identity-column behaviour on Spark: dense ids, high-water marks, UUID defaults.

``dense_ids`` numbers rows h+1 .. h+n in a caller-given total order without
funnelling the table through one task.  The table is range-partitioned on the
order (sampled bounds split even a hot value's range), sorted within each
partition, and each row's partition and position are written with it to a
staging table in the shared folder, which fixes them and cuts the lineage.
Per-partition counts (one row per partition) give each partition its offset,
broadcast back at a size bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomledger.session import new_run_dir

_POS_BITS = 33  # monotonically_increasing_id: partition index above bit 33, position below


def dense_ids(df: DataFrame, order: Sequence[str | Column], start: int | Column = 0,
              id_col: str = "new_id", partitions: int | None = None,
              staging: str | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of the row in ``order``.

    ``order`` should be a total order (end it with a unique key); ties are
    numbered in an arbitrary but fixed order.  The result does not depend on
    how the input is split into files or partitions.  ``staging`` is a new
    folder for the placed rows (default: a fresh folder in the shared folder).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    path = staging or new_run_dir(spark, "dense_ids") + "/placed"
    placed.write.mode("errorifexists").parquet(path)
    placed = spark.read.parquet(path)
    placed = placed.withColumn("_part", F.shiftright("_mid", _POS_BITS)) \
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))


# --- stored high-water marks ------------------------------------------------------------

def read_mark(spark: SparkSession, path: str | None, default: int | Column = 0) -> Column:
    """The highest id ever issued, from an append-only mark table (a scalar column).

    A missing table gives ``default``; deleted ids are never reissued because
    the mark only grows.
    """
    default_col = default if isinstance(default, Column) else F.lit(default).cast("bigint")
    if path is None:
        return default_col
    try:
        marks = spark.read.schema("mark bigint, issued_at timestamp_ntz").json(path)
        marks.limit(0).collect()
    except AnalysisException:
        return default_col
    return F.coalesce(marks.select(F.max("mark")).scalar(), default_col)


def store_mark(spark: SparkSession, path: str, mark_df: DataFrame) -> None:
    """Append the new high-water mark (a one-row frame with column ``mark``)."""
    (mark_df.select(F.col("mark").cast("bigint"), F.localtimestamp().alias("issued_at"))
     .coalesce(1).write.mode("append").json(path))


def append_with_ids(existing: DataFrame, rows: DataFrame, key: str, mark: Column) -> DataFrame:
    """Append ``rows`` (with a 1-based ``_pos`` column giving list order) after ``mark``."""
    new = rows.withColumn(key, (mark + F.col("_pos")).cast("bigint")).drop("_pos")
    return existing.unionByName(new.select(*existing.columns))


def column_defaults(df: DataFrame, defaults: dict[str, Column],
                    order: Sequence[str] | None = None) -> DataFrame:
    """Fill columns *omitted* from ``df`` with their default expressions.

    A column present in ``df`` is kept as given, NULLs included, just as an
    explicit NULL in an insert is not replaced by the column default.
    ``order`` puts the columns in the target table's order.
    """
    missing = {c: e for c, e in defaults.items() if c not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.select(*order) if order else out


def uuid_default(df: DataFrame, column: str) -> DataFrame:
    """Give an omitted column a fresh upper-case UUID per row, as ``DEFAULT NEWID()`` would.

    Only a column absent from ``df`` is filled; an explicit NULL is kept.
    The values are random, so write the result once before anything refers to it.
    """
    if column in df.columns:
        return df
    return df.select(F.upper(F.expr("uuid()")).alias(column), *df.columns)
