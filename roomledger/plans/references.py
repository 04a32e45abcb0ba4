"""Find which columns refer to which key columns, from their values alone.

Small sketches of all columns come first: how many values fall under each of a few
thousand hashes, and how long they are.  A key without any value of such a length under
a hash cannot match the values that another column has there, so most pairs of columns
are ruled out for certain.  Only the columns of the other pairs are compared value by
value, all at once: rows with the same value are brought together a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.session import new_run_dir
from roomledger.sources.schemas import HOTEL_TABLES
from roomledger.sources.tables import Tables

KEY_SHARE = 0.9      # of a key's values are different, at least
MATCH_SHARE = 0.95   # of a referring column's values occur in the key, at least
BUCKETS = 4_096
_SURE = 0.8          # estimates of a share of different values below this are never a key's
_SEPARATOR = "."


def _cells(t: Tables, columns: dict[str, list[str]]) -> DataFrame:
    """(kind, name, value) of every value that is not null, text folded; ``name`` is table and column."""
    found = None
    for table, names in columns.items():
        kinds = dict(t[table].dtypes)
        values = [F.struct(
            F.lit(kinds[c]).alias("kind"), F.lit(f"{table}{_SEPARATOR}{c}").alias("name"),
            (F.lower(F.rtrim(F.col(c))) if kinds[c] == "string" else F.col(c).cast("string")).alias("value"))
            for c in names]
        cells = t[table].select(F.explode(F.array(*values)).alias("cell")).select("cell.*").where("value is not null")
        found = cells if found is None else found.union(cells)
    return found


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sketches_of(cells: DataFrame) -> DataFrame:
    """For each column and bucket of hashes: the number of values, their least hash and their lengths in bytes."""
    hashed = cells.withColumn("hash", F.xxhash64("value")).withColumn("size", F.octet_length("value"))
    return hashed.groupBy("kind", "name", F.pmod("hash", F.lit(BUCKETS)).alias("bucket")).agg(
        F.count("*").alias("n"), F.min(F.shiftrightunsigned("hash", 32)).alias("least"),
        F.min("size").alias("shortest"), F.max("size").alias("longest"))


def sizes_of(sketches: DataFrame) -> DataFrame:
    """(name, total, different): each column's number of values, and about how many of them are different.

    The more different values a bucket has, the nearer to 0 is their least hash, however
    often each value comes.  The estimate is off by 2% or so.
    """
    filled, least = F.count("*"), F.sum(F.col("least") / F.lit(2.0**32))
    return sketches.groupBy("name").agg(
        F.sum("n").alias("total"), (BUCKETS * filled / (least + BUCKETS - filled)).alias("different"))


def possible_pairs(sketches: DataFrame, columns: DataFrame) -> DataFrame:
    """(name, key): the pairs of columns that the sketches do not rule out.

    ``columns`` has each column's ``total`` and about how many ``different`` values it holds.
    """
    keys = columns.where(F.col("different") >= _SURE * F.col("total")).select(F.col("name").alias("key"))
    held = sketches.select("kind", "bucket", F.col("name").alias("key"), F.col("shortest").alias("from"),
                           F.col("longest").alias("to")).join(keys, "key", "left_semi")
    table, key_table = (F.substring_index(c, _SEPARATOR, 1) for c in ("name", "key"))
    alike = (F.col("shortest") <= F.col("to")) & (F.col("longest") >= F.col("from"))
    met = sketches.join(held, ["kind", "bucket"]).where((table != key_table) & alike).groupBy("name", "key").agg(
        F.sum("n").alias("most"))
    return met.join(columns.select("name", "total"), "name").where(
        F.col("most") >= MATCH_SHARE * F.col("total")).select("name", "key")


def shared_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(name, key, n, common): what each column shares with each of ``keys``, and with itself.

    ``values`` has one row for each column and different value, with its number ``n``.
    ``n`` becomes the number of the column's values that occur in the key, ``common`` that
    of the different ones.
    """
    # A value has one row a column here, so no value is crowded.
    holders = F.collect_list(F.when(F.col("name").isin(*keys), F.col("name"))).over(Window.partitionBy("value"))
    met = values.withColumn("keys", F.array_union(holders, F.array("name")))
    return met.select("name", "n", F.explode("keys").alias("key")).groupBy("name", "key").agg(
        F.sum("n").alias("n"), F.count("*").alias("common"))


def find_references(t: Tables, tables: Sequence[str] = tuple(HOTEL_TABLES)) -> DataFrame:
    """One row for each column that refers to a key: both names, and the share of its values that match.

    Of several keys, the one most of whose values occur in the column is taken;
    ties go to the column's own name, then by table and column name.
    """
    folder = new_run_dir(t.spark, "references")
    cells = _cells(t, {name: t[name].columns for name in tables})
    sketches = _written(sketches_of(cells), f"{folder}/sketches")
    sizes = _written(sizes_of(sketches), f"{folder}/columns")
    pairs = _written(possible_pairs(sketches, sizes), f"{folder}/pairs")
    names, keys = ({row[0] for row in pairs.select(c).distinct().collect()} for c in ("name", "key"))
    left = {table: open_ for table in tables
            if (open_ := [c for c in t[table].columns if f"{table}{_SEPARATOR}{c}" in names | keys])}
    if not left:
        return t.spark.createDataFrame([], "table_name string, column_name string, key_table string, "
                                           "key_column string, matched double")
    values = _cells(t, left).groupBy("name", "value").agg(F.count("*").alias("n"))
    shared = _written(shared_values(values, sorted(keys)), f"{folder}/shared")
    columns = shared.where("name = key").select(
        "name", F.col("n").alias("total"), F.col("common").alias("different"),
        (F.col("common") >= KEY_SHARE * F.col("n")).alias("is_key"))
    found = shared.join(pairs, ["name", "key"])
    matches = found.join(columns.where("not is_key"), "name").join(
        columns.where("is_key").select(F.col("name").alias("key"), F.col("different").alias("key_size")), "key").where(
        F.col("n") >= MATCH_SHARE * F.col("total")).select(
        F.substring_index("name", _SEPARATOR, 1).alias("table_name"),
        F.substring_index("name", _SEPARATOR, -1).alias("column_name"),
        F.substring_index("key", _SEPARATOR, 1).alias("key_table"),
        F.substring_index("key", _SEPARATOR, -1).alias("key_column"),
        (F.col("n") / F.col("total")).alias("matched"), (F.col("common") / F.col("key_size")).alias("used"))
    best = Window.partitionBy("table_name", "column_name").orderBy(
        F.desc("used"), F.col("key_column") != F.col("column_name"), "key_table", "key_column")
    return matches.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank", "used")
