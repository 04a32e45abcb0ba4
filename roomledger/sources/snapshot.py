"""Verified table snapshots: export with a manifest, restore against it.

Export copies each table whole and measures it *while writing* (a Spark
``Observation`` on the write), so the row count and content hash cost no
second pass.  The hash is order-independent: the sums of two 64-bit
xxhash64 values per row (different seeds, over every column plus a mask of
which columns are NULL), kept as exact decimals.  Equal multisets give equal
hashes; a changed, missing or extra row changes them with overwhelming
likelihood.  The manifest is written last.

Restore reads each table with its recorded schema, writes it to a new attempt
folder while measuring it again, and publishes a pointer to the attempt only
when count and hash match.  A rerun skips published tables, so an interrupted
restore reaches the same end state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomledger.session import run_concurrently
from roomledger.sources.schemas import ddl

MANIFEST = "_manifest"
PUBLISHED = "_published"


def _row_hashes(df: DataFrame) -> tuple[Column, Column]:
    cols = [F.col(f"`{c}`") for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return (F.xxhash64(F.lit("roomledger-a"), mask, *cols),
            F.xxhash64(F.lit("roomledger-b"), mask, *cols))


def content_measures(df: DataFrame) -> list[Column]:
    h1, h2 = _row_hashes(df)
    return [F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("h1"),
            F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("h2")]


def _write_measured(df: DataFrame, path: str) -> tuple[int, str]:
    obs = Observation(f"snapshot_{uuid.uuid4().hex[:8]}")
    df.observe(obs, *content_measures(df)).write.mode("errorifexists").parquet(path)
    m = obs.get
    return int(m["row_count"]), f"{m['h1']}:{m['h2']}"


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Copy every table to ``dest/<name>``; return (and write last) the manifest.

    Refuses to write into an existing snapshot: each table write fails if its
    folder exists, and so does the manifest write.
    """
    measured = run_concurrently({
        name: (lambda df=df, name=name: _write_measured(df, f"{dest}/{name}"))
        for name, df in tables.items()})
    rows = [(name, measured[name][0], ddl(df.schema), measured[name][1])
            for name, df in tables.items()]
    manifest = spark.createDataFrame(
        rows, "table_name string, row_count bigint, schema_ddl string, content_hash string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{dest}/{MANIFEST}")
    return spark.read.schema(manifest.schema).json(f"{dest}/{MANIFEST}")


def read_manifest(spark: SparkSession, src: str) -> list:
    schema = "table_name string, row_count bigint, schema_ddl string, content_hash string"
    return spark.read.schema(schema).json(f"{src}/{MANIFEST}").collect()


def _published_attempt(spark: SparkSession, target: str, name: str) -> str | None:
    try:
        rows = spark.read.schema("attempt string").json(f"{target}/{PUBLISHED}/{name}").collect()
    except AnalysisException:
        return None
    return rows[0]["attempt"] if rows else None


def read_restored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The published restored copy of one table."""
    attempt = _published_attempt(spark, target, name)
    if attempt is None:
        raise FileNotFoundError(f"{name} has not been restored into {target}")
    return spark.read.parquet(attempt)


def restore_snapshot(spark: SparkSession, src: str, target: str | None = None) -> DataFrame:
    """Verify each table of a snapshot and, with ``target``, restore the sound ones.

    Returns (table_name, row_count, restored): row_count as found in the
    snapshot, restored true when count and hash match the manifest (and, with
    a target, the copy was published).  A damaged or incomplete table is not
    published.
    """
    manifest = read_manifest(spark, src)
    steps = {entry["table_name"]: (lambda entry=entry: _restore_one(spark, src, target, entry))
             for entry in manifest}
    done = run_concurrently(steps)
    results = [done[entry["table_name"]] for entry in manifest]
    return spark.createDataFrame(results, "table_name string, row_count bigint, restored boolean")


def _restore_one(spark: SparkSession, src: str, target: str | None, entry) -> tuple:
    """Verify (and with a target, restore and publish) one table of a snapshot."""
    name = entry["table_name"]
    if target is not None and _published_attempt(spark, target, name) is not None:
        return (name, entry["row_count"], True)
    try:
        df = spark.read.schema(entry["schema_ddl"]).parquet(f"{src}/{name}")
        if target is None:
            m = df.agg(*content_measures(df)).first()
            count, digest = int(m["row_count"]), f"{m['h1']}:{m['h2']}"
        else:
            attempt = f"{target}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            count, digest = _write_measured(df, attempt)
    except Exception:  # unreadable files or a schema that no longer fits
        return (name, None, False)
    ok = count == entry["row_count"] and digest == entry["content_hash"]
    if ok and target is not None:
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1) \
            .write.mode("errorifexists").json(f"{target}/{PUBLISHED}/{name}")
    return (name, count, ok)
