"""Session settings and shared folders.

Jobs that cut lineage or write side tables need a folder every executor can
reach.  They use the folder named by ``spark.checkpoint.dir`` (or the
SparkContext checkpoint dir) and never a machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are written for; a cluster deployment sets these in its
# spark-defaults, a local run gets them from ``local_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Broadcast only sides Spark has measured below this size; larger sides
    # shuffle.  AQE re-checks the size at run time from shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # State of streams on disk, so that remembering every id does not need memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app: str = "roomledger", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job side tables.

    Read from the session: ``spark.checkpoint.dir`` first, then the SparkContext
    checkpoint directory, then the warehouse folder if it is not a local one.  Only
    a session with a local master may fall back to a local warehouse.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or ""
    is_local = warehouse.startswith(("file:", "/")) or ":" not in warehouse
    master = spark.sparkContext.master
    if warehouse and (not is_local or master.split("[")[0] == "local"):
        return warehouse.rstrip("/") + "/roomledger"
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only where it is unset; return it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if default is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = default.rstrip("/")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``base`` or the shared dir."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def run_concurrently(steps: dict[str, Callable[[], object]], workers: int = 4) -> dict:
    """Run independent steps (each submitting its own Spark jobs) from driver threads.

    Spark schedules jobs from several threads side by side, so independent
    writes overlap instead of queueing; the first failure is re-raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}
