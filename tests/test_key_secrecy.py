"""The encryption key shows neither in plans nor in Spark's event log."""

from __future__ import annotations

import subprocess
import sys

# Runs in a process of its own, because the event log is a setting of the whole application.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
from roomledger import jobs
shared, data = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", shared + "/run").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.dir", "file://" + shared).config("spark.eventLog.compress", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
key = bytes(range(100, 132))  # made up for the test
jobs.encrypt_guest_documents(spark, data, key).count()
assert jobs.decrypt_report(spark, data, key).where("decrypted_password is not null").count()
spark.stop()
"""


def test_event_log_does_not_hold_the_key(small, tmp_path):
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path), small], check=True, timeout=300)
    logs = [p for p in tmp_path.rglob("*") if p.is_file() and "local-" in str(p)]
    text = "".join(p.read_text(errors="replace") for p in logs)
    assert "SparkListenerApplicationStart" in text
    assert bytes(range(100, 132)).hex() not in text.lower()
