"""Guest documents that can be made unreadable for good, also in copies made earlier.

Each guest's documents are encrypted under a data key of the guest's own.  The data
keys lie in a table apart, themselves encrypted under the caller's main key.  To
erase a guest is to drop the guest's row from that small table: the documents, and
every copy of them, stay as they are and can no longer be opened.

Keys travel as data, not in plans.  Spark's shuffle files hold data keys only in
encrypted form, and go when the session ends.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.crypto import KEY, KEY_BYTES, decrypt_text, encrypt_text, with_key
from roomledger.plans.accounts import passport_text
from roomledger.sources.tables import Tables

RETENTION_DATE = dt.date(2023, 1, 1)


def _random_keys(ids: pd.Series) -> pd.Series:
    return pd.Series([os.urandom(KEY_BYTES) for _ in ids], dtype=object)


def _with_data_key(rows: DataFrame, keys: DataFrame, main_key: bytes) -> DataFrame:
    """``rows`` with each guest's data key, opened, as column ``KEY``; null where the guest has none."""
    return with_key(rows.join(keys, "guest_id", "left"), main_key).withColumn(
        KEY, F.try_aes_decrypt("data_key", KEY, F.lit("GCM")))


def make_keys(guests: DataFrame, main_key: bytes, path: str) -> DataFrame:
    """Write a new table with an encrypted data key for each ``guest_id``."""
    random = F.pandas_udf(_random_keys, T.BinaryType()).asNondeterministic()
    fresh = guests.select("guest_id").where("guest_id is not null").distinct().withColumn("fresh", random("guest_id"))
    with_key(fresh, main_key).select("guest_id", F.aes_encrypt("fresh", KEY, F.lit("GCM")).alias("data_key")) \
        .write.mode("errorifexists").parquet(path)
    return guests.sparkSession.read.parquet(path)


def store_documents(guests: DataFrame, keys: DataFrame, main_key: bytes, path: str) -> DataFrame:
    """Write a new table with the passport text of every row, encrypted under its guest's data key."""
    _with_data_key(guests.select("guest_id", passport_text().alias("text")), keys, main_key).select(
        "guest_id", encrypt_text("text").alias("passport_cipher")).write.mode("errorifexists").parquet(path)
    return guests.sparkSession.read.parquet(path)


def past_retention(t: Tables, retention_date: dt.date = RETENTION_DATE) -> DataFrame:
    """The guests without a stay that ended on or after the date, those without any stay included."""
    recent = t.registration_cards.where(F.col("check_out_date") >= retention_date).select("guest_id")
    return t.guests.select("guest_id").distinct().join(recent, "guest_id", "left_anti")


def surviving_keys(keys: DataFrame, erased: DataFrame, path: str) -> DataFrame | None:
    """Write the key table anew without the keys of ``erased`` guests; None if it has none of them.

    Erasing is complete when the caller has destroyed the files of the old key table.
    """
    if keys.join(erased, "guest_id", "left_semi").isEmpty():
        return None
    keys.join(erased, "guest_id", "left_anti").write.mode("errorifexists").parquet(path)
    return keys.sparkSession.read.parquet(path)


def read_documents(documents: DataFrame, keys: DataFrame, main_key: bytes) -> DataFrame:
    """Every stored record: whether its guest was erased, else its text."""
    return _with_data_key(documents, keys, main_key).select(
        "guest_id", F.col("data_key").isNull().alias("erased"), decrypt_text("passport_cipher").alias("passport_text"))


def destroy(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True):
        raise OSError(f"could not delete {folder}")


ERASE_GUEST_DOCUMENTS_SQL = f"""
SELECT g.guest_id, erased, CASE WHEN NOT erased THEN
       CAST(passport_series AS VARCHAR) || ' ' || CAST(passport_number AS VARCHAR) END AS passport_text
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM registration_cards c WHERE c.guest_id = guests.guest_id
                            AND c.check_out_date >= DATE '{RETENTION_DATE}') AS erased FROM guests) g
"""
