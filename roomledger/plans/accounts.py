"""Login accounts with encrypted passwords, and encrypted guest documents.

Passwords are the first 8 characters of a random upper-case UUID and exist
only inside one projection: they are encrypted before anything is written.
Eight hex digits are 32 bits and ``uuid()`` is not a cryptographic
generator, so these accounts suit test and training systems, not production
credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.crypto import decrypt_text, encrypt_text, with_key
from roomledger.sources.tables import Tables


def generate_accounts(t: Tables, key: bytes, n: int = 9, out_path: str | None = None) -> DataFrame:
    """Accounts d1..dn for the n smallest employee ids (binary order).

    Only n rows survive the top-n, so numbering them in one window is bounded.
    """
    first = (t.employees.select("employee_id").where(F.col("employee_id").isNotNull())
             .distinct().orderBy("employee_id").limit(n))
    ranked = first.withColumn("user_id", F.row_number().over(Window.orderBy("employee_id"))
                              .cast("bigint"))
    password = F.substring(F.upper(F.expr("uuid()")), 1, 8)
    accounts = with_key(ranked, key).select("user_id",
                             F.concat(F.lit("d"), F.col("user_id").cast("string")).alias("user_name"),
                             "employee_id",
                             encrypt_text(password).alias("encrypted_password"))
    if out_path is None:
        return accounts
    accounts.write.mode("errorifexists").parquet(out_path)
    return t.spark.read.parquet(out_path)


def decrypt_report(accounts: DataFrame, key: bytes) -> DataFrame:
    """Accounts with decrypted passwords, cut to 10 characters; NULL for a wrong key."""
    return with_key(accounts, key).select("user_id", "user_name",
                           decrypt_text("encrypted_password", 10).alias("decrypted_password"))


def passport_text(series: str = "passport_series", number: str = "passport_number"):
    """Series and number in decimal joined by a space; NULL when either is NULL."""
    return F.concat(F.col(series).cast("string"), F.lit(" "), F.col(number).cast("string"))


def encrypt_guest_documents(t: Tables, key: bytes) -> DataFrame:
    return with_key(t.guests, key).select("guest_id", encrypt_text(passport_text()).alias("passport_cipher"))


def decrypt_guest_documents(encrypted: DataFrame, key: bytes) -> DataFrame:
    return with_key(encrypted, key).select("guest_id", decrypt_text("passport_cipher").alias("passport_text"))


def rotate_key(encrypted: DataFrame, key: bytes, new_key: bytes, path: str) -> DataFrame:
    """Write encrypted documents anew under ``new_key``; refuse before writing if ``key`` fails.

    The whole table is opened once to check the key, so no value turns into NULL.
    """
    opened = with_key(encrypted, key).select(
        "guest_id", "passport_cipher", decrypt_text("passport_cipher").alias("passport_text"))
    if not opened.where("passport_cipher is not null and passport_text is null").isEmpty():
        raise ValueError("the old key does not open every document; nothing was written")
    with_key(opened, new_key).select(
        "guest_id", encrypt_text("passport_text").alias("passport_cipher")).write.parquet(path)
    return encrypted.sparkSession.read.parquet(path)


def documents_after_rotation(encrypted: DataFrame, key: bytes, new_key: bytes) -> DataFrame:
    """What the new key reads in each document, and whether the old one still opens it."""
    read = with_key(encrypted, new_key).select(
        "guest_id", "passport_cipher", decrypt_text("passport_cipher").alias("passport_text"))
    return with_key(read, key).select("guest_id", "passport_text",
                                      decrypt_text("passport_cipher").isNotNull().alias("old_key_opens"))


DECRYPT_GUEST_DOCUMENTS_SQL = """
SELECT guest_id,
       CAST(passport_series AS VARCHAR) || ' ' || CAST(passport_number AS VARCHAR) AS passport_text
FROM guests
"""

ROTATE_DOCUMENT_KEY_SQL = """
SELECT guest_id,
       CAST(passport_series AS VARCHAR) || ' ' || CAST(passport_number AS VARCHAR) AS passport_text,
       false AS old_key_opens
FROM guests
"""
