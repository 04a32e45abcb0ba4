"""AES-256 column encryption with a caller-supplied key.

Text is encrypted as UTF-16LE bytes with AES-GCM, whose random IV makes equal
plain texts encrypt differently.  Decryption uses ``try_aes_decrypt``: a
wrong key, damaged bytes or NULL give NULL instead of failing the job.

The key travels as data, not in the plan: ``with_key`` adds it to the rows from a
one-row table, so neither plans nor event logs show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BYTES = 32
KEY = "_document_key"


def check_key(key: bytes) -> bytes:
    if not isinstance(key, (bytes, bytearray)) or len(key) != KEY_BYTES:
        raise ValueError("an AES-256 key is exactly 32 bytes")
    return bytes(key)


def with_key(rows: DataFrame, key: bytes) -> DataFrame:
    """``rows`` with the key as column ``KEY``; select the columns to keep afterwards."""
    table = rows.sparkSession.createDataFrame([(check_key(key),)], f"{KEY} binary")
    return rows.crossJoin(F.broadcast(table))  # one row


def encrypt_text(c: str | Column) -> Column:
    """``c`` encrypted with the key that ``with_key`` added to the rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.aes_encrypt(F.encode(c, "UTF-16LE"), F.col(KEY), F.lit("GCM"))


def decrypt_text(c: str | Column, max_chars: int | None = None) -> Column:
    """Decrypted bytes read as UTF-16LE text; NULL for a wrong key or NULL input."""
    c = F.col(c) if isinstance(c, str) else c
    plain = F.decode(F.try_aes_decrypt(c, F.col(KEY), F.lit("GCM")), "UTF-16LE")
    return plain if max_chars is None else F.left(plain, F.lit(max_chars))
