"""Each query against an independent DuckDB statement over the same whole tables."""

from __future__ import annotations

import pytest

from roomledger.plans import accounts, history, keys
from roomledger.sources.tables import Tables
from tests.oracle import assert_matches_sql


def test_decrypted_documents_match_sql(spark, sf001, tmp_path):
    import os
    key = os.urandom(32)
    enc = accounts.encrypt_guest_documents(Tables(spark, sf001), key)
    enc.write.parquet(str(tmp_path / "enc"))
    dec = accounts.decrypt_guest_documents(spark.read.parquet(str(tmp_path / "enc")), key)
    assert_matches_sql(dec, sf001, accounts.DECRYPT_GUEST_DOCUMENTS_SQL)
