"""The command-line entry lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest

from roomledger.__main__ import available_jobs, main
from roomledger.plans import accounts


def test_list_names_every_job(capsys):
    main(["--list"])
    shown = capsys.readouterr().out
    assert all(name in shown for name in available_jobs())
    assert "guest_bill" in shown


def test_job_result_is_written(spark, small, tmp_path):
    out = str(tmp_path / "nights")
    main(["stay_nights", small, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["registration_card_id", "nights"]
    assert written.count() == spark.read.parquet(f"{small}/registration_cards.parquet").count()


def test_encryption_takes_the_callers_key(spark, small, tmp_path, monkeypatch):
    with pytest.raises(SystemExit):
        main(["encrypt_guest_documents", small])
    key = bytes(range(32))  # made up for the test
    monkeypatch.setenv("DOCUMENT_KEY", key.hex())
    out = str(tmp_path / "documents")
    main(["encrypt_guest_documents", small, "--output", out, "--key-env", "DOCUMENT_KEY"])
    texts = accounts.decrypt_guest_documents(spark.read.parquet(out), key)
    assert texts.where("passport_text is not null").count() > 0
