"""The quality model against held-out texts, and what each pipeline stage keeps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roomledger.llm import pieces, quality_model, secrets

GOOD = "the river town keeps a small museum where visitors learn how old mills turned grain into flour".split()
BAD = "click buy cheap pills now win $$$ free !!! casino bonus offer hot deal 100% xxx best price".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up good and bad texts with labels, the last 40 unlabelled, and odd rows; a clashing ``score`` column."""
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices(GOOD if n % 2 else BAD, k=60)), n % 2) for n in range(240)]
    docs = spark.createDataFrame([(n, text, "kept") for n, text, _ in rows] + [
        (900, None, "kept"), (901, "", "kept"), (None, rows[1][1], "kept"), (1, rows[1][1], "kept")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, label) for n, _, label in rows[:200]] + [(None, 1), (7_000, 0)],
                                   "doc_id long, quality int")
    return docs, labels


def test_quality_model_tells_held_out_texts_apart(labelled):
    docs, labels = labelled
    model = quality_model.fit(docs, labels)
    found = quality_model.quality_score(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id is not None and 200 <= r.doc_id < 240]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 38
    assert len({r.score for r in found if r.doc_id == 1}) == 1  # repeated rows
    assert len({r.score for r in found if r.doc_id in (900, 901)}) == 1  # null as empty
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.predicted for r in found)
    assert quality_model.keep_good(docs.limit(0), model).isEmpty()


def test_quality_model_without_labels_keeps_all(labelled):
    docs, labels = labelled
    assert quality_model.fit(docs, labels.limit(0)) is None
    assert {r.score for r in quality_model.quality_score(docs, None).collect()} == {0.5}
    assert quality_model.keep_good(docs, None).count() == docs.count()


def test_masking_keeps_rows_and_lengths(spark):
    text = "before password = hunter2hunter2 after"  # made up for the test
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, "clean")], "doc_id long, text string")
    found = secrets.mask_secrets(docs).collect()
    assert [(r.doc_id, r.text is None or len(r.text)) for r in found] == [
        (1, len(text)), (1, len(text)), (2, True), (3, 0), (None, 5)]
    assert "hunter2" not in found[0].text and found[0].text.startswith("before ") and found[0].text.endswith(" after")
    assert found[4].text == "clean"


def test_encoded_texts_decode_again(spark):
    docs = spark.createDataFrame([(1, "a b  c\n\n½ текст"), (2, None), (3, ""), (None, "x"), (1, "a b  c\n\n½ текст")],
                                 "doc_id long, text string").withColumn("ids", F.lit(7))
    found = pieces.encode_texts(docs, pieces.read_model()).collect()
    assert len(found) == 5 and all(r.restored for r in found if r.doc_id != 2)
    assert found[1].ids is None and found[2].ids == [] and found[0].ids == found[4].ids
