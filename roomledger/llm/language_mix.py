"""Identify the languages of texts as mixtures.

Each language is a distribution over hashed character trigrams, learned from
labelled texts.  A document's trigrams are taken as drawn from a mixture of
the languages, whose proportions expectation-maximisation estimates.  Of the
mixtures of one, two and more languages, the one with the best likelihood
after a penalty for each further language is selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roomledger.llm.texts import bounded_sample, fold_of

TEXTS = 20_000          # labelled texts used at most, chosen evenly by a hash of their ids
BUCKETS = 1 << 15       # trigrams are hashed to so many features
SMOOTHING = 0.05
ROUNDS = 12             # of expectation-maximisation
PENALTY = 2.0           # of a further language, in units of half the log of the text's length
TOGETHER = 2_000_000    # characters whose documents are estimated together
UNKNOWN = "und"
_CODES = np.arange(256, dtype=np.uint32)
_CODES[65:91] += 32  # A-Z as a-z
_CODES[:65] = 32     # digits, signs and white space as one gap


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigram features of a text's bytes and how often each occurs."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    keys = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    counts = np.bincount((keys * np.uint32(2_654_435_761)) >> np.uint32(17), minlength=BUCKETS)
    features = np.flatnonzero(counts)
    return features, counts[features]


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and, for each, the probability of every trigram feature.

    About ``TEXTS`` texts are used at most.  Rows without a text or language are left out.
    """
    rows = bounded_sample(labelled.where("text is not null and lang is not null")
                          .select("doc_id", "lang", "text"), TEXTS)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame.lang, frame.text, strict=True):
                features, counts = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[features] += counts
        for lang, total in totals.items():
            features = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": features, "n": total[features]})

    # The driver gets one row for each language and feature, however many tasks counted.
    found = rows.select("lang", "text").mapInPandas(count, "lang string, feature int, n long").groupBy(
        "lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(found.lang))
    counts = np.full((len(langs), BUCKETS), SMOOTHING)
    counts[np.searchsorted(langs, found.lang) if langs else [], found.feature] += found.n
    return langs, (counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _estimate(rows: np.ndarray, counts: np.ndarray, starts: np.ndarray,
              allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture proportions and log-likelihoods of many documents at once.

    ``rows`` has the feature probabilities by language, document after document
    from ``starts`` on; ``allowed`` marks the languages that each may mix.
    """
    lengths = np.diff(np.append(starts, len(rows)))
    totals = np.add.reduceat(counts, starts)
    shares = allowed / allowed.sum(1, keepdims=True)
    for last in range(ROUNDS, -1, -1):
        joint = rows * np.repeat(shares, lengths, axis=0)
        mixed = joint.sum(1)
        if not last:
            return shares, np.add.reduceat(counts * np.log(mixed), starts)
        joint *= (counts / mixed)[:, None]
        shares = np.add.reduceat(joint, starts, axis=0) / totals[:, None]
        shares = np.maximum(shares, 1e-9 * allowed)


def mixtures(texts: list[str], table: np.ndarray) -> np.ndarray:
    """The selected proportions of each language (columns) in each text (rows)."""
    parts = [trigram_counts(text) for text in texts]
    starts = np.cumsum([0, *(len(f) for f, _ in parts[:-1])])
    rows = table[np.concatenate([f for f, _ in parts])]
    counts = np.concatenate([c for _, c in parts]).astype(np.float32)
    penalty = PENALTY * np.log(np.add.reduceat(counts, starts)) / 2
    alone = np.add.reduceat(np.log(rows) * counts[:, None], starts, axis=0)
    best, gain = np.eye(table.shape[1])[alone.argmax(1)], alone.max(1)
    if table.shape[1] == 1:
        return best
    full, _ = _estimate(rows, counts, starts, np.ones((len(texts), table.shape[1]), np.float32))
    ranks = (-full).argsort(1).argsort(1)
    open_ = np.arange(len(texts))  # those that a further language may still fit better
    for size in range(2, table.shape[1] + 1):
        if not len(open_):
            break
        picked = np.concatenate([np.arange(starts[i], starts[i] + len(parts[i][0])) for i in open_])
        own_starts = np.cumsum([0, *(len(parts[i][0]) for i in open_[:-1])])
        shares, fits = _estimate(rows[picked], counts[picked], own_starts,
                                 (ranks[open_] < size).astype(np.float32))
        fits = fits - (size - 1) * penalty[open_]
        better = fits > gain[open_]
        best[open_[better]], gain[open_[better]] = shares[better], fits[better]
        open_ = open_[better]
    return best


def language_mix(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The main language, its share and the whole mixture of every document, one row each.

    ``lang_pred`` is ``und`` with a score of 0 where the text is null or has no
    letter, or where no language was learned.  Ties go to the language that
    comes first by name.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    langs, table = model
    table = np.ascontiguousarray(table.T)
    source = docs.select("doc_id", "text")
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(
        "lang_pred string, score double, mixture map<string,double>")])
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results: list[tuple] = [(UNKNOWN, 0.0, {})] * batch.num_rows
            waiting: list[tuple[int, str]] = []
            size = 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                if langs and text and any(map(str.isalpha, text)):
                    waiting.append((i, text))
                    size += len(text)
                if waiting and (size >= TOGETHER or i == batch.num_rows - 1):
                    shares = mixtures([t for _, t in waiting], table)
                    for (j, _), row in zip(waiting, shares, strict=True):
                        top = int(row.argmax())
                        results[j] = (langs[top], min(1.0, float(row[top])), {
                            x: float(s) for x, s in zip(langs, row, strict=True) if s > 1e-6})
                    waiting, size = [], 0
            columns = list(zip(*results, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow[0].type),
                 pa.array(columns[0], arrow[1].type), pa.array(columns[1], arrow[2].type),
                 pa.array([list(m.items()) for m in columns[2]], arrow[3].type)], schema=arrow)

    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table; fold 0 is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = fold_of(F.col("doc_id"))
    found = language_mix(docs, fit(docs.where(fold != 0)))
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "mixture")
