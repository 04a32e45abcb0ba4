"""Score text quality by which of two dictionaries compresses a text better.

One Zstandard dictionary is built from pieces of good texts, one from pieces
of bad ones.  A text is compressed piece by piece with both; the normalised
difference of the sizes tells which kind it resembles, and how far it shrinks
tells how repetitive it is.  A logistic curve, fitted on other labelled texts,
turns the two figures into the probability of a good label.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.texts import bounded_sample, fold_of, map_texts
from roomledger.session import new_run_dir

TEXTS_PER_LABEL = 6_000   # labelled texts used at most, for each of the two labels
PIECES_PER_LABEL = 4_000  # pieces that a dictionary is built from at most
PIECE_BYTES = 1_000
DICTIONARY_BYTES = 65_536
LEVEL = 1
SMOOTHING_BYTES = 60      # keeps very short texts near the middle
ACCEPT = 0.3              # scores from here on count as good


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries (bad, good) and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[str | None], float]:
        measure, weights = _measure(self.dictionaries), np.array(self.weights)
        return lambda text: float(_sigmoid(measure(text) @ weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i: i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _measure(dictionaries: tuple[bytes, bytes]) -> Callable[[str | None], np.ndarray]:
    """The function from a text to (1, difference of sizes, compressed share, its square)."""
    compressors = []
    for data in dictionaries:
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False,
            write_dict_id=False))

    def measure(text: str | None) -> np.ndarray:
        pieces = _pieces(text)
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
        size = sum(map(len, pieces))
        share = (good + SMOOTHING_BYTES) / (size + 2 * SMOOTHING_BYTES)
        return np.array([1.0, 10 * (bad - good) / (bad + good + 2 * SMOOTHING_BYTES), share,
                         share * share])

    return measure


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\0" * 8


def _fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ weights)
        slope = x.T @ (y - p) - ridge * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel | None:
    """Learn from the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most about ``TEXTS_PER_LABEL`` texts of each label are used, chosen
    evenly by a hash of their ids.  A third of them calibrates the score.
    None if a label has no text.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        F.col("doc_id").isNotNull())
    # Bounded by TEXTS_PER_LABEL, so that the texts of other documents are not moved.
    chosen = F.broadcast(bounded_sample(known.where("quality = 0"), TEXTS_PER_LABEL)
                         .union(bounded_sample(known.where("quality = 1"), TEXTS_PER_LABEL)))
    path = new_run_dir(spark, "quality_model") + "/sample"
    docs.select("doc_id", "text").join(chosen, "doc_id").withColumn(
        "calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).write.parquet(path)
    sample = spark.read.parquet(path)

    def cut(frames):
        for frame in frames:
            rows = [(quality, piece) for quality, text in zip(frame.quality, frame.text, strict=True)
                    for piece in _pieces(text)]
            yield pd.DataFrame(rows, columns=["quality", "piece"])

    pieces = sample.where("not calibrates").select("quality", "text").mapInPandas(
        cut, "quality int, piece binary")
    found = [[bytes(r.piece) for r in pieces.where(F.col("quality") == label).orderBy(
        F.xxhash64("piece"), "piece").limit(PIECES_PER_LABEL).collect()] for label in (0, 1)]
    if not all(found):
        return None
    dictionaries = (_dictionary(found[0]), _dictionary(found[1]))

    def measured(frames):
        measure = _measure(dictionaries)
        for frame in frames:
            yield pd.DataFrame({"quality": frame.quality, "x": [measure(t) for t in frame.text]})

    figures = sample.where("calibrates").select("quality", "text").mapInPandas(
        measured, "quality int, x array<double>").toPandas()
    if figures.quality.nunique() < 2:  # too few texts to calibrate: a plain curve
        return CompressionModel(dictionaries, (1.0, 3.0, 0.0, 0.0))
    weights = _fit_curve(np.stack(figures.x.to_list()), figures.quality.to_numpy(float))
    return CompressionModel(dictionaries, tuple(weights.tolist()))


def quality_score(docs: DataFrame, model: CompressionModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``ACCEPT`` on) of every row.

    A null text is scored as an empty one.  Without a model all scores are 0.5.
    """
    def maker():
        score = model.scorer() if model else lambda text: 0.5
        return lambda text: (s := score(text), int(s >= ACCEPT))

    return map_texts(docs, maker, "score double, predicted int")


def keep_good(docs: DataFrame, model: CompressionModel | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model accepts."""
    if model is None:
        return docs

    def accepted(batches):
        score = model.scorer()
        for texts in batches:
            yield texts.map(lambda text: score(text) >= ACCEPT).astype(bool)

    return docs.where(F.pandas_udf(accepted, "boolean", F.PandasUDFType.SCALAR_ITER)("text"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``labels`` of a folder without the fold that is held out."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(fold_of(F.col("doc_id")) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; documents of fold 0 are held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = quality_score(docs, fit(docs, training_labels(spark, data_dir)))
    return scores.select("doc_id", F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
                         .alias("held_out"), "score", "predicted")
