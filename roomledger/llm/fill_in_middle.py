"""Rearrange texts for training a model to fill in what is missing in the middle.

A text is cut at two line ends into prefix, middle and suffix.  A mark goes in
front of each part, and then the parts change places inside one bytearray: two
neighbouring blocks are exchanged by reversing each of them and then both
together, so that no second copy of a long text is needed.  The same rotation the
other way restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 7
RATE = 100          # per cent of the texts that are rearranged
SUFFIX_RATE = 50    # per cent of those that start with the suffix
_BLOCK = 1 << 16    # bytes that a reversal moves at a time
_WITHIN = bytes(range(0x80, 0xC0))  # bytes that continue a code point


def _reverse(text: bytearray, start: int, end: int) -> None:
    while end - start > 1:
        size = min(_BLOCK, (end - start) // 2)
        front = text[start:start + size][::-1]
        text[start:start + size] = text[end - size:end][::-1]
        text[end - size:end] = front
        start, end = start + size, end - size


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks ``start:middle`` and ``middle:end`` change places, by three reversals."""
    _reverse(text, start, middle)
    _reverse(text, middle, end)
    _reverse(text, start, end)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line of a text ends, its line break included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut after ``first`` and ``second`` bytes, marked and put in the order of ``form``."""
    parts = bytearray(text)
    parts[second:second] = SUFFIX
    parts[first:first] = MIDDLE
    parts[0:0] = PREFIX
    suffix = len(PREFIX) + len(MIDDLE) + second
    exchange(parts, 0 if form == SUFFIX_FIRST else len(PREFIX) + first, suffix, len(parts))
    return parts


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its result and form alone."""
    if form == PLAIN:
        return output
    parts, size = bytearray(output), len(output)
    middle = parts.index(MIDDLE)
    if form == SUFFIX_FIRST:
        prefix = parts.index(PREFIX)
        exchange(parts, 0, prefix, size)
        middle, suffix = middle - prefix, size - prefix
    else:
        start = parts.index(SUFFIX)
        exchange(parts, start, middle, size)
        middle, suffix = start, start + size - middle
    for at in (suffix, middle, 0):
        del parts[at:at + len(PREFIX)]
    return bytes(parts)


def _characters(text: bytes) -> int:
    return len(text.translate(None, _WITHIN))


def transform(name: str, text: bytes, seed: int, rate: int, suffix_rate: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text; ``name`` decides the cuts."""
    ends = line_ends(text)
    draws = np.frombuffer(hashlib.sha256(f"{seed}:{name}".encode()).digest(), ">u4")[:4].tolist()
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rate:
        return len(ends), PLAIN, None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted(d % (len(ends) + 1) for d in draws[:2]))
    form = SUFFIX_FIRST if draws[3] % 100 < suffix_rate else PREFIX_FIRST
    return (len(ends), form, _characters(text[:first]), _characters(text[first:second]),
            bytes(rearrange(text, first, second, form)))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE,
                   suffix_rate: int = SUFFIX_RATE) -> DataFrame:
    """Every document's text rearranged, one row each.

    ``n`` counts its lines; ``form`` is psm (prefix, suffix, middle), spm (suffix
    first) or plain; ``output`` is the text to train on.  A text stays plain, and
    its ``prefix_chars`` and ``middle_chars`` null, if it is null or empty, if it
    has one of the marks already, or if the draw exceeds ``rate``.  The draws
    follow from ``seed`` and ``doc_id`` (a null one counts as empty text), so
    repeated rows give repeated results.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    source = docs.select("doc_id", F.col("doc_id").cast("string").alias("name"),
                         F.col("text").cast("binary").alias("text"))
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output binary")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [transform(name.as_py() or "", text.as_py() or b"", seed, rate, suffix_rate)
                     for name, text in zip(batch.column(1), batch.column(2), strict=True)]
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *(
                pa.array(x, f.type) for x, f in zip(columns, list(arrow)[1:], strict=True))], schema=arrow)

    return source.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of each ``output`` of ``fill_in_middle``."""
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(bytes(o), f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return F.pandas_udf(run, T.BinaryType())(output.cast("binary"), form).cast("string")


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange the whole ``documents`` table of a folder; digests of the outputs and of the restored texts."""
    found = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
