"""Helpers shared by the text operators: reading texts in tasks, and the training split."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roomledger.session import new_run_dir

#: What makes the function that a task applies to each of its texts.
Maker = Callable[[], Callable[[str | None], tuple]]


def map_texts(docs: DataFrame, maker: Maker, fields: str) -> DataFrame:
    """One row for each row of ``docs``: its ``doc_id``, then the ``fields`` found in its text.

    ``maker()`` runs once a task and returns the function from a text (or None)
    to a tuple in the order of ``fields`` (a DDL string).  Only ``doc_id`` and
    ``text`` are read, so other columns of ``docs`` never clash with the result.
    """
    source = docs.select("doc_id", "text")
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = maker()
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = zip(*(apply(text.as_py()) for text in batch.column(1)), strict=True)
            values = [pa.array(x, f.type) for x, f in zip(columns, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *values],
                                             schema=arrow)

    return source.mapInArrow(run, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder and read back, so made only once."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows chosen evenly by a hash of ``key``; all rows if there are fewer.

    The choice depends on the keys alone, so a recomputed task sees the same rows.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(
        F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))
