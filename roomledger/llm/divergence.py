"""Audit how the word use of a corpus' sources differs, within each language.

Words are counted for each source in Spark.  A source's counts become sorted
(term id, count) arrays, cut into blocks of ids.  The two arrays of each pair of
sources then meet in one task, where a galloping intersection finds their common
terms.  Those, the terms of one side only and the terms of neither add up to the
pair's divergence, which counts for both sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.texts import stored
from roomledger.operators.identity import dense_ids

LEAST_DOCS = 30           # documents of a language that a term must occur in
PRIOR = 5                 # added to every count
SCALE = 1_000_000_000     # shares are whole numbers of this part
MOST_TERMS = 50           # terms listed for a source
BLOCK_BITS = 16           # a block has two to this power of term ids
_HELD_TERMS = 300_000     # distinct terms that a task counts before it hands them on
_STRIDE = 1_024           # keys that a search looks for together
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, uses long, docs long"


def terms_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, and of all beyond ASCII; only A-Z change case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs) of all texts; null languages and sources are empty text.

    A source without a single term has one row, with null ``term`` and no uses.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, found) in groups.items():
                terms = [None, *uses]  # the null one tells that the source exists
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([0, *uses.values()], pa.int64()), pa.array([0, *(found[t] for t in uses)], pa.int64())],
                    names=["lang", "source", "term", "uses", "docs"])
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                uses, found = groups[lang.as_py(), source.as_py()]
                terms = terms_of(text.as_py())
                uses.update(terms)
                found.update(set(terms))
            if sum(len(uses) for uses, _ in groups.values()) >= _HELD_TERMS:
                yield from rows()
        yield from rows()

    return docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), "text").mapInArrow(
        run, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def _share(uses: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term, exactly, in whole parts of ``SCALE``."""
    uses, total, terms = (F.col(c) if isinstance(c, str) else c for c in (uses, total, terms))
    return 1 + F.call_function("div", (uses + PRIOR).cast("decimal(27,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                               (total + PRIOR * terms).cast("decimal(38,0)"))


def shares(uses: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As ``_share``, of many terms; counts too large for 64 bits are worked out as Python integers."""
    uses = uses + PRIOR
    if len(uses) and int(uses.max()) > (2**63 - 1) // SCALE:
        uses = uses.astype(object)
    return (uses * SCALE // (total + PRIOR * terms) + 1).astype(np.int64)


def common(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys that two ascending arrays share, by galloping through the longer one."""
    if len(short) > len(long):
        return common(long, short)[::-1]
    ours, theirs, start = [], [], 0
    for at in range(0, len(short), _STRIDE):
        keys = short[at:at + _STRIDE]
        step = len(keys)
        while start + step < len(long) and long[start + step] < keys[-1]:
            step *= 2
        window = long[start:start + step + 1]
        places = np.searchsorted(window, keys)
        inside = np.flatnonzero(places < len(window))
        hits = inside[window[places[inside]] == keys[inside]]
        ours.append(hits + at)
        theirs.append(places[hits] + start)
        start += int(places[-1])
    none = [np.empty(0, np.int64)]
    return np.concatenate(ours or none), np.concatenate(theirs or none)


def pair_excess(left: tuple[np.ndarray, np.ndarray, int], right: tuple[np.ndarray, np.ndarray, int],
                terms: int) -> int:
    """By how much two sources differ in the terms that either has, beyond a term that neither has.

    Each side is its ascending term ids, their counts and the source's total.
    """
    none = np.zeros(1, np.int64)
    (a, b), (a0, b0) = ((shares(x[1], x[2], terms) for x in (left, right)),
                        (int(shares(none, x[2], terms)[0]) for x in (left, right)))
    absent = abs(a0 - b0)
    i, j = common(left[0], right[0])
    alone_a, alone_b = np.abs(a - b0), np.abs(b - a0)
    return int((alone_a - absent).sum() + (alone_b - absent).sum()
               + (np.abs(a[i] - b[j]) - alone_a[i] - alone_b[j] + absent).sum())


def _pairs(arrays: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, low, high, value): the divergence of every two sources of a language."""
    low, high = (sources.select("lang", F.col("source").alias(side), F.col("total").alias(f"{side}_total"), "terms")
                 for side in ("low", "high"))
    pairs = low.join(high.drop("terms"), "lang").where("low < high")
    keys = ["lang", "low", "high", "block"]
    sides = [arrays.withColumnRenamed("source", side).join(pairs, ["lang", side]) for side in ("low", "high")]
    # toDF gives the columns of each side an identity of their own.
    sides = [side.toDF(*side.columns).groupBy(*keys) for side in sides]

    def price(left: pa.Table, right: pa.Table) -> pa.Table:
        row = (left if left.num_rows else right).slice(0, 1).to_pylist()[0]

        def side(table: pa.Table, total: int) -> tuple[np.ndarray, np.ndarray, int]:
            if not table.num_rows:
                return np.empty(0, np.int64), np.empty(0, np.int64), total
            return (*(table[c].combine_chunks().flatten().to_numpy() for c in ("ids", "uses")), total)

        excess = pair_excess(side(left, row["low_total"]), side(right, row["high_total"]), row["terms"])
        return pa.table({"lang": [row["lang"]], "low": [row["low"]], "high": [row["high"]], "excess": [excess]})

    excess = sides[0].cogroup(sides[1]).applyInArrow(
        price, "lang string, low string, high string, excess long").groupBy("lang", "low", "high").agg(
        F.sum("excess").alias("excess"))
    absent = F.abs(_share(F.lit(0), "low_total", "terms") - _share(F.lit(0), "high_total", "terms"))
    return pairs.join(excess, ["lang", "low", "high"], "left").select(
        "lang", "low", "high", F.when(F.col("terms") > 0, F.coalesce("excess", F.lit(0)) + F.col("terms") * absent)
        .otherwise(0).alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and in which terms from the language.

    Terms count that ``least_docs`` documents of the language have.  Rows with part
    ``pair`` name another source and the summed difference of all terms' shares;
    those with part ``term`` the ``most_terms`` terms that the source uses more than
    its language does, and by how much.  ``rank`` runs from 1 by falling ``value``,
    ties by item.  Null texts have no terms; null languages and sources are one
    group each, named by empty text; a source without terms still has its pairs.
    Repeated rows count as often as they occur.  Other columns are ignored.
    """
    counts = stored(count_terms(docs), "divergence/counts")
    by_term = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = stored(dense_ids(by_term.drop("docs"), ["lang", "term"], id_col="id"), "divergence/terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    entries = stored(counts.join(kept, ["lang", "term"]).select(
        "lang", "source", "term", "id", "uses", "lang_uses"), "divergence/entries")
    totals = entries.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        languages, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    sources = stored(sources, "divergence/sources")

    # A block bounds how many terms one array has, whatever the vocabulary.
    arrays = entries.groupBy("lang", "source", F.shiftright("id", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "uses"))).alias("found")).select(
        "lang", "source", "block", F.col("found.id").alias("ids"), F.col("found.uses").alias("uses"))
    pairs = stored(_pairs(arrays, sources), "divergence/pairs")
    both = pairs.select("lang", F.col("low").alias("source"), F.col("high").alias("item"), "value").union(
        pairs.select("lang", "high", "low", "value"))

    more = entries.join(sources, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (_share("uses", "total", "terms") - _share("lang_uses", "lang_total", "terms")).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                          F.row_number().over(order).alias("rank")) for part, rows in (("pair", both), ("term", more))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= most_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sources of the whole ``documents`` table of a folder."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
