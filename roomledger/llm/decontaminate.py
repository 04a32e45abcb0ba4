"""Find documents that repeat or paraphrase benchmark items, by latent semantic retrieval.

Each text is split into words once, and the places where it has words of the
benchmark are stored; all further steps read those.  Texts are cut into overlapping
passages, weighted by TF-IDF over the words of
the benchmark, and projected on the leading singular directions of passages.
Both come from the passages of all documents: Spark counts how many have each
word and each two words, and a randomised SVD multiplies the table of these
counts with a thin matrix, each task for its own words.  Document passages whose direction is
close to that of an item's passage are candidates.  Their words are then
aligned with the whole item: a longest common subsequence tells how much of it
is there in order, and its answer, the end of the item, must be there as well
unless nearly everything is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.shingles import distinct
from roomledger.llm.texts import stored

PASSAGE = 24         # words of a passage; the next one starts half a passage further on
TOGETHER = 500_000   # words whose passages are counted or compared together
DIRECTIONS = 256
OVERSAMPLED = 16     # further columns of the random start, dropped at the end
POWER_ROUNDS = 1
COMMON_SHARE = 0.01  # words in a larger share of passages do not make candidates
LEAST_TERMS = 5      # words that an item needs besides the common ones
LEAST_WEIGHT = 0.4   # of the lightest item's heaviest passage that others need to be compared
CLOSE = 0.45         # cosine from which a passage is a candidate
WHOLE = 0.85         # share of an item in order that is a leak by itself
PARAPHRASE = 0.6     # share that is a leak if the answer is there too
ANSWER = 0.25        # the last part of an item that counts as its answer
ITEMS_AT_ONCE = 5_000  # items that one pass over the documents looks for

_TO_SPACE = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


def starts_of(n_words: int) -> np.ndarray:
    """Where the passages of a text start; the last one may be shorter."""
    return np.arange(0, max(1, n_words - PASSAGE // 2), PASSAGE // 2)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a row of the table at a time in one integer."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if hit := places.get(x, 0) & row:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Index:
    """Benchmark items as word sequences and as directions of their passages."""

    item_ids: list
    items: list[list[int]]    # the term of each word
    terms: dict[bytes, int]   # word to term, which is a row of ``places``
    common: np.ndarray        # terms that make no candidates
    places: np.ndarray        # each term's weight times its place in the latent space
    passages: np.ndarray      # unit vectors of the items' passages
    owners: np.ndarray        # the item of each passage
    weights: np.ndarray       # square of each term's weight
    least_weight: float


def terms_in(text: str | None, terms: dict[bytes, int]) -> np.ndarray:
    """The term of each word of a text, or -1."""
    words = words_of(text)
    return np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))


def numbered(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, terms): the terms of every text's words as 32-bit integers, written to a new table."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # words of ITEMS_AT_ONCE items at most

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame.doc_id, "terms": [
                terms_in(text, shared.value).tobytes() for text in frame.text]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, terms binary"),
                  "decontaminate/terms")


def _passage_terms(texts: list[np.ndarray], wanted: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of passages of some texts, and their distinct wanted terms as (passage, term), sorted.

    Texts are given as the term of each word, or -1; ``wanted`` tells of each term, and
    last of words without one, whether it counts.
    """
    sizes = np.array([len(t) for t in texts])
    counts = np.array([len(starts_of(n)) for n in sizes.tolist()])
    terms = np.concatenate(texts)
    places = np.flatnonzero(wanted[terms])
    terms, text = terms[places].astype(np.int64), np.repeat(np.arange(len(texts)), sizes)[places]
    step = (places - (np.cumsum(sizes) - sizes)[text]) // (PASSAGE // 2)
    # A passage is two steps, so each word is in the one that starts with its step and the one before.
    own, before = step < counts[text], step > 0
    keys = ((np.cumsum(counts) - counts)[text] + step) * len(wanted) + terms
    return int(counts.sum()), *np.divmod(distinct(np.concatenate(
        [keys[own], keys[before] - len(wanted)])), len(wanted))


def _pairs(passages: np.ndarray, terms: np.ndarray, size: int) -> np.ndarray:
    """The key a * size + b of each two terms a < b of a passage."""
    found = [np.empty(0, np.int64)]
    for step in range(1, PASSAGE):
        same = passages[:-step] == passages[step:]
        if not same.any():
            break
        found.append(terms[:-step][same] * size + terms[step:][same])
    return np.concatenate(found)


def _passages(frames: Iterator[pd.DataFrame], wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``_passage_terms`` of all texts of some frames, about TOGETHER words at a time."""
    held: list[np.ndarray] = []
    size = 0
    for frame in frames:
        for terms in frame.terms:
            if terms:
                held.append(np.frombuffer(terms, np.int32))
                size += len(held[-1])
            if size >= TOGETHER:
                yield _passage_terms(held, wanted)
                held, size = [], 0
    if held:
        yield _passage_terms(held, wanted)


def _term_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many passages of all documents each of ``size`` terms is, and last the number of passages."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1, np.int64)
        for passages, _, terms in _passages(frames, np.arange(size + 1) < size):
            total += np.bincount(terms, minlength=size + 1)
            total[-1] += passages
        yield pd.DataFrame({"key": np.flatnonzero(total), "value": total[total > 0]})

    counts = np.zeros(size + 1)
    for row in texts.select("terms").mapInPandas(run, "key long, value long").groupBy("key").agg(
            F.sum("value").alias("value")).toLocalIterator():
        counts[row.key] = row.value
    return counts


def _pair_counts(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(a, b, value): in how many passages of all documents each two terms a < b are, without ``common`` ones."""
    size = len(common)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[np.ndarray] = []
        for passages in chain(_passages(frames, np.append(~common, False)), [None]):
            if passages:
                found.append(_pairs(*passages[1:], size))
            if found and (passages is None or sum(map(len, found)) >= 8 * TOGETHER):
                keys, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"key": keys, "value": times})
                found = []

    return texts.select("terms").mapInPandas(run, "key long, value long").groupBy("key").agg(
        F.sum("value").alias("value")).select(F.expr(f"key div {size}").alias("a"), (F.col("key") % size).alias("b"), "value")


def _pair_product(pairs: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of A'A times ``basis`` that different terms add; ``pairs`` has (a, b, value) both ways."""
    scaled = (weights[:, None] * basis).astype(np.float32)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                a, b = frame.a.to_numpy(), frame.b.to_numpy()
                first = np.flatnonzero(np.diff(a, prepend=-1))
                sums = np.add.reduceat(frame.value.to_numpy(np.float32)[:, None] * scaled[b], first)
                yield pd.DataFrame({"a": a[first], "part": [row.tobytes() for row in sums]})

    total = np.zeros(basis.shape)
    for row in pairs.mapInPandas(run, "a long, part binary").toLocalIterator():
        total[row.a] += weights[row.a] * np.frombuffer(row.part, np.float32)
    return total


def _product(weights: np.ndarray, basis: np.ndarray) -> Callable[[list[np.ndarray]], np.ndarray]:
    """For passages A (weighted), the function to A'A times ``basis``."""
    def multiply(passages: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(basis.shape)
        for at in range(0, len(passages), 250):
            part = passages[at: at + 250]
            terms = np.concatenate(part).astype(np.int64)
            rows = np.repeat(np.arange(len(part)), [len(p) for p in part])
            rows, terms = rows[weights[terms] > 0], terms[weights[terms] > 0]
            if len(terms):
                own = weights[terms][:, None]
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                sums = np.add.reduceat(own * basis[terms], first)  # A times basis, by passage
                back = own * sums[np.cumsum(np.diff(rows, prepend=rows[0]) > 0)]
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order], prepend=-1))
                out[terms[order][first]] += np.add.reduceat(back[order], first)
        return out
    return multiply


def _directions(pairs: DataFrame, counts: np.ndarray, extra: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the weighted passages, ``extra`` ones included.

    ``pairs`` and ``counts`` tell how many of the other passages have each two terms and each one.
    """
    def multiply(basis: np.ndarray) -> np.ndarray:
        return (_pair_product(pairs, weights, basis) + (counts * np.square(weights))[:, None] * basis
                + _product(weights, basis)(extra))

    size = len(weights)
    basis = np.random.default_rng(7).standard_normal((size, min(size, DIRECTIONS + OVERSAMPLED)))
    for _ in range(POWER_ROUNDS):
        basis, _ = np.linalg.qr(multiply(basis))
    values, vectors = np.linalg.eigh(basis.T @ multiply(basis))
    return basis @ vectors[:, np.argsort(-values)[:DIRECTIONS]]


def terms_of(items: list[tuple]) -> dict[bytes, int]:
    """The words of (id, text) items, numbered."""
    return {w: n for n, w in enumerate(sorted({w for _, text in items for w in words_of(text)}))}


def build_index(docs: DataFrame, items: list[tuple]) -> Index | None:
    """An index of (id, text) benchmark items; None if no item has a word."""
    terms = terms_of(items)
    return fit_index(numbered(docs, terms), items, terms) if terms else None


def fit_index(texts: DataFrame, items: list[tuple], terms: dict[bytes, int]) -> Index:
    """An index of the items, with word weights and directions from them and from all ``numbered`` texts."""
    known = [(i, words.tolist()) for i, text in items if len(words := terms_in(text, terms))]
    own = [np.unique(words[s: s + PASSAGE])
           for _, words in known for s in starts_of(len(words)).tolist()]
    owners = np.repeat(np.arange(len(known)), [len(starts_of(len(words))) for _, words in known])

    size = len(terms)
    in_docs = _term_counts(texts, size)
    in_docs, passages = in_docs[:-1], in_docs[-1] + len(own)
    counts = in_docs + np.bincount(np.concatenate(own), minlength=size)
    weights = np.log((1 + passages) / counts)
    common = counts > COMMON_SHARE * passages
    for _, words in known:  # an item of common words alone keeps them
        ids = np.unique(words)
        if (~common[ids]).sum() < LEAST_TERMS:
            common[ids] = False
    weights[common] = 0

    pairs = _pair_counts(texts, common)
    both = stored(pairs.union(pairs.select("b", "a", "value")).repartition("a").sortWithinPartitions("a"),
                  "decontaminate/pairs")
    places = (weights[:, None] * _directions(both, in_docs, own, weights)).astype(np.float32)
    vectors = np.stack([places[p].sum(0) for p in own])
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    heaviest = np.zeros(len(known))
    np.maximum.at(heaviest, owners, [np.square(weights[p]).sum() for p in own])
    return Index([i for i, _ in known], [words for _, words in known], terms, common, places,
                 (vectors / np.maximum(lengths, 1e-9)).astype(np.float32), owners,
                 np.square(weights), LEAST_WEIGHT * float(heaviest.min()))


def matcher(index: Index) -> Callable[[list[np.ndarray]], list[list[tuple]]]:
    """The function from texts, given as terms, to the leaks of each.

    A leak is (item id, cosine, share in order, answer found).
    """
    step = PASSAGE // 2
    telling = np.append(~index.common, False)  # the last one is for words without a term

    def candidates(texts: list[np.ndarray]) -> list[dict[int, list[tuple[float, int]]]]:
        """For each text and item, cosines and starts of the passages that are close to one of the item's.

        A passage is two steps, so the places of words are added up once, for their
        step.  Texts lie behind each other, with an empty step after each.
        """
        lasts = np.cumsum([len(t) // step + 2 for t in texts])
        firsts = np.append(0, lasts[:-1])
        ids = np.full(lasts[-1] * step, -1, np.int32)
        for text, first in zip(texts, (firsts * step).tolist(), strict=True):
            ids[first: first + len(text)] = text
        at = np.flatnonzero(telling[ids])
        ids, steps = ids[at], at // step
        weights = np.bincount(steps, index.weights[ids], lasts[-1] + 1)
        heavy = weights[:-1] + weights[1:] >= index.least_weight
        heavy[lasts - 1] = False  # these would reach into the next text
        enough = np.flatnonzero(heavy)
        close: list[dict[int, list[tuple[float, int]]]] = [{} for _ in texts]
        for first in range(0, len(enough), 1_000):
            part = enough[first: first + 1_000]
            needed = np.unique(np.append(part, part + 1))
            span = slice(*np.searchsorted(steps, (part[0], part[-1] + 2)))
            inside = np.isin(steps[span], needed)
            own = steps[span][inside]
            begins = np.flatnonzero(np.diff(own, prepend=-1))
            sums = np.zeros((len(needed), index.places.shape[1]), np.float32)
            sums[np.searchsorted(needed, own[begins])] = np.add.reduceat(
                index.places[ids[span][inside]], begins)
            vectors = sums[np.searchsorted(needed, part)] + sums[np.searchsorted(needed, part + 1)]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            cosines = vectors @ index.passages.T
            rows, columns = np.divmod(np.flatnonzero(cosines >= CLOSE), cosines.shape[1])
            owners = np.searchsorted(lasts, part[rows], "right")
            for text, item, cosine, start in zip(
                    owners.tolist(), index.owners[columns].tolist(), cosines[rows, columns].tolist(),
                    ((part[rows] - firsts[owners]) * step).tolist(), strict=True):
                close[text].setdefault(item, []).append((cosine, start))
        return close

    def leaks(words: np.ndarray, close: dict[int, list[tuple[float, int]]]) -> list[tuple]:
        found: list[tuple] = []
        for item, places_ in sorted(close.items()):
            wanted, tried = index.items[item], set()
            answer = wanted[-max(1, int(ANSWER * len(wanted))):]
            for cosine, start in sorted(places_, reverse=True):
                if start in tried:
                    continue
                tried.add(start)
                near = words[max(0, start - len(wanted)): start + PASSAGE + len(wanted)].tolist()
                if sum(map(set(near).__contains__, wanted)) < PARAPHRASE * len(wanted):
                    continue  # too few of its words in any order
                share = common_subsequence(wanted, near) / len(wanted)
                if share < PARAPHRASE:
                    continue
                answered = 2 * common_subsequence(answer, near) > len(answer)
                if share >= WHOLE or answered:
                    found.append((index.item_ids[item], cosine, share, answered))
                    break
        return found

    def run(texts: list[np.ndarray]) -> list[list[tuple]]:
        found: list[list[tuple]] = []
        blocks = np.cumsum([len(t) for t in texts]) // TOGETHER
        for _, block in groupby(zip(blocks, texts, strict=True), itemgetter(0)):
            part = [words for _, words in block]
            found += map(leaks, part, candidates(part))
        return found

    return run


def build_indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[tuple[Index, DataFrame]]:
    """Indexes of all benchmark items, in blocks of ``ITEMS_AT_ONCE``, each with the ``numbered`` texts.

    Items are the search's stated query set; the texts are split into words once for
    each block.  Items without a word, or whose id is null, are left out.
    """
    rows = benchmark.select("item_id", "text").where(
        "item_id is not null and text is not null").distinct().orderBy("item_id", "text").toLocalIterator()
    while items := [(row.item_id, row.text) for row in islice(rows, ITEMS_AT_ONCE)]:
        if terms := terms_of(items):
            texts = numbered(docs, terms)
            yield fit_index(texts, items, terms), texts


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that repeats a benchmark item, with the item: one row a pair.

    ``similarity`` is the cosine of the closest passages, ``overlap`` the share
    of the item's words found in order, ``answer_found`` whether its end is
    there.  Null and empty texts have no leaks, and clean documents no rows.
    Repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = (docs.schema["doc_id"].dataType.simpleString(),
             benchmark.schema["item_id"].dataType.simpleString())
    fields = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, overlap double, answer_found boolean"
    result = spark.createDataFrame([], fields)
    for index, texts in build_indexes(docs, benchmark):
        shared = spark.sparkContext.broadcast(index)  # ITEMS_AT_ONCE items at most

        def run(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            leaks = matcher(shared.value)
            for frame in frames:
                found = leaks([np.frombuffer(terms, np.int32) for terms in frame.terms])
                yield pd.DataFrame([(i, *leak) for i, own in zip(frame.doc_id, found, strict=True) for leak in own],
                                   columns=["doc_id", "item_id", "similarity", "overlap", "answer_found"])

        result = result.union(texts.mapInPandas(run, fields))
    return result


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no benchmark item; null texts stay."""
    for index, _ in build_indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pd.Series], shared=shared) -> Iterator[pd.Series]:
            leaks, terms = matcher(shared.value), shared.value.terms
            for texts in batches:
                yield pd.Series([not own for own in leaks([terms_in(text, terms) for text in texts])], dtype=bool)

        docs = docs.where(F.pandas_udf(clean, "boolean", F.PandasUDFType.SCALAR_ITER)("text"))
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for all ``benchmark`` items in the whole ``documents`` table of a folder."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
