"""Score texts with an n-gram model kept as a succinct trie.

The first level has every word of the training texts with its exact count, the
second every pair and the third every triple.  A level lists under each context the
words that follow it, with their discounted probabilities, quantised.  Pointers tell
where the successors of a context start, so a word is searched among them alone, and
how many there are: what the discount frees is spread over all words as the level
above has them.

The words are an Elias-Fano table.  All levels are written in parts by Spark and mapped
into memory by the scoring tasks.  The counts of a level tell in advance how the next one falls into even
parts, so its n-grams are shuffled once, packed, and added up where they are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.shingles import shingle_sequence, words_of
from roomledger.llm.succinct import Ranges, Table, by_part, pack, quantised, write_table
from roomledger.llm.texts import fold_of

ORDER = 3          # words of the longest n-grams
DISCOUNT = 0.75
TOGETHER = 500_000  # tokens that are counted or looked up together
HELD = 6 * TOGETHER  # n-grams that a task adds up before it hands them on
PART_TOKENS = 4_000_000  # training tokens whose n-grams make a part
END = np.array([1], np.int64)  # the token that ends every text
_HALF = 32  # bits of a fingerprint's lower part

#: The parts of the n-grams of some texts: a context and the word after it.
Keys = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Model:
    """The trie's levels, and the number of training tokens and of distinct ones."""

    levels: list[Table]  # words, pairs and so on
    n_tokens: int
    n_words: int


def tokens_of(text: str | None) -> np.ndarray:
    """A text's words as fingerprints of 63 bits, and the end."""
    words = shingle_sequence(words_of(text), 1) >> np.uint64(1)
    return np.concatenate([words.astype(np.int64), END])


def _batches(texts: Iterator[list[str | None]]) -> Iterator[list[np.ndarray]]:
    """Token sequences of texts, in lists of about TOGETHER tokens."""
    held: list[np.ndarray] = []
    size = 0
    for batch in texts:
        for text in batch:
            held.append(tokens_of(text))
            size += len(held[-1])
            if size >= TOGETHER:
                yield held
                held, size = [], 0
    if held:
        yield held


def _counted(docs: DataFrame, ranges: Ranges, keys: Keys) -> DataFrame:
    """(part, keys, times): the n-grams that ``keys`` finds in all texts, added up as far as a task can."""
    def packed(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        owner, local = (np.concatenate(x) for x in zip(*found, strict=True))
        rows = []
        for part, mine in by_part(owner):
            found_keys, times = np.unique(local[mine], return_counts=True)
            rows.append((part, pack(np.diff(found_keys, prepend=0)), pack(times)))
        return pd.DataFrame(rows, columns=["part", "keys", "times"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for held in _batches(frame.text for frame in frames):
            found.append(ranges.place(*keys(np.concatenate(held))))
            size += len(found[-1][0])
            if size >= HELD:
                yield packed(found)
                found, size = [], 0
        if found:
            yield packed(found)

    return docs.select("text").mapInPandas(run, "part int, keys binary, times binary")


def _words(model: list[Table], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the words, or -1, and its count."""
    return model[0].find(tokens >> _HALF, tokens & ((1 << _HALF) - 1), "counts")


def _contexts(places: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """For each token, the place of the n-gram before it, given those that end at each token."""
    # The end is no context, so texts stay apart.
    return np.append(-1, np.where(tokens == END[0], -1, places)[:-1])


def _next_ranges(level: Table, cuts: dict[int, bytes], n_words: int) -> Ranges:
    """Where the parts of the next level start, from the places that part the tokens of this one evenly."""
    starts = [np.zeros(1, complex)]
    for part, data in cuts.items():
        at, within = np.frombuffer(data, float).reshape(2, -1)
        # A frequent context is cut inside, between the words that may follow it.
        starts.append(level.offsets[part] + at + 1j * np.floor(within * n_words))
    starts = np.unique(np.concatenate(starts))
    return Ranges(starts.real.astype(np.int64), starts.imag.astype(np.int64), max(1, n_words))


def fit(docs: DataFrame, part_tokens: int = PART_TOKENS) -> Model:
    """Count all n-grams of all texts of ``docs``, and write the trie."""
    def cuts(times: np.ndarray) -> bytes:
        """The entry and the share of its tokens after which each further ``part_tokens`` start."""
        ends = np.cumsum(times)
        wanted = np.arange(0, ends[-1], part_tokens)
        at = np.searchsorted(ends, wanted, "right")
        return np.array([at, (wanted - ends[at] + times[at]) / times[at]], float).tobytes()

    def total(times: np.ndarray) -> bytes:
        return int(times.sum()).to_bytes(16) + cuts(times)

    def exact(_: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
        return {"counts": times.astype(np.min_scalar_type(int(times.max())))}

    # Fingerprints are spread evenly, so the words fall into even parts by themselves.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = np.arange(parts, dtype=np.int64) * (1 << (63 - _HALF)) // parts
    ranges = Ranges(starts, np.zeros_like(starts), 1 << _HALF)
    level, found = write_table(_counted(docs, ranges, lambda t: (t >> _HALF, t & ((1 << _HALF) - 1))), ranges,
                               "ngram_model/words", exact, total)
    n_words, n_tokens = len(level), sum(int.from_bytes(x[:16]) for x in found.values())
    levels, found = [level], {part: x[16:] for part, x in found.items()}
    for order in range(2, ORDER + 1):
        def keys(tokens: np.ndarray, above: tuple[Table, ...] = tuple(levels)) -> tuple[np.ndarray, np.ndarray]:
            words = places = _words(above, tokens)[0]
            for table in above[1:]:
                places, = _under(table, _contexts(places, tokens), words)
            contexts = _contexts(places, tokens)
            return contexts[(contexts >= 0)], words[contexts >= 0]

        def arrays(contexts: np.ndarray, times: np.ndarray, above: Table = levels[-1],
                   last: bool = order == ORDER) -> dict[str, np.ndarray]:
            different, back = np.unique(contexts, return_inverse=True)
            shares, shares_levels = quantised((times - DISCOUNT) / above.at(different, "counts")[back])
            return {"shares": shares, "shares_levels": shares_levels} | ({} if last else exact(contexts, times))

        ranges = _next_ranges(levels[-1], found, n_words)
        level, found = write_table(_counted(docs, ranges, keys), ranges, f"ngram_model/{order}-grams", arrays, cuts, True)
        levels.append(level)
    return Model(levels, n_tokens, n_words)


def _under(level: Table, contexts: np.ndarray, words: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
    """Each word's place under its context, or -1, and its numbers of these names, or 0."""
    known = np.flatnonzero((contexts >= 0) & (words >= 0))
    results = [np.full(len(words), -1, np.int64), *(np.zeros(len(words)) for _ in names)]
    for all_, found in zip(results, level.find(contexts[known], words[known], *names), strict=True):
        all_[known] = found
    return tuple(results)


def probabilities(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each token: its training count, its probability alone and that after its context."""
    words, known = _words(model.levels, tokens)
    alone = (known + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    chained, places, times = alone.copy(), words, known
    for order, level in enumerate(model.levels[1:], 2):
        contexts, totals = _contexts(places, tokens), np.append(0, times[:-1])
        names = ("shares", "counts") if order < len(model.levels) else ("shares",)
        places, shares, *counts = _under(level, contexts, words, *names)
        times = counts[0] if counts else times
        at = np.flatnonzero(contexts >= 0)
        followers = np.ones(len(at), np.int64)  # right for contexts that occur once
        often = totals[at] > 1
        followers[often] = level.lengths(contexts[at[often]])
        chained[at] = shares[at] + DISCOUNT * followers * chained[at] / totals[at]
    return known, alone, chained


def scores(model: Model, held: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """For each of some token sequences: known tokens, base score and the model's score."""
    times, alone, chained = probabilities(model, np.concatenate(held))
    starts = np.cumsum([0, *map(len, held[:-1])])
    return (np.add.reduceat((times > 0).astype(np.int64), starts),
            np.add.reduceat(np.log10(alone), starts), np.add.reduceat(np.log10(chained), starts))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Token counts and log10 probabilities of every row's text.

    ``base_score`` adds up single words by their exact training counts; ``score``
    is the model's.  A null or empty text is just its end.  Repeated rows give
    repeated results.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for held in _batches(iter([frame.text])):
                known, base, chained = scores(model, held)
                yield pd.DataFrame({
                    "doc_id": frame.doc_id.iloc[at: at + len(held)].to_numpy(), "n_tokens": [*map(len, held)],
                    "n_known": known, "train_tokens": model.n_tokens, "base_score": base, "score": chained})
                at += len(held)

    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
             "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table of a folder; fold 1 is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = fold_of(F.col("doc_id"))
    found = score_texts(docs, fit(docs.where(fold != 1)))
    return found.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "n_tokens",
                        "n_known", "train_tokens", "base_score", "score")
