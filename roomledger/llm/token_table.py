"""Store documents as token ids in Parquet files that can be read in part.

The documents lie in order of their ids, each a row with its list of token ids, in
row groups and pages of a set size.  Token ids are dictionary or delta encoded,
and the columns beside them delta encoded.  Page indexes let a reader skip to the
documents it wants, and reading lengths or places touches no token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from roomledger.session import new_run_dir

END = 1                   # the id that ends every document
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000
TOGETHER = 4_000_000      # token ids that a task hands on at once
_TEXT_BYTES = 4_000_000   # of texts that are encoded together
_KEPT_WORDS = 1_000_000   # words whose ids a worker remembers, about 200 bytes each


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _kinds() -> bytes:
    """Of each byte: 8 for white space, 1 for letters, 2 for digits and signs, 0 for what no cut may touch."""
    kinds = np.zeros(256, np.uint8)
    kinds[ord("!"): ord("~") + 1] = 2
    for first, last in ("AZ", "az"):
        kinds[ord(first): ord(last) + 1] = 1
    kinds[ord("'")] = 0  # "'s" and the like have tokens of their own
    kinds[list(b" \t\n\r\v\f")] = 8
    return kinds.tobytes()


_KINDS = _kinds()


class Encoder:
    """Texts to token ids, as bytes of unsigned 32-bit integers.

    With ``spaces_drop``, for a tokenizer in which white space only separates, each
    word is encoded once and its ids are remembered; the result is the same.  With
    ``letters_apart``, for one that also lower-cases and never joins letters with
    digits or signs, words are cut there, so that far fewer of them differ.
    """

    def __init__(self, definition: str, spaces_drop: bool, letters_apart: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaces_drop = spaces_drop
        self.letters_apart = letters_apart
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode new words and remember the ids of each."""
        lower = [w.lower() if self.letters_apart and w.isalpha() else w for w in words]
        missing = set(lower).difference(self.known)
        # Letters a to z alone are as the model wants them, which saves most of the work.
        plain = [w for w in missing if w.isalpha()] if self.letters_apart else []
        found = [[token.id for token in self.model.tokenize(w.decode())] for w in plain]
        self._keep(plain, [*chain.from_iterable(found)], np.cumsum([0, *map(len, found)]))
        if others := [*missing.difference(plain)]:
            found = self.tokenizer.encode([w.decode("utf-8", "replace") for w in others], is_pretokenized=True,
                                          add_special_tokens=False)
            self._keep(others, found.ids,
                       np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(others) + 1)))
        self.known.update(zip(words, map(self.known.__getitem__, lower), strict=True))

    def _keep(self, words: list[bytes], ids: list[int], ends: np.ndarray) -> None:
        data, ends = np.array(ids, "<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, ends[:-1], ends[1:])), strict=True))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self.spaces_drop:
            return [np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids,
                             "<u4").tobytes() for text in texts]
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        data = b" ".join([*texts, b""])
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        cut = kinds == 8  # each word keeps the white space after it
        if self.letters_apart and not any(token in data for token in self.special):
            cut[:-1] |= kinds[:-1] + kinds[1:] == 3
        ends = np.flatnonzero(cut) + 1
        words = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)]).dictionary_encode()
        different = [w.strip() for w in words.dictionary.to_numpy(zero_copy_only=False)]
        found = [*map(self.known.get, different)]
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self.learn([different[i] for i in new])
            for i in new:
                found[i] = self.known[different[i]]
        sizes = np.array([*map(len, found)], np.int64) // 4
        ids, at = np.frombuffer(b"".join(found), "<u4"), words.indices.to_numpy()
        counts = sizes[at]
        after = np.append(0, np.cumsum(counts))
        shifts = (np.cumsum(sizes) - sizes)[at] - after[:-1]
        result = ids[np.arange(after[-1]) + np.repeat(shifts, counts)].tobytes()
        text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = (4 * after[np.searchsorted(ends, text_ends, "right")]).tolist()
        return [result[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(definition: str, spaces_drop: bool, letters_apart: bool) -> Encoder:
    """Kept between the tasks of a worker, with the words that it knows."""
    return Encoder(definition, spaces_drop, letters_apart)


def encoded(docs: DataFrame, tokenizer_file: str, spaces_drop: bool, end: int = END,
            letters_apart: bool = False) -> DataFrame:
    """(doc_id, begin, n_tokens, ids) of every row; ``begin`` counts the ids before it in its partition."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    # Sent once to each executor instead of with every task.
    definition = docs.sparkSession.sparkContext.broadcast(definition)
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = T.StructType([source.schema["doc_id"],
                           *T.StructType.fromDDL("begin long, n_tokens int, ids array<int>")])
    arrow = to_arrow_schema(schema)
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, begin = _encoder(definition.value, spaces_drop, letters_apart), 0

        def rows(keys: pa.Array, held: list[bytes]) -> pa.RecordBatch:
            nonlocal begin
            ends = np.cumsum([0, *(len(ids) // 4 for ids in held)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(held), "<i4")))
            starts, begin = begin + ends[:-1], begin + int(ends[-1])
            return pa.RecordBatch.from_arrays(
                [keys.cast(arrow[0].type), pa.array(starts, pa.int64()),
                 pa.array(np.diff(ends), pa.int32()), ids.cast(arrow[3].type)], schema=arrow)

        for batch in batches:
            done, held, waiting, size = 0, [], [], 0
            for number, text in enumerate(batch.column(1), 1):
                waiting.append(text.as_py() or b"")
                size += len(waiting[-1])
                if size >= _TEXT_BYTES or number == batch.num_rows:
                    held += [ids + last for ids in encode(waiting)]
                    waiting, size = [], 0
                    if sum(map(len, held)) >= 4 * TOGETHER or number == batch.num_rows:
                        yield rows(batch.column(0).slice(done, len(held)), held)
                        done, held = number, []

    return source.mapInArrow(run, schema)


def write_token_table(docs: DataFrame, folder: str, tokenizer_file: str | None = None, *,
                      spaces_drop: bool = True, encoding: str = "dictionary",
                      row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Encode all texts and write their ids to new tables in ``folder``, in ascending order of ``doc_id``.

    ``spaces_drop`` must be false for a tokenizer whose ids depend on white space.
    ``encoding`` of the token ids is ``dictionary`` or ``delta``.  A null or empty
    text is just the end id.  Rows without ``doc_id`` come first, and repeated ids
    stay next to each other.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"no such encoding: {encoding}")
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The default tokenizer lower-cases, and keeps letters apart from digits and signs.
    (encoded(ordered, tokenizer_file or default_tokenizer(), spaces_drop, letters_apart=tokenizer_file is None)
     .withColumn("shard", F.spark_partition_id())
     .write.option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")  # which has delta encoding
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", str(encoding == "dictionary").lower())
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(f"{folder}/tokens"))
    # One row for each shard, so a single window over them stays small.
    before = Window.orderBy(F.asc_nulls_first("first_id"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/tokens").groupBy("shard")
     .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
     .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
     .write.parquet(f"{folder}/shards"))


def read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts all ids before it.

    Select the columns and filter the ids wanted: only those columns and the pages
    with those ids are read.
    """
    shards = spark.read.parquet(f"{folder}/shards")  # one row for each file written
    return spark.read.parquet(f"{folder}/tokens").join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with, in place of ``ids``, the crc32 of the ids as little-endian 32-bit integers."""
    names = [c for c in tokens.columns if c != "ids"]
    source = tokens.select(*names, "ids")
    schema = T.StructType([*(source.schema[c] for c in names), T.StructField("ids_crc32", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(names))
            flat, ends = ids.flatten().to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            ends = ends - ends[0] if len(ends) else ends
            found = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).cast(arrow[i].type) for i in range(len(names))), pa.array(found, pa.int64())],
                schema=arrow)

    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table of a folder as token ids, and sum up what the files then hold."""
    folder = new_run_dir(spark, "token_table")
    write_token_table(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return checksums(read_token_table(spark, folder)).withColumn("n_tokens", F.col("n_tokens").cast("long"))
