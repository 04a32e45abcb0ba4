"""Encode texts with a SentencePiece model, and decode them.

An Aho-Corasick automaton holds all pieces of the vocabulary.  It reads a
stretch of text once; at each position its output links give the pieces that
end there, and each of them may improve the best path to that position.  For a
unigram model the best path has the highest sum of scores.  For a merge (BPE)
model a piece may follow another only if the merges of both together leave the
two apart; by this rule a single path survives, and it is the one that merging
would give.

No piece reaches over the end of a word, so words are encoded on their own and
each task remembers the ones it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"       # stands for a space within pieces
REMEMBERED = 1_000_000  # words, and pairs of pieces, that a task keeps at most at a time
NEVER = float("-inf")
UNKNOWN_PENALTY = 10.0  # how much less than the worst piece an unknown character scores
MERGES = 2             # the model type that a model file gives for merge models


class PieceModel:
    """A SentencePiece model file's vocabulary, ready to encode and decode.

    Models must map text to itself before cutting it (identity normalisation),
    as those with byte fallback do.
    """

    def __init__(self, data: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model changes texts before it encodes them")
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.merges = proto.trainer_spec.model_type == MERGES
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.unknown = vocabulary.unk_id()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids: dict[int, int] = {}
        self.shown: list[bytes] = []
        for i in range(vocabulary.vocab_size()):
            piece, shown = vocabulary.id_to_piece(i), b""
            if vocabulary.is_byte(i):
                shown = bytes([int(piece[3:5], 16)])
                self.byte_ids[shown[0]] = i
            elif i == self.unknown:
                shown = " ⁇ ".encode()
            elif not vocabulary.is_control(i) and not vocabulary.is_unused(i):
                self.pieces[piece] = i, vocabulary.get_score(i)
                shown = piece.replace(SPACE, " ").encode()
            self.shown.append(shown)
        self.alphabet = set().union(*self.pieces)
        worst = min((score for _, score in self.pieces.values()), default=0.0)
        self.scores = {piece: score for piece, (_, score) in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in {*self.pieces, *self.alphabet}:
            # A character that only longer pieces hold may still have to stand alone.
            self.automaton.add_word(piece, (piece, len(piece), self.scores.get(
                piece, worst - UNKNOWN_PENALTY)))
        self.automaton.make_automaton()
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.word = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score first and leftmost among equals."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > NEVER:
            at = gains.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters leaves just these two pieces."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        found = self.apart[left, right] = (left + right not in self.scores or not left) and (
            self.merge(left + right) == ([left, right] if left else [right]))
        return found

    def _merged_path(self, word: str) -> list[str | None]:
        """For each position, the piece that the path of merges to it ends in."""
        last: list[str | None] = [""] + [None] * len(word)
        apart = self.apart.get
        for end, (piece, length, _) in self.automaton.iter(word):
            if last[end + 1] is None and (before := last[end + 1 - length]) is not None:
                fits = apart((before, piece))
                if self._stay_apart(before, piece) if fits is None else fits:
                    last[end + 1] = piece
        return last

    def _likeliest_path(self, word: str) -> list[str | None]:
        """For each position, the piece that the path with the best sum to it ends in."""
        last: list[str | None] = [""] + [None] * len(word)
        best = [0.0] + [NEVER] * len(word)
        for end, (piece, length, score) in self.automaton.iter(word):
            if (total := best[end + 1 - length] + score) > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        return last

    def best_path(self, word: str) -> list[str]:
        """The pieces of a word; characters that no piece holds stand alone."""
        if not self.alphabet.issuperset(word):
            runs = groupby(word, self.alphabet.__contains__)
            return [piece for known, run in runs
                    for piece in (self.best_path("".join(run)) if known else run)]
        last = self._merged_path(word) if self.merges else self._likeliest_path(word)
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def _ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.best_path(word):
            if piece in self.pieces:
                ids.append(self.pieces[piece][0])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text's pieces."""
        if not text:
            return np.empty(0, np.int32)
        known, parts = self.known, []
        for word in self.word.findall(self.prefix + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = self._ids(word)
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the space that encoding puts in front."""
        text = b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; without a path, the merge model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``restored`` for every row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text again, which fails
    only where the text itself holds the sign for a space in pieces, or a
    character unknown to a model without byte pieces.  A null text has null ids
    and no tokens; an empty one has an empty list.  Other columns are ignored.
    """
    source = docs.select("doc_id", "text")
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(
        "n_tokens long, ids array<int>, restored boolean")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # long lists: hand them on in small batches
                part = batch.slice(at, 500)
                texts = [x.as_py() for x in part.column(1)]
                ids = [pieces.encode(x or "") for x in texts]
                restored = [x is None or pieces.decode(i) == x for x, i in zip(texts, ids, strict=True)]
                sizes = np.array([len(i) for i in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                    pa.array(np.concatenate(ids)), mask=pa.array([x is None for x in texts]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(arrow[0].type), pa.array(sizes, pa.int64()),
                     lists.cast(arrow[2].type), pa.array(restored)], schema=arrow)

    return source.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table of a folder."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(model_path))
