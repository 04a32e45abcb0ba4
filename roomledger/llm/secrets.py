"""Find credentials in texts and mask them.

An Aho-Corasick automaton finds the keywords that a credential starts with.
Only there is the kind's regular expression tried, anchored at the keyword, so
the expressions never scan a whole text.  Long hexadecimal numbers have no
keyword; a character-class map of the text stands in for it.  Tokens that embed
a checksum are kept only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.texts import map_texts

MIN_VALUE = 8        # characters of an assigned value
MIN_ACCESS_KEY = 16  # characters of an access key id
MIN_HEX = 32         # digits of a hexadecimal number
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Tokens whose last six characters are the CRC-32, in base 62, of the 30 before them.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

_KEYWORDS = {"password": ASSIGN, "passwd": ASSIGN, "secret": ASSIGN, "token": ASSIGN,
             "apikey": ASSIGN, "api_key": ASSIGN, "akia": ACCESS,
             **{f"{x}_": CHECKED for x in ("gho", "ghp", "ghs", "ghu", "ghr", "npm")}}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_MAP = bytes(ord("1") if chr(c) in "0123456789abcdef" else ord("0") for c in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, pattern in _KEYWORDS.items():
        automaton.add_word(keyword, (len(keyword), pattern))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, checksum: str) -> bool:
    """Whether ``checksum`` is the CRC-32 of ``body`` as six base-62 digits."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits == checksum


def _hex_runs(flat: bytes) -> Iterator[tuple[str, int, int, int]]:
    mask = flat.translate(_HEX_MAP)
    at = mask.find(b"1" * MIN_HEX)
    while at >= 0:
        end = mask.find(b"0", at)
        end = len(mask) if end < 0 else end
        yield "hex", at, end, at
        at = mask.find(b"1" * MIN_HEX, end)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret part) by start, then kind as in ``KINDS``.

    Positions count characters.  Within a kind, matches are the leftmost ones
    that do not overlap; a match that fails its kind's test still uses up its
    characters.
    """
    text = text or ""
    flat = text.encode("latin-1", "replace")  # one byte a character, so that positions agree
    found = list(_hex_runs(flat))
    hits = sorted((end - length + 1, pattern) for end, (length, pattern) in
                  _automaton().iter(flat.lower().decode("latin-1"))) if flat else []
    used: dict[re.Pattern, int] = {}
    for start, pattern in hits:
        if start < used.get(pattern, 0) or not (match := pattern.match(text, start)):
            continue
        used[pattern] = match.end()
        if pattern is ASSIGN and len(match[2]) >= MIN_VALUE:
            found.append(("assign", start, match.end(), match.start(2)))
        elif pattern is ACCESS and len(match[0]) >= MIN_ACCESS_KEY:
            found.append(("access", start, match.end(), start))
        elif pattern is CHECKED and checksum_holds(match[1], match[2]):
            found.append(("checked", start, match.end(), start))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(text: str | None) -> tuple:
    """The secrets of one text, in the order of ``FIELDS``."""
    found = find_secrets(text)
    shown = [f"{kind}:{start}:{end}" for kind, start, end, _ in found]
    base = ",".join(x for x in shown if x.split(":")[0] in BASE_KINDS)
    counts = [sum(x[0] == kind for x in found) for kind in BASE_KINDS]
    return (*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(shown))


FIELDS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def secret_scan(docs: DataFrame) -> DataFrame:
    """Counts and places of the credentials in every document, one row each.

    ``spans`` lists kind:start:end of all of them; ``base_sha256`` is the digest
    of that list without checksummed tokens.  A null or empty text has none.
    Repeated rows give repeated results, and columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    return map_texts(docs, lambda: scan, FIELDS)


def mask(text: str | None) -> str | None:
    """The text with each secret part overwritten by as many asterisks."""
    found = find_secrets(text)
    if not found:
        return text
    parts, at = [], 0
    for _, _, end, secret in sorted(found, key=lambda x: x[3]):
        if end > at:
            parts += [text[at:max(at, secret)], "*" * (end - max(at, secret))]
            at = end
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its rows and columns, the secrets in ``text`` masked.

    Texts keep their length; a null text stays null.
    """
    masked = F.pandas_udf(lambda texts: texts.map(mask, na_action="ignore"), "string")
    return docs.withColumn("text", masked(F.col("text")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table of a folder for secrets."""
    return secret_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
