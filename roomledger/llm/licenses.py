"""Find licence notices and evaluate the licence expressions beside identifier tags.

An Aho-Corasick automaton over word sequences finds all notice phrases and
identifier tags of a text in one pass.  What follows a tag on its line is read
as a licence expression: a shunting-yard parser orders its AND, OR and WITH,
and the expression is evaluated to whether a permissive choice exists.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from roomledger.llm.texts import map_texts

#: Phrases that are counted word by word, with the label that each one gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notices that only add labels.
NOTICES = {
    "apache license": "apache",
    "licensed under the apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons": "cc",
    "public domain": "public-domain",
}
#: Tags that a licence expression follows.
TAGS = ("spdx license identifier", "license identifier", "license expression")
#: Licences that allow use in any work, by the start of their identifier.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "zlib", "cc0", "cc-by-4", "cc-by-3", "unlicense", "0bsd")
#: How surely a label shows that a licence governs the text.
WEIGHTS = {"reserved": 0.5, "public-domain": 0.4, "cc": 0.5}
USUAL_WEIGHT = 0.8

RANKS = {"or": 1, "and": 2, "with": 3}
_TO_SPACE = bytes(ord(" ") if c < 128 and not chr(c).isalnum() else c for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # capitals still stand
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")


def to_postfix(expression: str) -> list[str]:
    """An expression's operands and operators in postfix order (shunting yard).

    Reading stops before the first token that cannot continue the expression.
    WITH binds closest, then AND, then OR; all group to the left.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    end = 0
    for token in _TOKEN.finditer(expression):
        word = token[0].lower().rstrip(".")
        if expression[end:token.start()].strip() or not word:
            break
        end = token.end()
        if word == "(" and operand_next:
            waiting.append(word)
        elif word == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in RANKS and not operand_next:
            while waiting and RANKS.get(waiting[-1], 0) >= RANKS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word not in RANKS and word not in "()" and operand_next:
            output.append(word)
            operand_next = False
        else:
            break
    if operand_next:  # open brackets at the end, and the operator before them, have no right side
        while waiting and waiting.pop() == "(":
            pass
    return output + [x for x in reversed(waiting) if x != "("]


def allows_any_use(postfix: list[str]) -> bool | None:
    """Whether some choice that the expression offers is permissive; None without operands.

    OR offers a choice, AND binds to both sides, and an exception after WITH
    widens what its licence allows only where it names linking or the class path.
    """
    values: list[tuple[bool, str]] = []
    for token in postfix:
        if token not in RANKS:
            values.append((token.startswith(PERMISSIVE), token))
            continue
        (right, name), (left, _) = values.pop(), values.pop()
        value = {"or": left or right, "and": left and right,
                 "with": left or "link" in name or "classpath" in name}[token]
        values.append((value, token))
    return values[-1][0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, *TAGS}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _expressions(text: str, word_numbers: list[int]) -> list[list[str]]:
    """The expressions after the tags whose last words have these numbers."""
    wanted, found = set(word_numbers), []
    for number, word in enumerate(_WORD.finditer(text)):
        if number in wanted:
            end = text.find("\n", word.end())
            line = text[word.end():end if end >= 0 else len(text)].lstrip(" :=\"'")
            if postfix := to_postfix(line):
                found.append(postfix)
    return found


def scan(text: str | None) -> tuple:
    """The licence facts of one text, in the order of ``FIELDS``."""
    # One character a byte: letters beyond ASCII stay word characters, whatever their bytes.
    words = (text or "").encode("utf-8", "replace").lower().translate(_TO_SPACE).decode("latin-1")
    parts = [x for x in words.split(" ") if x]
    words = f" {' '.join(parts)} "
    starts, base, labels, tags = [], set(), set(), []
    number = seen = 0
    for end, phrase in sorted((end - len(phrase) - 1, phrase)
                              for end, phrase in _automaton().iter(words)):
        number, seen = number + words.count(" ", seen, end), end
        if phrase in PHRASES:
            starts.append(number)
            base.add(PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tags.append(number + phrase.count(" "))
    expressions = _expressions(text or "", tags) if tags else []
    labels |= base | {x for e in expressions for x in e if x not in RANKS}
    doubt = 1.0
    for label in labels:
        doubt *= 1 - WEIGHTS.get(label, USUAL_WEIGHT)
    verdicts = [allows_any_use(e) for e in expressions]
    return (len(parts), len(starts), min(starts, default=None),
            max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt,
            [" ".join(e) for e in expressions], all(verdicts) if verdicts else None)


FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, expressions array<string>, permissive boolean")


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence notices of every document, one row each.

    ``n_base`` counts the places of the phrases in ``PHRASES``; ``first_word``
    and ``last_word`` are the smallest and largest number of a word where one
    starts (null without any).  ``labels`` adds what other notices and tagged
    expressions name.  ``expressions`` are in postfix order; ``permissive``
    tells whether all of them offer a permissive choice (null without any).
    A null or empty text has no words and no labels.  Repeated rows give
    repeated results, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return map_texts(docs, lambda: scan, FIELDS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table of a folder for licences."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
