"""Made-up values that keep the form of the real ones.

Each letter is replaced by one of its alphabet and each digit by a digit, under a
secret key.  The replacement can be undone with the key only, so different values
stay different, and equal ones equal, in every table disguised with that key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from hashlib import shake_256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.functions.text import PHONE_PREFIX

ROUNDS = 8
TOGETHER = 1_000  # values replaced at once; more take more memory and are no faster
DIGITS = "0123456789"
LATIN = "abcdefghijklmnopqrstuvwxyz"
RUSSIAN = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
MOST_INT = 2**31 - 1


def _replaceable(letter: str) -> bool:
    """A lower-case or caseless letter that has its capital, if any, for itself alone."""
    capital = letter.upper()
    return (letter.isalpha() and letter.lower() == letter and len(capital) == 1 and capital.lower() == letter
            and letter != "σ")  # its capital has a second small form at the end of words


@cache
def alphabet_of(letter: str) -> str:
    """The characters that may replace a lower-case letter or a digit; empty for all others.

    Letters beyond the two alphabets above change within their 64 code points.
    """
    for alphabet in (DIGITS, LATIN, RUSSIAN):
        if letter in alphabet:
            return alphabet
    if not _replaceable(letter):
        return ""
    start = ord(letter) // 64 * 64
    cased = letter.upper() != letter
    return "".join(c for c in map(chr, range(start, start + 64))
                   if c > "\x7f" and c not in RUSSIAN and _replaceable(c) and (c.upper() != c) == cased)


def _permuted(words: list[str], alphabets: list[list[str]], forms: list[bytes], key: bytes) -> list[str]:
    """``words`` with each letter, out of its alphabet, exchanged for another: a Feistel network for each word.

    In turns, one half of a word moves along its alphabets by steps that depend on the
    other half, the form and the key.  All words take a turn together.
    """
    own = [*chain.from_iterable(alphabets)]
    places = np.array([alphabet.index(letter) for letter, alphabet in zip("".join(words), own, strict=True)], np.uint8)
    sizes = np.array([len(alphabet) for alphabet in own], np.uint64)
    lengths = np.array([len(word) for word in words])
    ends = lengths.cumsum()
    starts = ends - lengths
    middles = starts + lengths // 2
    halves = [[*zip(starts.tolist(), middles.tolist())], [*zip(middles.tolist(), ends.tolist())]]
    in_first = np.arange(len(own)) < np.repeat(middles, lengths)
    for turn in range(ROUNDS):
        fixed, moving = halves[turn % 2], halves[1 - turn % 2]
        seed, held = b"\0".join((key, bytes([turn]), b"")), places.tobytes()

        def steps_of(half: bytes, form: bytes, count: int) -> bytes:
            return shake_256(seed + half + b"\0" + form).digest(8 * count)

        known_steps_of = cache(steps_of)  # short halves, as in passport numbers, come many times
        steps = np.frombuffer(b"".join([
            (known_steps_of if end - start < 4 else steps_of)(held[start:end], form, past - first)
            for (start, end), (first, past), form in zip(fixed, moving, forms, strict=True)]), "<u8")
        moves = in_first if turn % 2 else ~in_first
        places[moves] = (places[moves] + steps % sizes[moves]) % sizes[moves]
    found = "".join([alphabet[place] for alphabet, place in zip(own, places.tolist(), strict=True)])
    return [found[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]


@cache
def _known(letter: str) -> tuple[str, str, str]:
    """The small letter, the characters that may replace it, and what stands for it in a text's form."""
    small = letter.lower() if len(letter.lower()) == 1 else letter
    alphabet = alphabet_of(small)
    return small, alphabet, f"\1{alphabet[0]}" if alphabet else small


def disguised_texts(texts: list[str], key: bytes) -> list[str]:
    """Other texts of the same form: letters, capitals, digits and all other characters in place.

    Texts that differ in case or trailing spaces alone still do so afterwards.
    The prefix of phone numbers stays, and no other text gets it.
    """
    result, left = list(texts), []
    for number, text in enumerate(texts):
        known = [_known(c) for c in text.rstrip(" ")]
        if phone := text.startswith(PHONE_PREFIX):
            known[:len(PHONE_PREFIX)] = [(c, "", c) for c in PHONE_PREFIX]
        if changing := [i for i, (_, alphabet, _) in enumerate(known) if alphabet]:
            form = "".join([mark for _, _, mark in known]).encode("utf-8", "surrogatepass")
            left.append((number, phone, [small for small, _, _ in known], changing,
                         [known[i][1] for i in changing], form))
    while left:
        found = _permuted(["".join([small[i] for i in changing]) for _, _, small, changing, _, _ in left],
                          [x[4] for x in left], [x[5] for x in left], key)
        again = []
        for word, one in zip(found, left, strict=True):
            number, phone, small, changing, _, _ = one
            for i, letter in zip(changing, word, strict=True):
                small[i] = letter
            # Going on from a result that may not be used ends at one that no other text has.
            if not phone and "".join(small[:len(PHONE_PREFIX)]).startswith(PHONE_PREFIX):
                again.append(one)
                continue
            letters = list(texts[number])
            for i in changing:
                letters[i] = small[i] if letters[i] == _known(letters[i])[0] else small[i].upper()
            result[number] = "".join(letters)
        left = again
    return result


def disguised_text(text: str, key: bytes) -> str:
    return disguised_texts([text], key)[0]


def disguised_numbers(numbers: list[int], key: bytes) -> list[int]:
    """Other 32-bit integers with the same signs and numbers of digits; 0 stays."""
    result = list(numbers)
    left = [(i, str(abs(number))) for i, number in enumerate(numbers) if number]
    while left:
        found = _permuted([digits for _, digits in left],
                          [[DIGITS[1:], *[DIGITS] * (len(digits) - 1)] for _, digits in left],
                          [b"-" if numbers[i] < 0 else b"+" for i, _ in left], key)
        left = [(i, digits) for (i, _), digits in zip(left, found, strict=True)]
        for i, digits in left:
            result[i] = int(digits) if numbers[i] > 0 else -int(digits)
        left = [(i, digits) for i, digits in left if int(digits) > MOST_INT]
    return result


def disguised_number(number: int, key: bytes) -> int:
    return disguised_numbers([number], key)[0]


def disguise(column: str, key: bytes, kind: str) -> Column:
    """A ``string`` or ``int`` column disguised with ``key``, which shows in no plan; nulls stay."""
    replace: Callable = disguised_texts if kind == "string" else disguised_numbers

    def run(values: pa.Array) -> pa.Array:
        known = values.dictionary_encode()
        old = known.dictionary.to_pylist()
        new = chain.from_iterable(replace(old[i:i + TOGETHER], key) for i in range(0, len(old), TOGETHER))
        return pa.array([*new], values.type).take(known.indices)

    return F.arrow_udf(run, kind)(F.col(column)).alias(column)
