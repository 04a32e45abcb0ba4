"""Text operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from roomledger.llm import (decontaminate, language_mix, licenses, ngram_model, personal_data,
                            pieces, quality_rules, secrets, succinct)
from roomledger.operators.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 997}" for i in range(30_000))
# Odd texts, made up for the tests; credentials and personal data in them are invented.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e f", "line\nline\n\nline\n x", LONG,
    "É🙂 Licensed under CC-BY 4.0. All  rights\nreserved; GNU General Public License, general public license",
    "SPDX-License-Identifier: MIT OR (GPL-2.0 AND BSD-3-Clause)\nrest",
    'password = "abcdefgh1" token=short api_KEY:XyZ123456=secret=abcdefghijk AKIAABCDEFGHIJKL12 ' + "ab12" * 10,
    "a@b.c_d@e.f x..y@z.q. 1.2.3.4.5 256.1.1.1 0001.2.3.255 4111 1111 1111 1111 +1 (988) 555-2485 é",
    "# * $ % & | < > word " * 12,
]
DOCUMENTS = [(i, text) for i, text in enumerate(TEXTS)] + [(3, "one"), (None, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must not get in the way.
    return spark.createDataFrame([(*row, "x", 1.0) for row in DOCUMENTS],
                                 "doc_id long, text string, spans string, score double")


def test_license_phrases_are_counted_by_word(docs):
    for row in licenses.license_scan(docs).where("doc_id is not null").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        starts = [i for phrase in licenses.PHRASES for i in range(len(words))
                  if words[i: i + phrase.count(" ") + 1] == phrase.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(starts), min(starts, default=None), max(starts, default=None))


@pytest.mark.parametrize("text, postfix, free", [
    ("MIT OR GPL-2.0 AND BSD-3-Clause", "mit gpl-2.0 bsd-3-clause and or", True),
    ("(MIT OR GPL-2.0) AND GPL-3.0", "mit gpl-2.0 or gpl-3.0 and", False),
    ("GPL-2.0 WITH Classpath-exception-2.0", "gpl-2.0 classpath-exception-2.0 with", True),
    ("MIT OR", "mit", True), ("", "", None), ("AND", "", None),
])
def test_license_expressions(text, postfix, free):
    parsed = licenses.to_postfix(text)
    assert " ".join(parsed) == postfix and licenses.allows_any_use(parsed) is free


def test_secrets_equal_plain_regular_expressions():
    for text in filter(None, TEXTS):
        plain = [(m.start(), 0, m.end()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 8]
        plain += [(m.start(), 1, m.end()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 16]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = [(start, secrets.KINDS.index(kind), end) for kind, start, end, _ in secrets.find_secrets(text)]
        assert found == sorted(plain)


def test_checksummed_tokens_need_their_checksum_and_masks_keep_lengths():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # made up
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = secrets._BASE62[digit] + digits
    good, bad = f"see ghp_{body}{digits} now", f"see ghp_{body}{'0' * 6} now"
    assert [x[0] for x in secrets.find_secrets(good)] == ["checked"] and not secrets.find_secrets(bad)
    assert secrets.mask(good) == "see " + "*" * 40 + " now" and secrets.mask(bad) == bad


def test_personal_data_equals_plain_regular_expressions(docs):
    def digits(value):
        return [int(c) for c in value if c.isdigit()]

    def luhn(value):
        return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])) % 10 == 0

    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(v)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15))
    for row in personal_data.personal_data(docs).where("doc_id is not null").collect():
        spans = sorted((m.start(), i, m.end()) for i, (pattern, valid) in enumerate(kinds)
                       for m in re.finditer(pattern, TEXTS[row.doc_id] or "") if valid(m[0]))
        shown = ",".join(f"{personal_data.KINDS[i].name}:{a}:{b}" for a, i, b in spans)
        assert row.base_sha256 == hashlib.sha256(shown.encode()).hexdigest()


def test_context_points_out_identifiers_of_unknown_form(spark):
    # Made-up addresses teach the context; the member number has no known form.
    rows = [(i, f"please write to user{i}@mail.example soon") for i in range(9)]
    found = personal_data.personal_data(spark.createDataFrame(
        [*rows, (9, "please write to M-4471 soon"), (10, "there are 12 of them")], "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans[9] == "context:16:22" and spans[10] == ""


def test_quality_measures_equal_plain_counts(docs):
    for row in quality_rules.quality_rules(docs).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_pieces_equal_the_library_and_decode_to_the_text():
    data = pieces.read_model()
    model, library = pieces.PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in [*filter(None, TEXTS[:6] + TEXTS[7:]), "aaaaaaaaa  b", "日本語 текст 🙂🙂", LONG[:5_000]]:
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text) and model.decode(ids) == text


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 120)}}


@pytest.mark.parametrize("size, most", [(1, 10), (1_000, 5_000), (20_000, 2**62), (5_000, 6_000)])
def test_succinct_tables_find_what_they_hold(size, most):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, most, size))
    asked = np.concatenate([keys, rng.integers(0, most, size), [0, most]])
    places = np.where(np.isin(asked, keys), np.searchsorted(keys, asked), -1)
    assert (succinct.find(succinct.encode(keys, np.arange(len(keys))), asked) == places).all()
    keys_below = np.searchsorted(keys, asked)
    assert (succinct.search(succinct.encode(keys, np.arange(len(keys))), asked)[0] == keys_below).all()


@pytest.mark.parametrize("span", [3, 200_000])
def test_lists_hold_the_lows_of_each_high(span):
    rng = np.random.default_rng(span)
    highs, lows = np.divmod(np.unique(rng.integers(0, 500 * span, 5_000)), span)
    part = succinct.encode_lists(highs, lows)
    places = {pair: i for i, pair in enumerate(zip(highs.tolist(), lows.tolist(), strict=True))}
    asked = np.concatenate([highs, rng.integers(0, 600, 5_000)]), np.concatenate([lows, rng.integers(0, span, 5_000)])
    assert succinct.find_in_lists(part, *asked).tolist() == [
        places.get(pair, -1) for pair in zip(*(x.tolist() for x in asked), strict=True)]
    assert np.diff(part["starts"]).tolist() == np.bincount(highs).tolist()


@pytest.mark.parametrize("part_tokens", [2, 1_000])  # the first cuts frequent contexts in two
def test_ngram_probabilities_equal_plain_counts_and_add_up_to_one(spark, part_tokens):
    texts = ["a b c a b d", "a b c", "b c e", "rare a", None]
    model = ngram_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"), part_tokens)
    lists = [[*(t or "").split(), "."] for t in texts]  # the point stands for the end
    times = Counter(tuple(x[i: i + n]) for x in lists for n in (1, 2, 3) for i in range(len(x) - n + 1))
    words = {w for x in lists for w in x}

    def plain(context, word):
        if not context:
            return (times[word,] + 0.5) / (sum(map(len, lists)) + 0.5 * (len(words) + 1))
        below, total = plain(context[1:], word), times[context]
        followers = sum((*context, w) in times for w in words)
        return (max(times[*context, word] - 0.75, 0) + 0.75 * followers * below) / total if total else below

    for context in [("a",), ("rare",), ("a", "b"), ("b", "c"), ("rare", "a"), ("d", "a"), ("new", "b")]:
        found = {}
        for word in [*words, "unknown"]:
            tokens = ngram_model.tokens_of(" ".join([*context, word] if word != "." else context))
            found[word] = ngram_model.probabilities(model, tokens)[2][len(context)]
            assert found[word] == pytest.approx(plain(context, word))
        assert sum(found.values()) == pytest.approx(1)


def test_text_scores_equal_plain_counts(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", *(" ".join(f"W{int(x)}" for x in rng.zipf(1.3, 60) if x < 500) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in [*enumerate(texts), (5, texts[5]), (None, "w1 new")]],
                                 "doc_id long, text string, score double").repartition(4)
    model = ngram_model.fit(docs.where("doc_id < 60"), 500)
    lists = [[*(t or "").lower().split(), "."] for t in texts[:60] + [texts[5]]]
    times = Counter(tuple(x[i: i + n]) for x in lists for n in (1, 2, 3) for i in range(len(x) - n + 1))
    words, n_tokens = {w for x in lists for w in x}, sum(map(len, lists))
    followers = Counter(x[:-1] for x in times)

    def plain(context, word):
        if not context:
            return (times[word,] + 0.5) / (n_tokens + 0.5 * (len(words) + 1))
        below, total = plain(context[1:], word), times[context]
        return (max(times[*context, word] - 0.75, 0) + 0.75 * followers[context] * below) / total if total else below

    found = ngram_model.score_texts(docs, model).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        tokens = [*("w1 new" if row.doc_id is None else texts[row.doc_id] or "").lower().split(), "."]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in words for t in tokens), n_tokens)
        assert row.base_score == pytest.approx(sum(np.log10(plain((), t)) for t in tokens))
        assert row.score == pytest.approx(sum(np.log10(plain(tuple(tokens[max(0, i - 2): i]), t))
                                              for i, t in enumerate(tokens)))
    assert ngram_model.score_texts(docs, ngram_model.fit(docs.where("doc_id < 0"))).count() == len(found)


def test_many_different_numbers_are_quantised_closely():
    numbers = np.random.default_rng(1).random(200_000) + 1e-6
    places, levels = succinct.quantised(numbers)
    assert places.dtype == np.uint16 and np.allclose(levels[places], numbers, rtol=2e-4)


def test_benchmark_words_are_weighted_and_placed_by_the_passages_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "DIRECTIONS", 10)
    monkeypatch.setattr(decontaminate, "OVERSAMPLED", 1_000)  # makes the directions exact
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"t{rng.integers(60)}" for _ in range(30))) for i in range(6)]
    texts = [" ".join(f"t{n}" if (n := rng.integers(4_000)) < 60 else f"u{n}" for _ in range(rng.integers(1, 90)))
             for _ in range(3_000)]
    index = decontaminate.build_index(spark.createDataFrame(
        list(enumerate([*texts, None])), "doc_id long, text string"), items)
    passages = [set(words[s: s + 24]) for text in [*texts, *(t for _, t in items)]
                for words in [text.split()] for s in range(0, max(1, len(words) - 12), 12)]
    table = np.array([[w in p for w in sorted({w for _, t in items for w in t.split()})] for p in passages], float)
    weights = np.log((1 + len(passages)) / table.sum(0))
    weights[table.sum(0) > 0.01 * len(passages)] = 0
    assert np.allclose(np.sqrt(index.weights), weights) and weights.any()
    directions = weights[:, None] * np.linalg.svd(table * weights, full_matrices=False)[2][:10].T
    assert np.allclose(index.places @ index.places.T, directions @ directions.T, atol=0.05)


@pytest.mark.parametrize("shares", [(0.4, 0.3, 0.2, 0.1, 0), (0.3, 0.25, 0.2, 0.15, 0.1), (0.99, 0.01, 0, 0, 0)])
def test_mixtures_have_every_language_of_a_text(spark, shares):
    rng = np.random.default_rng(1)

    def passage(language, size):  # made-up languages with letters of their own
        letters = list("abcdefghijklmnopqrstuvwxy"[5 * language: 5 * language + 5])
        return " ".join("".join(rng.choice(letters, 5)) for _ in range(size))

    langs, table = language_mix.fit(spark.createDataFrame(
        [(i, str(i), passage(i, 2_000)) for i in range(5)], "doc_id long, lang string, text string"))
    text = " ".join(passage(i, int(3_000 * share)) for i, share in enumerate(shares) if share)
    found = language_mix.mixtures([text], np.ascontiguousarray(table.T))[0]
    assert langs == [*"01234"] and np.allclose(found, shares, atol=0.005)
    assert ((found > 1e-6) == (np.array(shares) > 0)).all()


def test_no_sequence_of_expression_parts_fails():
    for size in range(1, 6):
        for parts in itertools.product(("MIT", "GPL-2.0", "OR", "AND", "WITH", "(", ")"), repeat=size):
            postfix = licenses.to_postfix(" ".join(parts))
            assert (licenses.allows_any_use(postfix) is None) == (not postfix)
            assert sum(-1 if x in licenses.RANKS else 1 for x in postfix) in (0, 1)


def test_an_open_bracket_after_a_tag_is_no_error():
    assert licenses.scan("SPDX-License-Identifier: MIT OR (")[7:] == (["mit"], True)


@pytest.mark.parametrize("before", ["x" * 210 + " write to", "take 5 to", "1 2 3 4", "y1" * 150 + " z2" * 200])
def test_context_reaches_over_long_words_and_numbers(spark, before):
    # Made-up addresses teach the context; the member number has no known form.
    rows = [(i, f"{before} user{i}@mail.example soon") for i in range(9)]
    found = personal_data.personal_data(spark.createDataFrame(
        [*rows, (9, f"{before} M-4471 soon")], "doc_id long, text string")).where("doc_id = 9").first()
    assert f"context:{len(before) + 1}:{len(before) + 7}" in found.spans.split(",")


def test_texts_without_a_letter_have_no_language(spark):
    model = language_mix.fit(spark.createDataFrame(
        [(1, "en", "the cat"), (2, "fr", "le chat"), (3, None, "x"), (4, "en", None)], "doc_id long, lang string, text string"))
    texts = [None, "", "12 _ !", "\u00bd \u00b2 \u2460", "the", "\u65e5"]
    found = language_mix.language_mix(spark.createDataFrame(
        [*enumerate(texts), (4, "the")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred == "und" for r in sorted(found, key=lambda r: r.doc_id)] == [True] * 4 + [False] * 3
    none = language_mix.fit(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert language_mix.language_mix(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none).first().lang_pred == "und"


def test_paraphrased_benchmark_items_are_found_as_by_aligning_every_pair(spark):
    rng = np.random.default_rng(11)
    words = [f"v{i}" for i in range(3_000)]
    items = [(i, " ".join(rng.choice(words, 40))) for i in range(60)] + [(None, "v1 v2"), (61, None), (62, " . ")]
    texts = [None, "", *(" ".join(rng.choice(words, 150)) for _ in range(120))]
    for i, (_, item) in enumerate(items[:60]):  # planted with up to a third of the words replaced
        said = item.split()
        for at in rng.choice(40, i % 14, replace=False):
            said[at] = rng.choice(words)
        filler = list(rng.choice(words, 100))
        texts.append(" ".join([*filler[:i], *said, *filler[i:]]))
    rows = [*enumerate(texts), (130, texts[130]), (None, texts[131])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, similarity int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def leaks(text, item):
        said, wanted = (text or "").split(), item.split()
        for start in range(0, max(1, len(said) - 12), 12):
            near = said[max(0, start - len(wanted)): start + 24 + len(wanted)]
            share = decontaminate.common_subsequence(wanted, near) / len(wanted)
            if share >= 0.85 or (share >= 0.6 and 2 * decontaminate.common_subsequence(wanted[-10:], near) > 10):
                return True
        return False

    expected = Counter((i, n) for i, text in rows for n, item in items[:60] if leaks(text, item))
    found = Counter((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert not found - expected and (found & expected).total() >= 0.9 * expected.total() > 40
    kept = {r.doc_id for r in decontaminate.remove_leaks(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in found}
    assert decontaminate.find_leaks(docs.where("doc_id < 0"), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.where("item_id < 0")).count() == 0
