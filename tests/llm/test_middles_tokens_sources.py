"""Rearranged texts, token tables and the source audit, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomledger.llm import divergence, fill_in_middle, token_table

LONG = "\n".join(f"Ligne {i % 97} été 🙂 <b>w{i % 89}</b>" for i in range(20_000))
# Odd texts, made up for the tests.
TEXTS = [None, "", "\n", "a", "a\nb", "a\nb\n", "\n\n\n", "has <P> mark\nx", "é\n🙂\n<<S\n>M>\nend", LONG, "a\r\nb\x1cc\x85d e",
         "İstanbul Straße ΣΑΣ don't 12345 i̇ é ́x <|endoftext|> 日本語"]
DOCUMENTS = [*enumerate(TEXTS), (4, "a\nb"), (4, "other"), (None, "a\nb\nc"), *((100 + i, f"{i}\n" * i) for i in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must not get in the way.
    return spark.createDataFrame([(*row, "x", 1, 2) for row in DOCUMENTS],
                                 "doc_id long, text string, output string, n long, start long").repartition(3)


# --- rearranged texts ---------------------------------------------------------------------

def _plain_middle(doc_id, text, rate=100, suffix_rate=50):
    text, name = text or "", "" if doc_id is None else str(doc_id)
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    if h4 % 100 < suffix_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, suffix_rate", [(100, 50), (60, 0), (0, 50)])
def test_parts_change_places_and_back(docs, rate, suffix_rate):
    found = fill_in_middle.fill_in_middle(docs, rate=rate, suffix_rate=suffix_rate)
    rows = found.withColumn("back", fill_in_middle.restored(found.output, found.form)).collect()
    texts = Counter((r.doc_id, *r[1:6]) for r in rows)
    assert texts == Counter((i, *_plain_middle(i, text, rate, suffix_rate)) for i, text in DOCUMENTS)
    assert Counter((r.doc_id, r.back) for r in rows) == Counter((i, t or "") for i, t in DOCUMENTS)


@given(st.binary(max_size=60), st.integers(0, 60), st.integers(0, 60))
def test_blocks_change_places(text, first, second):
    first, second = sorted((min(first, len(text)), min(second, len(text))))
    moved = bytearray(text)
    fill_in_middle.exchange(moved, first, second, len(text))
    assert moved == text[:first] + text[second:] + text[first:second]


def test_no_documents_give_no_rows(docs, tmp_path):
    none = docs.where("doc_id < 0")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert divergence.source_divergence(none.selectExpr("doc_id", "text", "output lang", "output source")).count() == 0
    token_table.write_token_table(none, str(tmp_path / "none"))
    assert token_table.read_token_table(docs.sparkSession, str(tmp_path / "none")).count() == 0


# --- token tables -------------------------------------------------------------------------

@pytest.mark.parametrize("file, spaces_drop, encoding", [
    ("word_bpe_49k.json", True, "dictionary"), ("word_bpe_49k.json", False, "delta"),
    ("byte_bpe_50k.json", False, "delta")])
def test_token_table_holds_the_ids_of_the_library(spark, docs, tmp_path, file, spaces_drop, encoding):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    token_table.write_token_table(docs, str(tmp_path / "t"), path, spaces_drop=spaces_drop, encoding=encoding)
    tokens = token_table.read_token_table(spark, str(tmp_path / "t"))
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = []
    for doc_id, text in sorted(DOCUMENTS, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, tokens.collect()), key=lambda r: r[1]) == expected
    sums = {(r.start, r.ids_crc32) for r in token_table.checksums(tokens).collect()}
    assert sums == {(s, zlib.crc32(np.array(ids, "<u4").tobytes())) for _, s, _, ids in expected}


def test_words_cut_at_signs_keep_their_ids_and_are_learned_once():
    with open(token_table.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    whole, cut = (token_table.Encoder(definition, apart, apart) for apart in (False, True))
    # Made up for the test: signs, marks and special tokens where words are cut.
    texts = [x.encode() for x in ("", " \n", "It's,'s (IT'S) a1b2", "W\u030a w\u030a a<\u0338b", "x<|endoftext|>y, z",
                                  "\u00c9t\u00e9, \u0130-\u03a3.", "a\x1cb\x0bc\u2003d")]
    assert [cut([text])[0] for text in texts] == [whole([text])[0] for text in texts] == cut(texts)
    cut.known.clear()
    cut([b"word, Word. (word) word"])
    assert {w.lower() for w in cut.known if w.isalpha()} == {b"word"} and b"word," not in cut.known


def test_token_files_can_be_read_in_part(spark, tmp_path):
    rows = spark.range(30_000).selectExpr("id doc_id", "concat_ws(' ', sequence(id, id + 20)) text")
    folder = str(tmp_path / "t")
    token_table.write_token_table(rows, folder, row_group_bytes=1 << 18, page_rows=500)
    files = [str(p) for p in (tmp_path / "t" / "tokens").glob("*.parquet")]
    metas = [pq.ParquetFile(f).metadata for f in files]
    assert max(m.num_row_groups for m in metas) > 1
    columns = {m.row_group(0).column(i).path_in_schema: m.row_group(0).column(i)
               for m in metas for i in range(m.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for name, c in columns.items() if "ids" not in name)
    assert columns["ids.list.element"].has_offset_index
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    tokens = token_table.read_token_table(spark, folder)
    plan = tokens.where("doc_id between 70 and 80").select("doc_id", "start")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id,70)" in plan and "ids:array" not in plan.split("ReadSchema")[-1].split("\n")[0]


# --- the source audit ---------------------------------------------------------------------

def _plain_divergence(docs, least):
    groups, langs, found = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in found.items()}
    for (lang, _), counts in groups.items():
        langs[lang].update(counts)

    def share(lang, counts, term):
        return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang]))

    rows = []
    for (lang, source), counts in groups.items():
        pairs = [(other, sum(abs(share(lang, counts, t) - share(lang, theirs, t)) for t in kept[lang]))
                 for (own, other), theirs in groups.items() if own == lang and other != source]
        terms = [(t, share(lang, counts, t) - share(lang, langs[lang], t)) for t in kept[lang] if counts[t]]
        for part, items, most in (("pair", pairs, None), ("term", [x for x in terms if x[1] > 0], 50)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            rows += [(lang, source, part, *x, rank) for rank, x in enumerate(items[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("least", [1, 3, 1_000])
def test_audit_equals_plain_sums(spark, least, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BITS", 4)  # many blocks
    rng = np.random.default_rng(5)
    words = [*"abcdefghijklmnop", "Éa", "été", "日本", "x1y", "￮", "🙂"]
    docs = [(lang, source, " ".join(rng.choice(words, 40 if source != "s3" else 3)))
            for lang in ("en", None, "fr") for source in ("s1", "s2", None, "s3", "hot", "hot") for _ in range(4)]
    docs += [("en", "empty", None), ("en", "", "!!"), ("xx", "alone", "one"), ("en", "s1", LONG), ("yy", "a", ""), ("yy", "b", None)]
    frame = spark.createDataFrame([(i, *d, 7) for i, d in enumerate(docs)],
                                  "doc_id long, lang string, source string, text string, value long")
    found = divergence.source_divergence(frame, least)
    assert sorted(map(tuple, found.collect())) == _plain_divergence(docs, least)


@given(st.sets(st.integers(0, 9_000)), st.sets(st.integers(0, 9_000)), st.integers(1, 50))
def test_common_keys_are_found(left, right, stride):
    a, b = (np.array(sorted(x), np.int64) for x in (left, right))
    before, divergence._STRIDE = divergence._STRIDE, stride
    try:
        i, j = divergence.common(a, b)
    finally:
        divergence._STRIDE = before
    assert a[i].tolist() == b[j].tolist() == sorted(left & right)


def test_shares_stay_exact_beyond_64_bits():
    uses, total = np.array([0, 3 * 10**17]), 10**18
    assert divergence.shares(uses, total, 7).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 35) for c in uses]
