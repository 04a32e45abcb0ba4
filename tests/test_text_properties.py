"""Text rules against brute-force Python versions over generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomledger.functions import text

# Characters that matter to the rules, plus Cyrillic, a composed accent, a
# combining accent and a character outside the basic plane (a surrogate pair).
ALPHABET = list("aZ09@._-\"<> \n'") + ["я", "Ё", "\u00e9", "\u0301", "\U0001f600", "8", "9"]
strings = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(ALPHABET), max_size=14)),
                   min_size=50, max_size=200)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

SHAPE = re.compile(r"[A-Za-z0-9]@.*[A-Za-z0-9]\..*[A-Za-z0-9]", re.S)


def email_valid(s):
    if s is None:
        return 0
    return int(bool(SHAPE.search(s)) and not any(c in s for c in '"<>'))


def contact_ok(s):
    return s is None or s.startswith("89") or bool(SHAPE.search(s))


def phone_ok(s):
    return s is None or (s.startswith("89") and len(s.rstrip(" ")) == 11)


def utf16_len(s):
    return None if s is None else len(s.rstrip(" ").encode("utf-16-le")) // 2


@SETTINGS
@given(values=strings)
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", text.email_valid("s").alias("e"), text.contact_ok("s").alias("c"),
                     text.phone_ok("s").alias("p"), text.utf16_length("s").alias("n"),
                     text.too_long("s", 5).alias("long")).collect()
    for r in rows:
        assert r.e == email_valid(r.s), r.s
        assert r.c == contact_ok(r.s), r.s
        assert r.p == phone_ok(r.s), r.s
        assert r.n == utf16_len(r.s), r.s
        assert r["long"] == (r.s is not None and utf16_len(r.s) > 5), r.s


@SETTINGS
@given(values=strings, probe=st.text(alphabet=st.sampled_from(ALPHABET), max_size=6))
def test_folded_match_is_case_and_trailing_space_blind(spark, values, probe):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.s for r in df.where(text.folded_equals("s", probe)).collect()]
    want = [v for v in values if v is not None and v.rstrip(" ").lower() == probe.rstrip(" ").lower()]
    assert sorted(got) == sorted(want)
