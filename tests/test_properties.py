"""Properties that must hold for any input, checked on generated values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.tickers import ALL_SUFFIXES, strict_ticker

CODES = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=6)
SPELLINGS = st.tuples(
    st.sampled_from(["", ".AX", ".ax", ".ASX", ".AU", ".au"]),
    st.booleans(),
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", " ", "   "]),
)


@settings(max_examples=60, deadline=None)
@given(code=CODES, variants=st.lists(SPELLINGS, min_size=1, max_size=6))
def test_case_spaces_and_suffixes_never_change_the_strict_form(spark, code, variants):
    spellings = [code]
    for suffix, lower, left, right in variants:
        raw = code + suffix
        spellings.append(left + (raw.lower() if lower else raw) + right)
    df = spark.createDataFrame([(s,) for s in spellings], "raw string")
    strict = {r[0] for r in df.select(strict_ticker("raw", ALL_SUFFIXES)).collect()}
    assert strict == {code}
