"""Test trigram-indexed secret scanning against plain regex matching. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from recprep.llm import queries
from recprep.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.corpus import sort_rows

TEXTS_WITH_SECRETS = [
    "é😀 PassWord = 'hunter22' and API_KEY:abc and apikey=\"" + "0f" * 14 + '"',
    "token=token: abcdefg secret=secret=12",
    "AKIA" + "Z7" * 8 + " AKIASHORT AKIAAKIA" + "Q" * 16,
    "ghp_"
    + "x" * 36
    + " xoxb-"
    + "1-" * 6
    + " sk_live_"
    + "k" * 20
    + " AIza"
    + "z" * 35,
    "eyJ"
    + "h" * 9
    + ".eyJ"
    + "p" * 9
    + "."
    + "s" * 9
    + " db://me:opensesame@example.org",
    "-----BEGIN RSA PRIVATE KEY-----\nnot a key\n-----END RSA PRIVATE KEY-----",
]


def collect_spans(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans]) for row in df.collect()
    )


def satisfies(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(text, term) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", all_of(["aki", "kia"])),
        ("ab[cd].*xyz", all_of([any_of(["abc", "abd"]), "xyz"])),
        ("(?i)foo|quux", any_of(["foo", all_of(["quu", "uux"])])),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        ("[a[b]cde]", MATCH_ALL),
    ],
)
def test_query_contains_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "Bca", "[ab]", "[^a]", "[a-c]", ".", "é", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"]),
        ),
    ),
    max_leaves=6,
)


@trials(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", "Bca", "é", " "]), max_size=6)),
)
def test_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        satisfies(text, query)
        for text in map("".join, texts)
        if re.search(pattern, text)
    )
