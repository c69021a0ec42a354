"""Tests for language identification with rank-order n-gram profiles."""

import random
import zlib
from collections import Counter

import pytest

from recprep.llm import language, queries
from recprep.runtime import materialize
from tests.llm.corpus import create_documents_df, random_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcé", "bb": "bcöz", "gr": "αβγδ"}


def reference_ngram_profile(text: str, profile_size: int) -> dict[str, int]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3, 4)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size], start=1)}


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(1)
    return [
        (n, random_text(rng, 200, ALPHABETS[lang]), lang)
        for n in range(3)
        for lang in ALPHABETS
    ]


@pytest.fixture(scope="module")
def profiles(spark, lessons):
    edge_cases = [(None, None, "aa"), (9, "12 34", "digits"), (9, "xxxx", None)]
    labelled_df = create_documents_df(spark, lessons + edge_cases, LABELLED_SCHEMA)
    return materialize(language.learn_profiles(labelled_df, grams=150))


def test_counts_all_ngrams_in_long_text():
    text = random_text(random.Random(3), 60_000, "abcé")
    _, counts = language._count_ngrams(text, language._build_symbol_table())
    assert counts.sum() == sum(4 * len(word) for word in text.split())
