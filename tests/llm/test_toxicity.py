"""Tests for the toxicity classifier's string kernel and sentence splitting.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from recprep.llm import queries, toxicity
from recprep.llm.sentences import split_sentences
from recprep.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, MAX_SKIPS, Landmarks
from tests.llm.corpus import create_documents_df, random_text

EXAMPLES_SCHEMA = "text string, toxic int"
INSULTS = ["snollyguster", "mumpsimus", "quockerwodger"]


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        for indices in combinations(range(len(word) + 2), SUBSEQUENCE_LENGTH):
            if (
                skips := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPS:
                weights["".join(f" {word} "[i] for i in indices)] += DECAY**skips
        return weights

    a = extract_features(left)
    b = extract_features(right)
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return sum(a[key] * b[key] for key in a) / (norm_product or 1)


def test_kernel_sums_over_shared_subsequences():
    words = ["banana", "bananana", "bxanana", "añaña", "ab", "x", "other"]
    landmarks = Landmarks(words[:4])
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in words[:4]] for word in words]
    )
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-6)
    assert landmarks.expansion(words, np.arange(4.0)) == pytest.approx(
        expected @ np.arange(4)
    )
    embeddings = landmarks.kernel(words) @ landmarks.whitening()
    assert embeddings @ embeddings[:4].T == pytest.approx(expected, abs=1e-5)


def test_split_sentences_deobfuscates_without_dropping_words():
    words = [f"w{n}" for n in range(13)]
    texts = ["You F.o.o.l! f o o l\nso so", "?", " ".join(words), "é" * 41]
    sentences = split_sentences(pa.array(texts))
    actual = sentences.spelled(np.arange(len(sentences.text_of_sentence))).to_pylist()
    expected = [
        ["you", "fool"],
        ["fool"],
        ["so"],
        words[:12],
        words[12:],
        ["é" * 40, "é"],
    ]
    assert list(map(set, actual)) == list(map(set, expected))
    assert sentences.text_of_sentence.tolist() == [0, 0, 0, 2, 2, 3]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean_rows = [(random_text(rng, 9), 0) for _ in range(150)]
    toxic_rows = [
        (f"{random_text(rng, 4)} {INSULTS[n % 3]} {random_text(rng, 4)}", 1)
        for n in range(90)
    ]
    edge_cases = [(None, 1), ("", 1), ("?!", 0), (INSULTS[0], None), clean_rows[0]]
    return toxicity.train_toxicity(
        create_documents_df(
            spark, clean_rows + toxic_rows + edge_cases, EXAMPLES_SCHEMA
        ),
        landmarks=64,
    )
