"""Test SimHash against brute-force reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from recprep.llm import queries, simhash
from tests.llm.corpus import (
    sort_rows,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)),
        2,
    )


def reference_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    group_ids = [
        min({docs[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(zip((doc_id for doc_id, _ in docs), fingerprints, group_ids))


@pytest.mark.parametrize(
    "text", ["", " \t\x0b", "One", "a  B", "a b c d", "ÉÀ İ x y z w", "a b " * 40_000]
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_segment_count_increases_with_corpus_size():
    segment_counts = [
        simhash._choose_segment_count(10**power, 2) for power in (2, 6, 10)
    ]
    assert segment_counts[0] == 1 < segment_counts[1] < segment_counts[2]
