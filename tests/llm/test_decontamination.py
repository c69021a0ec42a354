"""Test winnowing-based decontamination against a brute-force sliding-window lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from recprep.llm import decontamination, queries
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    create_documents_df,
    sort_rows,
    random_text,
)
from tests.support import override_conf

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    overlaps = []
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, reference_tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        overlaps.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return sort_rows(overlaps)


def collect_overlaps(df) -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            n_words,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in df.collect()
    )


@pytest.mark.parametrize("gram_words, session", [(2, {}), (5, LARGE_DATA_SETTINGS)])
def test_overlaps_match_reference_on_edge_cases(spark, gram_words, session):
    rng = random.Random(1)

    def make_repetitive_text(num_words: int) -> str:
        return "".join(rng.choice(["a ", "A-", "É\n"]) for _ in range(num_words))

    items = [(n, make_repetitive_text(14)) for n in range(8)] + [
        (3, make_repetitive_text(11)),
        (None, "x y"),
        (10, "solo"),
    ]
    items += [(11, None), (12, "?!"), (13, "b " * 12), (13, "b " * 12)]
    docs = [(n, make_repetitive_text(rng.randrange(60))) for n in range(60)] + [
        (70, None),
        (71, ""),
    ]
    docs += [(None, "X,y"), (5, "solo"), (5, "solo"), (72, "b " * 9), (73, "b " * 40)]
    docs.append((74, f"{random_text(rng, 50_000)} {items[0][1]}"))
    docs_df = create_documents_df(spark, docs)
    benchmark_df = create_documents_df(spark, items, ITEMS_SCHEMA)
    with override_conf(spark, session):
        actual = collect_overlaps(
            decontamination.find_overlaps(docs_df, benchmark_df, gram_words=gram_words)
        )
    assert actual == reference_overlaps(docs, items)


def test_winnowing_retains_expected_fraction_of_hashes():
    count, hashes, *_ = decontamination.winnow(
        random_text(random.Random(2), 7000).encode(), [10], 5
    )
    assert len(hashes) == pytest.approx(2 / 7 * count, rel=0.1)
