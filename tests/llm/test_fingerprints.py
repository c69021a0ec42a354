"""Test scaled sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit, size
from recprep.llm.fingerprints import downsample_sketch, merge, sketch
from recprep.runtime import create_literal_df
from tests.llm.corpus import random_text


def shingles(text: str) -> set[str]:
    return {text[start : start + 12] for start in range(len(text) - 11)}


def sketch_pairs(spark, *pairs: tuple):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    return pairs_df.select("one", sketch("one").alias("a"), sketch("other").alias("b"))


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    text = random_text(random.Random(2), 900).replace(" ", "-")
    sketches_df = sketch_pairs(spark, (text[:3000], text[2900:]))
    merged = merge(col("a"), col("b"))
    equality_checks = [
        merged == sketch(lit(text)),
        downsample_sketch(merged, 64) == sketch(lit(text), scale=64),
    ]
    assert tuple(
        sketches_df.select(*equality_checks, size(sketch(lit(text), scale=1))).first()
    ) == (
        True,
        True,
        len(shingles(text)),
    )
