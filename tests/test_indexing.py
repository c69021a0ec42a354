"""Tests for contiguous indexes and basket encoding."""

import pytest

from recprep.operators import indexing
from recprep.operators.baskets import dense_baskets
from recprep.runtime import create_literal_df


def test_build_dictionary_raises_on_index_overflow(spark):
    ids_df = create_literal_df(
        spark, [("book", "a"), ("book", "b")], "kind string, raw_id string"
    )
    with pytest.raises(OverflowError, match="book"):
        indexing.build_dictionary(ids_df, after={"book": indexing.MAX_INDEX - 1})
