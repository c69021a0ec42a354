"""Tests for likes, popularity, baskets and dense users."""

from dataclasses import replace

import pytest

from recprep import DatasetSpec, Domain
from recprep.operators import baskets
from tests.support import TINY_SPEC


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="min_likes"):
        Domain("books", "book", 5, 4)
    with pytest.raises(ValueError, match="column names"):
        Domain("home cinema", "film", 1, 2)
    with pytest.raises(ValueError, match="of their own"):
        DatasetSpec(TINY_SPEC.source, TINY_SPEC.source)
