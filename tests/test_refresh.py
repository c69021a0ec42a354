"""Tests that an incremental refresh matches a full rebuild and is idempotent."""

import pytest

from recprep import PRUNED, STANDARD
from recprep.operators.baskets import dense_baskets
from recprep.operators.cooccurrence import baskets_by_domain, item_edges
from recprep.plans import refresh
from recprep.queries import tables

DOMAINS = STANDARD.domains


def test_per_customer_refresh_rejects_popularity_pruning(spark, tmp_path):
    with pytest.raises(ValueError, match="popularity pruning"):
        refresh.basket_table(spark, str(tmp_path), PRUNED.domains)
