"""Tests that streams are up to date after each micro-batch and recover from restarts and failures."""

import random
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from recprep.operators.baskets import dense_baskets
from recprep.queries import tables
from recprep.runtime import BROADCAST_SETTING, create_literal_df
from recprep.sources import keyed_table
from recprep.streaming.feeds import LikeFeed


def utc_timestamp(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def simulate_crash(*_args, **_kwargs):
    raise OSError("stopped between two tables")


@pytest.mark.parametrize("kind, row", [(LikeFeed, ("a", "b", 5))])
def test_rows_are_deduplicated_before_shuffle(spark, tmp_path, kind, row):
    job = kind(spark, str(tmp_path))
    create_literal_df(spark, [row] * 3000, job.schema).write.parquet(
        f"{tmp_path}/inbox"
    )
    query = job.start(f"{tmp_path}/inbox", availableNow=True)
    query.awaitTermination()
    pre_shuffle_plan = query._jsq.explainInternal(False).rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan
    assert job.result().count() == 1


@pytest.fixture
def often_compacted(monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
