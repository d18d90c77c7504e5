"""Tests that models are broadcast for a single pass and released when it ends."""

from __future__ import annotations

from pathlib import Path

import pytest
from marketloom.learning.training_set import TrainingSet
from marketloom.runtime import shipping
from tests.problems import make_noisy_linear_dataset


@pytest.fixture
def broadcast_files(spark, monkeypatch):
    """Record the backing file path of every broadcast variable created during a test."""
    original_broadcast = spark.sparkContext.broadcast
    paths = []

    def broadcast_spy(value):
        broadcast_var = original_broadcast(value)
        paths.append(Path(broadcast_var._path))
        return broadcast_var

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    return paths


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(
        spark.createDataFrame(make_noisy_linear_dataset(400, seed=1)), folds=2
    )


def test_broadcast_is_released_on_failure(spark, broadcast_files):
    with pytest.raises(Exception, match="ZeroDivisionError"), shipping(
        spark
    ) as map_batches:
        mapped_df = map_batches(spark.range(1), lambda batches: 1 / 0, "id bigint")
        assert broadcast_files[0].exists()
        mapped_df.collect()
    assert not broadcast_files[0].exists()
