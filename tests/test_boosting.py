"""Tests for histogram-based gradient boosting, which builds the same trees as MLlib without a shuffle per level."""

import re

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from panelspark.operators.model import ModelConfig, fit_return_model
from panelspark.sources.scratch import materialize
from tests.disk_use import list_shuffle_files
from tests.support import weekday

ROWS = 24_000


@pytest.fixture(scope="module")
def train(spark):
    """Training data with duplicate, discrete and heavily tied features, and more rows than needed to fit 32 bins."""
    rng = np.random.default_rng(0)
    continuous, clipped, noise = rng.normal(size=(3, ROWS))
    discrete = rng.integers(-2, 3, ROWS)
    columns = {
        "asset": [f"A{n % 200}" for n in range(ROWS)],
        "trade_date": [weekday(n // 200) for n in range(ROWS)],
        "smooth": continuous,
        "twin": continuous,
        "steps": discrete,
        "clipped": clipped.clip(0.3),
        "fwd_return_5d": np.sin(2 * continuous)
        + 0.3 * discrete * clipped.clip(0.3)
        + noise,
    }
    return materialize(spark.createDataFrame(pd.DataFrame(columns)), "train")


def extract_tree_values(model) -> list[float]:
    """Parse the split features, split thresholds and leaf predictions from the model's debug string."""
    return [
        float(number)
        for number in re.findall(
            r"(?:feature|<=|Predict:) ([^\s)]+)", model.toDebugString
        )
    ]


def test_shuffle_count_is_independent_of_tree_count(spark, train):
    def allocate_shuffle_id() -> int:
        probe_df = spark.range(2).repartition(2)
        probe_df.collect()
        return max(int(file.name.split("_")[1]) for file in list_shuffle_files())

    def count_shuffles(num_trees: int) -> int:
        start_id = allocate_shuffle_id()
        fit_return_model(
            train, ModelConfig(max_depth=3, max_trees=num_trees, holdout_share=0)
        )
        return allocate_shuffle_id() - start_id - 1

    assert count_shuffles(3) == count_shuffles(1) > 0
