"""Tests that model fitting avoids caching redundant copies of the training data."""

import numpy as np
import pandas as pd
import pytest

from panelspark.operators import model
from panelspark.operators.model import ModelConfig, fit_return_model
from panelspark.sources.scratch import materialize
from tests.support import weekday

SMALL_CONFIG = ModelConfig(max_depth=2, max_trees=2, min_leaf_rows=5)


@pytest.fixture(scope="module")
def train(spark):
    strong_feature, weak_feature = np.random.default_rng(0).normal(size=(2, 300))
    data = {
        "asset": "A",
        "trade_date": map(weekday, range(300)),
        "strong": strong_feature,
        "weak": weak_feature,
    }
    return materialize(
        spark.createDataFrame(
            pd.DataFrame(data).assign(fwd_return_5d=2 * strong_feature + weak_feature)
        ),
        "train",
    )


def test_fit_does_not_cache_scaled_training_data(train, monkeypatch):
    original_boost, is_cached_flags = model._boost, []
    monkeypatch.setattr(
        model,
        "_boost",
        lambda df, *args: is_cached_flags.append(df.is_cached)
        or original_boost(df, *args),
    )
    importances = fit_return_model(train, SMALL_CONFIG).gain_shares()
    assert is_cached_flags == [False]
    assert importances["strong"] > importances["weak"]
