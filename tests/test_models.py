"""Tests for model training, tuning, persistence and scoring, evaluated on held-out data."""

from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from staylake.models.features import CATEGORICAL, assign_split
from staylake.plans.warehouse import EARNINGS_MART
from staylake.queries import models
from staylake.queries.workspace import get_table
from tests.made_up import table, collect_sorted_tuples


@pytest.fixture
def earnings(spark, sample_dir):
    return get_table(spark, sample_dir, EARNINGS_MART)


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def expand_param_grid(grid):
    return list(product(*vars(grid).values()))


def get_fit_params(gbt):
    """Return max depth, learning rate on the residuals, tree count, subsampling rate and seed."""
    learning_rate = 2 * gbt.getStepSize()
    subsampling_rate = gbt.getSubsamplingRate()
    return (
        gbt.getMaxDepth(),
        learning_rate,
        gbt.getMaxIter(),
        subsampling_rate,
        gbt.getSeed(),
    )


@pytest.mark.parametrize(
    ("query", "values"),
    [
        (
            models.tune_price_model,
            [(3, 6, 9, 12), (0.001, 0.01, 0.1), (100, 200, 300), (0.6, 0.8, 1)],
        ),
        (models.tune_occupancy_model, [(3, 6, 9), (0.01, 0.1), (100, 200), (0.8, 1)]),
    ],
)
def test_tuning_searches_full_param_grid_by_default(
    spark, odd_dir, monkeypatch, query, values
):
    fit_params = []

    def fake_fit(gbt, _):
        fit_params.append(get_fit_params(gbt))
        return SimpleNamespace(
            evaluateEachIteration=lambda *_: [1.0] * gbt.getMaxIter()
        )

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    depths, learning_rates, tree_counts, subsampling_rates = values
    assert [row[:4] for row in collect_sorted_tuples(query(spark, odd_dir))] == list(
        product(*values)
    )
    assert sorted(fit_params) == list(
        product(depths, learning_rates, tree_counts[-1:], subsampling_rates, [17] * 3)
    )
