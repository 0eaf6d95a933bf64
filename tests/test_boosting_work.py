"""Tests that histogram-based boosting avoids redundant computation without changing the fitted trees."""

from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import Mock

import numpy as np

from slotcast.models.boosting import Boosting
from slotcast.models.examples import (
    bin_training_examples,
    training_examples,
    aggregate_weighted_examples,
)
from slotcast.models.histograms import fit_boosted_forests
from tests.test_histograms import TARGET_EXPR, FEATURES, noisy

GOALS = [(0, None)]


@contextmanager
def in_bins(spark):
    df = noisy(spark, 3_000, 20).selectExpr("*", f"{TARGET_EXPR} AS target")
    grouped = aggregate_weighted_examples(df, FEATURES, "target", False, None)
    with training_examples(df, FEATURES, "target", classify=False) as examples:
        with bin_training_examples(
            grouped,
            examples.encoder,
            examples.count,
            ["label"],
            {"weight": 3_000},
            1,
            1,
        ) as binned:
            yield binned, examples.encoder


class BlocksSpy:
    """Wrapper around the blocks RDD that records the total weight aggregated in each pass."""

    def __init__(self, blocks, pass_weights: list[float]):
        self.blocks, self.passes = blocks, pass_weights

    def __getattr__(self, name):
        return getattr(self.blocks, name)

    def map(self, func):
        return BlocksSpy(self.blocks.map(func), self.passes)

    def persist(self, storage_level):
        return BlocksSpy(self.blocks.persist(storage_level), self.passes)

    def mapPartitions(self, func):
        histograms = self.blocks.mapPartitions(func)
        self.passes.append(
            sum(histogram.real.sum() for _, (histogram, *_) in histograms.collect())
            / len(FEATURES.columns)
        )
        return histograms


def test_histogram_subtraction_aggregates_only_smaller_sibling(spark):
    pass_weights = []
    boosting = Boosting(trees=1, max_depth=4)
    with in_bins(spark) as (binned, encoder):
        (actual,) = fit_boosted_forests(
            replace(binned, blocks=BlocksSpy(binned.blocks, pass_weights)),
            encoder,
            boosting,
            GOALS,
        )
        (expected,) = fit_boosted_forests(
            binned, encoder, replace(boosting, min_leaf_share=0), GOALS
        )
    assert (
        len(pass_weights) == 4
        and pass_weights[0] == 3_000
        and max(pass_weights[1:]) <= 1_500
    )
    assert [node for node in actual.nodes if node.column] == [
        node for node in expected.nodes if node.column
    ]
    leaf_values = (
        [node.value for node in forest.nodes if not node.column]
        for forest in (actual, expected)
    )
    np.testing.assert_allclose(*leaf_values, rtol=1e-9)


def test_hyperparameter_candidates_reuse_random_numbers(spark):
    spark_spy = Mock(wraps=spark, _jvm=spark._jvm)
    other_params = Boosting(2, 3, learning_rate=0.1, feature_share=0.6)
    with in_bins(spark) as (binned, encoder):
        spied_binned = replace(binned, spark=spark_spy)
        fit_boosted_forests(spied_binned, encoder, Boosting(2, 4), GOALS)
        assert spark_spy.sql.call_count == 2
        actual = fit_boosted_forests(spied_binned, encoder, other_params, GOALS)
        assert spark_spy.sql.call_count == 2
    with in_bins(spark) as (binned, encoder):
        assert actual == fit_boosted_forests(binned, encoder, other_params, GOALS)


def test_longer_fit_warm_starts_from_shorter_fit(spark):
    pass_weights = []
    with in_bins(spark) as (binned, encoder):
        fit_boosted_forests(binned, encoder, Boosting(2, 2), GOALS)
        actual = fit_boosted_forests(
            replace(binned, blocks=BlocksSpy(binned.blocks, pass_weights)),
            encoder,
            Boosting(4, 2),
            GOALS,
        )
        assert len(pass_weights) == 4
        assert fit_boosted_forests(binned, encoder, Boosting(3, 2), GOALS) == [
            actual[0].part(0, 3)
        ]
    with in_bins(spark) as (binned, encoder):
        assert actual == fit_boosted_forests(binned, encoder, Boosting(4, 2), GOALS)


def test_fits_with_different_learning_rates_share_two_rounds(spark):
    pass_weights = []
    low_rate_params = Boosting(3, 2, learning_rate=0.1)
    with in_bins(spark) as (binned, encoder):
        fit_boosted_forests(binned, encoder, Boosting(3, 2, learning_rate=0.48), GOALS)
        actual = fit_boosted_forests(
            replace(binned, blocks=BlocksSpy(binned.blocks, pass_weights)),
            encoder,
            low_rate_params,
            GOALS,
        )
        assert len(pass_weights) == 2
    with in_bins(spark) as (binned, encoder):
        assert actual == fit_boosted_forests(binned, encoder, low_rate_params, GOALS)
