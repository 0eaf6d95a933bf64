"""Histogram-based boosting must match Spark ML's trees while storing only a few bytes per example."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.examples import (
    Features,
    bin_training_examples,
    training_examples,
    aggregate_weighted_examples,
)
from slotcast.sources.files import Location
from tests.support import make_df, values

FEATURES = Features(
    numbers=["size", "age"], categories=["colour", "shape"], codes=["page"]
)
TARGET_EXPR = "size * 2 + age / 9 + pmod(hash(colour), 7) + pmod(hash(shape), 5) + int(page) / 4 + pmod(hash(id, 9), 30)"


def noisy(spark, num_rows: int, num_colours: int):
    return spark.range(num_rows).selectExpr(
        "id",
        "sin(id) AS size",
        "pmod(hash(id, 1), 40) - 5 AS age",
        f"nullif(string(pmod(hash(id, 2), {num_colours})), '3') AS colour",
        "chr(97 + pmod(hash(id, 3), 6)) AS shape",
        "string(pmod(hash(id, 4), 12)) AS page",
        "1 + id % 3 AS n",
    )


def assert_predictions_match_spark_ml(df, boosting: Boosting, classify: bool) -> None:
    seed = boosting.seed
    grouped_df = aggregate_weighted_examples(df, FEATURES, "target", classify, "n")
    weights = {"weight": df.groupBy().sum("n").first()[0]}
    with training_examples(
        df, FEATURES, "target", classify, weight="n", seed=seed
    ) as examples:
        assert examples.binned is None
        models = [BoostedTrees.from_examples(examples, boosting)]
        with bin_training_examples(
            grouped_df, examples.encoder, examples.count, ["label"], weights, 200, seed
        ) as binned:
            models.append(
                BoostedTrees.from_examples(
                    replace(examples, vectors=None, binned=binned), boosting
                )
            )
    expected, actual = (model.predict(df).orderBy("id").toPandas() for model in models)
    assert actual[df.columns].equals(expected[df.columns]) and list(actual) == list(
        expected
    )
    assert expected.prediction.nunique() > 1
    np.testing.assert_allclose(
        actual.drop(columns=df.columns), expected.drop(columns=df.columns), rtol=1e-9
    )


@pytest.mark.long_chain
def test_binned_probabilities_match_spark_ml_after_many_rounds(spark):
    df = noisy(spark, 12_000, 20).selectExpr("*", f"int({TARGET_EXPR} > 22) AS target")
    assert_predictions_match_spark_ml(
        df, Boosting(trees=22, max_depth=2), classify=True
    )


def test_binned_examples_are_compact_and_model_round_trips(spark, tmp_path):
    df = noisy(spark, 40_000, 1_000).selectExpr(
        "*", "int(shape = 'a' OR page = '9') AS target"
    )
    with training_examples(df, FEATURES, "target", classify=True) as examples:
        assert examples.encoder.width > 1_000
        assert (
            examples.binned.blocks.map(lambda block: block[0].shape[1]).sum() == 40_000
        )
        assert (
            examples.binned.blocks.map(lambda block: len(pickle.dumps(block))).sum()
            < 16 * 40_000
        )
        model = BoostedTrees.from_examples(
            examples, Boosting(trees=2, max_depth=2, feature_share=1.0)
        )
    assert model.predict(df).where("prediction = target").count() == 40_000
    model.save(Location(spark, str(tmp_path)))
    scoring_df = df.where("id < 50").unionByName(
        make_df(spark, id=[-1, -2], colour=["unseen", None]), True
    )
    expected = values(model.predict(scoring_df))
    assert (
        values(BoostedTrees.load(Location(spark, str(tmp_path))).predict(scoring_df))
        == expected
    )
    assert values(PipelineModel.load(str(tmp_path)).transform(scoring_df)) == expected


def test_multiclass_training_with_shared_passes_matches_spark_ml(spark):
    df = noisy(spark, 6_000, 20).selectExpr(
        "*", f"int({TARGET_EXPR} > 20) + int({TARGET_EXPR} > 26) AS target"
    )
    assert_predictions_match_spark_ml(df, Boosting(trees=3, max_depth=2), classify=True)


def test_binned_regressor_matches_spark_ml(spark):
    df = noisy(spark, 30_000, 300).selectExpr("*", f"{TARGET_EXPR} AS target")
    assert_predictions_match_spark_ml(df, Boosting(trees=3), classify=False)


def test_binned_training_respects_seed_min_split_gain_and_min_leaf_share(spark):
    df = noisy(spark, 12_000, 20).selectExpr("*", f"int({TARGET_EXPR} > 22) AS target")
    assert_predictions_match_spark_ml(
        df,
        Boosting(2, 6, min_split_gain=0.003, seed=7, min_leaf_share=0.02),
        classify=True,
    )


def test_deep_trees_on_many_one_hot_features_match_spark_ml(spark):
    df = noisy(spark, 9_000, 3_000).selectExpr(
        "*", f"{TARGET_EXPR} + 40 * size + age AS target"
    )
    assert_predictions_match_spark_ml(
        df, Boosting(1, 11, feature_share=0.7, min_leaf_share=0.001), classify=False
    )


def test_binned_examples_are_reusable_across_tree_depths(spark):
    df = noisy(spark, 40_000, 1_000).selectExpr(
        "*", "IF(id % 4 = 0, 1000, 0) AS target"
    )
    df = df.withColumn("age", df.id % 4)
    with training_examples(df, FEATURES, "target", classify=False) as examples:
        assert examples.vectors is None
        models = [
            BoostedTrees.from_examples(examples, Boosting(2, depth, feature_share=1.0))
            for depth in (0, 8)
        ]
    assert [
        values(model.predict(df).select("prediction").distinct()) for model in models
    ] == [[250], [0, 1_000]]
