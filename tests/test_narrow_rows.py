"""A placement's string columns must be encoded once rather than carried on each of its metric rows."""

import pyarrow.parquet as pq
import pytest

from slotcast.models.boosting import BoostedTrees, Boosting, ForestEnsembles
from slotcast.models.examples import Encoder, Features
from slotcast.operators.encoding import Vocabulary
from slotcast.plans import classifiers, regressors
from tests.support import assert_same_rows, values
from tests.test_repeated_work import create_isolated_session, count_scratch_tables

SINGLE_SPLIT_PARAMS = {"learning_rate": 0.3, "max_depth": 1, "trees": 1}


@pytest.mark.parametrize(("length", "binned"), [(600, False), (40_000, True)])
def test_narrow_and_full_rows_give_same_model_and_predictions(spark, length, binned):
    string_exprs = (
        "nullif(string(id % 7), '6') AS colour",
        "string(id % 1100) AS page",
        "string(id % 13) AS shape",
    )
    target_expr = "id % 977 + 900 * int(id % 7 = 2) + 50 * (id % 13) + 90000 * int(id % 1100 = 8) AS target"
    full_df = spark.range(length).selectExpr(
        "id", "id % 977 AS size", *string_exprs, target_expr
    )
    features = Features(
        numbers=["size"], categories=["colour", "page"], codes=["shape"]
    )
    vocabulary = Vocabulary.fit(
        full_df.where("colour <> '5' AND page <> '9' AND shape <> '3'"), features.texts
    )
    encoder = Encoder(features, vocabulary)
    boosting = Boosting(trees=2, feature_share=1)
    narrow_df = encoder.narrowed(encoder.with_text_codes(full_df), ["id", "target"])
    assert "string" not in dict(narrow_df.dtypes).values()
    full_model, narrow_model = (
        BoostedTrees.fit(
            df, features, "target", boosting, classify=False, vocabulary=vocabulary
        )
        for df in (full_df, narrow_df)
    )
    assert isinstance(narrow_model.ensembles, ForestEnsembles) == binned
    expected = full_model.predict(full_df).select("id", "prediction").toArrow()
    for df in (full_df, narrow_df):
        assert_same_rows(narrow_model.predict(df).select("id", "prediction"), expected)


def test_hourly_regressor_materializes_rows_without_string_columns(
    spark, odd_data, tmp_path
):
    assert not regressors.run_hourly_regressor(
        create_isolated_session(spark, tmp_path), odd_data, **SINGLE_SPLIT_PARAMS
    ).isEmpty()
    assert count_scratch_tables(tmp_path, "hour_line") == 1
    assert count_scratch_tables(tmp_path, "hour_line", "site") == 0


def test_coded_regressor_materializes_rows_without_raw_category_strings(
    spark, odd_data, tmp_path
):
    assert not regressors.run_coded_regressor(
        create_isolated_session(spark, tmp_path), odd_data, **SINGLE_SPLIT_PARAMS
    ).isEmpty()
    assert count_scratch_tables(tmp_path, "hour_line") == 1
    assert count_scratch_tables(tmp_path, "hour_line", "component_name") == 0


def test_scaled_regressor_encodes_categories_before_join(spark, odd_data, tmp_path):
    result_df = regressors.run_coded_regressor(
        create_isolated_session(spark, tmp_path),
        odd_data,
        **SINGLE_SPLIT_PARAMS,
        scaled_codes=True,
    )
    assert not result_df.isEmpty()
    assert count_scratch_tables(tmp_path, "hour_line", "name_code") == 1
    assert count_scratch_tables(tmp_path, "hour_line", "component_name") == 0


def test_stage_examples_are_partitioned_by_extract(spark, odd_data, tmp_path):
    result_df = classifiers.boost_classifier_by_extract(
        create_isolated_session(spark, tmp_path), odd_data, trees_per_stage=1
    )
    partition_dirs = tmp_path.glob("slotcast-scratch/*/rows-*/piece=*")
    extract_names = [
        set(pq.read_table(path, columns=["extract_name"])["extract_name"].to_pylist())
        for path in partition_dirs
    ]
    assert sorted(name for (name,) in extract_names) == values(
        result_df.select("extract_name").distinct()
    )
    assert len(extract_names) > 1
