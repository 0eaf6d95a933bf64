"""Preprocessing and the model form a single Spark ML pipeline that can score raw rows on its own."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from slotcast.models.linear_stages import IndicatorEncoder, LeastSquares, Standardizer
from slotcast.plans.classifiers import train_perceptron
from slotcast.plans.features import LINEAR_NUMERIC_FEATURES
from slotcast.plans.hourly import (
    LANGUAGE_ORDER,
    hourly_profiles,
    join_hours,
    filter_trainable_rows,
    build_raw_profiles,
    build_wide_profiles,
)
from slotcast.plans.linear_fits import score_delivered_files, train_linear_model
from slotcast.plans.regressors import boost_regressor_by_chunk, run_coded_regressor
from slotcast.sources.tables import Extracts
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    read_extract,
    read_saved_report,
    values,
    versions,
    write_extracts,
)

SCORING_SCRIPT = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
for model, rows in zip(sys.argv[1::2], sys.argv[2::2]):
    PipelineModel.load(model).transform(spark.read.parquet(rows)).write.parquet(f"{rows}-scored")
"""


def test_custom_stages_work_in_spark_ml_pipeline(spark, tmp_path):
    columns = [
        "id % 7 AS x",
        "5D AS flat",
        "double(NULL) AS absent",
        "string(id % 300) AS page",
    ]
    df = spark.range(900).selectExpr(
        *columns, "nullif(id % 2, 0) AS team", "IF(id > 0, 2 * x + id % 300, NULL) AS y"
    )
    scaled_cols = {name: f"{name}_z" for name in ("x", "flat", "absent")}
    stages = [
        Standardizer(scaled_cols),
        IndicatorEncoder(["page", "team"], 3),
        LeastSquares(list(scaled_cols.values()), "y"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))

    model = PipelineModel.load(str(tmp_path / "model"))
    assert model.transform(df).selectExpr("max(abs(prediction - y))").first()[0] < 1e-6
    unseen_df = make_df(
        spark,
        x=[10, None],
        flat=[8.0, 5.0],
        absent=[1.0, 1.0],
        page=["1", "new"],
        team=[1, None],
    )
    first, second = model.transform(unseen_df).orderBy("page").collect()
    assert (first.flat_z, first.absent_z, first.ones, first.prediction) == (
        3,
        0,
        [4, 303],
        pytest.approx(21),
    )
    assert second.ones == [304] and np.isfinite(second.prediction)


@pytest.mark.long_chain
def test_saved_pipeline_scores_raw_rows_in_new_session(
    spark, odd_data, tmp_path, work_dir
):
    extracts = Extracts(spark, odd_data)
    raw_profiles_df = build_raw_profiles(
        extracts, language=True, extra=["merchant_id", "weblab", "bullseye"]
    )
    raw_dfs = {
        "linear": join_hours(extracts, raw_profiles_df).where(
            "impressions IS NOT NULL"
        ),
        "coded": filter_trainable_rows(
            join_hours(extracts, build_wide_profiles(extracts))
        ),
        "perceptron": filter_trainable_rows(
            join_hours(extracts, build_wide_profiles(extracts, clean=False))
        ),
        "staged": filter_trainable_rows(
            join_hours(extracts, hourly_profiles(extracts))
        ),
    }
    training_predictions = {
        "linear": train_linear_model(spark, odd_data, work_dir),
        "coded": run_coded_regressor(
            spark, odd_data, work_dir, learning_rate=0.5, max_depth=3, trees=2
        ),
        "perceptron": train_perceptron(spark, odd_data, work_dir, epochs=3),
        "staged": boost_regressor_by_chunk(
            spark, odd_data, work_dir, trees_per_stage=1
        ),
    }
    script_args = []
    model_dirs = {"staged": "by_chunk*/pipeline"}
    for name, raw_df in raw_dfs.items():
        raw_df.write.parquet(str(tmp_path / name))
        script_args += [
            *versions(work_dir, f"models/{model_dirs.get(name, name)}*"),
            tmp_path / name,
        ]
    command = [sys.executable, "-c", SCORING_SCRIPT, *script_args]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    for name, scored_df in training_predictions.items():
        compare_cols = [
            "hour_line",
            "property_line",
            *{"prediction", "probability"}.intersection(scored_df.columns),
        ]
        assert_same_rows(
            pq.read_table(tmp_path / f"{name}-scored", columns=compare_cols),
            scored_df.select(compare_cols),
        )


def test_scoring_delivered_files_matches_training_features_and_predictions(
    spark, odd_data, tmp_path, work_dir
):
    training_pdf = train_linear_model(spark, odd_data, work_dir).toPandas()
    (model_path,) = versions(work_dir, "models/linear")
    lines_pdf = query(
        """SELECT hour_line, concat(metrics_hour, ',', frozen_placement_id, ',', 1) AS text
           FROM hourly_metrics SEMI JOIN {readable_times} ON text = metrics_hour
           WHERE impressions IS NOT NULL ORDER BY hour_line LIMIT 60""",
        odd_data,
    ).to_pandas()
    (tmp_path / "files").mkdir()
    # The last line is deliberately malformed.
    (tmp_path / "files" / "hours.csv").write_text(
        "\n".join([*lines_pdf.text, "2024 03 01 10:00:00,no id,1"])
    )

    column_order = ["metrics_hour", "frozen_placement_id", "impressions"]
    scoring_dir = str(tmp_path / "scoring")
    options = {"files_dir": str(tmp_path / "files"), "column_order": column_order}
    scored_pdf = score_delivered_files(
        spark, odd_data, scoring_dir, model_dir=str(model_path.parent), **options
    ).toPandas()
    scored_pdf["hour_line"] = lines_pdf.hour_line.to_numpy()[scored_pdf.file_line - 1]
    features_pdf = query("FROM {linear_features}", odd_data).to_pandas()
    scored_pdf, training_pdf, features_pdf = (
        pdf[pdf.hour_line.isin(lines_pdf.hour_line)].sort_values([*LANGUAGE_ORDER])
        for pdf in (scored_pdf, training_pdf, features_pdf)
    )
    numeric_cols = list(LINEAR_NUMERIC_FEATURES.values())
    assert (
        len(scored_pdf) > 20
        and (np.stack(scored_pdf.ones) == np.stack(features_pdf.ones)).all()
    )
    np.testing.assert_allclose(
        scored_pdf[numeric_cols], features_pdf[numeric_cols], atol=1e-9
    )
    np.testing.assert_allclose(
        scored_pdf.prediction, training_pdf.prediction, atol=1e-6
    )
    assert (
        read_saved_report(scoring_dir, "intake/hourly_metrics")["quarantine_lines"] == 1
    )
    assert not versions(scoring_dir, "models/*") and versions(
        work_dir, "models/linear"
    ) == [model_path]
    with pytest.raises(FileNotFoundError):
        score_delivered_files(spark, odd_data, model_dir=str(tmp_path / "absent"))


def test_scoring_without_training_data_keeps_rows_with_null_predictions(
    spark, odd_data, tmp_path
):
    placement_ids = {
        row["frozen_placement_id"]
        for row in read_extract(odd_data, "placement_metadata")
    }
    lines = [
        {
            "file_line": pid,
            "file_name": "a",
            "layout": "hourly",
            "line_text": f"{pid},NA,",
        }
        for pid in placement_ids
    ]
    scored_df = score_delivered_files(
        spark,
        write_extracts(tmp_path, odd_data, hourly_metrics=[], extract_lines=lines),
    )
    assert values(
        scored_df.select("impressions", "days_z", "ones", "prediction").distinct()
    ) == [(None, 0, [], None)]
