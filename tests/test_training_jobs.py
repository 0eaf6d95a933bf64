"""Test training jobs for exact rows, chunks and labels, and for beating a constant baseline on held-out data."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from slotcast.plans import (
    boosting_rounds,
    classifiers,
    linear_fits,
    regressors,
    staged_classes,
)
from slotcast.plans.dictionaries import build_first_seen_dictionaries
from slotcast.plans.forecasts import (
    forecast_hourly_impressions,
    get_hourly_forecast_table,
    predict_impression_bounds,
)
from slotcast.plans.hourly import (
    HOUR_ORDER,
    LANGUAGE_ORDER,
    build_language_interval_dataset,
)
from slotcast.plans.importance import rank_feature_importance
from slotcast.sources.workspace import Workspace
from slotcast.streaming.scoring import stream_score_metrics
from tests.support import (
    assert_same_rows,
    predict_least_squares,
    query,
    r2,
    read_extract,
    read_saved_report,
    inject_failure_before_commit,
    values,
    versions,
    write_extracts,
)

POPULATION_STATEMENTS = {
    "full": "{training_set}",
    "no_auto_created": "{hand_made_population}",
    "marketing": "{marketing_population}",
    "both": "{hand_made_marketing_population}",
}
EVERY_TENTH_SPLIT_SQL = "if(chunk_no % 10 = 0, 'validate', 'train')"
LAST_CHUNK_SPLIT_SQL = "CASE WHEN chunk_no < chunks THEN 'train' WHEN chunk_no > chunks THEN 'validate' ELSE 'unused' END"
IS_MEASURED = "impressions IS NOT NULL AND hours_interval IS NOT NULL"
SINGLE_STUMP_PARAMS = {"trees_per_stage": 1, "max_depth": 1}
FAST_TRAINING_PARAMS = {"learning_rate": 0.5, "max_depth": 2, "trees": 2}


def check_columns_against_sql(result_df, sql: str, data_dir: str) -> pd.DataFrame:
    """Assert that ``result_df`` matches ``sql`` on the query's columns, and return the full result in pandas."""
    actual = result_df.toArrow()
    expected = query(sql, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def assert_beats_majority_baseline(pdf: pd.DataFrame) -> None:
    majority_label = pdf[pdf.role == "train"].label.mode()[0]
    for _, group in pdf.groupby("role"):
        assert (
            len(group) < 1_000
            or (group.predicted != group.label).sum()
            <= 0.8 * (group.label != majority_label).sum()
        )
    assert pdf.groupby("property_line").predicted.nunique().eq(1).all()


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def write_json(path, settings: dict) -> str:
    path.write_text(json.dumps(settings))
    return str(path)


def build_chunked_control_sql(split: str, label: str) -> str:
    return f"""
        SELECT metric_line, property_line, chunk_no, {split} AS role, {label} AS label
        FROM {{chunk_numbers}} JOIN {{chunk_roles}} USING (chunk_no) JOIN {{impression_labels}} USING (metric_line)
        JOIN placement_properties USING (property_line) WHERE weblab = 'missing'"""


def test_threshold_classifier(spark, data_dir, work_dir):
    expected_sql = build_chunked_control_sql("prefix75", "above_threshold")
    result_df = classifiers.train_threshold_classifier(spark, data_dir, work_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    assert_beats_majority_baseline(pdf)
    assert (
        pdf.probability.between(0, 1).all()
        and (pdf.predicted == (pdf.probability > 0.5)).all()
    )

    (model_dir,) = versions(work_dir, "models/threshold10_rate0.3_depth4")
    rescored_df = classifiers.run_threshold_classifier(
        spark,
        data_dir,
        work_dir,
        **FAST_TRAINING_PARAMS,
        threshold=10,
        chunk_size=1_000,
        model_dir=str(model_dir),
    )
    assert_same_rows(rescored_df, result_df)
    assert versions(work_dir, "models/*") == [model_dir]
    for table in ("chunk_accuracy", "chunk_confusion", "chunk_classes"):
        chunks_df = (
            spark.read.parquet(str(versions(work_dir, "reports/*")[0] / table))
            .select("chunk_no")
            .distinct()
        )
        assert values(chunks_df) == sorted(set(pdf[pdf.role == "validate"].chunk_no))


@pytest.mark.parametrize(
    ("job", "split", "label"),
    [
        (classifiers.train_digit_classifier, "mod10", "class6"),
        (classifiers.train_five_class_classifier, "prefix75", "class5"),
    ],
)
def test_magnitude_classifiers(spark, data_dir, job, split, label):
    result_df = job(spark, data_dir)
    assert_beats_majority_baseline(
        check_columns_against_sql(
            result_df, build_chunked_control_sql(split, label), data_dir
        )
    )


@pytest.mark.parametrize(
    ("job", "extract", "line", "output"),
    [
        (
            classifiers.run_digit_classifier,
            "placement_metrics",
            "metric_line",
            "predicted",
        ),
        (regressors.run_hourly_regressor, "hourly_metrics", "hour_line", "prediction"),
    ],
)
def test_validation_rows_do_not_leak_into_training(
    spark, large_spark, odd_data, tmp_path, job, extract, line, output
):
    original_df = job(spark, odd_data, **FAST_TRAINING_PARAMS, chunk_size=50)
    train_ids, validation_ids = (
        set(values(original_df.where(original_df.role == role).select(line)))
        for role in ("train", "validate")
    )
    held_out_ids = validation_ids - train_ids
    records = [
        row | {"impressions": 5_000} if row[line] in held_out_ids else row
        for row in read_extract(odd_data, extract)
    ]
    modified_df = job(
        large_spark,
        write_extracts(tmp_path, odd_data, **{extract: records[::-1]}),
        **FAST_TRAINING_PARAMS,
        chunk_size=50,
    )
    columns = [line, "property_line", output]
    assert held_out_ids and values(original_df.select(columns)) == values(
        modified_df.select(columns)
    )


def build_early_stopping_sql(split: str, label: str) -> str:
    return f"""
        SELECT metric_line, property_line, frozen_placement_id,
               if(role = 'train' AND frozen_placement_id % 5 = 0, 'check', role) AS role, label
        FROM ({build_chunked_control_sql(split, label)}) JOIN placement_properties USING (property_line)"""


@pytest.mark.long_chain
def test_round_selection_trains_200_rounds_and_refits_with_best_count(
    spark, data_dir, work_dir
):
    result_df = boosting_rounds.choose_boosting_rounds(spark, data_dir, work_dir)
    pdf = check_columns_against_sql(
        result_df, build_early_stopping_sql("prefix75", "above_threshold"), data_dir
    )
    assert_beats_majority_baseline(pdf.assign(predicted=pdf.probability > 0.5))
    losses = {
        role: [log_loss(group.label, probs) for probs in np.stack(group.curve).T]
        for role, group in pdf.groupby("role")
    }
    assert (
        set(pdf.best_rounds) == {10 + 10 * np.argmin(losses["check"])}
        and losses["train"][19] < losses["train"][9]
    )
    (curve_dir,), (model_dir,) = versions(work_dir, "curves/*"), versions(
        work_dir, "models/threshold10_*_rounds*of200"
    )
    expected = np.column_stack([range(10, 201, 10), losses["train"], losses["check"]])
    np.testing.assert_allclose(values(spark.read.parquet(str(curve_dir))), expected)
    assert (
        json.loads((model_dir / "model.json").read_text())["boosting"]["trees"]
        == pdf.best_rounds[0]
    )


def test_validation_chunks_do_not_affect_round_selection(spark, odd_data, tmp_path):
    def run_round_selection(data_dir: str, work_dir: Path):
        options = {
            "learning_rate": 0.5,
            "max_depth": 1,
            "most_rounds": 11,
            "classes": 5,
            "chunk_size": 50,
        }
        result_df = boosting_rounds.run_digit_rounds(
            spark, data_dir, str(work_dir), **options
        )
        return result_df, values(
            spark.read.parquet(str(*versions(work_dir, "curves/*")))
        )

    original_df, original_curve = run_round_selection(odd_data, tmp_path / "first")
    non_validation_ids = set(
        values(original_df.where("role <> 'validate'").select("metric_line"))
    )
    records = read_extract(odd_data, "placement_metrics")
    records = [
        (
            row
            if row["metric_line"] in non_validation_ids
            else row | {"impressions": 5_000}
        )
        for row in records
    ]
    modified_df, modified_curve = run_round_selection(
        write_extracts(tmp_path, odd_data, placement_metrics=records),
        tmp_path / "second",
    )
    assert values(original_df) != values(modified_df) and values(
        original_df.drop("label")
    ) == values(modified_df.drop("label"))
    assert original_curve == modified_curve and [
        rounds for rounds, *_ in original_curve
    ] == [10, 11]


def test_resumed_round_selection_reuses_completed_trial(spark, odd_data, work_dir):
    options = {
        "learning_rate": 0.5,
        "max_depth": 1,
        "threshold": 10,
        "most_rounds": 3,
        "chunk_size": 50,
    }
    inject_failure_before_commit(work_dir, "/models/")
    with pytest.raises(InterruptedError):
        boosting_rounds.run_threshold_rounds(spark, odd_data, work_dir, **options)
    (trial_dir,) = versions(work_dir, "searches/*/*/trial-*")
    resumed_df = boosting_rounds.run_threshold_rounds(
        spark, odd_data, work_dir, **options
    )
    assert versions(work_dir, "searches/*/*/trial-*") == [trial_dir]
    assert_same_rows(
        resumed_df, boosting_rounds.run_threshold_rounds(spark, odd_data, **options)
    )


def test_validation_impressions_do_not_affect_prediction_bounds(
    spark, large_spark, odd_data, tmp_path
):
    records = read_extract(odd_data, "placement_metrics")
    for row in records:
        row["impressions"] = row["impressions"] and (
            row["impressions"] if row["frozen_placement_id"] % 5 else 7
        )
    modified_dir = write_extracts(tmp_path, odd_data, placement_metrics=records)
    original_df = predict_impression_bounds(spark, odd_data, **FAST_TRAINING_PARAMS)
    modified_df = predict_impression_bounds(
        large_spark, modified_dir, **FAST_TRAINING_PARAMS
    )
    assert values(original_df) != values(modified_df) and values(
        original_df.drop("impressions")
    ) == values(modified_df.drop("impressions"))


def test_training_from_exported_matrices(spark, data_dir, work_dir):
    result_df = classifiers.train_from_exported_matrices(spark, data_dir, work_dir)
    confusion_pdf = result_df.toPandas()
    exported_pdf = spark.read.parquet(
        str(versions(work_dir, "feature_matrices")[0] / "rows")
    ).toPandas()
    assert len(confusion_pdf) == 72
    for split, matrix in confusion_pdf.groupby("split"):
        labels = exported_pdf[exported_pdf.split == split].label
        assert set(matrix.split_rows) == {len(labels)}
        assert (
            matrix.groupby("label").n.sum().tolist()
            == np.bincount(labels, minlength=6).tolist()
        )
        assert (
            matrix[matrix.label != matrix.predicted].n.sum()
            <= 0.8 * (labels != exported_pdf.label.mode()[0]).sum()
        )


def test_perceptron(spark, data_dir, work_dir):
    expected_sql = f"""
        SELECT hour_line, property_line, language_code, (impressions >= 10)::INT AS label
        FROM {{sorted_category_codes}} WHERE {IS_MEASURED}"""
    result_df = classifiers.train_perceptron(spark, data_dir, work_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    loss = log_loss(pdf.label, pdf.probability)
    assert loss <= 0.95 * log_loss(pdf.label, pdf.label.mean())
    assert read_saved_report(work_dir, "predictions/perceptron")[
        "log_loss"
    ] == pytest.approx(loss)


def test_each_classifier_stage_reduces_loss_on_its_extract(spark, data_dir, work_dir):
    inject_failure_before_commit(work_dir, "/stage-000003")
    with pytest.raises(InterruptedError):
        classifiers.boost_classifier_by_extract(spark, data_dir, work_dir)
    expected_sql = """
        SELECT metric_line, property_line, extract_name, (dense_rank() OVER (ORDER BY extract_name))::INT AS stage,
               (impressions >= 10)::INT AS label
        FROM {training_set} WHERE weblab = 'missing' AND impressions IS NOT NULL"""
    pdf = check_columns_against_sql(
        classifiers.boost_classifier_by_extract(spark, data_dir, work_dir),
        expected_sql,
        data_dir,
    )
    assert len(versions(work_dir, "models/by_extract*/stage-*")) == pdf.stage.max()
    assert (pdf.p_before.isna() == (pdf.stage == 1)).all()
    for stage_no, stage_pdf in pdf.groupby("stage"):
        loss_after = log_loss(stage_pdf.label, stage_pdf.p_after)
        assert loss_after <= 0.9 * log_loss(stage_pdf.label, stage_pdf.label.mean())
        assert stage_no == 1 or loss_after <= log_loss(
            stage_pdf.label, stage_pdf.p_before
        )


def test_hourly_regressor(spark, data_dir, work_dir):
    expected_sql = f"""
        SELECT hour_line, property_line,
               ceil(row_number() OVER (ORDER BY hour_line, property_line) / 1000)::BIGINT AS chunk_no,
               {EVERY_TENTH_SPLIT_SQL} AS role, impressions
        FROM {{interval_dataset}} WHERE {IS_MEASURED}"""
    result_df = regressors.train_hourly_regressor(spark, data_dir, work_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    r2_by_role = {
        role: r2(group.impressions, group.prediction)
        for role, group in pdf.groupby("role")
    }
    assert len(r2_by_role) == 2 and min(r2_by_role.values()) >= 0.5
    assert {
        row["role"]: row["r2"]
        for row in read_saved_report(work_dir, "reports/hourly*")["fit"]
    } == pytest.approx(r2_by_role)

    forecast_df = (
        forecast_hourly_impressions(spark, data_dir, work_dir)
        .groupBy("property_line")
        .avg("prediction")
    )
    joined_pdf = pdf.merge(forecast_df.toDF("property_line", "forecast").toPandas())
    assert r2(joined_pdf.impressions, joined_pdf.forecast) >= 0.3
    assert len(versions(work_dir, "models/*")) == 1


def test_forecast_covers_scheduled_hours_and_overwrites_only_target_day(
    spark, odd_data, work_dir
):
    expected_sql = """
        SELECT property_line, forecast_hour, frozen_placement_id,
               floor((epoch(forecast_hour) - epoch(start_time)) / 86400)::BIGINT AS days_interval,
               (epoch(forecast_hour) - epoch(start_time)) / 3600 AS hours_interval
        FROM placement_properties JOIN {schedule_times} USING (property_line)
        JOIN placement_metadata USING (frozen_placement_id) JOIN content_metadata USING (frozen_content_id)
        JOIN range(TIMESTAMP '2024-03-12', TIMESTAMP '2024-03-13', INTERVAL 1 HOUR) AS hours(forecast_hour)
          ON start_time <= forecast_hour AND (end_time IS NULL OR forecast_hour <= end_time)"""
    forecast_hourly_impressions(spark, odd_data, work_dir)
    other_day_df = forecast_hourly_impressions(
        spark, odd_data, work_dir, day="2024-03-10"
    )
    rerun_df = forecast_hourly_impressions(spark, odd_data, work_dir)
    predictions = check_columns_against_sql(rerun_df, expected_sql, odd_data).prediction
    assert len(predictions) and np.isfinite(predictions).all()
    assert_same_rows(
        get_hourly_forecast_table(Workspace(spark, work_dir)).read(),
        rerun_df.union(other_day_df),
    )
    with pytest.raises(FileNotFoundError):
        forecast_hourly_impressions(
            spark, odd_data, model_dir=f"{work_dir}/models/other"
        )


def test_early_stop_limits_input_to_eleven_chunks_of_complete_rows(spark, odd_data):
    result_df = regressors.run_hourly_regressor(
        spark,
        odd_data,
        **FAST_TRAINING_PARAMS,
        clean=False,
        chunk_size=10,
        early_stop=True,
    )
    expected_sql = "SELECT hour_line, property_line FROM {interval_dataset_complete} ORDER BY ALL LIMIT 110"
    check_columns_against_sql(result_df, expected_sql, odd_data)


def assert_prediction_ranges_match(ranges_df, scored_pdf: pd.DataFrame) -> None:
    expected = (
        scored_pdf.groupby("impressions")
        .prediction.agg(["size", "min", "max"])
        .reset_index()
    )
    expected["r2"] = r2(scored_pdf.impressions, scored_pdf.prediction)
    np.testing.assert_allclose(values(ranges_df), expected, rtol=1e-9)


@pytest.mark.parametrize(
    "job", [regressors.train_coded_regressor, regressors.train_scaled_regressor]
)
def test_coded_regressors(spark, data_dir, job):
    expected_sql = f"""
        SELECT * EXCLUDE (chunk_no) FROM (
            SELECT row_number() OVER (ORDER BY hour_line, property_line, language_code) AS row_no,
                   hour_line, property_line, language_code, ceil(row_no / 1000) AS chunk_no,
                   {EVERY_TENTH_SPLIT_SQL} AS role, impressions
            FROM {{language_interval_dataset}} WHERE {IS_MEASURED})"""
    result_df = job(spark, data_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    assert all(
        r2(group.impressions, group.prediction) >= 0.5
        for _, group in pdf.groupby("role")
    )


def test_prediction_ranges_match_training_job(spark, odd_data):
    scored_pdf = regressors.train_coded_regressor(spark, odd_data).toPandas()
    assert_prediction_ranges_match(
        regressors.qa_prediction_range(spark, odd_data), scored_pdf
    )


def test_prediction_range_qa_reads_inputs_from_parameter_file(
    spark, odd_data, empty_data, tmp_path, work_dir
):
    scored_df = regressors.run_coded_regressor(
        spark,
        odd_data,
        work_dir,
        **FAST_TRAINING_PARAMS,
        chunk_size=20,
        scaled_codes=True,
    )
    build_language_interval_dataset(spark, odd_data, work_dir)
    (model_dir,) = versions(work_dir, "models/scaled*")
    parameters = {
        "model": str(model_dir.parent),
        "columns": str(model_dir / "columns.json"),
        "data": f"{work_dir}/language_interval_dataset",
        "dictionaries": f"{work_dir}/dictionaries/sorted",
    }

    def run_qa(**overrides):
        path = write_json(tmp_path / "check.json", parameters | overrides)
        return regressors.qa_prediction_range(spark, empty_data, parameter_path=path)

    assert_prediction_ranges_match(run_qa(), scored_df.toPandas())
    for path_key in ("model", "dictionaries"):
        with pytest.raises(FileNotFoundError):
            run_qa(**{path_key: str(tmp_path / "absent")})
    with pytest.raises(ValueError, match="not trained on the columns"):
        run_qa(columns=write_json(tmp_path / "columns.json", {"numbers": ["bullseye"]}))


def test_container_regressor(spark, data_dir):
    expected_sql = f"""
        SELECT hour_line, property_line, language_code, code / max(code) OVER () AS container_scaled, impressions
        FROM {{language_interval_dataset}} JOIN {{hourly_container_codes}} USING (hour_line, property_line)
        WHERE {IS_MEASURED}"""
    result_df = regressors.train_container_regressor(spark, data_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    assert r2(pdf.impressions, pdf.prediction) >= 0.5


def test_container_regressor_without_cleaning_or_languages(large_spark, odd_data):
    result_df = regressors.run_container_regressor(
        large_spark, odd_data, **FAST_TRAINING_PARAMS, clean=False, language=False
    )
    expected_sql = "SELECT hour_line, property_line FROM {joined_hours} WHERE COLUMNS(*) IS NOT NULL"
    assert np.isfinite(
        check_columns_against_sql(result_df, expected_sql, odd_data).prediction
    ).all()


def test_each_regressor_stage_reduces_error_on_its_chunk(spark, data_dir, work_dir):
    expected_sql = f"""
        SELECT hour_line, property_line, impressions,
               ceil(row_number() OVER (ORDER BY hour_line, property_line) / ceil(count(*) OVER () / 4))::INT AS chunk_no
        FROM {{interval_dataset}} WHERE {IS_MEASURED}"""
    result_df = regressors.boost_regressor_by_chunk(spark, data_dir, work_dir)
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    stage_predictions = np.column_stack([np.zeros(len(pdf)), np.stack(pdf.predictions)])
    assert (
        stage_predictions.shape[1] - 1
        == len(versions(work_dir, "models/*/stage-*"))
        == 4
    )
    squared_errors = (stage_predictions - pdf.impressions.to_numpy()[:, None]) ** 2
    for chunk in range(1, 5):
        assert (
            squared_errors[pdf.chunk_no == chunk, chunk].mean()
            <= squared_errors[pdf.chunk_no == chunk, chunk - 1].mean()
        )
    assert r2(pdf.impressions, stage_predictions[:, -1]) >= 0.5


@pytest.mark.long_chain
def test_six_class_classifier_trains_incrementally_by_chunk(spark, data_dir, work_dir):
    expected_sql = f"""
        SELECT metric_line, property_line, chunk_no, {EVERY_TENTH_SPLIT_SQL} AS role, class6 AS label
        FROM (SELECT * REPLACE (ceil(row_no / ceil(count(*) OVER () / 10))::BIGINT AS chunk_no) FROM {{chunk_numbers}})
        JOIN {{impression_labels}} USING (metric_line) JOIN placement_properties USING (property_line)
        WHERE weblab = 'missing'"""
    result_df = staged_classes.boost_digit_classifier_by_chunk(
        spark, data_dir, work_dir
    )
    pdf = check_columns_against_sql(result_df, expected_sql, data_dir)
    stage_predictions = np.stack(pdf.predictions)
    probabilities = np.stack(pdf.probabilities)
    assert (stage_predictions.shape[1], probabilities.shape[1]) == (9, 6) and (
        stage_predictions[:, -1] == probabilities.argmax(axis=1)
    ).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert_beats_majority_baseline(pdf.assign(predicted=stage_predictions[:, -1]))
    error_rates = (
        pd.DataFrame(stage_predictions != pdf.label.to_numpy()[:, None])
        .groupby(pdf.role)
        .mean()
    )
    assert (error_rates[8] < error_rates[0]).all()

    (model_dir,) = Path(work_dir).glob("models/*")
    options = SINGLE_STUMP_PARAMS | {"learning_rate": 1, "model_dir": str(model_dir)}
    rescored_df = staged_classes.run_classifier_by_chunk(
        spark, data_dir, work_dir, **options
    )
    assert values(rescored_df.drop("chunk_no", "role")) == values(
        result_df.drop("chunk_no", "role")
    )
    assert len(versions(work_dir, "models/*/stage-*")) == 9


def test_staged_regressor_resumes_and_has_no_lookahead_leakage(
    spark, odd_data, tmp_path, work_dir
):
    inject_failure_before_commit(work_dir, "/stage-000003")
    with pytest.raises(InterruptedError):
        regressors.boost_regressor_by_chunk(
            spark, odd_data, work_dir, **SINGLE_STUMP_PARAMS
        )
    saved_stages = versions(work_dir, "models/*/stage-*")
    resumed_df = regressors.boost_regressor_by_chunk(
        spark, odd_data, work_dir, **SINGLE_STUMP_PARAMS
    )
    assert (
        len(saved_stages) == 2
        and versions(work_dir, "models/*/stage-*")[:-2] == saved_stages
    )

    early_chunk_ids = set(values(resumed_df.where("chunk_no < 4").select("hour_line")))
    records = read_extract(odd_data, "hourly_metrics")
    records = [
        (
            row | {"impressions": 9}
            if row["impressions"] and row["hour_line"] not in early_chunk_ids
            else row
        )
        for row in records
    ]
    modified_dir = write_extracts(
        tmp_path / "changed", odd_data, hourly_metrics=records
    )
    original_predictions, modified_predictions = (
        np.stack(df.orderBy(*HOUR_ORDER).toPandas().predictions)
        for df in (
            resumed_df,
            regressors.boost_regressor_by_chunk(
                spark, modified_dir, **SINGLE_STUMP_PARAMS
            ),
        )
    )
    assert (original_predictions == modified_predictions).all(axis=0).tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_staged_classifier_has_no_lookahead_leakage_and_retrains_on_new_params(
    spark, odd_data, tmp_path, work_dir
):
    original_df = classifiers.boost_classifier_by_extract(
        spark, odd_data, work_dir, **SINGLE_STUMP_PARAMS
    )
    num_stages, last_extract = original_df.selectExpr(
        "max(stage)", "max(extract_name)"
    ).first()
    records = read_extract(odd_data, "placement_metrics")
    records = [
        row | {"impressions": 0} if row["extract_name"] == last_extract else row
        for row in records
    ]
    modified_dir = write_extracts(
        tmp_path / "changed", odd_data, placement_metrics=records
    )
    modified_df = classifiers.boost_classifier_by_extract(
        spark, modified_dir, **SINGLE_STUMP_PARAMS
    )
    assert num_stages > 1 and values(
        original_df.where(original_df.stage < num_stages)
    ) == values(modified_df.where(modified_df.stage < num_stages))
    classifiers.boost_classifier_by_extract(
        spark, odd_data, work_dir, trees_per_stage=2, max_depth=1
    )
    assert len(versions(work_dir, "models/*/stage-*")) == 2 * num_stages


def test_linear_model_matches_least_squares_solution(spark, odd_data):
    pdf = query(
        """SELECT * FROM {linear_features} JOIN (SELECT hour_line, impressions FROM hourly_metrics) USING (hour_line)
           WHERE impressions IS NOT NULL ORDER BY hour_line, property_line, language_code""",
        odd_data,
    ).to_pandas()
    numeric_features = [pdf[name] for name in pdf.columns if name.endswith("_z")]
    expected = predict_least_squares(
        numeric_features, pd.DataFrame(np.stack(pdf.ones)), pdf.impressions
    )
    fitted_pdf = (
        linear_fits.train_linear_model(spark, odd_data)
        .orderBy(*LANGUAGE_ORDER)
        .toPandas()
    )
    assert fitted_pdf.iloc[:, :4].equals(pdf[fitted_pdf.columns[:4]])
    np.testing.assert_allclose(fitted_pdf.prediction, expected, atol=1e-3)


def test_polynomial_model_matches_least_squares_solution(large_spark, odd_data):
    pdf = query(
        """SELECT hours.* REPLACE (placements.guarantee_percentage AS guarantee_percentage, created_by AS created_by_x),
                  weblab, bullseye::VARCHAR AS bullseye
           FROM {joined_hours} AS hours JOIN {placements} AS placements USING (frozen_placement_id)
           JOIN placement_properties USING (property_line)
           WHERE impressions IS NOT NULL ORDER BY hour_line, property_line""",
        odd_data,
    ).to_pandas()
    numeric_features = [
        pdf[name].fillna(pdf[name].median()) / 100
        for name in linear_fits.POLYNOMIAL_NUMERIC_FEATURES
    ]
    terms = numeric_features + [
        a * b for a in numeric_features for b in numeric_features
    ]
    expected = predict_least_squares(
        terms,
        pdf[list(linear_fits.POLYNOMIAL_CATEGORIES)].fillna("missing"),
        pdf.impressions,
    )
    fitted_pdf = (
        linear_fits.train_polynomial_model(large_spark, odd_data)
        .orderBy(*HOUR_ORDER)
        .toPandas()
    )
    assert fitted_pdf.iloc[:, :3].equals(pdf[fitted_pdf.columns[:3]])
    np.testing.assert_allclose(fitted_pdf.prediction, expected, atol=1e-3)


def test_isotonic_model_supports_custom_feature(spark, odd_data):
    expected_sql = f"""
        SELECT days_interval::DOUBLE AS days_interval, count(*) AS n, avg(impressions) AS mean_impressions
        FROM {{interval_dataset}} WHERE {IS_MEASURED} GROUP BY ALL"""
    curve_df = linear_fits.train_isotonic_model(
        spark, odd_data, feature="days_interval"
    )
    points = check_columns_against_sql(curve_df, expected_sql, odd_data).sort_values(
        "days_interval"
    )
    assert points.fitted.is_monotonic_increasing
    assert points.n @ points.fitted == pytest.approx(points.n @ points.mean_impressions)
