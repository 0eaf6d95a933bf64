"""Tests for metrics and reports, using inputs small enough to verify by hand."""

import pytest

from slotcast.operators import metrics
from slotcast.plans import evaluation
from slotcast.plans.chunks import unseen_validation_categories
from slotcast.plans.dictionaries import vocabulary_coverage
from slotcast.plans.linear_fits import fit_placement_trends, fit_two_feature_model
from slotcast.plans.profiling import impressions_by_placement_age
from slotcast.plans.reconciliation import join_audit
from tests.support import make_df, values, write_extracts


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def cells(spark):
    """Return confusion counts in which class 1 is never predicted and class 3 is never the true label.

    Predictions are rounded half to even: 0.5 to 0, and both 1.5 and 2.5 to 2.
    """
    scored_df = make_df(
        spark,
        run=["r"] * 8,
        chunk=[1, 1, 1, 1, 1, 2, 2, 2],
        actual=[0, 0, 0, 1, 1, 2, None, 2],
        prediction=[-0.4, 0.2, 2.6, 0.5, 1.5, 2.5, 1.0, None],
    )
    return metrics.count_confusion_cells(scored_df, ["run", "chunk"])


def write_prediction_log(output_dir, **runs: list[tuple]) -> str:
    rows = [
        {
            "run_name": run,
            "learning_type": "classification",
            "chunk_no": 1,
            "actual": actual,
            "prediction": prediction,
        }
        for run, predictions in runs.items()
        for actual, prediction in predictions
    ]
    return write_extracts(output_dir, prediction_log=rows)


def placements(output_dir, guarantees: dict[int, float], **tables: list[dict]) -> str:
    """Write extracts for placements that start on 2024-03-01, each in its own container."""
    ids = {"frozen_content_id": 1, "creative_id": 1}
    schedule = {
        "start_date": "2024 03 01 00:00:00",
        "weblab": "missing",
        "container_type": "home",
    }
    return write_extracts(
        output_dir,
        placement_metadata=[
            ids | {"frozen_placement_id": pid, "guarantee_percentage": pct}
            for pid, pct in guarantees.items()
        ],
        placement_properties=[
            schedule
            | {
                "property_line": pid,
                "frozen_placement_id": pid,
                "container_id": f"c{pid}",
            }
            for pid in guarantees
        ],
        content_metadata=[ids],
        creative_metadata=[ids],
        **tables,
    )


def hours(*records: tuple[int, int, int]) -> list[dict]:
    """Build hourly metric rows from (placement ID, age in hours, impressions) tuples."""
    return [
        {
            "hour_line": line_no,
            "frozen_placement_id": placement_id,
            "metrics_hour": f"2024 03 {1 + age // 24:02d} {age % 24:02d}:00:00",
            "impressions": impressions,
        }
        for line_no, (placement_id, age, impressions) in enumerate(records)
    ]


def make_daily_metric_rows(*placement_ids: int) -> list[dict]:
    return [
        {
            "metric_line": line_no,
            "extract_name": "week",
            "frozen_placement_id": placement_id,
            "impressions": 1,
        }
        for line_no, placement_id in enumerate(placement_ids)
    ]


def test_confusion_matrix_is_square_over_all_classes(spark):
    counts = {(0, 0): 2, (0, 3): 1, (1, 0): 1, (1, 2): 1, (2, 2): 1}
    expected = [
        ("r", actual, pred, counts.get((actual, pred), 0))
        for actual in range(4)
        for pred in range(4)
    ]
    assert (
        values(
            metrics.build_confusion_matrix(
                metrics.rollup_confusion_cells(cells(spark), ["run"]), ["run"]
            )
        )
        == expected
    )


def test_classification_report(spark):
    assert values(
        metrics.build_classification_report(cells(spark), ["run"]).drop("run")
    ) == approx_rows(
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3),
            ("1", 0, 0, 0, 2),
            ("2", 1 / 2, 1, 2 / 3, 1),
            ("3", 0, 0, 0, 0),
            ("accuracy", 1 / 2, 1 / 2, 1 / 2, 6),
            ("macro avg", 7 / 24, 5 / 12, 1 / 3, 6),
            ("weighted avg", 5 / 12, 1 / 2, 4 / 9, 6),
        ]
    )


def test_mean_chunk_accuracy_differs_from_pooled_accuracy(spark):
    accuracy_df = metrics.accuracy(cells(spark), ["run", "chunk"])
    assert values(accuracy_df) == [("r", 1, 5, 2, 0.4), ("r", 2, 1, 1, 1.0)]
    assert values(
        metrics.summarize_chunk_accuracy(accuracy_df, ["run"])
    ) == approx_rows([("r", 2, 6, 0.7, 0.5)])


def test_regression_metrics_with_varying_and_constant_labels(spark):
    scored_df = make_df(
        spark,
        run="aaaabb",
        actual=[1, 1, 4, None, 5, 5],
        prediction=[0.0, 2.0, 5.0, 9.0, 5.0, 7.0],
    )
    assert values(
        metrics.compute_regression_metrics(scored_df, ["run"])
    ) == approx_rows([("a", 3, 1.0, 0.5), ("b", 2, 2.0, None)])
    varying_df, constant_df = (
        metrics.prediction_ranges(scored_df.where(scored_df.run == run)) for run in "ab"
    )
    assert values(varying_df) == [(1, 2, 0.0, 2.0, 2.0), (4, 1, 5.0, 5.0, 1.0)]
    assert (
        metrics.compute_r2_from_ranges(varying_df),
        metrics.compute_r2_from_ranges(constant_df),
    ) == (0.5, None)


def test_decision_threshold_handles_ties_negative_zero_and_all_positive_run(
    either_spark, tmp_path
):
    data_dir = write_prediction_log(
        tmp_path, a=[(2, 0.9), (1, 0.5), (0, 0.5), (0, 0.0), (0, -0.0)], b=[(1, 3.0)]
    )
    assert values(
        evaluation.choose_decision_threshold(either_spark, data_dir)
    ) == approx_rows(
        [
            ("a", 0.0, 2, 3, 2 / 5, 1, 1, 5.5 / 6, False),
            ("a", 0.5, 2, 1, 2 / 3, 1, 1 / 3, 5.5 / 6, False),
            ("a", 0.9, 1, 0, 1, 1 / 2, 0, 5.5 / 6, True),
            ("b", 3.0, 1, 0, 1, 1, None, None, True),
        ]
    )
    stricter_df = evaluation.choose_decision_threshold(
        either_spark, data_dir, least_positive=2
    )
    assert values(stricter_df.select("run_name", "auc").distinct()) == [
        ("a", 1.0),
        ("b", None),
    ]


def test_saved_run_accuracy_is_not_overwritten(spark, tmp_path, work_dir):
    evaluation.accuracy_by_chunk(
        spark, write_prediction_log(tmp_path / "first", a=[(1, 1.0)]), work_dir
    )
    rerun_df = evaluation.accuracy_by_chunk(
        spark,
        write_prediction_log(tmp_path / "later", a=[(1, 0.0)], b=[(1, 0.0)]),
        work_dir,
    )
    assert values(rerun_df.select("run_name", "accuracy")) == [("a", 1.0), ("b", 0.0)]


def test_trend_requires_two_distinct_ages(spark, tmp_path):
    hourly_rows = hours((1, 0, 1), (1, 1, 5), (1, 2, 3), (2, 4, 7), (2, 4, 9))
    trends_df = fit_placement_trends(
        spark, placements(tmp_path, {1: 0.0, 2: 0.0}, hourly_metrics=hourly_rows)
    )
    assert values(trends_df) == approx_rows([(1, 3, 1.0, 2.0), (2, 2, None, None)])


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        # 5 + 2 * guarantee + 3 * age, with residuals of +1 and -1.
        ([(1, 0, 6), (1, 2, 10), (2, 0, 24), (2, 2, 32)], (4, 5, 2, 3, 1)),
        # The features are collinear (age = guarantee / 5), so the coefficients are not identifiable.
        ([(1, 0, 6), (1, 0, 10), (2, 2, 24), (2, 2, 32)], (4, None, None, None, None)),
    ],
)
def test_least_squares_on_two_features(spark, tmp_path, lines, expected):
    data_dir = placements(tmp_path, {1: 0.0, 2: 10.0}, hourly_metrics=hours(*lines))
    assert values(fit_two_feature_model(spark, data_dir)) == approx_rows([expected])


def test_reports_container_seen_only_in_validation(spark, tmp_path):
    data_dir = placements(
        tmp_path,
        {1: 0.0, 2: 0.0},
        placement_metrics=make_daily_metric_rows(1, 1, 1, 1, 1, 1, 2, 2),
    )
    assert values(unseen_validation_categories(spark, data_dir, chunk_size=1)) == [
        ("container_id", "c2", 2, 1, 7)
    ]


def test_join_audit_counts_dropped_and_added_rows(spark, tmp_path):
    data_dir = placements(
        tmp_path,
        {1: 0.0, 2: 0.0},
        placement_metrics=make_daily_metric_rows(1, 1, 2, 3, 9),
    )
    property_rows = [
        {"property_line": line_no, "frozen_placement_id": pid}
        for line_no, pid in enumerate([1, 1, 2, 3])
    ]
    audit_df = join_audit(
        spark,
        write_extracts(
            tmp_path / "changed", data_dir, placement_properties=property_rows
        ),
    )
    assert values(audit_df.drop("joined_table")) == [
        (1, 5, 1, 2, 6),
        (2, 6, 1, 0, 5),
        (3, 5, 0, 0, 5),
        (4, 5, 0, 0, 5),
    ]


def test_impressions_are_grouped_by_age_in_whole_days(spark, tmp_path):
    hourly_rows = hours((1, 0, 9), (2, 23, 10), (1, 24, 4))
    by_age_df = impressions_by_placement_age(
        spark, placements(tmp_path, {1: 0.0, 2: 0.0}, hourly_metrics=hourly_rows)
    )
    assert values(by_age_df) == [
        ("home", 0, 2, 2, 19, 9.5, 0.5),
        ("home", 1, 1, 1, 4, 4.0, 1.0),
    ]


def test_vocabulary_coverage_with_stale_container_list(spark, tmp_path):
    data_dir = placements(
        tmp_path,
        {1: 0.0, 2: 0.0},
        hourly_metrics=hours((1, 0, 1), (2, 0, 1), (2, 1, 1)),
        content_language=[{"frozen_content_id": 1, "language_code": "en"}],
        known_containers=[
            {"container_id": name} for name in ("c1", "c1", "retired", "closed", None)
        ],
    )
    coverage_df = vocabulary_coverage(spark, data_dir).where(
        "column_name = 'container_id'"
    )
    assert values(coverage_df) == [("container_id", 3, 3, 2, 1, 2)]
