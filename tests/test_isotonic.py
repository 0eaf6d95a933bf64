import numpy as np
import pytest

from slotcast.models.isotonic import MonotoneCurve
from slotcast.plans.calibration import apply_calibration, calibrate_scores
from tests.support import make_df, values, versions, write_extracts


def reference_isotonic_fit(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit by the max-min formula: at each index, max over start <= index of min over end >= index of the weighted mean."""
    cum_weights = np.append(0, weights.cumsum())
    cum_totals = np.append(0, totals.cumsum())
    size = len(weights)

    def min_mean(start: int, index: int) -> float:
        return (
            (cum_totals[index + 1 :] - cum_totals[start])
            / (cum_weights[index + 1 :] - cum_weights[start])
        ).min()

    return np.array(
        [
            max(min_mean(start, index) for start in range(index + 1))
            for index in range(size)
        ]
    )


@pytest.mark.parametrize("range_points", [1_000, 45, 8])
def test_per_group_fit_matches_max_min_formula(either_spark, range_points):
    rng = np.random.default_rng(0)
    x = np.arange(100.0)
    shapes = {
        "noisy": x + rng.normal(0, 25, 100),
        "falling": -x,
        "heavy end": np.append(x[:-1], -3_000),
        "ties": rng.integers(3, size=100) + x // 40,
        "waves": x + 30 * np.sin(x / 4),
    }
    weights = rng.integers(1, 9, 100)
    totals = np.concatenate([weights * means for means in shapes.values()])
    names = np.repeat(list(shapes), 100).tolist()
    points_df = make_df(
        either_spark, shape=names, x=np.tile(x, 5), n=np.tile(weights, 5), total=totals
    )
    curve = MonotoneCurve.fit(points_df, "x", "n", "total", ["shape"], range_points)
    for name, group in (
        curve.apply(points_df, "x", "fitted")
        .toPandas()
        .sort_values("x")
        .groupby("shape")
    ):
        np.testing.assert_allclose(
            group.fitted,
            reference_isotonic_fit(weights, weights * shapes[name]),
            atol=1e-9,
        )


def test_large_fit_stays_distributed_and_pools_outlier_across_ranges(spark):
    size, num_pooled = 1_000_000, 300_000
    pooled_mean = size - num_pooled - 0.5
    outlier = pooled_mean * num_pooled - sum(range(size - num_pooled, size - 1))
    points_df = spark.range(size).selectExpr(
        "id AS x", "1 AS n", f"IF(id = {size - 1}, {outlier}D, id) AS total"
    )
    steps_df = MonotoneCurve.fit(points_df, "x", "n", "total").steps
    unpooled_count_expr = "count_if(level = first AND first = last)"
    summary_df = steps_df.selectExpr(
        "count(*)", unpooled_count_expr, "max(level)", "max(last - first)"
    )
    assert summary_df.first() == (
        size - num_pooled + 1,
        size - num_pooled,
        pooled_mean,
        num_pooled - 1,
    )


def test_curve_interpolates_between_steps_and_clamps_out_of_range(spark):
    x = [0.0, 1, 2, 6, -1e308, 1e308]
    points_df = make_df(
        spark, run=["a"] * 4 + ["wide"] * 2, x=x, n=[1] * 6, total=[1, 4, 2, 7, 0, 2]
    )
    curve = MonotoneCurve.fit(points_df, "x", "n", "total", ["run"])
    cases = [
        ("a", -9.0, 1),
        ("a", -0.0, 1),
        ("a", 0.5, 2),
        ("a", 1.5, 3),
        ("a", 3, 4),
        ("a", 3, 4),
        ("a", 99, 7),
    ]
    cases += [("wide", 0, 1), ("a", None, None), ("other", 1, None), (None, 1, None)]
    runs, scores, expected = zip(*cases)
    df = make_df(spark, place=range(len(cases)), run=runs, level=scores, first=scores)
    assert values(curve.apply(df, "level", "fitted").select("place", "fitted")) == list(
        enumerate(expected)
    )


def test_saved_calibration_scores_new_data_with_fitted_positive_class(
    spark, tmp_path, work_dir
):
    def write_log(subdir: str, predictions: list[tuple[float, int | None]]) -> str:
        base_row = {
            "run_name": "run",
            "learning_type": "classification",
            "chunk_no": 1,
            "frozen_placement_id": 1,
        }
        rows = [
            base_row | {"prediction": score, "actual": actual}
            for score, actual in predictions
        ]
        return write_extracts(tmp_path / subdir, prediction_log=rows)

    calibrate_scores(
        spark,
        write_log("old", [(0.0, 1), (2.0, 1), (2.0, 2), (4.0, 3)]),
        work_dir,
        least_positive=2,
    )
    new_data_dir, (model_dir,) = write_log("new", [(1.0, None), (9.0, 0)]), versions(
        work_dir, "models/calibration"
    )
    assert values(
        apply_calibration(spark, new_data_dir, model_dir=str(model_dir)).select(
            "chance"
        )
    ) == [0.25, 1.0]
    with pytest.raises(FileNotFoundError):
        apply_calibration(spark, new_data_dir, model_dir=str(tmp_path / "absent"))
