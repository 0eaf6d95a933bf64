"""Tests for incremental boosting stages with too many examples to train on as feature vectors."""

import numpy as np

from slotcast.models import growing
from slotcast.models.boosting import Boosting
from slotcast.models.examples import Features
from slotcast.models.growing import (
    LOGISTIC_LOSS,
    SQUARED_LOSS,
    IncrementalModel,
    Loss,
    softmax_loss,
)
from slotcast.sources.files import Location

TARGET_EXPR = "(size * 3 + pmod(hash(colour), 7) + pmod(hash(id, 9), 30))"


def assert_binned_fit_matches_vector_fit(
    spark, base_dir, monkeypatch, loss: Loss, label_expr: str
) -> None:
    df = spark.range(2 * 4_321).selectExpr(
        "id", "sin(id) AS size", "string(pmod(hash(id, 2), 9)) AS colour"
    )
    df, original_fn = (
        df.selectExpr("*", f"{label_expr} AS target"),
        growing.fit_as_vectors,
    )

    def fit_and_predict(model_name: str) -> list:
        model = IncrementalModel(
            Location(spark, str(base_dir / model_name)),
            loss,
            Features(["size"], ["colour"]),
        )
        for stage in range(2):
            model.learn(
                str(stage),
                df.where(df.id % 2 == stage),
                "target",
                Boosting(2, 2),
                share=0.7,
            )
        return (
            model.predict_by_stage(df)
            .orderBy("id")
            .toArrow()["predictions"]
            .to_pylist()
        )

    expected = fit_and_predict("vectors")
    # Force binning only for stages with this row count, since other tests run concurrently.
    monkeypatch.setattr(
        growing,
        "fit_as_vectors",
        lambda count, width: count != 4_321 and original_fn(count, width),
    )
    np.testing.assert_allclose(fit_and_predict("bins"), expected, rtol=1e-9)


def test_binned_multiclass_stages_match_vector_fit(spark, tmp_path, monkeypatch):
    label_expr = f"int({TARGET_EXPR} > 14) + int({TARGET_EXPR} > 21)"
    assert_binned_fit_matches_vector_fit(
        spark, tmp_path, monkeypatch, softmax_loss(3), label_expr
    )


def test_binned_regression_stages_match_vector_fit(spark, tmp_path, monkeypatch):
    assert_binned_fit_matches_vector_fit(
        spark, tmp_path, monkeypatch, SQUARED_LOSS, TARGET_EXPR
    )


def test_binned_binary_stages_match_vector_fit(spark, tmp_path, monkeypatch):
    assert_binned_fit_matches_vector_fit(
        spark, tmp_path, monkeypatch, LOGISTIC_LOSS, f"int({TARGET_EXPR} > 17)"
    )
