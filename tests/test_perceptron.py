"""Batch inference with the perceptron must match the probabilities from Spark ML's row-by-row scoring."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from slotcast.models.perceptron import Perceptron
from tests.support import assert_same_rows


def test_batch_inference_matches_spark_ml_probabilities_in_one_pass(spark):
    column_exprs = (
        "id % 7 AS size",
        "id % 11 AS age",
        "1 AS constant",
        "int(id % 7 + id % 11 > 8) AS label",
    )
    df = spark.range(1_003, numPartitions=2).selectExpr("id", *column_exprs)
    model = Perceptron.fit(df, ["size", "age", "constant"], epochs=5)
    scored_df = model.predict(df)
    assert (
        scored_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    features_df = df.withColumn(
        "features",
        array_to_vector(F.array(*map(model.scaler.scaled, model.scaler.means))),
    )
    expected = model.network.transform(features_df).select(
        "id", vector_to_array("probability")[1].alias("probability")
    )
    assert_same_rows(scored_df.select("id", "probability"), expected)
    assert scored_df.select("size", "age", "probability").distinct().count() == 77
