"""A small multilayer perceptron for binary classification."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.stages import FittedStage, save_pipeline
from slotcast.operators.cleaning import Scaler
from slotcast.operators.encoding import Vocabulary
from slotcast.operators.splits import DEFAULT_SEED
from slotcast.sources.files import Location

HIDDEN_LAYERS = (14, 10)
EPOCHS = 15


@dataclass(eq=False)
class CategoryCodes(FittedStage):
    """Pipeline stage that label-encodes the ``vocabulary`` columns in place. Null and unseen values map to -1."""

    vocabulary: Vocabulary

    def save_state(self, location: Location) -> None:
        self.vocabulary.save(location)

    @classmethod
    def load_state(cls, location: Location) -> "CategoryCodes":
        return cls(Vocabulary.load(location))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.encode(
            dataset, {name: name for name in self.vocabulary.sizes}
        )


@dataclass(eq=False)
class Perceptron(FittedStage):
    """MLP with standardized inputs, sigmoid layers and log loss. ``network`` is None if the training set was empty."""

    scaler: Scaler
    network: MultilayerPerceptronClassificationModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        hidden_layers: Sequence[int] = HIDDEN_LAYERS,
        epochs: int = EPOCHS,
    ) -> "Perceptron":
        """Train on the binary (0 or 1) ``label`` column. Each epoch is one full-batch L-BFGS iteration."""
        scaler = Scaler.fit(df, input_cols, has_nulls=False)
        if df.isEmpty():
            return cls(scaler, None)
        estimator = MultilayerPerceptronClassifier(
            layers=[len(input_cols), *hidden_layers, 2],
            maxIter=epochs,
            seed=DEFAULT_SEED,
        )
        return cls(
            scaler,
            estimator.setPredictionCol("")
            .setRawPredictionCol("")
            .fit(_with_feature_vectors(df, scaler)),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` and the ``predicted`` label."""
        return self.transform(df)

    def save(self, location: Location, vocabulary: Vocabulary | None = None) -> None:
        """Save the model as a pipeline, preceded by a label-encoding stage if ``vocabulary`` is given."""
        save_pipeline(
            PipelineModel([CategoryCodes(vocabulary), self] if vocabulary else [self]),
            location,
        )

    def save_state(self, location: Location) -> None:
        self.scaler.save(location)
        if self.network is not None:
            self.network.write().session(location.spark).save(
                (location / "network").path
            )

    @classmethod
    def load_state(cls, location: Location) -> "Perceptron":
        network_location = location / "network"
        network = (
            MultilayerPerceptronClassificationModel.load(network_location.path)
            if network_location.exists()
            else None
        )
        return cls(Scaler.load(location), network)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.network is None:
            scored_df = dataset.withColumn("probability", F.expr("double(NULL)"))
        else:
            inputs = map(self.scaler.scaled, self.scaler.means)
            scored_df = dataset.withColumn(
                "probability", _predict_probability(self.network, inputs)
            )
        return scored_df.selectExpr(
            *map(quoted, dataset.columns),
            "probability",
            "int(probability > 0.5) AS predicted"
        )


def _predict_probability(
    network: MultilayerPerceptronClassificationModel, inputs: Iterable[Column]
) -> Column:
    """Compute the positive-class probability in a vectorized UDF, since Spark ML rebuilds its matrices per row."""
    layers = []
    remaining_params = network.weights.toArray()
    for n_in, n_out in pairwise(network.getLayers()):
        weights, biases, remaining_params = np.split(
            remaining_params, [n_in * n_out, (n_in + 1) * n_out]
        )
        layers.append((weights.reshape(n_in, n_out, 1), biases[:, None]))

    @F.arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        activations = [column.to_numpy(zero_copy_only=False) for column in columns]
        with np.errstate(over="ignore"):
            for weights, biases in layers:
                # Avoid matmul, which could round identical rows differently depending on their position in the batch.
                logits = sum(map(np.multiply, weights, activations), biases)
                activations = 1 / (1 + np.exp(-logits))
            return pa.array(1 / (1 + np.exp(logits[0] - logits[1])))

    return predict_batch(*inputs)


def _with_feature_vectors(df: DataFrame, scaler: Scaler) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(scaler.scaled, scaler.means)))
    )
