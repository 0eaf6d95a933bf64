"""Gradient-boosted trees for count regression, binary classification and multiclass classification."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.binned import MAX_BINS
from slotcast.models.examples import (
    MIN_LEAF_SHARE,
    Encoder,
    TrainingExamples,
    Features,
    training_examples,
)
from slotcast.models.forest import Forest, Node, score_forests, score_narrowed_rows
from slotcast.models.histograms import fit_boosted_forests
from slotcast.models.stages import FittedStage, load_pipeline, save_pipeline
from slotcast.operators.encoding import Vocabulary
from slotcast.operators.splits import DEFAULT_SEED
from slotcast.session import map_concurrently
from slotcast.sources.files import Location


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    ``feature_share`` is the fraction of features considered at each split, and ``min_leaf_share``
    is the minimum fraction of the total training weight in a leaf.
    """

    trees: int = 10
    max_depth: int = 4
    learning_rate: float = 0.3
    feature_share: float = 0.3
    min_split_gain: float = 0.0
    seed: int = DEFAULT_SEED
    min_leaf_share: float = MIN_LEAF_SHARE

    def __post_init__(self):
        if self.trees < 1 or not 0 <= self.max_depth <= 30:
            raise ValueError(
                f"boosting needs at least one tree and a depth of 0 to 30: {self}"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                f"learning rate and feature share must be above 0 and at most 1: {self}"
            )
        if not 0 <= self.min_leaf_share < 0.5:
            raise ValueError(
                f"the least share of a leaf must be from 0 to under a half: {self}"
            )

    def parameters(self) -> dict[str, Any]:
        """Return the keyword arguments for a Spark ML GBT estimator."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            # Spark's gradients are twice the residuals, so halve the step size to match the learning rate.
            "stepSize": self.learning_rate / 2,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "minInfoGain": self.min_split_gain,
            "minWeightFractionPerNode": self.min_leaf_share,
            "maxBins": MAX_BINS,
            "seed": self.seed,
            "weightCol": "weight",
        }


@dataclass(eq=False)
class Ensembles(FittedStage):
    """Replaces the ``features`` vector column with ``prediction``, which is null if the training set was empty.

    A regressor has no ``classes`` and one member. A binary classifier has one member, trained with logistic loss,
    and adds ``probability``, the probability of class 1. A multiclass classifier has one member per class
    (one-vs-rest) and a null ``probability``.
    """

    boosting: Boosting
    classes: Sequence[int] | None
    members: Sequence[GBTClassificationModel | GBTRegressionModel]

    @classmethod
    def fit(cls, examples: TrainingExamples, boosting: Boosting) -> "Ensembles":
        classes = examples.classes
        vectors = examples.vectors

        def fit_one_vs_rest(positive_class: int) -> GBTClassificationModel:
            estimator = GBTClassifier(
                **boosting.parameters(), predictionCol=""
            ).setProbabilityCol("")
            return estimator.fit(
                vectors.selectExpr(
                    "features", "weight", f"double(label = {positive_class}) AS label"
                )
            )

        if classes is None:
            members = (
                [GBTRegressor(**boosting.parameters()).fit(vectors)]
                if examples.count
                else []
            )
        else:
            members = map_concurrently(
                vectors.sparkSession, fit_one_vs_rest, _get_ensemble_classes(classes)
            )
        return cls(boosting, classes, members)

    def summary(self) -> dict[str, Any]:
        return {
            "boosting": asdict(self.boosting),
            "classes": self.classes,
            "ensembles": len(self.members),
        }

    def save_state(self, location: Location) -> None:
        def save_member(index: int) -> None:
            self.members[index].write().session(location.spark).save(
                (location / f"trees-{index}").path
            )

        (location / "model.json").write_json(self.summary())
        map_concurrently(location.spark, save_member, range(len(self.members)))

    @classmethod
    def load_state(cls, location: Location) -> "Ensembles":
        summary = (location / "model.json").read_json()
        model_cls = (
            GBTRegressionModel if summary["classes"] is None else GBTClassificationModel
        )
        paths = [
            (location / f"trees-{index}").path for index in range(summary["ensembles"])
        ]
        return cls(
            Boosting(**summary["boosting"]),
            summary["classes"],
            map_concurrently(location.spark, model_cls.load, paths),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.classes is not None:
            scored = self._classify(dataset)
        elif self.members:
            scored = self._with_outputs(dataset, ["prediction"])
        else:
            scored = dataset.withColumn("prediction", F.expr("double(NULL)"))
        return scored.drop("features")

    def _with_outputs(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the regression prediction, or each member's margin, as ``output_cols``."""
        if self.classes is None:
            return (
                self.members[0]
                .transform(df)
                .withColumnRenamed("prediction", *output_cols)
            )
        for margin_col, ensemble in zip(output_cols, self.members):
            raw_df = ensemble.transform(df)
            df = raw_df.withColumn(
                margin_col, vector_to_array(raw_df.rawPrediction)[1]
            ).drop("rawPrediction")
        return df

    def _classify(self, df: DataFrame) -> DataFrame:
        if not self.members:
            only_class = self.classes[0] if self.classes else "NULL"
            return df.selectExpr(
                "*",
                f"double({only_class} = 1) AS probability",
                f"double({only_class}) AS prediction",
            )
        margin_cols = [f"_margin{index}" for index in range(len(self.members))]
        df = self._with_outputs(df, margin_cols)
        if len(self.classes) == 2:
            # Spark's margin is half the log-odds of the higher class.
            lower, higher = self.classes
            sigmoid = "1 / (1 + exp(-2 * _margin0))"
            probability = {higher: sigmoid, lower: f"1 - {sigmoid}"}.get(1, "0")
            prediction = f"IF({sigmoid} > 0.5, {higher}, {lower})"
        else:
            when_clauses = " ".join(
                f"WHEN {margin_col} THEN {label}"
                for margin_col, label in zip(margin_cols, self.classes)
            )
            probability = "NULL"
            prediction = f"CASE greatest({', '.join(margin_cols)}) {when_clauses} END"
        classified = df.selectExpr(
            "*",
            f"double({probability}) AS probability",
            f"double({prediction}) AS prediction",
        )
        return classified.drop(*margin_cols)


@dataclass(eq=False)
class ForestEnsembles(Ensembles):
    """Ensembles trained on binned examples.

    Their trees reference columns and values directly, so scoring does not need feature vectors.
    """

    members: Sequence[Forest]
    encoder: Encoder

    @classmethod
    def fit(cls, examples: TrainingExamples, boosting: Boosting) -> "ForestEnsembles":
        targets = [
            (0, positive_class)
            for positive_class in (
                [None]
                if examples.classes is None
                else _get_ensemble_classes(examples.classes)
            )
        ]
        members = (
            fit_boosted_forests(examples.binned, examples.encoder, boosting, targets)
            if targets
            else []
        )
        return cls(boosting, examples.classes, members, examples.encoder)

    def save_state(self, location: Location) -> None:
        (location / "model.json").write_json(self.summary())
        (location / "forests.json").write_json(self.members, indent=None)
        self.encoder.save_state(location)

    @classmethod
    def load_state(cls, location: Location) -> "ForestEnsembles":
        summary = (location / "model.json").read_json()
        forests = (location / "forests.json").read_json()
        members = [
            Forest(roots, [Node(*node) for node in nodes]) for roots, nodes in forests
        ]
        return cls(
            Boosting(**summary["boosting"]),
            summary["classes"],
            members,
            Encoder.load_state(location),
        )

    def _with_outputs(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        output_exprs = [
            f"_outputs[{index}] AS {name}" for index, name in enumerate(output_cols)
        ]
        if self.encoder.is_narrow(df):
            scored = df.withColumn(
                "_outputs",
                score_narrowed_rows(df.sparkSession, self.members, self.encoder),
            )
            return scored.selectExpr(*map(quoted, df.columns), *output_exprs)
        features = self.encoder.features
        backup_cols = {
            name: f"_text{index}" for index, name in enumerate(features.codes)
        }
        with_backups = df.selectExpr(
            "*",
            *(
                f"{quoted(name)} AS {backup_col}"
                for name, backup_col in backup_cols.items()
            ),
        )
        encoded = self.encoder.vocabulary.encode(
            with_backups, {name: name for name in backup_cols}
        )
        return encoded.withColumn(
            "_outputs", score_forests(df.sparkSession, self.members, features)
        ).selectExpr(
            *(
                f"{quoted(backup_cols.get(name, name))} AS {quoted(name)}"
                for name in df.columns
            ),
            *output_exprs,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model and its feature encoder, saved together as a Spark ML pipeline."""

    encoder: Encoder
    ensembles: Ensembles

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        label: str,
        boosting: Boosting,
        *,
        classify: bool,
        vocabulary: Vocabulary | None = None,
        weight: str | None = None,
    ) -> "BoostedTrees":
        """Fit on all rows of ``df``, weighted by the ``weight`` column if one is given."""
        min_leaf_share = boosting.min_leaf_share
        with training_examples(
            df,
            features,
            label,
            classify,
            vocabulary,
            weight,
            min_leaf_share,
            boosting.seed,
        ) as examples:
            return cls.from_examples(examples, boosting)

    @classmethod
    def from_examples(
        cls, examples: TrainingExamples, boosting: Boosting
    ) -> "BoostedTrees":
        ensembles_cls = ForestEnsembles if examples.binned else Ensembles
        return cls(examples.encoder, ensembles_cls.fit(examples, boosting))

    @property
    def boosting(self) -> Boosting:
        return self.ensembles.boosting

    @property
    def pipeline(self) -> PipelineModel:
        reads_raw_columns = isinstance(self.ensembles, ForestEnsembles)
        return PipelineModel(
            [self.ensembles] if reads_raw_columns else [self.encoder, self.ensembles]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column (a count or a class) and, for classifiers, a ``probability`` column."""
        return self.pipeline.transform(df)

    def save(self, location: Location) -> None:
        """Save the pipeline along with a human-readable feature list and model summary."""
        self.encoder.features.save(location)
        (location / "model.json").write_json(self.ensembles.summary())
        save_pipeline(self.pipeline, location)

    @classmethod
    def load(cls, location: Location) -> "BoostedTrees":
        *encoders, ensembles = load_pipeline(location).stages
        return cls(encoders[0] if encoders else ensembles.encoder, ensembles)


def _get_ensemble_classes(classes: Sequence[int]) -> Sequence[int]:
    """Return the classes that need their own ensemble. Binary classification only needs one for the higher class."""
    return classes if len(classes) > 2 else classes[1:]
