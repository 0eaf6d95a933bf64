"""Incremental gradient boosting: each stage adds new trees and leaves the earlier ones unchanged."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.boosting import Boosting
from slotcast.models.examples import (
    Encoder,
    Features,
    fit_as_vectors,
    bin_training_examples,
    training_vectors,
    aggregate_weighted_examples,
)
from slotcast.models.forest import Forest, Node, StagedForests, score_forests
from slotcast.models.histograms import fit_boosted_forests
from slotcast.models.stages import FittedStage, load_pipeline, save_pipeline
from slotcast.operators.encoding import Vocabulary
from slotcast.session import cached, map_concurrently
from slotcast.sources.files import Location
from slotcast.sources.workspace import Output, scratch_scope

# Publish once the model has grown by this factor plus this many stages, so long runs write few pipeline versions.
_PUBLISH_GROWTH = 1.25
_PUBLISH_STAGES = 16


class Target(NamedTuple):
    """SQL expressions for one ensemble's regression target and sample weight."""

    value: str
    weight: str = "weight"


@dataclass(frozen=True)
class Loss:
    """A loss function, defined as SQL over an example's ``label`` and the model's cumulative ``scores`` array.

    The new trees for each score are fitted to the matching entry of ``targets``, then scaled by the step size in
    ``steps`` that minimizes ``cost``. ``outcome`` converts the scores into a prediction.
    """

    outcome: str
    targets: Sequence[Target]
    cost: str
    steps: Sequence[float]


def _newton_step(label: str, probability: str) -> Target:
    """Build the Newton step target, flooring the Hessian so that no example's step exceeds 4 in log-odds."""
    hessian = f"greatest({probability} * (1 - {probability}), abs({label} - {probability}) / 4, 1e-6)"
    return Target(f"({label} - {probability}) / {hessian}", f"weight * {hessian}")


# Including a step size of 0 ensures that a stage never increases the loss on its own training data.
_STEP_SIZES = (0.0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0)
_SIGMOID_SQL = "(1 / (1 + exp(-scores[0])))"
SQUARED_LOSS = Loss(
    "scores[0]",
    [Target("label - scores[0]")],
    "pow(label - scores[0], 2)",
    steps=(1.0,),
)
LOGISTIC_LOSS = Loss(
    outcome=_SIGMOID_SQL,
    targets=[_newton_step("label", _SIGMOID_SQL)],
    cost="greatest(scores[0], 0) + log1p(exp(-abs(scores[0]))) - label * scores[0]",
    steps=_STEP_SIZES,
)


def softmax_loss(classes: int) -> Loss:
    """Build the multiclass log loss for zero-based labels. Its outcome is the array of class probabilities."""
    sum_exp = " + ".join(
        f"exp(scores[{index}] - array_max(scores))" for index in range(classes)
    )
    log_sum_exp = f"(array_max(scores) + ln({sum_exp}))"
    probabilities = [
        f"exp(scores[{index}] - {log_sum_exp})" for index in range(classes)
    ]
    targets = [
        _newton_step(f"int(label = {index})", probability)
        for index, probability in enumerate(probabilities)
    ]
    return Loss(
        f"array({', '.join(probabilities)})",
        targets,
        f"{log_sum_exp} - scores[label]",
        _STEP_SIZES,
    )


@dataclass(frozen=True)
class Stage:
    """The forests trained on one batch of rows, one per score."""

    name: str
    boosting: Boosting
    forests: Sequence[Forest]

    def notes(self) -> dict[str, Any]:
        return {
            "name": self.name,
            "boosting": asdict(self.boosting),
            "forests": self.forests,
        }

    @classmethod
    def from_notes(cls, data: dict[str, Any]) -> "Stage":
        forests = [
            Forest(roots, [Node(*node) for node in nodes])
            for roots, nodes in data["forests"]
        ]
        return cls(data["name"], Boosting(**data["boosting"]), forests)


@dataclass(eq=False)
class StagedTrees(FittedStage):
    """Adds the combined ``prediction`` of all ``stages``, or null if there are none.

    Splits use column names and raw values, so this transformer scores rows without a preceding encoder.
    """

    spark: SparkSession
    features: Features
    loss: Loss
    stages: list[Stage]

    def __post_init__(self):
        super().__post_init__()
        self._forests = StagedForests(self.spark, self.features)
        self._forests.extend([stage.forests for stage in self.stages])

    def add(self, stage: Stage) -> None:
        self.stages.append(stage)
        self._forests.extend([stage.forests])

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add the cumulative raw ``scores`` used to compute the loss and the prediction."""
        initial_scores = F.array_repeat(F.lit(0.0), len(self.loss.targets))
        return rows.withColumn(
            "scores",
            F.coalesce(
                F.get(self._forests.running_scores(last_only=True), 0), initial_scores
            ),
        )

    def by_stage(self, rows: DataFrame) -> DataFrame:
        """Add a ``predictions`` array with the prediction after each stage."""
        scored_df = rows.withColumn("_history", self._forests.running_scores())
        predictions_sql = (
            f"transform(_history, scores -> {self.loss.outcome}) AS predictions"
        )
        return scored_df.selectExpr(*map(quoted, rows.columns), predictions_sql)

    def save_state(self, location: Location) -> None:
        self.features.save(location)
        (location / "loss.json").write_json(asdict(self.loss))
        (location / "stages.json").write_json(
            [stage.notes() for stage in self.stages], indent=None
        )

    @classmethod
    def load_state(cls, location: Location) -> "StagedTrees":
        loss_config = (location / "loss.json").read_json()
        loss = Loss(
            **loss_config
            | {"targets": [Target(*target) for target in loss_config["targets"]]}
        )
        stages = list(map(Stage.from_notes, (location / "stages.json").read_json()))
        return cls(location.spark, Features.load(location), loss, stages)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_sql = (
            f"get(transform(_history, scores -> {self.loss.outcome}), 0) AS prediction"
        )
        scored_df = dataset.withColumn(
            "_history", self._forests.running_scores(last_only=True)
        )
        return scored_df.selectExpr(*map(quoted, dataset.columns), prediction_sql)


class IncrementalModel:
    """A model persisted in a directory. Each stage is saved on completion, so reopening the model resumes training.

    If ``features`` is omitted, the model must already exist. Each stage one-hot encodes its own training rows, so it
    can learn categories that earlier stages never saw. Pass a ``vocabulary`` to fix the categories for all stages.
    The size of the scoring plan does not depend on the number of stages. Loading reads the latest published
    pipeline, then reads only the later stages individually.
    """

    def __init__(
        self,
        location: Location,
        loss: Loss,
        features: Features | None = None,
        vocabulary: Vocabulary | None = None,
    ):
        if features and features.codes:
            raise ValueError(
                "codes would differ from stage to stage; give them as numbers"
            )
        self._location = location
        self._loss = loss
        self._vocabulary = vocabulary
        columns_output = Output(location / "columns")
        self._pipelines = Output(location / "pipeline")
        if features and not columns_output.current():
            with columns_output.new_version() as version:
                features.save(version)
        self._features = Features.load(columns_output.require())
        if features and features.columns != self._features.columns:
            raise ValueError(
                f"the model in {location} was trained on other columns: {self._features.columns}"
            )
        stages: list[Stage] = []
        if version := self._pipelines.current():
            (published_model,) = load_pipeline(version).stages
            stages += published_model.stages
        self._published = len(stages)
        while version := self._stage_after(stages).current():
            stages.append(Stage.from_notes((version / "stage.json").read_json()))
        if any(len(stage.forests) != len(loss.targets) for stage in stages):
            raise ValueError(
                f"the model in {location} was trained for another number of classes"
            )
        self._trees = StagedTrees(location.spark, self._features, loss, stages)

    @property
    def stages(self) -> list[str]:
        """The stage names, in training order."""
        return [stage.name for stage in self._trees.stages]

    def learn(
        self,
        name: str,
        rows: DataFrame,
        label: str,
        boosting: Boosting,
        weight: str | None = None,
        share: float = 1.0,
    ) -> None:
        """Fit a new stage to the residuals on ``rows``. Do nothing if ``name`` already exists or ``rows`` is empty.

        ``share`` is a shrinkage factor for the stage's update; lower values retain more of the existing model.
        Raises ``ValueError`` if ``name`` was already trained with different boosting settings.
        """
        if existing_stage := next(
            (stage for stage in self._trees.stages if stage.name == name), None
        ):
            if existing_stage.boosting != boosting:
                raise ValueError(
                    f"{self._location} learned {name!r} with other settings: {existing_stage.boosting}"
                )
            return
        targets = self._loss.targets
        spark = rows.sparkSession
        examples = self._trees.with_scores(
            aggregate_weighted_examples(
                rows, self._features, label, len(targets) > 1, weight
            )
        )
        target_columns = {
            f"_target{index}": F.expr(target.value)
            for index, target in enumerate(targets)
        }
        weight_columns = {
            f"_weight{index}": F.expr(target.weight)
            for index, target in enumerate(targets)
        }
        with scratch_scope(), cached(
            examples.withColumns(target_columns | weight_columns)
        ) as scored_df:
            count, *totals = scored_df.select(
                F.count("*"), *map(F.sum, weight_columns)
            ).first()
            if not count:
                return
            if self._vocabulary:
                encoder = Encoder(self._features, self._vocabulary)
            else:
                min_leaf_weights = {
                    column: boosting.min_leaf_share * total
                    for column, total in zip(weight_columns, totals)
                }
                encoder = Encoder.fit(scored_df, self._features, min_leaf_weights)
            if fit_as_vectors(count, encoder.width):
                with training_vectors(scored_df, encoder, count) as vectors:
                    ensembles = map_concurrently(
                        spark,
                        lambda index: _fit(vectors, index, boosting),
                        range(len(targets)),
                    )
                    step_size = share * self._best_step(
                        reduce(
                            lambda df, ensemble: ensemble.transform(df),
                            ensembles,
                            vectors,
                        )
                    )
            else:
                weight_totals = dict(zip(weight_columns, totals))
                with bin_training_examples(
                    scored_df,
                    encoder,
                    count,
                    list(target_columns),
                    weight_totals,
                    len(targets),
                    boosting.seed,
                ) as binned:
                    ensembles = fit_boosted_forests(
                        binned,
                        encoder,
                        boosting,
                        [(index, None) for index in range(len(targets))],
                    )
                updates_df = scored_df.withColumn(
                    "_moves", score_forests(spark, ensembles, self._features)
                )
                update_columns = {
                    f"_move{index}": updates_df["_moves"][index]
                    for index in range(len(targets))
                }
                step_size = share * self._best_step(
                    updates_df.withColumns(update_columns)
                )
            stage = Stage(
                name,
                boosting,
                [Forest.of(ensemble, encoder, step_size) for ensemble in ensembles],
            )
        with self._stage_after(self._trees.stages).new_version() as version:
            (version / "stage.json").write_json(stage.notes(), indent=None)
        self._trees.add(stage)
        if (
            len(self._trees.stages)
            >= _PUBLISH_GROWTH * self._published + _PUBLISH_STAGES
        ):
            self.publish()

    def publish(self) -> None:
        """Save all stages as a new Spark ML pipeline version in the ``pipeline`` directory, unless it is up to date."""
        if len(self._trees.stages) > self._published:
            with self._pipelines.new_version() as version:
                save_pipeline(PipelineModel([self._trees]), version)
            self._published = len(self._trees.stages)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the combined ``prediction`` of all stages, or null if none has been trained yet."""
        return self._trees.transform(rows)

    def predict_by_stage(self, rows: DataFrame) -> DataFrame:
        """Add a ``predictions`` array with the prediction after each stage."""
        return self._trees.by_stage(rows)

    def _stage_after(self, stages: Sequence[Stage]) -> Output:
        return Output(self._location / f"stage-{len(stages) + 1:06d}")

    def _best_step(self, examples: DataFrame) -> float:
        """Line search for the step size with the lowest loss, given the current ``scores`` and each ensemble's update."""
        if len(self._loss.steps) == 1:
            return self._loss.steps[0]
        updated_scores_sql = ", ".join(
            f"scores[{index}] + step * _move{index}"
            for index in range(len(self._loss.targets))
        )
        candidates_df = examples.withColumn(
            "step", F.explode(F.lit(list(self._loss.steps)))
        )
        candidates_df = candidates_df.withColumn(
            "scores", F.expr(f"array({updated_scores_sql})")
        )
        costs_df = candidates_df.groupBy("step").agg(
            F.expr(f"float(sum(weight * ({self._loss.cost}))) AS cost")
        )
        return min((row.cost, row.step) for row in costs_df.collect())[1]


def _fit(
    vectors: DataFrame, output_index: int, boosting: Boosting
) -> GBTRegressionModel:
    column_prefixes = {
        "labelCol": "_target",
        "weightCol": "_weight",
        "predictionCol": "_move",
    }
    column_params = {
        param: f"{prefix}{output_index}" for param, prefix in column_prefixes.items()
    }
    return GBTRegressor(**boosting.parameters() | column_params).fit(vectors)
