"""Select the number of boosting rounds by validation loss.

The first n trees of a boosted model are the model after n rounds, so one full-length fit and one
scoring pass produce the entire validation curve.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.examples import Features
from slotcast.models.forest import Forest, StagedForests
from slotcast.models.search import Ledger

CURVE_STEP = 10
# Probabilities are clipped this far from 0 and 1 to keep the log loss finite.
MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class ValidationCurve:
    """A fitted ``trial`` classifier and its mean log loss after each of the listed ``rounds``.

    ``train_losses`` and ``check_losses`` hold the training and validation losses. Each is None if
    its split is empty, and both are None if there is no training data.
    """

    trial: BoostedTrees
    rounds: Sequence[int]
    train_losses: Sequence[float] | None = None
    check_losses: Sequence[float] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        is_validation: Column,
        features: Features,
        boosting: Boosting,
        weight: str,
        step: int = CURVE_STEP,
        ledger: Ledger | None = None,
    ) -> "ValidationCurve":
        """Fit ``label`` on the training split and evaluate every ``step``-th round and the final round.

        ``df`` is read twice, so it should be materialized. ``ledger`` checkpoints the trial model for restarts.
        """
        if step < 1:
            raise ValueError(f"the curve needs a positive step, not {step}")
        train_df = df.where(~is_validation)
        fit_trial = partial(
            BoostedTrees.fit,
            train_df,
            features,
            "label",
            boosting,
            classify=True,
            weight=weight,
        )
        trial = ledger.model(boosting, "trial", fit_trial) if ledger else fit_trial()
        curve = cls(trial, [*range(step, boosting.trees, step), boosting.trees])
        if not trial.ensembles.classes:
            return curve
        scored_df = curve.with_chances(df, F.col("label"))
        points_df = scored_df.select(
            is_validation.alias("is_check"),
            weight,
            F.posexplode("curve").alias("place", "chance"),
        )
        # Floating-point sums depend on summation order, so round the loss to keep tie-breaking deterministic.
        log_loss = F.round(-F.sum(F.col(weight) * F.ln("chance")) / F.sum(weight), 12)
        losses: dict[bool, list[float]] = {}
        for is_validation_split, _, mean_loss in sorted(
            points_df.groupBy("is_check", "place").agg(log_loss).collect()
        ):
            losses.setdefault(is_validation_split, []).append(mean_loss)
        return replace(
            curve, train_losses=losses.get(False), check_losses=losses.get(True)
        )

    @property
    def best(self) -> Boosting:
        """Hyperparameters for the earliest round with the lowest validation loss, or the last round if unvalidated."""
        _, best_round = min(
            zip(self.check_losses or (), self.rounds), default=(None, self.rounds[-1])
        )
        return replace(self.trial.boosting, trees=best_round)

    def with_chances(self, df: DataFrame, target_class: Column) -> DataFrame:
        """Add ``curve``, the probability of ``target_class`` after each listed round (null without training data).

        With more than two classes, the one-vs-rest probabilities are normalized to sum to one.
        """
        encoder = self.trial.encoder
        ensembles = self.trial.ensembles
        if not ensembles.classes:
            return df.withColumn("curve", F.expr("CAST(NULL AS array<double>)"))
        # Spark's margin is half the log-odds.
        forests = [
            Forest.of(member, encoder, factor=2.0) for member in ensembles.members
        ]
        staged_forests = StagedForests(df.sparkSession, encoder.features)
        if forests:
            staged_forests.extend(
                [
                    [forest.part(*bounds) for forest in forests]
                    for bounds in pairwise([0, *self.rounds])
                ]
            )
        if len(forests) > 1:
            class_probs_sql = "transform(_scores, scores -> transform(scores, score -> 1 / (1 + exp(-score))))"
        elif forests:
            class_probs_sql = "transform(_scores, scores -> array(1 / (1 + exp(scores[0])), 1 / (1 + exp(-scores[0]))))"
        else:
            class_probs_sql = f"array_repeat(array(1D), {len(self.rounds)})"
        class_index = (
            F.array_position(F.lit(list(ensembles.classes)), target_class).cast("int")
            - 1
        )
        features_df = df.select(
            F.struct("*").alias("_row"),
            class_index.alias("_place"),
            *map(quoted, encoder.features.columns),
        )
        encoded_df = encoder.vocabulary.encode(
            features_df, {name: name for name in encoder.features.codes}
        )
        target_prob_sql = "try_divide(get(odds, _place), aggregate(odds, 0D, (total, own) -> total + own))"
        curve_sql = f"transform({class_probs_sql}, odds -> least(greatest({target_prob_sql}, {MIN_PROBABILITY}D), 1 - {MIN_PROBABILITY}D))"
        return encoded_df.withColumn(
            "_scores", staged_forests.running_scores()
        ).selectExpr("_row.*", f"{curve_sql} AS curve")
