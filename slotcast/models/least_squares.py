"""Exact, unregularized least squares on standardized numeric features and one-hot encoded categorical features.

The cardinality of a column such as the container grows with the data, so its coefficients do not
fit in a vector. They are *absorbed* as fixed effects: the normal equations are built on data demeaned
within each category, which leaves a small system for the other features (Frisch-Waugh-Lovell theorem).
Each category's effect is then its mean residual, stored in a DataFrame. If several columns are too large
for the system, the same equations are solved by conjugate gradient, which raises if it does not converge.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import complex_literal, quoted
from slotcast.functions.nulls import MISSING
from slotcast.functions.terms import expand_polynomial_terms
from slotcast.models.normal_equations import (
    compute_gram_matrix,
    build_least_norm_solver,
    sum_cross_products,
    solve_normal_equations,
)
from slotcast.operators.cleaning import Scaler
from slotcast.operators.encoding import Vocabulary
from slotcast.operators.joins import skew_join
from slotcast.session import together
from slotcast.sources.files import Location
from slotcast.sources.workspace import create_scratch_dir, materialize, write_table

# Approximate limit on indicators in the normal equations. At this size the matrix takes 128 MiB.
MAX_INDICATORS = 4_096
MAX_ITERATIONS = 1_000
# Convergence tolerance for the normal equations, relative to the target's total sum of squares.
_TOLERANCE = 1e-7
_EFFECT_SCHEMA = "category string, effect double, n bigint"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``weights`` holds the coefficients of the numeric terms, then of the ``vocabulary``'s indicators.

    ``effects`` holds a fixed-effects table for each high-cardinality column. Unseen values fall back to the
    table's mean from ``defaults``. These means make up the intercept, so an unseen value adds nothing beyond it.
    """

    scaler: Scaler
    degree: int
    vocabulary: Vocabulary
    weights: Sequence[float]
    effects: Mapping[str, DataFrame]
    defaults: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaler: Scaler,
        categorical_cols: Sequence[str],
        target: str,
        degree: int = 1,
        max_indicators: int = MAX_INDICATORS,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "LinearModel":
        """Regress ``target`` on the ``scaler``'s columns up to ``degree`` and on ``categorical_cols`` (null as 'missing')."""
        if not categorical_cols:
            raise ValueError("the model needs at least one category")
        terms = _build_polynomial_terms(scaler, degree)
        measures = terms | {"_target": df[target].cast("double")}
        prepared_df = cast_categories_to_string(
            df.withColumns(measures), categorical_cols
        )
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]
        # Pre-aggregate by the categorical columns. This loses the within-group scatter of the numeric
        # columns, which is recovered as the difference between two small cross-product matrices.
        groups_df, total_products = together(
            df.sparkSession,
            lambda: materialize(
                prepared_df.groupBy(*categorical_cols).agg(
                    F.expr("count(*) AS _n"), *sum_exprs
                )
            ),
            lambda: sum_cross_products(prepared_df, list(measures), divisor="1"),
        )
        (effect_cols, indicator_cols), between_products = together(
            df.sparkSession,
            lambda: _split_by_cardinality(groups_df, categorical_cols, max_indicators),
            lambda: sum_cross_products(groups_df, list(measures), divisor="_n"),
        )
        vocabulary = Vocabulary.fit(groups_df, indicator_cols)
        groups_df = vocabulary.with_indicators(
            groups_df, indicator_cols, first_position=len(terms)
        )
        solver_args = (
            groups_df,
            list(terms),
            sum(vocabulary.sizes.values()),
            total_products - between_products,
        )
        weights, effects = (
            _solve_by_absorption(*solver_args, *effect_cols)
            if len(effect_cols) == 1
            else _solve_conjugate_gradient(*solver_args, effect_cols, max_iterations)
        )
        defaults = {
            name: effect_df.selectExpr("sum(n * effect) / sum(n)").first()[0]
            for name, effect_df in effects.items()
        }
        return cls(scaler, degree, vocabulary, weights, effects, defaults)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return self.add_number_part(self.with_category_part(df))

    def with_category_part(self, df: DataFrame) -> DataFrame:
        """Add the categorical contribution to ``prediction``, which can be computed before numeric features are joined.

        Categorical columns are returned as strings, with nulls replaced by 'missing'.
        """
        indicator_cols = list(self.vocabulary.sizes)
        first_position = len(self.weights) - sum(self.vocabulary.sizes.values())
        scored_df = cast_categories_to_string(df, [*indicator_cols, *self.effects])
        scored_df = self.vocabulary.with_indicators(
            scored_df, indicator_cols, first_position
        )
        scored_df = scored_df.withColumn(
            "prediction", _sum_indicator_weights(self.weights)
        ).drop("ones", "width")
        for name, effect_df in self.effects.items():
            lookup_df = effect_df.selectExpr(
                f"category AS {quoted(name)}", "effect AS _effect"
            )
            scored_df = skew_join(scored_df, lookup_df, name, "left")
            effect = F.coalesce("_effect", F.lit(self.defaults[name]))
            scored_df = scored_df.withColumn(
                "prediction", scored_df.prediction + effect
            ).drop("_effect")
        return scored_df

    def add_number_part(self, df: DataFrame) -> DataFrame:
        """Add the numeric contribution to the partial ``prediction`` from :meth:`with_category_part`."""
        terms = _build_polynomial_terms(self.scaler, self.degree)
        prediction = F.expr(
            f"prediction + {_weighted_term_sum_sql(self.weights, terms)}"
        )
        return df.withColumns(terms).withColumn("prediction", prediction).drop(*terms)

    def save(self, location: Location) -> None:
        self.scaler.save(location)
        self.vocabulary.save(location)
        metadata = {
            "degree": self.degree,
            "weights": self.weights,
            "defaults": self.defaults,
        }
        (location / "model.json").write_json(metadata)
        for i, effect_df in enumerate(self.effects.values()):
            effect_df.write.parquet((location / f"effects-{i}").path)

    @classmethod
    def load(cls, location: Location) -> "LinearModel":
        metadata = (location / "model.json").read_json()
        reader = location.spark.read.schema(_EFFECT_SCHEMA)
        effect_cols = list(metadata["defaults"])
        effects = {
            name: reader.parquet((location / f"effects-{i}").path)
            for i, name in enumerate(effect_cols)
        }
        return cls(
            scaler=Scaler.load(location),
            vocabulary=Vocabulary.load(location),
            effects=effects,
            **metadata,
        )


def cast_categories_to_string(
    df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Cast the categorical columns to string and replace nulls with 'missing'."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce(string({quoted(name)}), '{MISSING}')")
            for name in categorical_cols
        }
    )


def _build_polynomial_terms(scaler: Scaler, degree: int) -> dict[str, Column]:
    expanded = expand_polynomial_terms(
        {name: scaler.scaled(name) for name in scaler.means}, degree, separator="*"
    )
    return {f"_term{i}": term for i, term in enumerate(expanded.values())}


def _split_by_cardinality(
    groups_df: DataFrame, categorical_cols: Sequence[str], max_indicators: int
) -> tuple[list[str], list[str]]:
    """Return the fixed-effect columns (at least one, highest cardinality first) and the columns to one-hot encode."""
    counts = groups_df.selectExpr(
        *(
            f"hll_sketch_estimate(hll_sketch_agg({quoted(name)}))"
            for name in categorical_cols
        )
    ).first()
    cardinalities = dict(zip(categorical_cols, counts))
    largest_col, *indicator_cols = sorted(
        categorical_cols, key=cardinalities.get, reverse=True
    )
    effect_cols = [largest_col]
    while sum(map(cardinalities.get, indicator_cols)) > max_indicators:
        effect_cols.append(indicator_cols.pop(0))
    return effect_cols, indicator_cols


def _weighted_term_sum_sql(weights: Sequence[float], terms: Iterable[str]) -> str:
    return " + ".join(
        ["0D", *(f"({weight!r}D) * {term}" for weight, term in zip(weights, terms))]
    )


def _sum_indicator_weights(weights: Sequence[float]) -> Column:
    weight_array = complex_literal(list(weights), "array<double>")
    return F.aggregate(
        "ones", F.lit(0.0), lambda acc, position: acc + weight_array[position]
    )


def _sum_fitted_values(weights: Sequence[float], terms: list[str]) -> Column:
    """Return the fitted contribution of the terms and indicators, summed over a group's rows."""
    return F.expr(_weighted_term_sum_sql(weights, terms)) + F.col(
        "_n"
    ) * _sum_indicator_weights(weights)


def _compute_category_means(
    groups_df: DataFrame, categorical_col: str, group_sum: Column
) -> DataFrame:
    """Return each category's row count ``n`` and, as ``effect``, the per-row mean of the pre-aggregated ``group_sum``."""
    by_category = groups_df.groupBy(F.col(categorical_col).alias("category"))
    return by_category.agg(
        (F.sum(group_sum) / F.sum("_n")).alias("effect"), F.sum("_n").alias("n")
    )


def _solve_by_absorption(
    groups_df: DataFrame,
    terms: list[str],
    num_indicators: int,
    within_scatter: np.ndarray,
    effect_col: str,
) -> tuple[list[float], dict[str, DataFrame]]:
    weights = solve_normal_equations(
        groups_df, terms, num_indicators, effect_col, within_scatter
    )
    return weights, {
        effect_col: materialize(
            _compute_category_means(
                groups_df,
                effect_col,
                F.col("_target") - _sum_fitted_values(weights, terms),
            )
        )
    }


def _solve_conjugate_gradient(
    groups_df: DataFrame,
    terms: list[str],
    num_indicators: int,
    within_scatter: np.ndarray,
    effect_cols: list[str],
    max_iterations: int,
) -> tuple[list[float], dict[str, DataFrame]]:
    """Solve by conjugate gradient, preconditioned by fitting the small system and each fixed effect separately.

    Each group stores its summed ``_residual``, plus the effect and search direction for each fixed-effect column.
    Convergence is tested on the residual of the normal equations, so slow progress is not mistaken for convergence.
    """
    gram = compute_gram_matrix(groups_df, terms, num_indicators, within_scatter)
    solve_small_system = build_least_norm_solver(gram[:-1, :-1], np.diag(gram)[:-1])
    target_mean, num_rows = groups_df.selectExpr(
        "sum(_target) / sum(_n)", "sum(_n)"
    ).first()
    threshold = _TOLERANCE * max(
        gram[-1, -1] - num_rows * target_mean**2, _TOLERANCE * gram[-1, -1]
    )
    effect_indices = range(len(effect_cols))
    term_slice = slice(len(terms))
    term_scatter = within_scatter[:-1, :-1]
    initial_state = {
        f"{name}{i}": F.lit(0.0)
        for name in ("_effect", "_direction")
        for i in effect_indices
    }
    initial_state |= {
        "_effect0": F.lit(target_mean),
        "_move": F.lit(0.0),
        "_residual": F.col("_target") - F.col("_n") * target_mean,
    }
    groups_df, scratch_dir = groups_df.withColumns(initial_state), None
    weights = np.zeros(len(gram) - 1)
    direction = np.zeros(len(gram) - 1)
    previous_norm_sq = np.inf

    for _ in range(max_iterations):
        residual_products = _compute_residual_products(groups_df, terms, len(weights))
        residual_products[term_slice] += (
            within_scatter[:-1, -1] - term_scatter @ weights[term_slice]
        )
        small_solution = solve_small_system(residual_products)
        previous_dir = scratch_dir
        scratch_dir = create_scratch_dir(groups_df.sparkSession)
        groups_df = write_table(
            _with_mean_residuals(groups_df, effect_cols), scratch_dir / "groups"
        )
        if previous_dir:
            previous_dir.remove()
        effects_fit = F.expr(" + ".join(f"_fit{i}" for i in effect_indices))
        fit, direction_fit = _sum_fitted_values(small_solution.tolist(), terms) + F.col(
            "_n"
        ) * effects_fit, F.col("_move")
        products = (
            F.sum(a * b / F.col("_n"))
            for a, b in (
                (fit, fit),
                (fit, direction_fit),
                (direction_fit, direction_fit),
            )
        )
        residual_norm_sq, *products = groups_df.select(
            F.sum(F.col("_residual") * effects_fit), *products
        ).first()
        residual_norm_sq += residual_products @ small_solution
        if residual_norm_sq <= threshold:
            totals = {
                name: F.expr(f"_n * _effect{i}") for i, name in enumerate(effect_cols)
            }
            return weights.tolist(), {
                name: materialize(_compute_category_means(groups_df, name, total))
                for name, total in totals.items()
            }

        beta, previous_norm_sq = (
            float(residual_norm_sq / previous_norm_sq),
            residual_norm_sq,
        )
        direction = small_solution + beta * direction
        step_size = float(
            residual_norm_sq
            / (
                np.dot(products, [1, 2 * beta, beta**2])
                + direction[term_slice] @ term_scatter @ direction[term_slice]
            )
        )
        weights = weights + step_size * direction
        new_directions = {
            f"_direction{i}": F.col(f"_fit{i}") + beta * F.col(f"_direction{i}")
            for i in effect_indices
        }
        new_effects = {
            f"_effect{i}": F.col(f"_effect{i}") + step_size * F.col(f"_direction{i}")
            for i in effect_indices
        }
        groups_df = groups_df.withColumns(
            new_directions | {"_move": fit + beta * direction_fit}
        ).drop(*(f"_fit{i}" for i in effect_indices))
        groups_df = groups_df.withColumns(
            new_effects | {"_residual": F.col("_residual") - step_size * direction_fit}
        )
    raise ArithmeticError(
        f"least squares did not converge in {max_iterations} iterations"
    )


def _compute_residual_products(
    groups_df: DataFrame, terms: list[str], num_features: int
) -> np.ndarray:
    """Return the dot product of the group residuals with each term and indicator."""
    term_entries_sql = ", ".join(
        f"({i}, _residual * {term} / _n)" for i, term in enumerate(terms)
    )
    array_type = "array<struct<position: int, value: double>>"
    entries_sql = f"inline(concat(CAST(array({term_entries_sql}) AS {array_type}), CAST(transform(ones, one -> (one, _residual)) AS {array_type})))"
    sums = np.zeros(num_features)
    for position, value in (
        groups_df.selectExpr(entries_sql).groupBy("position").sum("value").collect()
    ):
        sums[position] = value
    return sums


def _with_mean_residuals(groups_df: DataFrame, effect_cols: list[str]) -> DataFrame:
    joined_df = groups_df
    for i, name in enumerate(effect_cols):
        means_df = (
            _compute_category_means(groups_df, name, F.col("_residual"))
            .drop("n")
            .toDF(name, f"_fit{i}")
        )
        joined_df = skew_join(joined_df, means_df, name, keys_from=groups_df)
    return joined_df
