"""Resample a corpus to target domain weights when each document's domain is only known as a probability.

A classifier gives document i the posterior p[i, d] for each domain d. At sampling rate r[i], its t[i] tokens
contribute an expected r[i] * t[i] * p[i, d] tokens to the domain. Projected gradient descent finds the rates,
between 0 and a maximum, that minimize the squared error between the expected totals and the targets.

Each step is a single aggregation over a narrow table, and only the per-domain totals are collected to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from math import isfinite

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import complex_literal
from slotcast.llm.corpus import filter_ids, select_id_and_text, deduplicate_by_id
from slotcast.llm.domain_classifier import DomainClassifier
from slotcast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Checkpoint interval. Each pass recomputes all steps since the rates were last materialized.
_STEPS_PER_TABLE = 8
_STEP_LENGTHS = (1, 4, 16, 64, 256)


@dataclass(frozen=True)
class MixtureConfig:
    """The target mixture: ``size`` times the input token count, split across domains according to ``weights``.

    Labelled domains missing from ``weights`` get zero weight. ``max_rate`` caps the expected number of copies of a
    document. The fit converges when a step reduces the root mean square of the per-domain relative errors by at
    most ``tolerance``, and fails if it has not converged after ``max_steps``.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 1e-3
    max_steps: int = 200

    def __post_init__(self):
        weights = self.weights.values()
        if not all(isfinite(weight) and weight >= 0 for weight in weights) or not any(
            weights
        ):
            raise ValueError(
                "the weights must be finite, not negative, and not all zero"
            )
        if min(self.size, self.max_rate, self.max_steps) <= 0:
            raise ValueError(
                "the size, the greatest rate and the number of steps must be positive"
            )


def compute_mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    config: MixtureConfig,
    classifier: DomainClassifier = DomainClassifier(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, per-domain ``posteriors``, ``rate`` and ``copies`` for each document.

    ``labels`` maps a subset of ``doc_id`` values to a ``domain``. ``copies`` is the rate, stochastically rounded using
    a hash of the id so that it is unbiased. A target domain with no labels gets no tokens, and its weight is
    redistributed to the other domains. Infeasible targets are approximated as closely as ``max_rate`` allows.

    A null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Null labels are ignored, and a document with several labels uses the smallest. Other columns are
    ignored, and empty input yields an empty result. Texts are never split: each is classified by a single task,
    using memory proportional to its length.
    """
    return _compute_rates(
        select_id_and_text(deduplicate_by_id(docs)), labels, config, classifier
    )


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    config: MixtureConfig,
    classifier: DomainClassifier = DomainClassifier(),
) -> DataFrame:
    """Resample ``docs``, emitting each row with all its columns ``copies`` times (see :func:`compute_mixing_rates`)."""
    docs = deduplicate_by_id(docs)
    rates_df = _compute_rates(select_id_and_text(docs), labels, config, classifier)
    sampled_df = materialize(rates_df.where("copies > 0").select("doc_id", "copies"))
    first_copies_df = filter_ids(docs, sampled_df)
    upsampled_df = sampled_df.where("copies > 1")
    if upsampled_df.isEmpty():
        return first_copies_df
    extra_ids_df = upsampled_df.select(
        F.explode(F.array_repeat("doc_id", F.expr("int(copies) - 1"))).alias("doc_id")
    )
    return first_copies_df.unionByName(
        filter_ids(docs, upsampled_df).join(extra_ids_df, "doc_id")
    )


def fit_rates(
    posteriors_df: DataFrame, weights: np.ndarray, config: MixtureConfig
) -> DataFrame:
    """Add a fitted ``rate`` column to a materialized table of ``n_tokens`` and ``posteriors``, ordered like ``weights``.

    Each domain's squared error is normalized by its available tokens, and each rate's update by its document's token
    count, so a step size of one never increases the error. A line search in the same pass also evaluates larger
    step sizes and picks the best.
    """
    (available_tokens,) = _expected_domain_tokens(
        posteriors_df, [F.lit(1.0)], len(weights)
    )
    weights = weights * (available_tokens > 0)
    scale = np.where(available_tokens > 0, available_tokens, 1)
    target_total = config.size * available_tokens.sum()
    targets = target_total * weights / (weights.sum() or 1)

    def rms_error(totals: np.ndarray) -> np.ndarray:
        return np.sqrt(
            ((totals - targets) ** 2 / scale).sum(axis=-1) / (target_total or 1)
        )

    initial_rate = float(min(config.size, config.max_rate))
    rates_df, totals = (
        posteriors_df.withColumn("rate", F.lit(initial_rate)),
        initial_rate * available_tokens,
    )
    for step in range(1, config.max_steps + 1):
        residuals = ((targets - totals) / scale).tolist()
        direction = F.expr(
            " + ".join(
                f"posteriors[{domain}] * ({residual!r}D)"
                for domain, residual in enumerate(residuals)
            )
        )
        candidate_rates = (
            F.col("rate") + step_size * direction for step_size in _STEP_LENGTHS
        )
        projected_rates = [
            F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(config.max_rate)))
            for rate in candidate_rates
        ]
        candidate_totals = _expected_domain_tokens(
            rates_df, projected_rates, len(weights)
        )
        best_idx = int(rms_error(candidate_totals).argmin())
        improvement, totals = (
            rms_error(totals) - rms_error(candidate_totals[best_idx]),
            candidate_totals[best_idx],
        )
        rates_df = rates_df.withColumn("rate", projected_rates[best_idx])
        if improvement <= config.tolerance:
            break
        if step % _STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df)
    else:
        raise ArithmeticError(
            f"the mixing rates were still moving after {config.max_steps} steps"
        )
    log.info(
        "expected words per domain after %d steps: %s; targets: %s",
        step,
        totals.round(),
        targets.round(),
    )
    return rates_df


def _compute_rates(
    docs: DataFrame,
    labels: DataFrame,
    config: MixtureConfig,
    classifier: DomainClassifier,
) -> DataFrame:
    domain_names = complex_literal(list(config.weights), "array<string>")
    domains_df = (
        labels.where("domain IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("domain").cast("string").alias("domain"))
    )
    # Index 0 represents all domains that are not in the target mixture.
    indexed_df = domains_df.withColumn(
        "domain", F.array_position(domain_names, F.col("domain"))
    )
    weights = np.array([0.0, *config.weights.values()])
    rates_df = fit_rates(
        materialize(classifier.posteriors(docs, indexed_df, len(weights))),
        weights,
        config,
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 32) / 2**32
    )
    posteriors = F.map_from_arrays(
        domain_names, F.slice("posteriors", 2, len(config.weights))
    ).alias("posteriors")
    return rates_df.select(
        "doc_id",
        "n_tokens",
        posteriors,
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )


def _expected_domain_tokens(
    posteriors_df: DataFrame, rates: list[Column], num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain for each candidate rate column."""
    token_cols = [
        (rate * F.col("n_tokens")).alias(f"words{rate_idx}")
        for rate_idx, rate in enumerate(rates)
    ]
    index_pairs = product(range(len(rates)), range(num_domains))
    sum_exprs = (
        f"coalesce(sum(words{rate_idx} * posteriors[{domain}]), 0)"
        for rate_idx, domain in index_pairs
    )
    return np.reshape(
        posteriors_df.select("posteriors", *token_cols).selectExpr(*sum_exprs).first(),
        (len(rates), num_domains),
    )
