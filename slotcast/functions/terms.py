"""Polynomial expansion of numeric features."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

from pyspark.sql import Column


def expand_polynomial_terms(
    features: Mapping[str, Column], degree: int, separator: str = ""
) -> dict[str, Column]:
    """Return all polynomial terms of degree 1 to ``degree``, named after their factors: x, y, xx, xy, yy."""
    return {
        separator.join(factors): reduce(mul, (features[factor] for factor in factors))
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(features, term_degree)
    }
