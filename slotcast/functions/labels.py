"""Rules for deriving model labels from impression counts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 10
_MAX_CLASS_LABEL = float(2**63 - 1024)


def magnitude_class(impressions: Column, classes: int) -> Column:
    """Bucket by order of magnitude: 0 below 10, 1 below 100, etc. Larger counts and nulls go to the top class."""
    label = F.when(impressions < 10, 0)
    for magnitude in range(1, classes - 1):
        label = label.when(impressions < 10 ** (magnitude + 1), magnitude)
    return label.otherwise(classes - 1)


def one_based_class(impressions: Column) -> Column:
    """Return the number of digits (1 to 5), or 0 for larger counts and nulls."""
    return (magnitude_class(impressions, 6) + 1) % 6


def above_threshold(impressions: Column, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if ``impressions`` exceeds ``threshold``, otherwise 0 (including for nulls)."""
    return F.when(impressions > threshold, 1).otherwise(0)


LABEL_RULES: dict[str, Callable[[Column], Column]] = {
    "impressions": lambda impressions: impressions,
    "class2": partial(magnitude_class, classes=2),
    "class5": partial(magnitude_class, classes=5),
    "class6": partial(magnitude_class, classes=6),
    "class7": partial(magnitude_class, classes=7),
    "class_one_based": one_based_class,
    "above_threshold": above_threshold,
}


def label_by_rule(
    rule: str, impressions: Column, threshold: int = DEFAULT_THRESHOLD
) -> Column:
    """Apply the named label rule. Unknown names fall back to the two-class rule."""
    if rule == "above_threshold":
        return above_threshold(impressions, threshold)
    return LABEL_RULES.get(rule, LABEL_RULES["class2"])(impressions)


def class_count(rule: str) -> int:
    """Return the number of zero-indexed classes the named rule can produce."""
    if rule == "impressions":
        raise ValueError("the rule 'impressions' gives counts, not classes")
    return {"class5": 5, "class6": 6, "class7": 7, "class_one_based": 6}.get(rule, 2)


def nearest_class(prediction: Column) -> Column:
    """Round a non-null ``prediction`` to the nearest 64-bit integer, rounding half to even."""
    clamped = F.least(
        F.greatest(prediction, F.lit(-_MAX_CLASS_LABEL)), F.lit(_MAX_CLASS_LABEL)
    )
    return F.rint(clamped).cast("bigint")
