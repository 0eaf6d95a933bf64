"""Allow or block URLs by explicit rules and by a tree of path templates, with built-in functions only.

The paths of a host form a tree. Numbers, long ids and rare segments become wildcards, and sibling
branches that lean the same way are merged unless their labels differ significantly. A template is rejected
if its smoothed share of bad labels is high enough, and with it all its URLs, whether they are labelled or not.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.joins import skew_join
from slotcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = "(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"


class UrlRule(NamedTuple):
    """A verdict for the URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How templates are formed and judged.

    A segment stays literal if ``min_support`` URLs of the host have it at that depth. A branch leans
    ``{good}`` with under a third of bad labels, ``{bad}`` with over two thirds, and else ``{mixed}``. It takes that
    name if its share is within ``merge_z`` standard errors of the other siblings that lean so. The share
    of a template is smoothed by ``smoothing`` labels at the host's share, and that in turn towards
    ``prior``. A template with a label is rejected from a smoothed share of ``reject_purity``.
    """

    min_support: int = 3
    merge_z: float = 1.96
    smoothing: float = 4.0
    prior: float = 0.2
    reject_purity: float = 0.8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _url_part(url, 2)


def url_contains_term(url: Column, terms: Iterable[str]) -> Column:
    """Whether one of ``terms`` stands in the URL as a word of its own."""
    return url.rlike(f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row of ``pages``.

    The longest rule that fits decides, and of equally long ones the first. Without one, the template
    does. ``is_bad`` is a page's label, null if it has none; the verdict of a rule then stands in. Good
    pages must be labelled as readily as bad ones, since a template with only bad labels looks wholly bad.

    A URL that is null or lacks ``://`` has an empty host and path. Repeated rows each count and each
    get a row, whatever their ``page_id``. Other columns are ignored; no rows give no rows.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
        )
    url = F.col("url").cast("string")
    label = F.lit(is_bad).cast("boolean")
    urls = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        label.alias("label"),
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _LONG_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    urls = materialize(
        urls.select(
            "*", shape.alias("shape"), F.inline(F.array(_match_longest_rule(rules)))
        )
    )

    bad = F.coalesce("label", F.col("verdict") == BLOCK)
    counts = (
        F.count("*").alias("urls"),
        F.count(bad).alias("labelled"),
        F.count_if(bad).alias("bad"),
    )
    leaves = materialize(
        urls.groupBy("host", "shape")
        .agg(*counts)
        .withColumn("leaf", F.monotonically_increasing_id())
    )
    templates = _merge_similar_branches(_build_path_tree(leaves, tree), tree)
    judged = materialize(
        _with_purity(materialize(leaves.join(templates, "leaf")), tree)
    )

    verdict = F.coalesce(
        "verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    joined = skew_join(urls, judged, ["host", "shape"])
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def outcome(name: str | None, verdict: str | None) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("verdict"),
        )

    def fits(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    ordered = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fitting = (
        F.when(fits(rule), outcome(rule.host + rule.path, rule.verdict))
        for rule in ordered
    )
    return F.coalesce(*fitting, outcome(None, None))


def _label_sums(prefix: str = "") -> list[Column]:
    return [
        F.sum(name).cast("double").alias(prefix + name) for name in ("labelled", "bad")
    ]


def _build_path_tree(leaves: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """A row for each segment of each path shape, with the ids of its node in the tree and of the parent."""
    segments = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    steps = materialize(
        leaves.select(
            "leaf",
            F.xxhash64("host").alias("site"),
            "urls",
            "labelled",
            "bad",
            segments,
        )
    )
    place = ["site", "depth", "segment"]
    common = (
        steps.groupBy(*place)
        .agg((F.sum("urls") >= tree.min_support).alias("common"))
        .where("common")
    )
    stays = F.col("common") | (F.col("segment") == "")
    general = skew_join(steps, common, place, "left", "leaf")
    general = general.withColumn(
        "segment", F.when(stays, F.col("segment")).otherwise("*")
    )
    # A node's id combines the hashes of the steps that lead to it, so a deep path costs no more than its length.
    node = F.bit_xor(F.xxhash64(*place)).over(
        Window.partitionBy("leaf").orderBy("depth")
    )
    return materialize(
        general.withColumn("node", node).withColumn(
            "parent", F.col("node").bitwiseXOR(F.xxhash64(*place))
        )
    )


def _merge_similar_branches(steps: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The template of each leaf. A branch without labels shows no likeness to any other, and stays apart."""
    branches = (
        steps.where("labelled > 0 AND segment != ''")
        .groupBy("parent", "node")
        .agg(*_label_sums())
    )
    leaning = "CASE WHEN 3 * bad < labelled THEN '{good}' WHEN 3 * bad > 2 * labelled THEN '{bad}' ELSE '{mixed}' END"
    branches = branches.withColumn("wildcard", F.expr(leaning))
    families = branches.groupBy("parent", "wildcard").agg(*_label_sums("family_"))
    compared = skew_join(branches, families, ["parent", "wildcard"], spread_by="node")
    own = F.col("labelled")
    others = F.nullifzero(F.col("family_labelled") - F.col("labelled"))
    pooled = F.col("family_bad") / F.col("family_labelled")
    gap = F.col("bad") / own - (F.col("family_bad") - F.col("bad")) / others
    similar = F.abs(gap) <= tree.merge_z * F.sqrt(
        pooled * (1 - pooled) * (1 / own + 1 / others)
    )
    merged = compared.where(similar).select("node", "wildcard")
    path = F.sort_array(
        F.collect_list(
            F.struct("depth", F.coalesce("wildcard", "segment").alias("segment"))
        )
    )
    renamed = skew_join(steps, merged, "node", "left", "leaf")
    return renamed.groupBy("leaf").agg(
        F.array_join(path["segment"], "/").alias("template")
    )


def _with_purity(leaves: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    def smoothed(prefix: str, towards: Column) -> Column:
        bad = F.col(f"{prefix}bad")
        labelled = F.col(f"{prefix}labelled")
        return F.coalesce(
            F.try_divide(bad + tree.smoothing * towards, labelled + tree.smoothing),
            towards,
        )

    templates = leaves.groupBy("host", "template").agg(*_label_sums())
    hosts = leaves.groupBy("host").agg(*_label_sums("host_"))
    purity = smoothed("", smoothed("host_", F.lit(tree.prior)))
    rejected = (F.col("labelled") > 0) & (purity >= tree.reject_purity)
    judged = skew_join(templates, hosts, "host", spread_by="template")
    judged = judged.select(
        "host", "template", purity.alias("purity"), rejected.alias("rejected")
    )
    return skew_join(
        leaves.select("host", "shape", "template"),
        judged,
        ["host", "template"],
        spread_by="shape",
    )
