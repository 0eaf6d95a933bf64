import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotcast.llm.queries import URL_RULES, url_verdicts
from slotcast.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpora import by_id, lower, with_conflicting_columns, write_corpus
from tests.support import values

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "HTTP://WWW.Example.ORG/es/a?b=/c#d",
    "http://example.org",
    "http://example.org?x=/es/",
    "http://example.org/ES/1",
    "http://notexample.org/es/1",
    "http://example.org:80/es/1",
    "http://İ.com/de/\n1",
    "a://org/x://example.org/es/",
    "http://deep.example.net" + "/a" * 3_000,
]


def reference_rule_match(url: str | None) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = re.split("[?#]", after_scheme[len(host) :])[0], lower(host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule.host + longest_rule.path,
        longest_rule and longest_rule.verdict,
    )


def pages(spark, rows: list[tuple[str | None, bool | None]], ids=None):
    urls = pa.array([row[0] for row in rows], pa.string())
    labels = pa.array([row[1] for row in rows], pa.bool_())
    ids = pa.array(ids or range(len(rows)), pa.int64())
    return with_conflicting_columns(
        spark, pa.table({"page_id": ids, "url": urls, "bad": labels})
    )


def test_applies_longest_matching_rule_without_python_udf(spark, tmp_path):
    rows = write_corpus(
        tmp_path,
        "pages",
        [{"page_id": 900 + i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)],
    )
    result_df = url_verdicts(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    results = by_id(result_df)
    assert len(results) == len(rows)
    for row in rows:
        host, path, rule, verdict = reference_rule_match(row["url"])
        actual = results[row["page_id"]]
        assert (actual["host"], actual["path"], actual["rule"]) == (host, path, rule)
        assert actual["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_templates_are_generalised_merged_and_classified_by_purity(either_spark):
    base_url = "http://site.test"
    labelled_rows = [
        (f"{base_url}/{section}/{i}.html", False)
        for section in ("news", "blog")
        for i in range(30)
    ]
    labelled_rows += [
        (f"{base_url}/shop/{category}/item{i}", True)
        for category in ("pills", "bets", "loans")
        for i in range(5)
    ]
    labelled_rows += [
        (f"{base_url}/user/{name}/profile", True) for name in "abcdefghijklmnopqrst"
    ]
    labelled_rows += [("http://other.test/a/1", True)]
    unlabelled_paths = [
        "/news/777.html",
        "/shop/bets/item99",
        "/user/new/profile",
        "/help/1",
        "/help/2",
        "/help/3",
    ]
    rows = (
        [(base_url + path, None) for path in unlabelled_paths]
        + [("http://other.test/shop/bets/item1", None)]
        + labelled_rows
    )
    results = by_id(
        classify_urls(
            pages(either_spark, rows),
            [UrlRule("allow", "site.test", "/user/t/")],
            F.col("bad"),
        )
    )
    assert [
        (results[page_id]["template"], results[page_id]["verdict"])
        for page_id in range(4)
    ] == [
        ("/{good}/{n}.html", "allow"),
        ("/{bad}/{bad}/item{n}", "block"),
        ("/{bad}/*/profile", "block"),
        ("/help/{n}", "allow"),
    ]
    host_bad_rate = (35 + 4 * 0.2) / (95 + 4)
    assert results[1]["purity"] == pytest.approx((15 + 4 * host_bad_rate) / (15 + 4))
    # Labels are scoped to their host, a single label is not enough to block, and rules take precedence over templates.
    assert [
        results[page_id]["verdict"] for page_id in (6, len(rows) - 1, len(rows) - 2)
    ] == ["allow"] * 3


def test_blocks_entire_template_only_when_keyword_matches_are_frequent(spark, tmp_path):
    def make_slug(number: int) -> str:
        return "".join(chr(97 + int(digit)) for digit in str(number))

    news_urls = [
        f"http://paper.test/news/{'adult-education-' * (i < 5)}{make_slug(i)}"
        for i in range(5_005)
    ]
    offer_urls = [
        f"http://paper.test/offers/{'casino-' * (i > 2)}{make_slug(9_000 + i)}"
        for i in range(80)
    ]
    write_corpus(
        tmp_path,
        "pages",
        [
            {"page_id": 900 + i, "url": url}
            for i, url in enumerate(news_urls + offer_urls)
        ],
    )
    counts_df = (
        url_verdicts(spark, str(tmp_path))
        .where("host = 'paper.test'")
        .groupBy("template", "verdict")
        .count()
    )
    assert values(counts_df) == [
        ("/news/*", "allow", 5_005),
        ("/offers/*", "block", 80),
    ]


def reference_path_verdicts(
    paths: list[str], labels: list[bool | None]
) -> list[tuple[str, float, str]]:
    """Return the template, purity and verdict for each path of one host, using a dict-based prefix tree."""
    normalised_paths = [re.sub("[0-9]+", "{n}", path).split("/") for path in paths]
    support = Counter(
        key for segments in normalised_paths for key in enumerate(segments)
    )
    segment_map = {
        (depth, segment): segment if count >= 3 or not segment else "*"
        for (depth, segment), count in support.items()
    }
    generalised_paths = [
        tuple(map(segment_map.get, enumerate(segments)))
        for segments in normalised_paths
    ]
    labels_by_prefix = defaultdict(list)
    labels_by_template = defaultdict(list)
    for segments, label in zip(generalised_paths, labels):
        for depth in range(len(segments)) if label is not None else ():
            labels_by_prefix[segments[: depth + 1]].append(label)

    def classify_node(node_labels: list[bool]) -> str:
        return (
            "{good}"
            if 3 * sum(node_labels) < len(node_labels)
            else "{bad}" if 3 * sum(node_labels) > 2 * len(node_labels) else "{mixed}"
        )

    def get_template_segment(prefix: tuple) -> str:
        if not (node_labels := labels_by_prefix.get(prefix)) or not prefix[-1]:
            return prefix[-1]
        siblings = (
            group
            for key, group in labels_by_prefix.items()
            if key != prefix and key[:-1] == prefix[:-1] and key[-1]
        )
        sibling_labels = [
            label
            for group in siblings
            if classify_node(group) == classify_node(node_labels)
            for label in group
        ]
        pooled_rate = fmean(node_labels + sibling_labels)
        std_error = (
            sibling_labels
            and (
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(node_labels) + 1 / len(sibling_labels))
            )
            ** 0.5
        )
        return (
            classify_node(node_labels)
            if sibling_labels
            and abs(fmean(node_labels) - fmean(sibling_labels)) <= 1.96 * std_error
            else prefix[-1]
        )

    def compute_smoothed_rate(group: list[bool | None], prior: float) -> float:
        return (group.count(True) + 4 * prior) / (len(group) - group.count(None) + 4)

    templates = [
        "/".join(
            get_template_segment(segments[: depth + 1])
            for depth in range(len(segments))
        )
        for segments in generalised_paths
    ]
    for template, label in zip(templates, labels):
        labels_by_template[template] += [] if label is None else [label]
    purities = {
        template: compute_smoothed_rate(group, compute_smoothed_rate(labels, 0.2))
        for template, group in labels_by_template.items()
    }
    blocked = {
        template
        for template, group in labels_by_template.items()
        if group and purities[template] >= 0.8
    }
    return [
        (
            template,
            pytest.approx(purities[template]),
            "block" if template in blocked else "allow",
        )
        for template in templates
    ]


def test_templates_match_reference_implementation_on_random_hosts(spark):
    rng, rows, expected = random.Random(0), [], []
    segments = ["a", "b", "c", "d", "e", "", "p7", "p81", *"fghijklm"]
    for host_id in range(12):
        bad_rates = {segment: rng.choice([0, 0.1, 0.5, 0.9, 1]) for segment in segments}
        paths = [
            rng.choices(segments, [9] * 8 + [1] * 8, k=rng.randint(1, 3))
            for _ in range(5 + 25 * host_id)
        ]
        labels = [
            rng.choice([None, *[rng.random() < bad_rates[path[0]]] * 3])
            for path in paths
        ]
        paths = ["/" + "/".join(path) for path in paths]
        rows += [
            (f"http://host{host_id}.test{path}", label)
            for path, label in zip(paths, labels)
        ]
        expected += reference_path_verdicts(paths, labels)
    result_df = classify_urls(pages(spark, rows), is_bad=F.col("bad")).select(
        "page_id", "template", "purity", "verdict"
    )
    assert [row[1:] for row in values(result_df)] == expected


@pytest.mark.parametrize("verdicts", [("allow", "block"), ("block", "allow")])
def test_rule_order_breaks_ties_between_equal_length_rules(spark, verdicts):
    rules = [UrlRule(verdicts[0], "a.test", "/"), UrlRule(verdicts[1], "test", "/xy")]
    assert values(
        classify_urls(pages(spark, [("http://a.test/xy", None)]), rules).select(
            "verdict"
        )
    ) == [verdicts[0]]


def test_preserves_duplicate_rows_and_null_ids(spark):
    result_df = classify_urls(
        pages(spark, [("http://a.test/x", None)] * 3, ids=[1, 1, None])
    )
    assert values(result_df.select("page_id", "verdict")) == [
        (None, "allow"),
        (1, "allow"),
        (1, "allow"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_RULES).count() == 0


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages(spark, []), [UrlRule("maybe", "org")])
