import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.html_blocks import parse_blocks
from slotcast.llm.html_text import BoilerplateConfig, extract_main_text
from slotcast.llm.queries import main_texts
from slotcast.llm.suffix_array import count_pages_per_ngram, max_covering_page_count
from tests.llm.corpora import (
    by_id,
    generate_random_text,
    sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values


def pages(spark, rows: list[tuple[str | None, str | None]], ids=None):
    urls, htmls = (
        pa.array([row[column] for row in rows], pa.string()) for column in (0, 1)
    )
    ids = pa.array(ids or range(len(rows)), pa.int64())
    return with_conflicting_columns(
        spark, pa.table({"page_id": ids, "url": urls, "html": htmls})
    )


def extract_page_texts(spark, rows: list[tuple], **config_kwargs) -> list[str]:
    result_df = extract_main_text(
        pages(spark, rows), BoilerplateConfig(**config_kwargs)
    )
    return [text for _, text in values(result_df.select("page_id", "text"))]


def test_extracts_articles_from_sample_pages(spark, tmp_path):
    long_page = f"<article>😀 {generate_random_text(0, 90_000)}</article>"
    rows = write_corpus(
        tmp_path, "pages", [{"page_id": 900}, {"page_id": 901, "html": long_page}]
    )
    actual = by_id(main_texts(spark, str(tmp_path)))
    assert len(actual) == len(rows)
    for row in rows:
        article = "".join(re.findall("(?s)<article>(.*)</article>", row["html"] or ""))
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(actual[row["page_id"]].values())[1:4] == [
            row["url"],
            text,
            len(text),
        ]


@pytest.mark.parametrize("shard_bytes", [2**22, 12_000])
def test_removes_repeated_template_without_markup_hints(large_spark, shard_bytes):
    notice = generate_random_text("notice", 15)
    legal_text = generate_random_text("legal", 20)
    articles = [
        [generate_random_text(seed, 40), generate_random_text(-seed, 30)]
        for seed in range(1, 60)
    ]
    articles += articles[:1] * 20
    layout = "<div><div>{}</div><p>{}</p><div><div><p>Like it</p></div></div><p>{}</p><div>{} page {}</div></div>"
    rows = [
        ("http://a.test/", layout.format(notice, *article, legal_text, i))
        for i, article in enumerate(articles)
    ]
    other_host_row = ("http://b.test/", f"<div><div>{notice}</div></div>")
    assert extract_page_texts(
        large_spark, [*rows, other_host_row], shard_bytes=shard_bytes
    ) == [*map("\n".join, articles), notice]


def test_removes_boilerplate_from_sample_pages_without_markup_hints(spark):
    def get_block_texts(page: str) -> list[str]:
        return [block.text for block in parse_blocks(page)]

    rows = sample_rows("pages", "sf0.01")
    hosts = [row["url"].split("/")[2].lower() for row in rows]
    boilerplate = [
        re.findall(
            '<nav>.*?</nav>|<div class="ad">.*?</div>|<footer>.*?</footer>', row["html"]
        )
        for row in rows
    ]
    element_counts = Counter(
        (host, element)
        for host, elements in zip(hosts, boilerplate)
        for element in elements
    )
    div_only_pages = [
        re.sub(
            r"<(/?)(?:nav|ul|li|a|div|article|h1|p|footer)\b[^>]*>",
            r"<\1div>",
            row["html"],
        )
        for row in rows
    ]
    extracted_texts = extract_page_texts(
        spark, [(row["url"], page) for row, page in zip(rows, div_only_pages)]
    )
    retained_chars = total_chars = num_checked = 0
    for row, host, elements, text in zip(rows, hosts, boilerplate, extracted_texts):
        article = get_block_texts(
            re.search("(?s)<article>.*</article>", row["html"])[0]
        )
        repeated_lines = {
            line
            for element in elements
            if element_counts[host, element] > 1
            for line in get_block_texts(element)
        }
        assert repeated_lines & set(text.splitlines()) <= set(article)
        retained_chars = retained_chars + sum(
            len(line) for line in article if line in text
        )
        total_chars = total_chars + sum(map(len, article))
        num_checked += len(repeated_lines)
    assert num_checked > 100 and retained_chars > 0.98 * total_chars


def test_removed_blocks_match_brute_force_ngram_coverage(spark):
    rng = random.Random(0)
    phrase_pool = [generate_random_text(seed, 20).split() for seed in range(25)]

    def make_comment(seed: str) -> str:
        return " ".join(
            [
                *rng.choice(phrase_pool)[rng.randrange(15) :],
                *generate_random_text(seed, rng.randint(1, 9)).split(),
            ]
        )

    page_blocks = [
        [
            generate_random_text(f"own {i}", 150),
            *(make_comment(f"{i} {part}") for part in range(3)),
        ]
        for i in range(30)
    ]
    htmls = ["<p> " + " </p> <p> ".join(blocks) for blocks in page_blocks]
    expected = []
    for blocks, page in zip(page_blocks, htmls):
        tokens, other_pages = page.split(), [
            f" {other} " for other in htmls if other is not page
        ]
        ngrams = (f" {' '.join(tokens[i : i + 8])} " for i in range(len(tokens) - 7))
        shared_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if any(ngram in other for other in other_pages)
        ]
        word_positions = (i for i, token in enumerate(tokens) if "<" not in token)
        is_covered = (
            any(0 <= i - start < 8 for start in shared_starts) for i in word_positions
        )
        coverage_ratios = [
            sum(next(is_covered) for _ in block.split()) / len(block.split())
            for block in blocks
        ]
        expected.append(
            "\n".join(
                block
                for block, coverage in zip(blocks, coverage_ratios)
                if coverage < 0.6
            )
        )
    assert 40 < sum(len(text.splitlines()) for text in expected) < 110
    assert (
        extract_page_texts(spark, [("http://a.test/", page) for page in htmls])
        == expected
    )


def test_boilerplate_keyword_in_class_or_id_does_not_remove_article_text(spark):
    text = generate_random_text(0, 30)
    cases = {
        f"<p>Home</p><div class='layout sidebar-right'><article>{text}</article><div class=ad>Buy</div></div>": text,
        f"<div class='sidebar-right'><p>{text}</p><div class=sidebar>{generate_random_text(1, 90)}</div></div>": text,
        f"<article class='post comments-open'>{text}</article>": text,
        f"<form id='page'><article>{text}<form>Reply</form></article></form>": text,
        "<article>Shares rose to <span class='share-price'>42</span> today.</article>": "Shares rose to 42 today.",
        "<article><h2 id='related-work'>A</h2><section id='social-history'>B</section></article>": "A\nB",
        f"<main>{text}<div class='related-posts'><article>Teaser</article></div></main>": text,
        f"<main>Short<ol class='comment-list'><article>{text}</article></ol></main>": "Short",
    }
    rows = [(f"http://host{i}.test/", page) for i, page in enumerate(cases)]
    assert extract_page_texts(spark, rows) == list(cases.values())


def test_unique_text_takes_precedence_over_repeated_article_element(spark):
    texts = [generate_random_text(seed, 60) for seed in range(3)]
    rows = [
        (
            "http://a.test/",
            f"<article>{generate_random_text('teaser', 20)}</article><div>{text}</div>",
        )
        for text in texts
    ]
    assert extract_page_texts(spark, rows) == texts


def test_markup_hints_remove_unique_boilerplate_and_preserve_quotations(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        unique_texts = iter(
            generate_random_text(f"{page_id} {part}", 25) for part in range(9)
        )
        article = [
            next(unique_texts),
            next(unique_texts),
            *([generate_random_text("quotation", 30)] * (page_id % 2)),
        ]
        return "\n".join(article), (
            f"<body class='has-sidebar'><header>{next(unique_texts)}</header>"
            f"<main><article><header><h1>{article[0]}</h1></header>"
            f"<div class='ad-slot'>{next(unique_texts)}</div>{''.join(f'<p>{block}' for block in article[1:])}"
            f"<div>{generate_random_text('appeal', 12)}</div><form>{next(unique_texts)}</form></article>"
            f"<section id=comments><article>{next(unique_texts)}</article></section></main><aside>{next(unique_texts)}</aside>"
        )

    texts, htmls = zip(*map(make_page, range(12)))
    assert extract_page_texts(
        spark, [("http://a.test/", page) for page in htmls]
    ) == list(texts)


@pytest.mark.parametrize(
    ("count", "notices", "shard_bytes"), [(40, 4, 2**22), (40, 4, 8_000), (9, 1, 2**22)]
)
def test_removes_repeated_notice_from_main_element_without_article_tag(
    spark, count, notices, shard_bytes
):
    articles = [generate_random_text(seed, 60) for seed in range(count)]
    layout = "<main><p>{}</p><p>{}</p></main>"
    htmls = [
        layout.format(generate_random_text(f"notice {i % notices}", 15), text)
        for i, text in enumerate(articles)
    ]
    assert (
        extract_page_texts(
            spark, [("http://a.test/", page) for page in htmls], shard_bytes=shard_bytes
        )
        == articles
    )


@pytest.mark.parametrize("copies", [2, 20])
def test_keeps_duplicated_article_in_main_element(spark, copies):
    articles = [
        (
            generate_random_text(f"title {i}", 4),
            generate_random_text(max(i + 1, copies), 60),
        )
        for i in range(20)
    ]
    rows = [
        ("http://a.test/", "<main><h1>{}</h1><p>{}</p></main>".format(*article))
        for article in articles
    ]
    assert extract_page_texts(spark, rows) == list(map("\n".join, articles))


def test_sharding_a_host_preserves_results_and_parses_each_page_once(spark):
    # Each comment appears on three pages, which rarely share a shard.
    layout = "<div><p>{}</p></div><div><p>{}</p></div>"
    htmls = [
        layout.format(
            generate_random_text(i, 40), generate_random_text(f"remark {i // 3}", 12)
        )
        for i in range(90)
    ]
    pages_df = pages(spark, [("http://a.test/", page) for page in htmls])
    unsharded_df, sharded_df = (
        extract_main_text(pages_df, BoilerplateConfig(shard_bytes=size))
        for size in (2**22, 1_500)
    )
    assert (
        values(sharded_df)
        == values(unsharded_df)
        == [
            (i, "http://a.test/", generate_random_text(i, 40), 2, 1, 1)
            for i in range(90)
        ]
    )
    plan = (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1


def test_rows_with_nulls_or_duplicate_ids_keep_their_text(spark):
    page = f"<p>{generate_random_text(0, 30)}</p>"
    rows = [
        (None, page),
        (None, page),
        ("x", page),
        ("http://a.test", None),
        ("http://b.test", ""),
    ]
    pages_df = pages(spark, rows, ids=[1, 1, None, 2, 3])
    actual = values(extract_main_text(pages_df).select("page_id", "text"))
    assert actual == [
        (None, generate_random_text(0, 30)),
        (1, generate_random_text(0, 30)),
        (1, generate_random_text(0, 30)),
        (2, ""),
        (3, ""),
    ]
    assert extract_page_texts(spark, []) == [] and extract_page_texts(
        spark, [(None, None)]
    ) == [""]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a <b>b</b>c\n d<br>e<P>f</p>", ["a bc d", "e", "f"]),
        (
            "&amp;lt; &#x41;&#66;&nbsp;&copy &bogus; 1 < 2 <3",
            ["&lt; AB © &bogus; 1 < 2 <3"],
        ),
        (
            "<title>t</title><script>a = '</p>'</SCRIPT >b<style>p {}</style><!-- <p>c -->d",
            ["bd"],
        ),
        (
            "<a title='a > b' href=\"c\">d</a><span hidden>e</span><svg/><svg><text>f</text></svg>g",
            ["dg"],
        ),
        ("a<script>never ends", ["a"]),
        ("a<!-- never ends", ["a"]),
        ("</div></b>a<div class='never ends", ["a"]),
        pytest.param("&#" + "9" * 9_000 + ";", ["\ufffd"], id="huge reference"),
        pytest.param(
            "<div><b>" * 30_000 + "a" + "</i>" * 30_000, ["a"], id="deep nesting"
        ),
    ],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize("length", [1, 3, 4, 7])
def test_suffix_array_counts_pages_per_ngram(length):
    tokens = np.random.default_rng(0).integers(2, size=200).astype(np.uint64)
    offsets = np.array([0, 2, 2, 60, 61, 130, 200])
    texts = [
        "".join(map(str, tokens[start:end])) for start, end in zip(offsets, offsets[1:])
    ]
    expected = np.ones(200, int)
    for start, text in zip(offsets, texts):
        for i in range(len(text) - length + 1):
            window = expected[start + i :][:length]
            np.maximum(
                window,
                sum(text[i : i + length] in other for other in texts),
                out=window,
            )
    assert (
        max_covering_page_count(
            count_pages_per_ngram(tokens, offsets, length), length
        ).tolist()
        == expected.tolist()
    )
