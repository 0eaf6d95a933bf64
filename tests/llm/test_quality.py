import re
from collections import Counter

from slotcast.llm.quality import Threshold, evaluate_documents, filter_by_quality
from slotcast.llm.queries import quality_verdicts
from tests.llm.corpora import (
    by_id,
    documents,
    generate_random_text,
    sample_rows,
    words_of,
    write_edge_case_documents,
)
from tests.support import values


def reference_quality_counts(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def make_sentences(
    count: int, template: str = "The {} is here.", seed: int = 0
) -> list[str]:
    return [
        template.format(generate_random_text(f"{seed} {i}", 4)) for i in range(count)
    ]


def test_counts_match_reference_implementation(spark, tmp_path):
    repeated_phrase = generate_random_text("twice", 9)
    borderline_texts = [
        f"{repeated_phrase} {generate_random_text(0, n_filler_words)} {repeated_phrase}"
        for n_filler_words in (42, 41)
    ]
    texts = write_edge_case_documents(
        tmp_path,
        generate_random_text(1, 19),
        generate_random_text(1, 20),
        f"{generate_random_text(2, 60_000)} {generate_random_text(2, 99)}",
        *borderline_texts,
    )
    results = by_id(quality_verdicts(spark, str(tmp_path)))
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert reference_quality_counts(text).items() <= results[doc_id].items()
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


def test_each_threshold_flags_its_quality_issue(spark):
    # Synthetic texts with deliberate quality issues.
    cases = {
        "\n".join(make_sentences(9)): [],
        "The end.": ["n_words"],
        " ".join(make_sentences(9, "the {} ### a")): ["symbol_ratio"],
        generate_random_text(0, 60): ["stop_word_ratio"],
        " ".join(f"the {word * 9}" for word in generate_random_text(0, 20).split()): [
            "mean_word_length"
        ],
        " ".join(
            f"the {word} {word} {word}" for word in generate_random_text(0, 20).split()
        ): ["doubled_word_ratio"],
        "\n".join(make_sentences(9, "The {} is here.\nLog in\nSign up")): [
            "dup_line_ratio"
        ],
        "\n".join(make_sentences(9, " • the {}")): ["bullet_line_ratio"],
        "\n".join(make_sentences(9, "The {}...")): ["ellipsis_line_ratio"],
        " ".join(make_sentences(5) * 2): ["repeat_word_ratio"],
    }
    results = by_id(evaluate_documents(documents(spark, cases)))
    assert [results[doc_id]["failed"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_verdicts_match_quality_labels(spark, data_dir):
    results = by_id(quality_verdicts(spark, data_dir))
    labelled_rows = [
        (results[label["doc_id"]], label["quality"])
        for label in sample_rows("labels", "sf0.01")
    ]
    is_correct = [
        row["kept"] == bool(quality)
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_filter_returns_passing_rows_unchanged(spark):
    docs = documents(spark, ["a b", "a b", "c d", "e", None], ids=[1, 1, None, 2, 3])
    filtered_df = filter_by_quality(docs, [Threshold("n_words", low=2)])
    assert filtered_df.columns == docs.columns
    assert values(filtered_df.select("doc_id", "kept")) == [
        (None, "kept"),
        (1, "kept"),
        (1, "kept"),
    ]
    assert filter_by_quality(docs, []).count() == 5
    assert evaluate_documents(documents(spark, [])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = (
        quality_verdicts(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
