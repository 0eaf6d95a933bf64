import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.markers import learn_markers
from slotcast.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_documents,
    compute_mixing_rates,
)
from slotcast.llm.queries import TRAINING_MIXTURE, training_mixture
from slotcast.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    sample_rows,
)
from tests.support import make_df, values


def test_classifies_unlabelled_documents_and_meets_token_targets(spark, data_dir):
    results = by_id(training_mixture(spark, data_dir))
    total_tokens = sum(row["n_tokens"] for row in results.values())
    for domain, weight in TRAINING_MIXTURE.weights.items():
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * row[f"posterior_{domain}"]
            for row in results.values()
        )
        assert expected_tokens == pytest.approx(
            weight * TRAINING_MIXTURE.size * total_tokens, rel=0.02
        )
    assert all(
        0 <= row["rate"] <= 1 and row["copies"] in (0, 1) for row in results.values()
    )

    labelled_ids = {label["doc_id"] for label in sample_rows("labels", "sf0.01")}
    docs = [
        doc
        for doc in sample_rows("documents", "sf0.01")
        if doc["doc_id"] not in labelled_ids
    ]
    is_correct = [
        results[doc["doc_id"]][f"posterior_{doc['lang']}"] > 0.5
        for doc in docs
        if results[doc["doc_id"]]["copies"]
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.9


def test_soft_assignment_meets_targets_that_hard_assignment_misses(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.5, 0.6, 0.4], 600)
    token_counts = rng.integers(1, 200, 600)
    df = make_df(spark, n_tokens=token_counts.tolist(), posteriors=posteriors.tolist())
    rates_pdf = fit_rates(df, np.ones(3), MixtureConfig({"any": 1})).toPandas()
    expected_tokens = (rates_pdf.rate * rates_pdf.n_tokens).to_numpy() @ np.stack(
        rates_pdf.posteriors
    )
    assert rates_pdf.rate.between(0, 4).all()
    assert expected_tokens / token_counts.sum() == pytest.approx([1 / 3] * 3, abs=0.005)
    top_domains = posteriors.argmax(axis=1)
    hard_assignment_shares = (
        token_counts / 3 / np.bincount(top_domains, token_counts)[top_domains]
    ) @ posteriors
    assert abs(hard_assignment_shares - 1 / 3).max() > 0.03


def test_rate_is_capped_at_max_rate_for_infeasible_target(spark):
    df = make_df(spark, n_tokens=[990, 10], posteriors=[[1.0, 0.0], [0.0, 1.0]])
    rates_df = fit_rates(df, np.ones(2), MixtureConfig({"any": 1}, max_rate=3))
    assert values(rates_df.select("rate")) == pytest.approx([500 / 990, 3])


def test_fit_error_matches_dense_solver(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([3, 1, 0.3], 80)
    token_counts = rng.integers(1, 200, 80)
    domain_tokens = token_counts[:, None] * posteriors
    scaled = domain_tokens / np.sqrt(domain_tokens.sum(axis=0))
    targets = domain_tokens.sum() / 3 / np.sqrt(domain_tokens.sum(axis=0))
    # Exact coordinate descent converges to the minimum error within the rate bounds.
    optimal_rates = np.ones(80)
    for i in list(range(80)) * 300:
        optimal_rates[i] = np.clip(
            optimal_rates[i]
            + scaled[i] @ (targets - optimal_rates @ scaled) / (scaled[i] @ scaled[i]),
            0,
            2,
        )
    df = make_df(
        spark,
        doc_id=range(80),
        n_tokens=token_counts.tolist(),
        posteriors=posteriors.tolist(),
    )
    rates_pdf = (
        fit_rates(df, np.ones(3), MixtureConfig({"any": 1}, max_rate=2))
        .orderBy("doc_id")
        .toPandas()
    )
    error, min_error = (
        np.linalg.norm(targets - rates @ scaled)
        for rates in (rates_pdf.rate.to_numpy(), optimal_rates)
    )
    assert 1 < min_error <= error * (1 + 1e-6) and error <= 1.02 * min_error


def test_conflicting_labels_resolve_to_min_and_long_text_is_not_truncated(spark):
    texts = [
        generate_random_text(0, 30),
        generate_random_text(1, 30),
        f"{generate_random_text(0, 30)} " * 10_000,
    ]
    labels = make_df(spark, doc_id=[0, 0, 0, 1], domain=["b", "a", "b", "b"])
    results = by_id(
        compute_mixing_rates(
            documents(spark, texts), labels, MixtureConfig({"a": 1, "b": 1})
        )
    )
    assert [results[doc_id]["n_tokens"] for doc_id in range(3)] == [30, 30, 300_000]
    assert [dict(results[doc_id]["posteriors"])["a"] > 0.5 for doc_id in range(3)] == [
        True,
        False,
        True,
    ]


def test_downsamples_large_domain_and_upsamples_small_domain(large_spark):
    rng = random.Random(0)
    vocabularies = {
        domain: generate_random_text(domain, 40).split()
        for domain in ("web", "books", "spam")
    }
    domains = ["web"] * 600 + ["books"] * 200 + ["spam"] * 200
    docs = documents(
        large_spark,
        [" ".join(rng.choices(vocabularies[domain], k=30)) for domain in domains],
    )
    labels = make_df(large_spark, doc_id=range(0, 1_000, 5), domain=domains[::5])
    mixed_df = mix_documents(
        docs,
        labels,
        MixtureConfig({"web": 1, "books": 1, "never labelled": 5}, size=0.8),
    )
    assert mixed_df.columns == docs.columns
    sampled_counts = Counter(
        domains[doc_id] for doc_id in values(mixed_df.select("doc_id"))
    )
    assert [sampled_counts[domain] for domain in vocabularies] == pytest.approx(
        [400, 400, 0], abs=35
    )


def test_single_marker_word_excludes_long_text_from_mixture(spark):
    # The toxic word and its suffixes are synthetic.
    rng = random.Random(0)
    vocabulary = generate_random_text("web", 3_000).split()
    texts = [" ".join(rng.choices(vocabulary, k=800)) for _ in range(400)]
    texts[::5] = [
        f"{text} Grobnak{generate_random_text(text, 1)}," for text in texts[::5]
    ]
    labels = make_df(
        spark,
        doc_id=range(200),
        domain=["web" if doc_id % 5 else "toxic" for doc_id in range(200)],
    )
    results = by_id(
        compute_mixing_rates(
            documents(spark, texts),
            labels,
            MixtureConfig({"web": 1}, size=0.8, max_rate=1),
        )
    )
    held_out_ids = range(200, 400)
    assert [round(results[doc_id]["rate"]) for doc_id in held_out_ids] == [
        int(doc_id % 5 > 0) for doc_id in held_out_ids
    ]


def test_learns_one_marker_from_duplicates_and_ignores_common_and_rare_words():
    texts = (
        [f"usual {generate_random_text('copied', 30)}"] * 20
        + ["usual seldom"] * 2
        + ["usual", ""] * 20
    )
    words = split_words(pa.array(texts))
    markers = learn_markers(
        words.heads, words.bounds, np.arange(len(texts)) < 22, support=10, purity=0.95
    )
    assert len(markers.stems) == 1 and markers.purity == pytest.approx(21 / 22)
    assert np.flatnonzero(markers.found_in(words.heads, words.bounds)).tolist() == list(
        range(20)
    )


def test_edge_case_rows_without_valid_labels_get_uniform_rate(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "again", "no id"],
        ids=[*range(len(EDGE_CASE_TEXTS)), 0, None],
    )
    labels = make_df(spark, doc_id=[1, 1, None, 999], domain=[None, None, "a", "a"])
    results = by_id(
        compute_mixing_rates(docs, labels, MixtureConfig({"a": 1, "b": 3}, size=0.5))
    )
    assert [row["rate"] for row in results.values()] == pytest.approx(
        [0.5] * len(EDGE_CASE_TEXTS)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            documents(spark, []),
            make_df(spark, doc_id=[1], domain=["a"]),
            MixtureConfig({"a": 1}),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": 1, "b": -1}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
