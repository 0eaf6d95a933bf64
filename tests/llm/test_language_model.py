import random
from collections import Counter
from math import exp, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.language_model import (
    TrainingConfig,
    gradient_task_count,
    tokenize,
    train_language_model,
)
from slotcast.llm.maxent import init_network
from slotcast.llm.queries import language_model_scores
from tests.llm.corpora import (
    by_id,
    documents,
    lower,
    generate_random_text,
    words_of,
    write_edge_case_documents,
)
from tests.support import values


def tokenize_text(text: str | None) -> list[str]:
    return [*words_of(lower(text)), " end "]


def make_random_network(vocab_size: int):
    rng = np.random.default_rng(vocab_size)
    network = init_network(
        [rng.random(vocab_size) ** 4 + 0.01], ((1,), (1, 2), (3,)), table_bits=6
    )
    return network._replace(
        weights=rng.normal(0, 0.5, network.weights.shape).astype(np.float32)
    )


def assert_exact_counts(actual: dict, texts: dict, training_texts: list) -> None:
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens = tokenize_text(text)
        assert actual[doc_id]["n_tokens"] == len(tokens)
        assert actual[doc_id]["n_known"] == sum(token in counts for token in tokens)
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert actual[doc_id]["base_score"] == pytest.approx(base_score)
        assert actual[doc_id]["score"] < 0


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, tmp_path
):
    texts = write_edge_case_documents(tmp_path, generate_random_text("long", 40_000))
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if crc32(str(doc_id).encode()) % 5 != 1
    }
    actual = by_id(language_model_scores(spark, str(tmp_path)))
    assert_exact_counts(actual, texts, list(training_texts.values()))
    assert {row["train_tokens"] for row in actual.values()} == {
        sum(len(tokenize_text(text)) for text in training_texts.values())
    }
    held_out = [row for row in actual.values() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == texts.keys() - training_texts.keys()
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_skip_gram_features_learn_across_a_gap_and_rare_words_keep_their_counts(
    large_spark,
):
    rng = random.Random(0)

    def make_text(shift: int) -> str:
        keys = rng.choices(range(8), k=30)
        return " ".join(
            f"open{key} filler{rng.randrange(300)} close{(key + shift) % 8}"
            for key in keys
        )

    training_texts = [make_text(0) for _ in range(200)]
    eval_texts = {0: make_text(0), 1: make_text(1), 2: "never seen", 3: None}
    model = train_language_model(
        documents(large_spark, training_texts),
        TrainingConfig(vocabulary_size=20, table_bits=10),
    )
    actual = by_id(model.score(documents(large_spark, eval_texts.values())))
    assert_exact_counts(actual, eval_texts, training_texts)
    assert actual[0]["score"] > actual[0]["base_score"] + 30
    assert actual[0]["score"] > actual[1]["score"] + 20


def test_scores_match_reference_and_probabilities_sum_to_one_over_vocabulary(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"the rare{key} partner{key}" for key in rng.choices(range(12), k=9))
        for _ in range(40)
    ]
    config = TrainingConfig(
        vocabulary_size=2, rare_classes=16, table_bits=8, batches=2, epochs=2
    )
    model = train_language_model(documents(spark, texts), config)
    network, vocabulary = model.network, model.words
    counts = Counter(token for text in texts for token in tokenize_text(text))
    rare_mass = (
        sum(count + 0.5 for count in counts.values())
        + 0.5
        - (vocabulary.counts + 0.5).sum()
    )

    def compute_path_probability(node: int, contexts: list[int]) -> float:
        probability = 1.0
        while (parent := network.parents[node]) >= 0:
            weight_rows = [
                table[(context + parent) % len(table)]
                for table, context in zip(network.weights, contexts)
            ]
            exp_logits = [
                exp(sum(map(float, logits)))
                for logits in zip(network.priors[parent], *weight_rows)
            ]
            probability *= exp_logits[network.slots[node]] / sum(exp_logits)
            node = len(network.parents) - len(network.priors) + parent
        return probability

    def compute_token_probabilities(text: str) -> list[float]:
        hashes, offsets = tokenize(pa.array([text]))
        codes = vocabulary.codes(hashes)
        rare_code = len(vocabulary.frequent)
        probabilities = []
        for token, code, contexts in zip(
            tokenize_text(text),
            codes.tolist(),
            network.contexts(codes, offsets).T.tolist(),
        ):
            probabilities.append(
                compute_path_probability(min(code, rare_code), contexts)
            )
            if token not in counts:
                probabilities[-1] *= 0.5 / rare_mass
            elif code >= rare_code:
                rare_class = (code - rare_code) % config.rare_classes
                in_class_probability = (counts[token] + 0.5) / vocabulary.class_masses[
                    rare_class
                ]
                probabilities[-1] *= (
                    (1 - 0.5 / rare_mass)
                    * compute_path_probability(rare_code + 1 + rare_class, contexts)
                    * in_class_probability
                )
        return probabilities

    eval_texts = [
        "the rare3 partner3",
        "the rare4 partner3",
        texts[0],
        "new the new rare1 rare1",
        "",
    ]
    scores = [
        score
        for _, score in values(
            model.score(documents(spark, eval_texts)).select("doc_id", "score")
        )
    ]
    assert scores == pytest.approx(
        [sum(map(log10, compute_token_probabilities(text))) for text in eval_texts],
        rel=1e-5,
    )
    # Neither word is in the network's frequent-word vocabulary, yet one still predicts the other.
    matched, mismatched = (
        sum(
            compute_token_probabilities(f"the rare{key} partner{(key + shift) % 12}")[2]
            for key in range(12)
        )
        for shift in (0, 1)
    )
    assert matched > 1.5 * mismatched
    next_token_probabilities = (
        compute_token_probabilities(f"the rare3 {token.replace(' end ', '')}")[2]
        for token in [*counts, "unseen"]
    )
    assert sum(next_token_probabilities) == pytest.approx(1)


def test_handles_empty_training_set_and_null_or_duplicate_ids(spark):
    model = train_language_model(documents(spark, []))
    scores_df = model.score(documents(spark, ["a b", "a b", "c"], ids=[1, 1, None]))
    assert values(scores_df) == [(1, 3, 0, pytest.approx(0), pytest.approx(0))]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("words", [1, 2, 16, 17, 400])
def test_next_word_probabilities_sum_to_one(words):
    sequences = np.column_stack(
        [np.tile([0, words - 1, words // 2], (words, 1)), np.arange(words)]
    )
    network = make_random_network(words)
    log_probs = network.log10_probabilities(
        sequences.ravel(), network.contexts(sequences.ravel(), 4 * np.arange(words + 1))
    )
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    network = make_random_network(60)
    rng = np.random.default_rng(1)
    word_ids = rng.integers(60, size=50)
    contexts = network.contexts(word_ids, np.array([0, 20, 50]))
    gradient, observed = np.zeros((2, *network.weights.shape), np.float32)
    network.add_gradient(word_ids, contexts, gradient, observed)
    perturbation = 0.003 * rng.normal(size=gradient.shape).astype(np.float32)
    network_plus, network_minus = (
        network._replace(weights=network.weights + sign * perturbation)
        for sign in (1, -1)
    )
    delta = network_plus.log10_probabilities(
        word_ids, contexts
    ) - network_minus.log10_probabilities(word_ids, contexts)
    assert delta.sum() * np.log(10) == pytest.approx(
        2 * (gradient * perturbation).sum(), rel=0.01
    )


def test_gradient_task_count_is_capped_for_large_corpora(spark):
    task_counts = [
        gradient_task_count(spark, size) for size in (0, 2**25, 2**40, 2**47)
    ]
    assert 1 == task_counts[0] < task_counts[1] <= task_counts[2] == task_counts[3]
