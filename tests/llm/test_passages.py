import random
import re

import numpy as np
import pytest

from slotcast.llm.compact_windows import compact_windows, signature_runs
from slotcast.llm.passages import PassageConfig, remove_repeated_passages
from slotcast.llm.queries import texts_without_repeats
from tests.llm.corpora import (
    by_id,
    documents,
    edited,
    lower,
    generate_random_text,
    words_of,
    write_edge_case_documents,
)
from tests.support import values


def get_removed_word_positions(text: str | None, spans: list[dict]) -> set[int]:
    words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
    return {
        pos
        for pos, word in words
        if any(span["start"] <= word.start() < span["end"] for span in spans)
    }


def find_exact_duplicate_words(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, set[int]]:
    """Return each text's word positions covered by an n-gram that also occurs in an earlier text."""
    seen, duplicate_positions = set(), {}
    for doc_id in sorted(texts):
        words = words_of(lower(texts[doc_id]))
        ngrams = [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions[doc_id] = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return duplicate_positions


def find_near_duplicate_words(texts: list[str]) -> list[set[int]]:
    """Brute-force the word positions in merged 46-shingle windows that share at least 41 shingles with one earlier text."""
    doc_shingles = [
        list(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    duplicate_positions = [set() for _ in texts]
    for doc_id, shingles in enumerate(doc_shingles):
        for source_shingles in map(set, doc_shingles[:doc_id]):
            is_shared, spans = [shingle in source_shingles for shingle in shingles], []
            for start in range(len(shingles) - 45) if sum(is_shared) >= 41 else ():
                if sum(window := is_shared[start : start + 46]) >= 41:
                    first, last = start + window.index(True), start + 45 - window[
                        ::-1
                    ].index(True)
                    spans.append(
                        (
                            (
                                spans.pop()[0]
                                if spans and first <= spans[-1][1]
                                else first
                            ),
                            last,
                        )
                    )
            duplicate_positions[doc_id].update(
                *(range(first, last + 5) for first, last in spans if last - first >= 45)
            )
    return duplicate_positions


def test_near_duplicates_match_brute_force_regardless_of_tile_size(spark):
    # Synthetic variants of a few passages, with edits shared between variants.
    rng, texts = random.Random(0), []
    for doc_id in range(240):
        words = generate_random_text(f"passage {doc_id % 2 * doc_id % 16}", 130).split()
        for pos in rng.sample(range(0, 130, 3), rng.randrange(5)):
            words[pos] += "x"
        passage = words[rng.randrange(30) : 130 - rng.randrange(30)]
        texts.append(
            " ".join(
                [
                    generate_random_text(f"a{doc_id}", 20),
                    *passage,
                    generate_random_text(f"z{doc_id}", 20),
                ]
            )
        )
    docs = documents(spark, texts)
    untiled, tiled = (
        by_id(remove_repeated_passages(docs, PassageConfig(tile_bytes=size)))
        for size in (2**21, 4_000)
    )
    assert untiled == tiled
    removed = [
        get_removed_word_positions(text, tiled[doc_id]["spans"])
        for doc_id, text in enumerate(texts)
    ]
    expected = find_near_duplicate_words(texts)
    assert all(actual <= allowed for actual, allowed in zip(removed, expected))
    assert sum(map(len, removed)) >= 0.98 * sum(map(len, expected)) > 10_000


def test_removes_all_exact_duplicates_and_preserves_unique_text(spark, tmp_path):
    long_text = generate_random_text("long", 20_000)
    texts = write_edge_case_documents(
        tmp_path, long_text, f"é 😀 {long_text} tail", "same " * 70
    )
    results = by_id(texts_without_repeats(spark, str(tmp_path)))
    passage_duplicates = find_exact_duplicate_words(texts, 50)
    shingle_duplicates = find_exact_duplicate_words(texts, 5)
    assert (
        results.keys() == texts.keys()
        and sum(map(bool, passage_duplicates.values())) > 10
    )
    for doc_id, text in texts.items():
        removed = get_removed_word_positions(text, results[doc_id]["spans"])
        assert passage_duplicates[doc_id] <= removed
        assert len(removed - shingle_duplicates[doc_id]) <= len(removed) / 20
        assert results[doc_id]["n_removed_words"] == len(removed)
        assert words_of(results[doc_id]["text"]) == [
            word for pos, word in enumerate(words_of(text)) if pos not in removed
        ]


def test_removes_passages_of_at_least_fifty_words_at_exact_boundaries(large_spark):
    short_passage = generate_random_text("short", 49)
    common_passage = generate_random_text("common", 50)
    long_passage = generate_random_text("long", 200)
    containing_texts = [
        f"{generate_random_text(seed, 30)} {common_passage} {generate_random_text(-seed, 9)}"
        for seed in range(1, 60)
    ]
    texts = [
        f"{short_passage} a {common_passage} b {long_passage}",
        f"c {short_passage} d",
        f"é {edited(long_passage, 70, 140)}\nend",
        *containing_texts,
    ]
    results = by_id(remove_repeated_passages(documents(large_spark, texts)))
    assert [results[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        texts[1],
        "é \nend",
    ]
    assert results[2]["spans"] == [{"start": 2, "end": len(texts[2]) - 4}]
    assert [results[3 + i]["text"] for i in range(59)] == [
        text.replace(common_passage, "") for text in containing_texts
    ]


def test_earlier_fragment_does_not_mask_duplicate(spark):
    passages = [generate_random_text(seed, 50) for seed in range(12)]
    fragments = [
        f"{generate_random_text(text, 20)} {' '.join(text.split()[2:-2])} {generate_random_text(text[1:], 20)}"
        for text in passages
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*fragments, *passages, *passages]),
        PassageConfig(bands=1, band_hashes=1),
    )
    assert values(result_df.select("doc_id", "text")) == list(
        enumerate([*fragments, *passages, *[""] * 12])
    )


@pytest.mark.parametrize("earliest", ["edited", "fragment"])
def test_earliest_variant_does_not_mask_near_duplicate_of_later_document(
    either_spark, earliest
):
    # The texts and their edits are synthetic.
    passages = [generate_random_text(seed, 60) for seed in range(150)]
    earliest_variants = [
        edited(text, 20) if earliest == "edited" else " ".join(text.split()[:52])
        for text in passages
    ]
    texts = [*earliest_variants, *passages, *(edited(text, 40) for text in passages)]

    def get_fully_removed_ids(ids: range) -> set[int]:
        results = by_id(
            remove_repeated_passages(documents(either_spark, texts[ids.start :], ids))
        )
        return {doc_id for doc_id in range(300, 450) if results[doc_id]["text"] == ""}

    baseline_ids = get_fully_removed_ids(range(150, 450))
    assert len(baseline_ids) >= 135 and baseline_ids <= get_fully_removed_ids(
        range(450)
    )


def test_finds_single_similar_document_among_many_candidates(spark):
    # Each synthetic hard negative has three adjacent words replaced, so all shingles are frequent but no negative is similar.
    passages = [generate_random_text(seed, 50).split() for seed in range(10)]
    hard_negatives = [
        " ".join(
            [
                *words[: 4 + i % 40],
                generate_random_text(f"{words[0]} {i}", 3),
                *words[7 + i % 40 :],
            ]
        )
        for words in passages
        for i in range(300)
    ]
    pairs = [
        text
        for words in passages
        for text in (" ".join(words), edited(" ".join(words), 25))
    ]
    texts = [*hard_negatives, *pairs]
    baseline = by_id(
        remove_repeated_passages(
            documents(spark, pairs, range(len(hard_negatives), len(texts)))
        )
    )
    results = by_id(remove_repeated_passages(documents(spark, texts)))
    baseline_ids, removed_ids = (
        {doc_id for doc_id, row in rows.items() if row["text"] == ""}
        for rows in (baseline, results)
    )
    assert len(baseline_ids) >= 7 and baseline_ids <= removed_ids <= set(
        range(len(hard_negatives) + 1, len(texts), 2)
    )
    assert all(
        results[doc_id]["text"] == text
        for doc_id, text in enumerate(texts)
        if doc_id not in removed_ids
    )


@pytest.mark.parametrize(
    ("words", "least_recall"), [(50, 0.9), (75, 0.95), (150, 0.98)]
)
def test_fully_removes_near_duplicates_at_similarity_threshold(
    spark, words, least_recall
):
    # Changing one word in fifty gives a similarity just above 0.8.
    originals = [generate_random_text(seed, words) for seed in range(400)]
    variants = [edited(text, *range(25, words - 4, 50)) for text in originals]
    texts = [
        f"{generate_random_text(f'a{doc_id}', 80)} {text} {generate_random_text(f'z{doc_id}', 80)}"
        for doc_id, text in enumerate(originals + variants)
    ]
    results = by_id(remove_repeated_passages(documents(spark, texts)))
    assert all(results[doc_id]["text"] == texts[doc_id] for doc_id in range(400))
    is_fully_removed = [
        results[doc_id]["text"] == texts[doc_id].replace(text, "")
        for doc_id, text in enumerate(variants, 400)
    ]
    assert np.mean(is_fully_removed) >= least_recall


@pytest.mark.parametrize("margin_bytes", [1, 4, 9])
def test_margin_ending_inside_multibyte_character_does_not_split_words(
    spark, margin_bytes
):
    originals = [
        " ".join(f"😀{word}😀" for word in generate_random_text(seed, 120).split())
        for seed in range(40)
    ]
    texts = [
        *originals,
        *(edited(text, 20, 70) for text in originals),
        f"start{' ' * 20}{originals[0]}{' ' * 20}end",
    ]
    results = by_id(
        remove_repeated_passages(
            documents(spark, texts), PassageConfig(margin_bytes=margin_bytes)
        )
    )
    assert all(
        set(words_of(results[doc_id]["text"])) <= set(words_of(text))
        for doc_id, text in enumerate(texts)
    )
    assert words_of(results[80]["text"]) == ["start", "end"]


def test_handles_null_and_duplicate_ids(spark):
    text = generate_random_text(0, 60)
    result_df = remove_repeated_passages(
        documents(spark, [text, text, text, text, None], ids=[None, 3, 3, 4, 5])
    )
    assert values(result_df.select("doc_id", "text")) == [(3, text), (4, ""), (5, "")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("different_tokens", [1, 3, 10**6])
def test_compact_windows_map_every_passage_to_its_min_token(different_tokens):
    tokens = (
        np.random.default_rng(0)
        .integers(different_tokens, size=3_000)
        .astype(np.uint64)
        << 32
    )
    bounds = np.array([0, 5, 25, 25, 44, 3_000])
    width = 20
    starts = [
        start
        for doc_start, doc_end in zip(bounds, bounds[1:])
        for start in range(doc_start, doc_end - width + 1)
    ]
    window_starts, min_positions = compact_windows(tokens, bounds, width)
    assert len(window_starts) < 3 * len(tokens) / width
    for start, pos in zip(
        starts, min_positions[np.searchsorted(window_starts, starts, "right") - 1]
    ):
        assert (
            start <= pos < start + width
            and tokens[pos] == tokens[start : start + width].min()
        )
    run_starts, run_lengths, _ = signature_runs(tokens, bounds, width, seeds=[0, 1])
    assert [
        run_start + offset
        for run_start, run_length in zip(run_starts, run_lengths)
        for offset in range(run_length)
    ] == starts
