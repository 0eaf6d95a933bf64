from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.jaccard_join import drop_near_duplicates, similarity_classes
from slotcast.llm.minhash import SimilarityConfig
from slotcast.llm.queries import near_copy_classes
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


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    words_by_id = {doc_id: words_of(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    labels, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, labels[doc_id], degrees[doc_id]) for doc_id in sorted(texts)]


def test_clusters_and_degrees_match_brute_force(spark, tmp_path):
    long_text = generate_random_text("long", 30_000)
    # Changing one word gives a Jaccard similarity of 40/50 for a 49-word text and 39/49 for a 48-word text.
    borderline_texts = [
        generate_random_text(1, 49),
        edited(generate_random_text(1, 49), 20),
        generate_random_text(2, 48),
        edited(generate_random_text(2, 48), 20),
    ]
    texts = write_edge_case_documents(
        tmp_path,
        long_text,
        edited(long_text, 5, 9_000),
        "ONE ",
        "one two",
        *borderline_texts,
    )
    assert values(near_copy_classes(spark, str(tmp_path))) == brute_force_clusters(
        texts
    )


def test_tiling_large_groups_preserves_all_edges(large_spark):
    base_text = generate_random_text("base", 100)
    near_duplicates = [
        edited(base_text, position, *([(7 * position) % 100] * (position % 2)))
        for position in range(60)
    ]
    chain = [
        " ".join(generate_random_text("chain", 400).split()[start : start + 100])
        for start in range(200, 0, -8)
    ]
    texts = dict(
        enumerate([*chain, *near_duplicates, *[base_text] * 60, *near_duplicates[:5]])
    )
    clusters_df = similarity_classes(
        documents(large_spark, texts.values()), block_texts=8
    )
    assert values(clusters_df) == brute_force_clusters(texts)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_random_text(0, 200)
    docs_df = documents(
        spark,
        [edited(text, 3), text, "twice", "twice", None, "", "no id"],
        ids=[9, 4, 5, 5, 7, 8, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df.select("doc_id", "text")) == [
        (4, text),
        (5, "twice"),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_pair_is_pruned_exactly_when_posterior_is_below_tolerance(compared):
    rates = (np.arange(200_000) + 0.5) / 200_000

    def posterior(matches: int) -> float:
        likelihood = rates**matches * (1 - rates) ** (compared - matches)
        return likelihood[rates >= 0.8].sum() / likelihood.sum()

    min_matches = SimilarityConfig().least_matches(compared)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    originals = [generate_random_text(seed, 49) for seed in range(500)]
    texts = originals + [
        edited(text, *positions)
        for positions in ([20], [5, 15, 25, 35])
        for text in originals
    ]
    signatures = config.signatures(*config.shingles(pa.array(texts)))
    assert (signatures[:500] == signatures[500:1000]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    _, right_indices = config.prune(
        signatures, np.arange(1000) % 500, np.arange(500, 1500)
    )
    assert right_indices.tolist() == list(range(500, 1000))


def test_deduplication_finds_pairs_across_distant_blocks_of_a_bucket(either_spark):
    # All texts share a prefix and so collide in the same buckets, but each suffixed text matches only its own copies.
    prefix = generate_random_text("start", 200)
    prefix_variants = [edited(prefix, position) for position in range(5, 200, 8)]
    suffixed_texts = [
        f"{prefix} {generate_random_text(seed, 60)}" for seed in range(30)
    ]
    texts = [
        *suffixed_texts,
        *prefix_variants,
        *(edited(text, 259) for text in suffixed_texts),
        suffixed_texts[0],
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        documents(either_spark, texts),
        SimilarityConfig(bands=8, band_values=1),
        block_texts=3,
    )
    assert by_id(deduplicated_df).keys() == {
        cluster_id for _, cluster_id, _ in brute_force_clusters(dict(enumerate(texts)))
    }
    assert deduplicated_df.count() == len(suffixed_texts) + 2


def test_group_spanning_many_blocks_deduplicates_to_one_document(spark):
    prefix = generate_random_text("common", 80)
    texts = [f"{prefix} {i}" for i in range(3_000)]
    assert by_id(
        drop_near_duplicates(
            documents(spark, texts), SimilarityConfig(bands=8), block_texts=16
        )
    ).keys() == {0}
