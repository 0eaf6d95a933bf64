import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.lexical_search import Bm25, build_lexical_index, rank_documents
from slotcast.llm.posting_blocks import BlockingConfig, Shard, Terms
from slotcast.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_random_text,
    run_reference_sql,
    write_corpus,
    write_edge_case_documents,
)
from tests.support import assert_same_rows, values


def tokenize_terms(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower(text))


def reference_bm25(
    texts: list, queries: list, k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_term_freqs = [Counter(tokenize_terms(text)) for text in texts]
    doc_freqs = Counter(term for term_freqs in doc_term_freqs for term in term_freqs)
    total_terms = sum(map(Counter.total, doc_term_freqs))
    num_docs = sum(map(bool, doc_term_freqs))

    def score_term(term_freqs: Counter, term: str) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (
                1000 * term_freqs[term]
                + k1 * (100 - b + b * term_freqs.total() * num_docs // total_terms)
            )
        )

    ranked = []
    for query_id, query in enumerate(queries):
        scores = (
            sum(
                score_term(term_freqs, term)
                for term in term_freqs.keys() & tokenize_terms(query)
            )
            for term_freqs in doc_term_freqs
        )
        top_k = sorted(
            (-score, doc_id) for doc_id, score in enumerate(scores) if score > 0
        )[:k]
        ranked += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
        ]
    return ranked


def make_topical_texts(count: int, max_words: int, seed: int) -> list[str]:
    """Generate texts on eight topics, mixing topic-specific words with a small shared vocabulary."""
    rng = random.Random(seed)

    def sample_word(topic: int) -> str:
        return f"{rng.choice(['common', f'topic{topic}x'])}{int(rng.paretovariate(0.7)) % 40}"

    return [
        " ".join(sample_word(i % 8) for _ in range(rng.randint(1, max_words)))
        for i in range(count)
    ]


def make_queries_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "query_id")


def test_matches_reference_sql(spark, tmp_path):
    long_text = generate_random_text("long", 30_000)
    write_edge_case_documents(tmp_path, long_text, *["Copy_of a-text, COPY"] * 70)
    items = [
        *EDGE_CASE_TEXTS,
        long_text,
        "copy",
        "İSTANBUL İstanbul straße",
        "nowhere0found",
    ]
    write_corpus(
        tmp_path,
        "benchmark",
        [{"item_id": 900 + i, "text": text} for i, text in enumerate(items)],
    )
    assert_same_rows(
        benchmark_matches(spark, str(tmp_path)),
        run_reference_sql(BENCHMARK_MATCHES_SQL, tmp_path),
    )


@pytest.mark.parametrize(
    ("scoring", "blocking", "shard_bytes", "batch_bytes"),
    [
        (Bm25(), BlockingConfig(2, 6), 3_000, 10**6),
        (Bm25(12, 100), BlockingConfig(4, 16, summary_bytes=1), 10**6, 2_500),
        (Bm25(0, 0), BlockingConfig(), 9_000, 10**6),
    ],
)
def test_ranking_matches_brute_force_across_shards_waves_and_batches(
    large_spark, scoring, blocking, shard_bytes, batch_bytes
):
    texts = make_topical_texts(900, 60, seed=0)
    texts[::3] = texts[:1] * 300
    queries = [texts[0], *make_topical_texts(19, 12, seed=1)]
    index = build_lexical_index(
        documents(large_spark, texts), scoring, blocking, shard_bytes
    )
    ranked_df = rank_documents(
        index, make_queries_df(large_spark, queries), k=7, batch_bytes=batch_bytes
    )
    assert values(ranked_df) == reference_bm25(
        texts, queries, 7, scoring.k1_tenths, scoring.b_hundredths
    )
    assert shard_bytes > 3_000 or index.select("wave").distinct().count() > 1


def test_block_summaries_are_upper_bounds_and_clustering_prunes_most_documents():
    corpus_terms = Terms.of(pa.array(make_topical_texts(4_000, 60, seed=0)))
    length_norms = np.array(
        [
            Bm25().damping(length, 4_000, len(corpus_terms.ends))
            for length in np.diff(corpus_terms.bounds).tolist()
        ]
    )
    num_scored, top_scores = {}, []
    layouts = {
        "clustered": BlockingConfig(8, 64),
        "two clusters": BlockingConfig(8, 10**6),
        "no blocks": BlockingConfig(10**6),
    }
    for name, blocking in layouts.items():
        shard = Shard.build(np.arange(4_000), corpus_terms, length_norms, blocking)
        queries = (
            np.sort(shard.find(pa.array(set(text.split()))))
            for text in make_topical_texts(30, 30, seed=1)
        )
        results = [
            shard.search(terms, 100 + terms, k=5, floor=1)[1] for terms in queries
        ]
        num_scored[name] = sum(map(len, results))
        top_scores.append([sorted(scores)[-5:] for scores in results])
        for term in range(len(shard.blocks)):
            members, summaries = shard._blocks_of(term)
            max_impacts = (
                shard._impacts_of(np.arange(term + 1), members.ravel())
                .reshape(*summaries.shape, -1)
                .max(axis=2)
            )
            assert (summaries == np.ceil(max_impacts / math.ceil(10**6 / 255))).all()
    assert top_scores[0] == top_scores[1] == top_scores[2]
    assert (
        num_scored["clustered"]
        < num_scored["two clusters"]
        < num_scored["no blocks"]
        < 30 * 4_000 / 2
    )


def test_handles_nulls_and_duplicate_ids_in_documents_and_queries(spark):
    docs_df = documents(
        spark,
        ["a", "b a", "b a", "a", None, "...", "c"],
        ids=[-1, -1, -1, None, 2, 3, 4],
    )
    index = build_lexical_index(docs_df)
    ranked_df = rank_documents(
        index,
        make_queries_df(spark, ["c", "A", "a", None, "B a b"], ids=[1, 1, None, 2, 3]),
        k=9,
    )
    expected = reference_bm25(["b a", "c"], ["c", "b a"], 9)
    assert values(ranked_df) == [(1, 1, 4, expected[0][3]), (3, 1, -1, expected[1][3])]
    assert rank_documents(index, make_queries_df(spark, []), k=1).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "?"]])
def test_empty_index_returns_no_matches(spark, texts):
    assert (
        rank_documents(
            build_lexical_index(documents(spark, texts)),
            make_queries_df(spark, ["a"]),
            k=1,
        ).count()
        == 0
    )
