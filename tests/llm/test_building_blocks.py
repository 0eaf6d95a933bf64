import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotcast.llm import corpus
from slotcast.llm.batches import rebatch_by_bytes, rebatch_by_cost, rebatch_by_group
from slotcast.llm.components import connected_components, find_local_roots
from slotcast.llm.corpus import (
    filter_ids,
    get_most_frequent,
    deduplicate_by_id,
    read_corpus,
)
from slotcast.llm.weight_table import (
    GRADIENT_SCHEMA,
    OptimizerStep,
    WeightTable,
    to_gradient_stripes,
)
from slotcast.llm.words import split_words
from tests.llm.corpora import documents, lower, words_of
from tests.support import make_df, values


def test_word_hashes_match_only_for_equal_words():
    rng = random.Random(0)
    for num_texts in range(60):
        texts = [
            "".join(rng.choices("aaaaAAAAbé\x00 \n\x0b\u00a0", k=rng.randrange(40)))
            for _ in range(num_texts)
        ]
        actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [word for text in texts for word in words_of(lower(text))]
        assert np.diff(actual.bounds).tolist() == [
            len(words_of(text)) for text in texts
        ]
        assert (
            len(set(zip(expected, actual.hashes)))
            == len(set(expected))
            == len(set(actual.hashes))
        )


def test_rebatch_by_bytes_keeps_rows_intact():
    texts = ["a" * size for size in (0, 500, 10, 10, 3_000, 0, 7)]
    rebatched = list(
        rebatch_by_bytes(iter([pa.record_batch({"text": texts})]), "text", size=400)
    )
    assert len(rebatched) > 2
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == texts


@pytest.mark.parametrize("batch_rows", [1, 3, 50])
def test_rebatch_by_cost_is_independent_of_input_batch_size(batch_rows):
    batches = pa.table({"cost": [3, 3, 4, 25, 1, 3, 2, 9]}).to_batches(batch_rows)
    rebatched = rebatch_by_cost(
        iter(batches), lambda batch: batch["cost"].to_numpy(), 10
    )
    assert [batch["cost"].to_pylist() for batch in rebatched] == [
        [3, 3, 4],
        [25],
        [1, 3, 2],
        [9],
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 50])
def test_rebatch_by_group_never_splits_a_group(batch_rows):
    keys = [-5] * 7 + [0] * 2 + [3] + [4] * 9 + [8]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    rebatched = rebatch_by_group(
        iter(batches), "key", lambda batch: np.ones(len(batch), int), 4
    )
    keys_per_batch = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == 5


def test_connected_components_of_chain_star_and_cycle_graphs(either_spark):
    chain = random.Random(0).sample(range(40), 40)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [*zip(chain, chain[1:]), *star, (201, 202), (202, 203), (203, 201), (7, 7)]
    left, right = map(np.array, zip(*edges))
    expected = [
        (node, (0, 100, 201)[node // 100])
        for node in sorted({*left, *right} - {0, 100, 201})
    ]
    assert (
        values(
            connected_components(
                make_df(either_spark, a=left.tolist(), b=right.tolist())
            )
        )
        == expected
    )
    assert [
        (node, root)
        for node, root in enumerate(find_local_roots(204, left, right))
        if node != root
    ] == expected


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = documents(
        spark, ["a", "b", "b", None, "c", None, None], ids=[1, 1, 1, 1, None, 2, 2]
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df.select("doc_id", "text")) == [(1, "b"), (2, None)]


def test_filter_ids_avoids_broadcast_join_above_threshold(large_spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 1)
    filtered_df = filter_ids(
        documents(large_spark, "abcd"), make_df(large_spark, doc_id=[0, 2]), keep=False
    )
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(filtered_df.select("text")) == ["b", "d"]


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_get_most_frequent_does_not_split_ties(spark, limit, expected):
    counts_df = make_df(spark, word="abcd", count=[9, 5, 5, 1])
    assert values(get_most_frequent(counts_df, limit).select("word")) == list(expected)


def test_tree_aggregated_gradient_update_matches_local_update(spark):
    gradient_sums = (
        np.random.default_rng(0).integers(1, 9, (2, 10_000, 2)).astype(np.float32)
    )
    gradient_sums[:, ::3] = 0

    def compute_partition_gradient(batches):
        yield from to_gradient_stripes(
            sum(sum(batch["id"].to_pylist()) for batch in batches) * gradient_sums
        )

    optimizer_step = OptimizerStep(rate=0.5, damping=1.0, limit=3.0)
    expected_state = np.zeros_like(gradient_sums)
    weight_table = WeightTable(gradient_sums.shape[1:], optimizer_step, fan_in=2)
    for _ in range(2):
        actual_weights = weight_table.update(
            spark.range(5, numPartitions=5).mapInArrow(
                compute_partition_gradient, GRADIENT_SCHEMA
            ),
            tasks=5,
        )
        optimizer_step.take(*expected_state, *(10 * gradient_sums))
        assert np.array_equal(actual_weights, expected_state[0].astype(np.float16))


@pytest.mark.parametrize("row_groups", [1, 100])
def test_read_corpus_repartitions_only_tables_with_few_row_groups(
    spark, tmp_path, row_groups
):
    corpus_dir = tmp_path / "with space"
    rng = random.Random(0)
    corpus_dir.mkdir()
    table = pa.table(
        {
            "doc_id": range(1_000),
            "text": [rng.randbytes(2_500).hex() for _ in range(1_000)],
        }
    )
    pq.write_table(
        table, corpus_dir / "documents.parquet", row_group_size=len(table) // row_groups
    )
    docs_df = read_corpus(spark, str(corpus_dir), "documents")
    is_repartitioned = (
        "Exchange" in docs_df._jdf.queryExecution().executedPlan().toString()
    )
    assert is_repartitioned == (
        row_groups == 1 and spark.sparkContext.defaultParallelism > 2
    )
    assert values(docs_df.select("doc_id")) == list(range(1_000))
