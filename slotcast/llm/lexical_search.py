"""Exact top-k BM25 search over an inverted index with blocked posting lists.

Each shard of a few megabytes is indexed by the task that reads it, so neither texts nor postings are shuffled, and
a term that occurs in every document causes no skew. The index is independent of the queries and can be persisted.

Queries are broadcast in batches of bounded size. Shards are searched in waves, each sixteen times as large as the
previous one. Results from earlier waves set the score threshold that a block's summary must reach, which limits
later waves to emitting a few documents per query.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_rows,
    offsets_to_row_indices,
    rebatch_by_bytes,
    rebatch_by_cost,
    estimate_row_bytes,
)
from slotcast.llm.corpus import (
    LARGE_ROW_PARQUET_OPTIONS,
    select_id_and_text,
    deduplicate_by_id,
    sanitize_text,
)
from slotcast.llm.posting_blocks import TERM_PATTERN, BlockingConfig, Shard, Terms
from slotcast.operators.ordering import with_running_totals
from slotcast.sources.workspace import drop_scratch_tables, materialize

SHARD_BYTES = 2**22
QUERY_BATCH_BYTES = 2**24
_INDEX_SCHEMA = ", ".join(
    ["first_id long, documents long", *(f"{name} binary" for name in Shard.TYPES)]
)
_HIT_SCHEMA = "query_id long, doc_id long, score long"
# Task memory used by each hit retained for a query.
_HIT_BYTES = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for integer arithmetic, with k1 in tenths and b in hundredths.

    Let N be the number of documents with at least one term, L their total term count, and df a term's document
    frequency. The term's IDF weight is ``w = floor(1000 * ln((2 N + 2) / (2 df + 1)))``. A document of n terms has the
    length normalization ``m = 100 - b + b n N div L``, and scores ``w * (10 ** 9 tf div (1000 tf + k1 m))`` for each
    distinct query term with term frequency tf.
    """

    k1_tenths: int = 20
    b_hundredths: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie from 0 to 1: {self}"
            )

    def damping(self, doc_length: int, num_docs: int, total_terms: int) -> int:
        return self.k1_tenths * (
            100
            - self.b_hundredths
            + self.b_hundredths * doc_length * num_docs // total_terms
        )


def build_lexical_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    blocking: BlockingConfig = BlockingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build an inverted index of all terms in ``text``, with one row per shard. The input is scanned twice.

    A null text has no terms. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored, and empty input yields an empty index. Documents are never split or
    truncated: an oversized document enlarges its shard, and its task needs 10 to 20 times its size in memory.
    """
    if min(*blocking, shard_bytes) < 1:
        raise ValueError(
            f"the sizes of shards, blocks, clusters and summaries must be positive: {blocking}"
        )
    texts = select_id_and_text(deduplicate_by_id(docs))
    corpus_stats = (
        texts.mapInArrow(_count_terms, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    shards_df = texts.mapInArrow(
        partial(_index, scoring, tuple(corpus_stats), blocking, shard_bytes),
        _INDEX_SCHEMA,
    )
    # Assign waves by the hash's length in hex: each extra digit is sixteen times as common.
    return materialize(
        shards_df.withColumn("wave", F.length(F.hex(F.xxhash64("first_id")))),
        LARGE_ROW_PARQUET_OPTIONS,
    )


def rank_documents(
    index: DataFrame, queries: DataFrame, k: int, batch_bytes: int = QUERY_BATCH_BYTES
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents of each query.

    Only positive scores are returned, and ties go to the smaller ``doc_id``. ``queries`` must have ``query_id`` and
    ``text``. Queries with a null id or no terms return no hits, and duplicate ids keep the lexicographically greatest
    text. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_df = queries.select(F.col("query_id").cast("long"), sanitize_text()).where(
        "query_id IS NOT NULL"
    )
    lowercase_text = F.translate(F.max("text"), ascii_uppercase, ascii_lowercase)
    terms = F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit(TERM_PATTERN), 0)
    ).alias("terms")
    query_terms_df = valid_df.groupBy("query_id").agg(
        terms, (F.octet_length(lowercase_text) + k * _HIT_BYTES).alias("bytes")
    )
    cumulative_df = with_running_totals(
        query_terms_df, ["query_id"], {"reached": "bigint(bytes)"}
    )
    query_terms_df = materialize(
        cumulative_df.selectExpr(
            "query_id", "terms", f"(reached - bytes) div {batch_bytes} AS batch"
        )
    )

    doc_counts_by_wave = dict(sorted(index.groupBy("wave").sum("documents").collect()))
    last_batch_id = query_terms_df.agg(F.max("batch")).first()[0] or 0
    batches = (
        query_terms_df.where(query_terms_df.batch == batch_id).toArrow()
        for batch_id in range(last_batch_id + 1)
    )
    ranked_df = reduce(
        DataFrame.union,
        [_rank_batch(index, doc_counts_by_wave, batch, k) for batch in batches],
    )
    drop_scratch_tables(query_terms_df)
    return ranked_df.select("query_id", "rank", "doc_id", "score")


def _rank_batch(
    index: DataFrame, doc_counts_by_wave: dict[int, int], queries: pa.Table, k: int
) -> DataFrame:
    spark = index.sparkSession
    query_ids = queries["query_id"].to_numpy()
    term_lists = queries["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().dictionary_encode()
    terms_broadcast = spark.sparkContext.broadcast(encoded_terms.dictionary)
    dictionaries_df = index.select("letters", "lengths", "holders")
    doc_freqs_df = dictionaries_df.mapInArrow(
        partial(_count_document_frequencies, terms_broadcast), "term long, holders long"
    )
    num_docs = sum(doc_counts_by_wave.values())
    idf_weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    for term_id, doc_freq in doc_freqs_df.groupBy("term").sum("holders").collect():
        idf_weights[term_id] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    top_k_df = spark.createDataFrame([], _HIT_SCHEMA).limit(0).withColumn("rank", rank)
    query_arrays = (
        query_ids,
        encoded_terms.indices.to_numpy(),
        lengths_to_offsets(term_lists.value_lengths().to_numpy()),
    )
    for wave in doc_counts_by_wave:
        thresholds = {
            row.query_id: (row.score, row.doc_id)
            for row in top_k_df.where(top_k_df["rank"] == k).collect()
        }
        state_broadcast = spark.sparkContext.broadcast(
            (*query_arrays, idf_weights, thresholds)
        )
        hits_df = index.where(index.wave == wave).mapInArrow(
            partial(_search_shards, terms_broadcast, state_broadcast, k), _HIT_SCHEMA
        )
        previous_df, top_k_df = top_k_df, materialize(
            top_k_df.drop("rank")
            .union(hits_df)
            .withColumn("rank", rank)
            .where(f"rank <= {k}")
        )
        drop_scratch_tables(previous_df)
        state_broadcast.destroy()
    terms_broadcast.destroy()
    return top_k_df


def _count_terms(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        doc_lengths = np.diff(Terms.of(batch["text"]).bounds)
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}
        )


def _index(
    scoring: Bm25,
    sizes: tuple[int, int],
    blocking: BlockingConfig,
    shard_bytes: int,
    batches: Batches,
) -> Batches:
    min_row_bytes = math.ceil(shard_bytes / Shard.MAX_DOCUMENTS)
    for docs in rebatch_by_cost(
        batches,
        lambda batch: np.maximum(estimate_row_bytes(batch, "text"), min_row_bytes),
        shard_bytes,
    ):
        terms = Terms.of(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        doc_lengths = np.diff(terms.bounds)
        if doc_lengths.any():
            length_norms = np.array(
                [scoring.damping(length, *sizes) for length in doc_lengths.tolist()]
            )
            arrays = Shard.build(doc_ids, terms, length_norms, blocking).pack()
            yield pa.RecordBatch.from_pylist(
                [
                    {"first_id": doc_ids[0], "documents": np.count_nonzero(doc_lengths)}
                    | arrays
                ]
            )


def _count_document_frequencies(wanted: Broadcast, batches: Batches) -> Batches:
    doc_freqs = np.zeros(len(wanted.value), np.int64)
    for shard in map(Shard.unpack, iter_rows(batches)):
        shard_term_ids = shard.find(wanted.value)
        doc_freqs += np.where(shard_term_ids >= 0, shard.holders[shard_term_ids], 0)
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _search_shards(
    wanted: Broadcast, shared: Broadcast, k: int, batches: Batches
) -> Batches:
    """Yield each query's top-k hits in this task's shards, keeping only those that outrank the k-th hit of earlier waves."""
    query_ids, term_ids, offsets, idf_weights, previous_thresholds = shared.value
    thresholds = [
        previous_thresholds.get(query_id, (0, 0)) for query_id in query_ids.tolist()
    ]
    top_k = [np.empty((2, 0), np.int64)] * len(query_ids)
    for shard in map(Shard.unpack, iter_rows(batches)):
        shard_term_ids = np.where(idf_weights > 0, shard.find(wanted.value), -1)
        for query_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            matched_terms = term_ids[start:end][
                shard_term_ids[term_ids[start:end]] >= 0
            ]
            matched_terms, (kth_score, kth_doc_id) = (
                matched_terms[np.argsort(shard_term_ids[matched_terms])],
                thresholds[query_idx],
            )
            doc_ids, scores = hits = np.stack(
                shard.search(
                    shard_term_ids[matched_terms],
                    idf_weights[matched_terms],
                    k,
                    max(kth_score, 1),
                )
            )
            is_competitive = (scores > kth_score) | (
                (scores == kth_score) & (scores > 0) & (doc_ids < kth_doc_id)
            )
            doc_ids, scores = merged = np.append(
                top_k[query_idx], hits[:, is_competitive], axis=1
            )
            top_k[query_idx] = merged[:, np.lexsort((doc_ids, -scores))[:k]]
            if merged.shape[1] >= k:
                thresholds[query_idx] = tuple(top_k[query_idx][::-1, -1])
    doc_ids, scores = np.concatenate([np.empty((2, 0), np.int64), *top_k], axis=1)
    query_indices = offsets_to_row_indices(
        lengths_to_offsets([query_hits.shape[1] for query_hits in top_k])
    )
    yield pa.record_batch(
        {"query_id": query_ids[query_indices], "doc_id": doc_ids, "score": scores}
    )
